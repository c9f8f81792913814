"""Repair quarantined sales whose values are sound but written in another notation.

Recovered rows become part of Silver sales (see :func:`sales.silver_sales`) and
leave the quarantine.  The two writes cannot happen at once.  So the recovered
rows are written first, marked with the state of the quarantine that they come
from: a run that stopped before it shortened the quarantine finds the same state
again and replaces what it wrote.  One that stopped within the second write
leaves the batch to be cleaned again from Bronze.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.quality import FAILED_RULES, is_valid
from silverline.plans import sales as sales_plan
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder, materialize
from silverline.sources.zones import QUARANTINE, SILVER, Zones


def rewritten_fields() -> dict[str, Column]:
    """The fields of a quarantined sale in the notation that the rules read; only fields whose rule failed change.

    * price: without euro signs and spaces, and with a point for a comma
    * quantity: without a final point that only zeros follow
    * sale date: ``dd/MM/yyyy`` as ``yyyy-MM-dd``, and without a zone after a time
    """
    failed = lambda rule: F.array_contains(FAILED_RULES, rule)
    price = F.translate("price", ",€ ", ".")
    quantity = F.regexp_replace("quantity", r"\.0+\z", "")
    day_first = F.regexp_replace("sale_date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    sale_date = F.regexp_replace(day_first, r"(:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})\z", "$1")
    return {
        "price": F.when(failed("price_positive"), price).otherwise(F.col("price")),
        "quantity": F.when(failed("quantity_positive"), quantity).otherwise(F.col("quantity")),
        "sale_date": F.when(failed("date_valid"), sale_date).otherwise(F.col("sale_date")),
    }


def judge_again(quarantined: DataFrame) -> DataFrame:
    """Quarantined sales with their rewritten fields judged again; ``original`` holds the row as it was."""
    original = F.struct(*quarantined.columns).alias("original")
    rewritten = quarantined.select("*", original).withColumns(rewritten_fields())
    return sales_plan.judge_sales(rewritten.drop(FAILED_RULES))


def recover_quarantined(zones: Zones, batch_id: str, stop_after_silver: bool = False) -> int:
    """Move the repairable rows of a batch from the sales quarantine to Silver; returns how many.

    Running it again adds and removes nothing.  ``stop_after_silver`` simulates
    a run that stopped between its two writes.
    """
    stored = zones.read_batch(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA, batch_id)
    state = hashlib.sha256("\n".join(sorted(stored.inputFiles())).encode()).hexdigest()
    # Written first, because both tables are replaced while their old rows are still needed.
    judged = materialize(judge_again(stored).select(*sales_plan.silver_columns(), "original", is_valid().alias("sound")), "judged-again")
    recovered = judged.where("sound").select(*sales_plan.SILVER_SCHEMA.fieldNames(), F.col(f"original.{FAILED_RULES}").alias("repaired_rules"), F.lit(state).alias("quarantine_state"))
    n_recovered = recovered.count()
    if n_recovered:
        earlier = zones.read_batch(SILVER, sales_plan.RECOVERED, sales_plan.RECOVERED_SCHEMA, batch_id).drop("batch_id").where(F.col("quarantine_state") != state)
        zones.write_batch(materialize(earlier.unionByName(recovered), "recovered"), SILVER, sales_plan.RECOVERED, batch_id)
        if not stop_after_silver:
            zones.write_batch(judged.where("NOT sound").select("original.*"), QUARANTINE, "sales", batch_id)
    return n_recovered


def quarantine_recovery(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed sales, repair what the quarantine holds, and return the rows promoted to Silver."""
    zones = Zones(spark, fresh_folder(spark, "quarantine-recovery"))
    sales_plan.clean_sales(landing.read_sales(spark, source_dir), zones, batch_id)
    recover_quarantined(zones, batch_id)
    promoted = zones.read_batch(SILVER, sales_plan.RECOVERED, sales_plan.RECOVERED_SCHEMA, batch_id)
    return promoted.select(*sales_plan.SILVER_SCHEMA.fieldNames(), "repaired_rules")


# Quarantined sales with their failed fields rewritten.
_REWRITTEN_SQL = f"""
SELECT transaction_id, client_id, product, src_file, landed_at, failed_rules AS repaired_rules,
  CASE WHEN list_contains(failed_rules, 'price_positive') THEN replace(replace(replace(price, '€', ''), ' ', ''), ',', '.') ELSE price END AS price,
  CASE WHEN list_contains(failed_rules, 'quantity_positive') THEN regexp_replace(quantity, '[.]0+$', '') ELSE quantity END AS quantity,
  CASE WHEN NOT list_contains(failed_rules, 'date_valid') THEN sale_date
    WHEN regexp_full_match(sale_date, '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]') THEN sale_date[7:10] || '-' || sale_date[4:5] || '-' || sale_date[1:2]
    ELSE regexp_replace(sale_date, '(:[0-9][0-9]([.][0-9]+)?)(Z|[+-][0-9][0-9]:[0-9][0-9])$', '\\1') END AS sale_date
FROM ({sales_plan.SALES_QUARANTINE_SQL})
"""

# Repaired rows that pass all rules.
QUARANTINE_RECOVERY_SQL = (
    "SELECT v_transaction_id AS transaction_id, CAST(v_sale_ts AS DATE) AS sale_date, v_client_id AS client_id, product, v_price AS price, "
    "v_quantity AS quantity, CAST(v_price * v_quantity AS DECIMAL(23,2)) AS total, repaired_rules FROM ("
    + sales_plan.judged_sales_sql("(" + _REWRITTEN_SQL + ")")
    + ") WHERE len(failed_rules) = 0"
)
