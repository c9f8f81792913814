"""Fault injection: proof that the sales rules catch every kind of bad value.

Valid landed sales are copied with exactly one field corrupted, the fault
chosen by the transaction id modulo 100 so the choice is repeatable and
independent of partitioning.  The copies are judged by the same rules as the
cleaning job; a fault is caught when the copy fails exactly the rule meant
for it (for copies left unchanged: when they stay valid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.quality import FAILED_RULES
from silverline.plans import sales as sales_plan
from silverline.sources import landing

# Fault per bucket of transaction id mod 100: buckets 0-1, 2-3, 4-5, 6-7, 8-9; others unchanged.
FAULTS = ["price_positive", "quantity_positive", "product_present", "client_present", "date_valid"]


def corrupt(valid_raw: DataFrame) -> DataFrame:
    """One corrupted copy per valid landed row with a numeric transaction id, with its ``fault``."""
    t = F.col("v_transaction_id")
    b = F.pmod(t, F.lit(100))
    fault = (
        F.when(b < 2, "price_positive")
        .when(b < 4, "quantity_positive")
        .when(b < 6, "product_present")
        .when(b < 8, "client_present")
        .when(b < 10, "date_valid")
        .otherwise("none")
    )
    rows = valid_raw.where(t.isNotNull()).withColumn("fault", fault)
    return rows.select(
        "fault",
        "transaction_id",
        F.when(F.col("fault") == "date_valid", F.lit("not-a-date")).otherwise(F.col("sale_date")).alias("sale_date"),
        F.when(F.col("fault") == "client_present", F.lit(None).cast("string")).otherwise(F.col("client_id")).alias("client_id"),
        F.when(F.col("fault") == "product_present", F.lit(None).cast("string")).otherwise(F.col("product")).alias("product"),
        F.when(F.col("fault") == "price_positive", F.concat(F.lit("-"), F.col("price"))).otherwise(F.col("price")).alias("price"),
        F.when(F.col("fault") == "quantity_positive", F.lit("0")).otherwise(F.col("quantity")).alias("quantity"),
    )


def fault_report(raw: DataFrame) -> DataFrame:
    """Faults injected and caught per kind, for landed sales ``raw``."""
    judged = sales_plan.judge_sales(raw)
    valid_raw = judged.where(F.size(FAILED_RULES) == 0)
    copies = sales_plan.judge_sales(corrupt(valid_raw))
    caught = F.when(
        F.col("fault") == "none", F.size(FAILED_RULES) == 0
    ).otherwise((F.size(FAILED_RULES) == 1) & (F.col(FAILED_RULES)[0] == F.col("fault")))
    return copies.groupBy("fault").agg(F.count(F.lit(1)).alias("n_injected"), F.count_if(caught).alias("n_caught"))


def inject_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inject one known fault into copies of valid sales; faults injected and caught per kind."""
    return fault_report(landing.read_sales(spark, source_dir))


_VALID_RAW = (
    "(SELECT *, ((v_transaction_id % 100) + 100) % 100 AS b FROM (" + sales_plan.JUDGED_SALES_SQL + ") j "
    "WHERE len(failed_rules) = 0 AND v_transaction_id IS NOT NULL)"
)
_COPIES = (
    "(SELECT CASE WHEN b < 2 THEN 'price_positive' WHEN b < 4 THEN 'quantity_positive' WHEN b < 6 THEN "
    "'product_present' WHEN b < 8 THEN 'client_present' WHEN b < 10 THEN 'date_valid' ELSE 'none' END AS fault, "
    "transaction_id, CASE WHEN b BETWEEN 8 AND 9 THEN 'not-a-date' ELSE sale_date END AS sale_date, "
    "CASE WHEN b BETWEEN 6 AND 7 THEN NULL ELSE client_id END AS client_id, "
    "CASE WHEN b BETWEEN 4 AND 5 THEN NULL ELSE product END AS product, "
    "CASE WHEN b < 2 THEN '-' || price ELSE price END AS price, "
    "CASE WHEN b BETWEEN 2 AND 3 THEN '0' ELSE quantity END AS quantity FROM " + _VALID_RAW + " v)"
)

# Faults injected and caught per kind.
INJECT_FAULTS_SQL = (
    "SELECT fault, count(*) AS n_injected, CAST(count_if(CASE WHEN fault = 'none' THEN len(failed_rules) = 0 "
    "ELSE failed_rules = [fault] END) AS BIGINT) AS n_caught FROM (" + sales_plan.judged_sales_sql(_COPIES) + ") c "
    "GROUP BY fault"
)
