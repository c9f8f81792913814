"""Sales cleaning: landed CSV fields to typed Silver sales and a quarantine.

Numbers are read after trimming surrounding spaces: price as an optionally
signed decimal rounded half up to cents, quantity and client id as optionally
signed whole numbers.  Rules, in order:

* ``price_positive``    price > 0
* ``quantity_positive`` quantity > 0
* ``product_present``   product not NULL and not empty (a blank passes)
* ``client_present``    client id is a number (it need not be a known client)
* ``date_valid``        sale date is a real zone-less ISO date or date-time

A value that does not convert fails its rule and never fails the job.  The
transaction id is read the same way but never judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from silverline.functions.parsing import parse_decimal, parse_timestamp, parse_whole
from silverline.operators.once import evaluate_once
from silverline.operators.quality import Rule, judge, rejected_rows, tag_rejects, valid_rows
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import QUARANTINE, SILVER, Zones, with_batch_column

REASON = "invalid_sale"
RULE_NAMES = ["price_positive", "quantity_positive", "product_present", "client_present", "date_valid"]

SILVER_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("sale_date", DateType()),
        StructField("client_id", LongType()),
        StructField("product", StringType()),
        StructField("price", DecimalType(12, 2)),
        StructField("quantity", IntegerType()),
        StructField("total", DecimalType(23, 2)),
    ]
)
RAW_SCHEMA = StructType(
    [StructField(c, StringType()) for c in landing.SALE_FIELDS]
    + [StructField("src_file", StringType()), StructField("landed_at", TimestampType())]
)
QUARANTINE_SCHEMA = with_batch_column(
    StructType(
        list(RAW_SCHEMA.fields)
        + [StructField("quarantine_reason", StringType()), StructField("failed_rules", ArrayType(StringType()))]
    )
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()
#: The part of Silver sales that was repaired after quarantine.
RECOVERED = "sales_recovered"
RECOVERED_SCHEMA = with_batch_column(
    StructType([*SILVER_SCHEMA.fields, StructField("repaired_rules", ArrayType(StringType())), StructField("quarantine_state", StringType())])
)


def read_values(raw: DataFrame) -> DataFrame:
    """Add the typed readings ``v_*`` of the landed text fields, each computed once per row."""
    return evaluate_once(
        raw,
        {
            "v_price": parse_decimal(F.col("price"), 12, 2),
            "v_quantity": parse_whole(F.col("quantity"), "int"),
            "v_client_id": parse_whole(F.col("client_id"), "bigint"),
            "v_transaction_id": parse_whole(F.col("transaction_id"), "bigint"),
            "v_sale_ts": parse_timestamp(F.col("sale_date")),
        },
    )


def sales_rules() -> list[Rule]:
    """The five sales rules over the readings of :func:`read_values`."""
    return [
        Rule("price_positive", F.col("v_price") > 0),
        Rule("quantity_positive", F.col("v_quantity") > 0),
        Rule("product_present", F.col("product").isNotNull() & (F.length("product") > 0)),
        Rule("client_present", F.col("v_client_id").isNotNull()),
        Rule("date_valid", F.col("v_sale_ts").isNotNull()),
    ]


def judge_sales(raw: DataFrame) -> DataFrame:
    """Landed sales with their readings and ``failed_rules``."""
    return judge(read_values(raw), sales_rules())


def silver_columns() -> list:
    """The Silver sales columns, as expressions over a judged frame."""
    return [
        F.col("v_transaction_id").alias("transaction_id"),
        F.col("v_sale_ts").cast("date").alias("sale_date"),
        F.col("v_client_id").alias("client_id"),
        F.col("product"),
        F.col("v_price").alias("price"),
        F.col("v_quantity").alias("quantity"),
        (F.col("v_price") * F.col("v_quantity")).cast("decimal(23,2)").alias("total"),
    ]


def silver_from_judged(judged: DataFrame, *kept: str) -> DataFrame:
    """Typed Silver rows of the valid judged sales, with the ``kept`` columns added."""
    return valid_rows(judged).select(*silver_columns(), *kept)


def quarantine_from_judged(judged: DataFrame, batch_id: str) -> DataFrame:
    """Rejected rows with their original text, reason, failed rules and batch."""
    return tag_rejects(rejected_rows(judged), REASON, batch_id).select(*QUARANTINE_COLUMNS)


def valid_sales(raw: DataFrame) -> DataFrame:
    """Silver sales computed from landed rows, without writing anything."""
    return silver_from_judged(judge_sales(raw))


def load_valid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales computed from the landed rows in ``source_dir``."""
    return valid_sales(landing.read_sales(spark, source_dir))


def silver_sales(zones: Zones) -> DataFrame:
    """All of Silver sales: the rows that were valid as they landed and those repaired since."""
    landed = zones.read(SILVER, "sales", SILVER_SCHEMA)
    if not zones.exists(SILVER, RECOVERED):
        return landed
    return landed.unionByName(zones.read(SILVER, RECOVERED, RECOVERED_SCHEMA).select(*SILVER_SCHEMA.fieldNames()))


def clean_sales(raw: DataFrame, zones: Zones, batch_id: str, stop_after_quarantine: bool = False) -> dict:
    """Write the batch's sales quarantine, then Silver sales; return row counts.

    The quarantine goes first and both writes replace what they target, so a
    run that stopped in between is repaired by running the batch again.
    ``stop_after_quarantine`` simulates such a stopped run.
    """
    judged = judge_sales(raw)
    n_rejected = zones.write_batch(quarantine_from_judged(judged, batch_id), QUARANTINE, "sales", batch_id)
    if stop_after_quarantine:
        return {"n_quarantined": n_rejected}
    if zones.exists(SILVER, RECOVERED):  # the quarantine holds those rows again
        zones.write(zones.spark.createDataFrame([], RECOVERED_SCHEMA), SILVER, RECOVERED, ["batch_id"])
    n_valid = zones.write(silver_from_judged(judged), SILVER, "sales")
    return {"n_input": n_valid + n_rejected, "n_valid": n_valid, "n_quarantined": n_rejected}


def sales_silver(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed sales into a fresh zone root and return the Silver table."""
    zones = Zones(spark, fresh_folder(spark, "sales-silver"))
    clean_sales(landing.read_sales(spark, source_dir), zones, batch_id)
    return zones.read(SILVER, "sales", SILVER_SCHEMA)


def sales_quarantine(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed sales into a fresh zone root and return the batch's quarantine."""
    zones = Zones(spark, fresh_folder(spark, "sales-quarantine"))
    clean_sales(landing.read_sales(spark, source_dir), zones, batch_id)
    return zones.read_batch(QUARANTINE, "sales", QUARANTINE_SCHEMA, batch_id).select(*QUARANTINE_COLUMNS)


def judged_sales_sql(source: str = "sale_records") -> str:
    """DuckDB SQL judging the sales rows of ``source`` (a table name or parenthesised query)."""
    return """
SELECT r.*,
  list_filter([
    CASE WHEN NOT coalesce(v_price > 0, false) THEN 'price_positive' END,
    CASE WHEN NOT coalesce(v_quantity > 0, false) THEN 'quantity_positive' END,
    CASE WHEN NOT coalesce(product IS NOT NULL AND length(product) > 0, false) THEN 'product_present' END,
    CASE WHEN v_client_id IS NULL THEN 'client_present' END,
    CASE WHEN v_sale_ts IS NULL THEN 'date_valid' END
  ], lambda x: x IS NOT NULL) AS failed_rules
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS v_price,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity) AS INTEGER) END AS v_quantity,
    CASE WHEN regexp_full_match(trim(client_id), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(client_id) AS BIGINT) END AS v_client_id,
    CASE WHEN regexp_full_match(trim(transaction_id), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(transaction_id) AS BIGINT) END AS v_transaction_id,
    CASE WHEN regexp_full_match(sale_date,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
         THEN TRY_CAST(sale_date AS TIMESTAMP) END AS v_sale_ts
  FROM """ + source + """ r0) r
"""


# Landed sales with typed readings and the failed rules, in DuckDB SQL.
JUDGED_SALES_SQL = judged_sales_sql("sale_records")

# Silver sales: typed valid rows with the line total.
VALID_SALES_SQL = (
    "SELECT v_transaction_id AS transaction_id, CAST(v_sale_ts AS DATE) AS sale_date, "
    "v_client_id AS client_id, product, v_price AS price, v_quantity AS quantity, "
    "CAST(v_price * v_quantity AS DECIMAL(23,2)) AS total FROM (" + JUDGED_SALES_SQL + ") j "
    "WHERE len(failed_rules) = 0"
)
SALES_SILVER_SQL = VALID_SALES_SQL

# Sales quarantine of batch 'b0'.
SALES_QUARANTINE_SQL = (
    "SELECT transaction_id, sale_date, client_id, product, price, quantity, src_file, landed_at, "
    "'invalid_sale' AS quarantine_reason, failed_rules, 'b0' AS batch_id FROM (" + JUDGED_SALES_SQL + ") j "
    "WHERE len(failed_rules) > 0"
)
