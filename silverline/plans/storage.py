"""How zone tables are stored: replacement, batch-keyed quarantine, retries, dedup, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from silverline.plans import clients as clients_plan
from silverline.plans import sales as sales_plan
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import QUARANTINE, SILVER, Zones


def parquet_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all clients to a zone table, then only the Premium ones; read the table back."""
    zones = Zones(spark, fresh_folder(spark, "overwrite"))
    clients = clients_plan.load_clients(spark, source_dir)
    zones.write(clients, SILVER, "clients")
    zones.write(clients.where(F.col("segment") == "Premium"), SILVER, "clients")
    return zones.read(SILVER, "clients", clients_plan.SCHEMA)


def quarantine_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean batches b1, b2, then b1 again; rows stored per batch in the sales quarantine."""
    zones = Zones(spark, fresh_folder(spark, "quarantine-append"))
    raw = landing.read_sales(spark, source_dir)
    for batch in ["b1", "b2", "b1"]:
        sales_plan.clean_sales(raw, zones, batch)
    stored = zones.read_batches(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA)
    return stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def sales_batch_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a b1 run between its quarantine and Silver writes, restart it; rows per table."""
    zones = Zones(spark, fresh_folder(spark, "batch-retry"))
    raw = landing.read_sales(spark, source_dir)
    sales_plan.clean_sales(raw, zones, "b1", stop_after_quarantine=True)
    sales_plan.clean_sales(raw, zones, "b1")
    silver = zones.read(SILVER, "sales", sales_plan.SILVER_SCHEMA).agg(F.count(F.lit(1)).alias("n_rows"))
    quarantine = zones.read_batch(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA, "b1").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return silver.select(F.lit("silver_sales").alias("table_name"), "n_rows").unionByName(
        quarantine.select(F.lit("quarantine_sales").alias("table_name"), "n_rows")
    )


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Valid sales with exact repeats collapsed (NULLs equal); corrections stay separate."""
    return sales.distinct()


def sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales without exact repeats."""
    return distinct_sales(sales_plan.load_valid_sales(spark, source_dir))


MONTH_LAYOUT_SCHEMA = StructType(list(sales_plan.SILVER_SCHEMA.fields) + [StructField("month", StringType())])


def write_by_month(sales: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Write sales partitioned by sale month ('yyyy-MM').

    Replaces the months that have rows.  With ``months``, replaces exactly
    those, and one that has no rows any more is left empty.
    """
    month = F.date_format("sale_date", "yyyy-MM")
    for name in months or []:
        sales.where(month == name).write.mode("overwrite").parquet(f"{path}/month={name}")
    if months is None:
        by_month = sales.withColumn("month", month).write.partitionBy("month")
        by_month.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the month-partitioned sales table with its ``month`` column."""
    return spark.read.schema(MONTH_LAYOUT_SCHEMA).parquet(path)


def monthly_totals(table: DataFrame) -> DataFrame:
    """Rows and revenue per sale month."""
    return table.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total").cast("decimal(38,2)").alias("revenue"))


def sales_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid sales laid out by sale month, read them back and total each month."""
    path = fresh_folder(spark, "sales-by-month")
    write_by_month(sales_plan.load_valid_sales(spark, source_dir), path)
    return monthly_totals(read_by_month(spark, path))


V = "(" + sales_plan.VALID_SALES_SQL + ")"
_Q = "(" + sales_plan.SALES_QUARANTINE_SQL + ")"

# Clients of the Premium segment.
PARQUET_OVERWRITE_SQL = "SELECT client_id, name, country, segment FROM client_master WHERE segment = 'Premium'"

# Rows stored per batch after b1, b2 and a retry of b1.
QUARANTINE_APPEND_SQL = (
    "SELECT 'b1' AS batch_id, count(*) AS n_rows FROM " + _Q + " q UNION ALL SELECT 'b2', count(*) FROM " + _Q + " q"
)

# Rows per table after a stopped and restarted run.
SALES_BATCH_RETRY_SQL = (
    "SELECT 'silver_sales' AS table_name, count(*) AS n_rows FROM " + V + " s "
    "UNION ALL SELECT 'quarantine_sales', count(*) FROM " + _Q + " q"
)

# Distinct valid sales rows.
SALES_DEDUP_SQL = "SELECT DISTINCT * FROM " + V + " s"

# Rows and revenue per sale month.
SALES_PARTITIONED_WRITE_SQL = (
    "SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS n_rows, CAST(sum(total) AS DECIMAL(38,2)) AS revenue "
    "FROM " + V + " s GROUP BY 1"
)
