"""Gold tables: revenue per product, per client country and per day; logs per level.

All are hash aggregates with partial (map-side) and final phases, so a hot
key such as the reseller account collapses to one partial row per task
before any shuffle.  Revenue per country aggregates sales per client first
and only then joins the clients snapshot: the join sees one row per client
instead of one per sale, so it is neither skewed nor sized by the sales
table, and Spark (with adaptive execution) picks broadcast or sort-merge
from the measured size of that per-client aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.clients import load_clients
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import GOLD, Zones

MONEY = DecimalType(38, 2)

REVENUE_BY_PRODUCT_SCHEMA = StructType([StructField("product", StringType()), StructField("revenue", MONEY)])
REVENUE_BY_COUNTRY_SCHEMA = StructType([StructField("country", StringType()), StructField("revenue", MONEY)])
DAILY_SALES_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("revenue", MONEY), StructField("n_sales", LongType())]
)
LOG_LEVEL_COUNTS_SCHEMA = StructType([StructField("level", StringType()), StructField("n_logs", LongType())])


def money_sum(c: str = "total"):
    """Sum of a money column as DECIMAL(38,2)."""
    return F.sum(c).cast("decimal(38,2)")


def revenue_per_product(sales: DataFrame) -> DataFrame:
    """Revenue per product text as stored."""
    return sales.groupBy("product").agg(money_sum().alias("revenue"))


def revenue_per_client(sales: DataFrame) -> DataFrame:
    """One row per client id with its sales count and revenue (pre-join reduction)."""
    return sales.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_sales"), money_sum().alias("revenue"))


def revenue_per_country(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Revenue per client country as stored; sales of unknown clients are left out."""
    per_client = revenue_per_client(sales)
    joined = per_client.join(clients.select("client_id", "country"), "client_id", "inner")
    return joined.groupBy("country").agg(money_sum("revenue").alias("revenue"))


def sales_per_day(sales: DataFrame) -> DataFrame:
    """Revenue and sales rows per sale day, in day order."""
    return (
        sales.groupBy(F.col("sale_date").alias("day"))
        .agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
        .orderBy("day")
    )


def logs_per_level(logs: DataFrame) -> DataFrame:
    """Log lines per level text as stored."""
    return logs.groupBy("level").agg(F.count(F.lit(1)).alias("n_logs"))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, schema: StructType) -> DataFrame:
    zones = Zones(spark, fresh_folder(spark, name))
    zones.write(df, GOLD, name)
    return zones.read(GOLD, name, schema)


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold revenue per product over all valid sales, written and read back."""
    df = revenue_per_product(sales_plan.load_valid_sales(spark, source_dir))
    return _write_and_read(spark, df, "revenue_by_product", REVENUE_BY_PRODUCT_SCHEMA)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold revenue per client country from raw sales and clients, written and read back."""
    df = revenue_per_country(sales_plan.load_valid_sales(spark, source_dir), load_clients(spark, source_dir))
    return _write_and_read(spark, df, "revenue_by_country", REVENUE_BY_COUNTRY_SCHEMA)


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold revenue and sales count per sale day, written in day order and returned in day order."""
    df = sales_per_day(sales_plan.load_valid_sales(spark, source_dir))
    return _write_and_read(spark, df, "daily_sales", DAILY_SALES_SCHEMA).orderBy("day")


def log_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold count of valid log lines per level, written and read back."""
    df = logs_per_level(logs_plan.load_valid_logs(spark, source_dir))
    return _write_and_read(spark, df, "log_level_counts", LOG_LEVEL_COUNTS_SCHEMA)


V = "(" + sales_plan.VALID_SALES_SQL + ")"

# Revenue per product.
REVENUE_BY_PRODUCT_SQL = "SELECT product, CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM " + V + " s GROUP BY product"

# Revenue per client country, sales of unknown clients left out.
REVENUE_BY_COUNTRY_SQL = (
    "SELECT c.country, CAST(sum(s.total) AS DECIMAL(38,2)) AS revenue FROM " + V + " s "
    "JOIN client_master c ON s.client_id = c.client_id GROUP BY c.country"
)

# Revenue and sales count per day.
DAILY_SALES_SQL = (
    "SELECT sale_date AS day, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS n_sales FROM " + V + " s "
    "GROUP BY sale_date ORDER BY day"
)

# Valid log lines per level.
LOG_LEVEL_COUNTS_SQL = (
    "SELECT level, count(*) AS n_logs FROM (" + logs_plan.VALID_LOGS_SQL + ") l GROUP BY level"
)
