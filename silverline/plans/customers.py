"""Client analytics from valid sales: RFM figures, monthly cohorts, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.numeric import percent
from silverline.operators.baskets import frequent_pairs
from silverline.plans import sales as sales_plan
from silverline.plans.gold import money_sum
from silverline.plans.reference_sql import sql_percent




def rfm(sales: DataFrame) -> DataFrame:
    """Per client: first and last sale day, rows, distinct days, revenue and days since the last sale."""
    per_client = sales.groupBy("client_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("n_sales"),
        F.count_distinct("sale_date").alias("n_days"),
        money_sum().alias("revenue"),
    )
    latest = sales.agg(F.max("sale_date")).scalar()
    return per_client.select(
        "client_id",
        "first_sale",
        "last_sale",
        "n_sales",
        "n_days",
        "revenue",
        F.datediff(latest, F.col("last_sale")).cast("int").alias("recency_days"),
    )


def client_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary figures per client id of the valid sales."""
    return rfm(sales_plan.load_valid_sales(spark, source_dir))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Clients per first-purchase month and how many buy again k months later."""
    active = sales.select("client_id", F.trunc("sale_date", "month").alias("month")).distinct()
    cohort = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohort, "client_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("n_active"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "n_active",
        percent(F.col("n_active"), F.col("cohort_size"), 2).alias("retention_pct"),
    )


def client_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and their repeat buyers per later month."""
    return cohort_retention(sales_plan.load_valid_sales(spark, source_dir))


def product_pairs(sales: DataFrame, min_support: float = 0.0001) -> DataFrame:
    """Products bought together by one client on one day, with their basket support."""
    pairs = frequent_pairs(sales, ["client_id", "sale_date"], "product", min_support)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "n_baskets", "support")


def frequent_product_pairs(spark: SparkSession, source_dir: str, min_support: float = 0.0001) -> DataFrame:
    """Pairs of products in at least ``min_support`` of all (client, day) baskets."""
    return product_pairs(sales_plan.load_valid_sales(spark, source_dir), min_support)


V = "(" + sales_plan.VALID_SALES_SQL + ")"

# Recency, frequency and monetary figures per client.
CLIENT_RFM_SQL = (
    "SELECT client_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS n_sales, "
    "count(DISTINCT sale_date) AS n_days, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, "
    "CAST((SELECT max(sale_date) FROM " + V + " x) - max(sale_date) AS INTEGER) AS recency_days "
    "FROM " + V + " s GROUP BY client_id"
)

# Monthly cohorts and retention.
CLIENT_COHORT_RETENTION_SQL = (
    "WITH a AS (SELECT DISTINCT client_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM " + V + " s), "
    "c AS (SELECT client_id, min(month) AS cohort_month FROM a GROUP BY client_id), "
    "z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month), "
    "o AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset, "
    "count(*) AS n_active FROM a JOIN c USING (client_id) GROUP BY ALL) "
    "SELECT o.cohort_month, o.month_offset, z.cohort_size, o.n_active, "
    + sql_percent("o.n_active", "z.cohort_size", 2) + " AS retention_pct FROM o JOIN z USING (cohort_month)"
)

# Product pairs with basket support of at least 0.0001.
FREQUENT_PRODUCT_PAIRS_SQL = (
    "WITH b AS (SELECT DISTINCT client_id, sale_date, product FROM " + V + " s WHERE product IS NOT NULL), "
    "n AS (SELECT count(*) AS nb FROM (SELECT DISTINCT client_id, sale_date FROM b)) "
    "SELECT x.product AS product_a, y.product AS product_b, count(*) AS n_baskets, "
    "CAST(count(*) AS DOUBLE) / (SELECT nb FROM n) AS support FROM b x JOIN b y "
    "ON x.client_id = y.client_id AND x.sale_date = y.sale_date AND x.product < y.product "
    "GROUP BY 1, 2 HAVING CAST(count(*) AS DOUBLE) / (SELECT nb FROM n) >= 0.0001"
)
