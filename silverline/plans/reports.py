"""Sales reports on valid sales: headline figures, client joins, time series, rankings.

Joins to the clients snapshot first reduce sales to one row per client (or
per client and product) with partial aggregation, so the reseller's hot
client id costs one partial row per task and the join is sized by clients,
not by sales.  Time series are built with equi-joins on shifted dates rather
than unpartitioned windows, so no step gathers a whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.numeric import money_quotient, percent
from silverline.functions.parsing import parse_whole
from silverline.operators.ranking import top_n_per_group
from silverline.plans import events as events_plan
from silverline.plans import gold
from silverline.plans import sales as sales_plan
from silverline.plans.clients import load_clients
from silverline.plans.reference_sql import sql_money_quotient, sql_percent

money_sum = gold.money_sum


def kpis(sales: DataFrame) -> DataFrame:
    """One row: revenue, transactions (rows), average basket, distinct products; zeros when empty."""
    agg = sales.agg(
        F.coalesce(money_sum(), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("product").alias("n_products"),
    )
    return agg.select(
        "revenue",
        "transactions",
        F.coalesce(money_quotient(F.col("revenue"), F.col("transactions")), F.lit(0).cast("decimal(38,2)")).alias(
            "avg_basket"
        ),
        "n_products",
    )


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline sales figures over all valid sales."""
    return kpis(sales_plan.load_valid_sales(spark, source_dir))


def share_of_total(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` as DOUBLE; the total is a scalar subquery computed once."""
    total = df.agg(F.sum(value).cast("double")).scalar()
    return df.withColumn(share, F.col(value).cast("double") / total)


def country_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client country's revenue and its share of all joined revenue."""
    per_country = gold.revenue_per_country(sales_plan.load_valid_sales(spark, source_dir), load_clients(spark, source_dir))
    return share_of_total(per_country, "revenue").select("country", "revenue", "share")


def sales_with_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales with their client's name, country and segment; unknown clients dropped.

    A row-level join cannot be pre-aggregated, and the reseller account holds
    a large share of the sales.  Adaptive execution splits its partition.
    """
    sales = sales_plan.load_valid_sales(spark, source_dir)
    clients = load_clients(spark, source_dir)
    return sales.join(clients, "client_id").select(
        "transaction_id", "sale_date", "client_id", "product", "price", "quantity", "total", "name", "country", "segment"
    )


def orphan_sales(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Sales rows and revenue per client id missing from ``clients``."""
    per_client = gold.revenue_per_client(sales)
    return per_client.join(clients.select("client_id"), "client_id", "left_anti").select("client_id", "n_sales", "revenue")


def orphan_sales_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales per client id that has no row in the clients table."""
    return orphan_sales(sales_plan.load_valid_sales(spark, source_dir), load_clients(spark, source_dir))


def revenue_per_segment(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Sales rows and revenue per client segment as stored."""
    per_client = gold.revenue_per_client(sales)
    joined = per_client.join(clients.select("client_id", "segment"), "client_id", "inner")
    return joined.groupBy("segment").agg(F.sum("n_sales").cast("bigint").alias("n_sales"), money_sum("revenue").alias("revenue"))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and number of valid sales per client segment as stored."""
    return revenue_per_segment(sales_plan.load_valid_sales(spark, source_dir), load_clients(spark, source_dir))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month and the change from the month just before (equi-join on the shifted month)."""
    monthly = sales.groupBy(F.trunc("sale_date", "month").alias("month")).agg(money_sum().alias("revenue"))
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, "month", "left")
    return out.select(
        "month",
        "revenue",
        "prev_revenue",
        percent(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth_pct"),
    ).orderBy("month")


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month with the change from the month before, in month order."""
    return monthly_growth(sales_plan.load_valid_sales(spark, source_dir))


def rolling_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with trailing ``days``-day totals.

    Each day's totals are copied onto the ``days`` days they count towards and
    summed there, a fan-out of the small daily table instead
    of a range join or an unpartitioned window.
    """
    daily = sales.groupBy(F.col("sale_date").alias("day")).agg(
        money_sum().alias("revenue"), F.count(F.lit(1)).alias("n_sales")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day"),
        F.col("revenue").alias("r"),
        F.col("n_sales").alias("n"),
    )
    trailing = spread.groupBy("day").agg(money_sum("r").alias("revenue_7d"), F.sum("n").alias("n_sales_7d"))
    return daily.join(trailing, "day", "inner").select("day", "revenue", "revenue_7d", "n_sales_7d").orderBy("day")


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with the trailing seven-calendar-day revenue and sales count, in day order."""
    return rolling_revenue(sales_plan.load_valid_sales(spark, source_dir), 7)


def top_products_per_country(sales: DataFrame, clients: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with most revenue per client country."""
    per_client_product = sales.groupBy("client_id", "product").agg(money_sum().alias("revenue"))
    joined = per_client_product.join(clients.select("client_id", "country"), "client_id", "inner")
    per_country = joined.groupBy("country", "product").agg(money_sum("revenue").alias("revenue"))
    ranked = top_n_per_group(per_country, ["country"], [F.col("revenue").desc(), F.col("product").asc()], n)
    return ranked.select("country", "rank", "product", "revenue")


def top_products_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with most revenue in each client country."""
    return top_products_per_country(sales_plan.load_valid_sales(spark, source_dir), load_clients(spark, source_dir), 5)


def price_variance(sales: DataFrame) -> DataFrame:
    """Per product: rows, distinct prices, price range and spread percentage."""
    agg = sales.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_distinct("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.withColumn("spread_pct", percent(F.col("max_price") - F.col("min_price"), F.col("max_price")))


def price_variance_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: sales, distinct unit prices, price range and spread."""
    return price_variance(sales_plan.load_valid_sales(spark, source_dir))


def latest(events: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` newest events in a total order (a top-k, not a full sort)."""
    return events.orderBy(F.col("ts").desc(), F.col("user_id").asc(), F.col("event").asc()).limit(n)


def latest_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 newest valid events, ties broken by user id and event name."""
    return latest(events_plan.load_valid_events(spark, source_dir), 15).select("user_id", "event", "ts")


def sample_quarantine(quarantine: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` quarantined sales in a fixed total order, NULLs last."""
    order = [F.asc_nulls_last(parse_whole(F.col("transaction_id"), "bigint"))] + [
        F.asc_nulls_last(c)
        for c in ["landed_at", "src_file", "sale_date", "client_id", "product", "price", "quantity"]
    ]
    return quarantine.orderBy(*order).limit(n)


def quarantine_sample(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """The first 20 rows of a batch's sales quarantine, written and read back."""
    q = sales_plan.sales_quarantine(spark, source_dir, batch_id)
    return sample_quarantine(q, 20)


def preview(df: DataFrame, order_by: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order: ``order_by`` columns, by default every column, NULLs last."""
    cols = order_by if order_by else df.columns
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols]).limit(n)


def clients_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 clients with the smallest ids."""
    return preview(load_clients(spark, source_dir), ["client_id"], 20)


V = "(" + sales_plan.VALID_SALES_SQL + ")"
C = "client_master"

# Headline sales figures.
SALES_KPIS_SQL = (
    "SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS transactions, "
    "coalesce(" + sql_money_quotient("sum(total)", "count(*)") + ", CAST(0 AS DECIMAL(38,2))) AS avg_basket, "
    "count(DISTINCT product) AS n_products FROM " + V + " s"
)

# Revenue per country and its share.
COUNTRY_SHARE_SQL = (
    "SELECT country, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share FROM ("
    + gold.REVENUE_BY_COUNTRY_SQL + ") r"
)

# Valid sales with client attributes.
SALES_WITH_CLIENTS_SQL = (
    "SELECT s.transaction_id, s.sale_date, s.client_id, s.product, s.price, s.quantity, s.total, "
    "c.name, c.country, c.segment FROM " + V + " s JOIN " + C + " c ON s.client_id = c.client_id"
)

# Valid sales of unknown clients, per client.
ORPHAN_SALES_BY_CLIENT_SQL = (
    "SELECT client_id, count(*) AS n_sales, CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM " + V + " s "
    "WHERE NOT EXISTS (SELECT 1 FROM " + C + " c WHERE c.client_id = s.client_id) GROUP BY client_id"
)

# Revenue and sales per segment.
REVENUE_BY_SEGMENT_SQL = (
    "SELECT c.segment, count(*) AS n_sales, CAST(sum(s.total) AS DECIMAL(38,2)) AS revenue FROM " + V + " s "
    "JOIN " + C + " c ON s.client_id = c.client_id GROUP BY c.segment"
)

# Monthly revenue and growth over the previous month.
MONTHLY_REVENUE_GROWTH_SQL = (
    "WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, "
    "CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM " + V + " s GROUP BY 1) "
    "SELECT a.month, a.revenue, b.revenue AS prev_revenue, "
    + sql_percent("a.revenue - b.revenue", "b.revenue") + " AS growth_pct "
    "FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE) ORDER BY a.month"
)

# Daily revenue with trailing 7-day totals.
ROLLING_7DAY_REVENUE_SQL = (
    "WITH d AS (SELECT sale_date AS day, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS n "
    "FROM " + V + " s GROUP BY 1) "
    "SELECT a.day, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38,2)) AS revenue_7d, "
    "CAST(sum(b.n) AS BIGINT) AS n_sales_7d FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day "
    "GROUP BY a.day, a.revenue ORDER BY a.day"
)

# Top five products by revenue per country.
TOP_PRODUCTS_BY_COUNTRY_SQL = (
    "SELECT country, rank, product, revenue FROM (SELECT country, product, revenue, "
    "CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product ASC) AS INTEGER) AS rank "
    "FROM (SELECT c.country, s.product, CAST(sum(s.total) AS DECIMAL(38,2)) AS revenue FROM " + V + " s "
    "JOIN " + C + " c ON s.client_id = c.client_id GROUP BY c.country, s.product) x) y WHERE rank <= 5"
)

# Price spread per product.
PRICE_VARIANCE_BY_PRODUCT_SQL = (
    "SELECT product, count(*) AS n_sales, count(DISTINCT price) AS n_prices, min(price) AS min_price, "
    "max(price) AS max_price, " + sql_percent("max(price) - min(price)", "max(price)") + " AS spread_pct "
    "FROM " + V + " s GROUP BY product"
)

# The 15 newest valid events.
LATEST_EVENTS_SQL = (
    "SELECT user_id, event, ts FROM (" + events_plan.VALID_EVENTS_SQL + ") e ORDER BY ts DESC, user_id ASC, event ASC LIMIT 15"
)

# The first 20 quarantined sales of batch 'b0'.
QUARANTINE_SAMPLE_SQL = (
    "SELECT * FROM (" + sales_plan.SALES_QUARANTINE_SQL + ") q ORDER BY "
    "CASE WHEN regexp_full_match(trim(transaction_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(transaction_id) AS BIGINT) END "
    "ASC NULLS LAST, landed_at ASC NULLS LAST, src_file ASC NULLS LAST, sale_date ASC NULLS LAST, "
    "client_id ASC NULLS LAST, product ASC NULLS LAST, price ASC NULLS LAST, quantity ASC NULLS LAST LIMIT 20"
)

# The 20 clients with the smallest ids.
CLIENTS_PREVIEW_SQL = "SELECT client_id, name, country, segment FROM client_master ORDER BY client_id LIMIT 20"
