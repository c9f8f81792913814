"""How sales figures look from another point in time than today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.times import utc_wall_clock
from silverline.operators.quality import valid_rows
from silverline.operators.upsert import version
from silverline.plans import sales as sales_plan
from silverline.plans.deliveries import KEY, SALES_UPSERT_BY_ID_SQL, VERSION_ORDER, VERSIONS_SCHEMA
from silverline.plans.gold import money_sum
from silverline.plans.snapshots import LISTED_SQL, listed_clients
from silverline.sources import landing


def restated_country_revenue(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Revenue per country when each sale counts for its client's country at the time, and for the latest one.

    The country at the time is that of the last snapshot on or before the sale
    that lists the client, or of the first one that lists it.  Sales of clients
    in no snapshot are left out.

    Sales are added up per client and day first.  A client's listings travel as
    one array, no longer than the number of snapshots, so no sale meets more than
    one row.
    """
    daily = sales.groupBy("client_id", "sale_date").agg(money_sum().alias("revenue"))
    listing = F.struct("snapshot_date", F.col("listed.country").alias("country"))
    listings = listed_clients(snapshots).groupBy("client_id").agg(F.array_sort(F.collect_list(listing)).alias("listings"))
    so_far = F.filter("listings", lambda x: x["snapshot_date"] <= F.col("sale_date"))
    then = F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.element_at("listings", 1))
    none = F.lit(0).cast("decimal(38,2)")
    sides = F.inline(
        F.array(
            F.struct(then["country"].alias("country"), F.col("revenue").alias("revenue_then"), none.alias("revenue_now")),
            F.struct(F.element_at("listings", -1)["country"].alias("country"), none.alias("revenue_then"), F.col("revenue").alias("revenue_now")),
        )
    )
    counted = daily.join(listings, "client_id").select(sides)
    return counted.groupBy("country").agg(money_sum("revenue_then").alias("revenue_then"), money_sum("revenue_now").alias("revenue_now"))


def month_after(day):
    """The first day of the month after ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def revenue_as_of(raw: DataFrame) -> DataFrame:
    """The revenue of each sale month as it was known at the start of every later month.

    What is known at an instant is the latest valid version of every transaction
    among the rows landed before it.  Of each transaction only the last version
    per landing month matters; from that month's end on it replaces the one
    before.  These differences are added up per sale month, and only their sums,
    one for each pair of months, are spread over all later instants.
    """
    rows = valid_rows(sales_plan.judge_sales(raw)).select(*sales_plan.silver_columns(), "landed_at", "src_file").where(F.col(KEY).isNotNull())
    as_of = month_after(F.to_date(utc_wall_clock(F.col("landed_at"))))
    whole = version(KEY, VERSION_ORDER, VERSIONS_SCHEMA.fieldNames())
    monthly = rows.withColumn("as_of", as_of).groupBy(KEY, "as_of").agg(F.max(whole).alias("v"))
    known = F.struct("as_of", F.trunc("v.sale_date", "month").alias("sale_month"), F.col("v.total").alias("total"))
    history = monthly.groupBy(KEY).agg(F.array_sort(F.collect_list(known)).alias("known"))
    # Each version counts from its instant on, until the next one takes it out again.
    steps = history.select(F.posexplode("known").alias("place", "now"), F.get("known", F.col("place") + 1)["as_of"].alias("replaced"))
    signs = F.inline(F.array(F.struct(F.col("now.as_of").alias("since"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("since"), F.lit(-1).alias("sign"))))
    changes = steps.select(F.col("now.sale_month").alias("sale_month"), F.col("now.total").alias("total"), signs).where("since IS NOT NULL")
    summed = changes.groupBy("sale_month", "since").agg(F.sum("sign").alias("n_sales"), F.sum(F.col("total") * F.col("sign")).alias("revenue"))

    last = raw.select(month_after(F.to_date(utc_wall_clock(F.max("landed_at"))))).scalar()
    instants = F.when(F.greatest("since", F.add_months("sale_month", 1)) <= last, F.sequence(F.greatest("since", F.add_months("sale_month", 1)), last, F.expr("INTERVAL 1 MONTH")))
    spread = summed.select("sale_month", F.explode(instants).alias("as_of"), "n_sales", "revenue")
    found = spread.groupBy("sale_month", "as_of").agg(F.sum("n_sales").alias("n_sales"), money_sum("revenue").alias("revenue")).where("n_sales > 0")
    before = found.select("sale_month", F.add_months("as_of", 1).alias("as_of"), F.col("revenue").alias("earlier"))
    return found.join(before, ["sale_month", "as_of"], "left").select("sale_month", "as_of", "n_sales", "revenue", (F.col("revenue") - F.col("earlier")).cast("decimal(38,2)").alias("change"))


def country_revenue_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per client country at the time of sale and as of the latest snapshot."""
    return restated_country_revenue(sales_plan.load_valid_sales(spark, source_dir), landing.read_client_snapshots(spark, source_dir))


def revenue_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the revenue of each sale month changed as late sales and corrections landed."""
    return revenue_as_of(landing.read_sales(spark, source_dir))


# Every sale with its client's country then and now.
COUNTRY_REVENUE_RESTATED_SQL = f"""
WITH l AS ({LISTED_SQL}), s AS (SELECT row_number() OVER () AS id, * FROM ({sales_plan.VALID_SALES_SQL})),
c AS (
  SELECT s.id, any_value(s.total) AS total, max_by(struct_pack(c := l.country), l.snapshot_date) AS now,
    coalesce(max_by(struct_pack(c := l.country), l.snapshot_date) FILTER (WHERE l.snapshot_date <= s.sale_date), min_by(struct_pack(c := l.country), l.snapshot_date)) AS at_sale
  FROM s JOIN l ON s.client_id = l.client_id GROUP BY s.id)
SELECT country, CAST(sum(t) AS DECIMAL(38,2)) AS revenue_then, CAST(sum(n) AS DECIMAL(38,2)) AS revenue_now
FROM (SELECT at_sale.c AS country, total AS t, 0 AS n FROM c UNION ALL SELECT now.c, 0, total FROM c) GROUP BY country
"""

# For every instant the sales known then, each worked out from the start.
_KNOWN_SQL = SALES_UPSERT_BY_ID_SQL.replace("SELECT transaction_id,", "SELECT as_of, transaction_id,", 1).replace("PARTITION BY transaction_id", "PARTITION BY as_of, transaction_id").replace(
    "WHERE transaction_id IS NOT NULL", "JOIN instants ON (landed_at AT TIME ZONE 'UTC') < as_of WHERE transaction_id IS NOT NULL"
)
REVENUE_DEVELOPMENT_SQL = f"""
WITH instants AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at AT TIME ZONE 'UTC')), date_trunc('month', max(landed_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM sale_records),
m AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, as_of, count(*) AS n_sales, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
  FROM ({_KNOWN_SQL}) WHERE as_of > date_trunc('month', sale_date) GROUP BY ALL)
SELECT m.*, CAST(m.revenue - e.revenue AS DECIMAL(38,2)) AS change
FROM m LEFT JOIN m e ON m.sale_month = e.sale_month AND e.as_of = m.as_of - INTERVAL 1 MONTH
"""
