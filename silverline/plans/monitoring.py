"""Monitoring reports: where the sales concentrate, how reject rates move over landing days, and which files never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.numeric import percent
from silverline.functions.times import utc_wall_clock
from silverline.operators.quality import FAILED_RULES
from silverline.plans import events as events_plan
from silverline.plans import gold
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.profiling import judged_sources
from silverline.plans.reference_sql import sql_percent
from silverline.sources import landing


def concentration(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients holding at least ``min_share`` of the valid sales rows, with their share and revenue."""
    total = sales.agg(F.count(F.lit(1))).scalar()
    per_client = gold.revenue_per_client(sales)
    return per_client.where(F.col("n_sales").cast("double") >= F.lit(min_share) * total.cast("double")).select(
        "client_id", "n_sales", percent(F.col("n_sales"), total, 2).alias("share_pct"), "revenue"
    )


def hot_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client ids holding at least 1% of valid sales: the keys that skew joins and aggregates."""
    return concentration(sales_plan.load_valid_sales(spark, source_dir), 0.01)


def reject_rate_per_day(judged: dict[str, DataFrame]) -> DataFrame:
    """Rows, rejects and reject percentage per dataset and UTC landing day."""
    out = None
    for dataset, df in judged.items():
        per_day = df.groupBy(F.to_date(utc_wall_clock(F.col("landed_at"))).alias("landed_day")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size(FAILED_RULES) > 0).alias("n_rejected")
        )
        per_day = per_day.select(F.lit(dataset).alias("dataset"), "*")
        out = per_day if out is None else out.unionByName(per_day)
    return out.withColumn("reject_pct", percent(F.col("n_rejected"), F.col("n_rows"), 2))


def daily_reject_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, rejects and reject percentage per dataset and UTC landing day, to see quality drift."""
    return reject_rate_per_day(judged_sources(spark, source_dir))


FILE_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def missing_days(files: DataFrame) -> DataFrame:
    """Longest runs of days without a file, per ``dataset`` and series, from the distinct ``src_file`` names of ``files``.

    A series is a file name with its day replaced by ``*``; it should have a
    file on every day from its first to its last.  Names without a real date are
    skipped.  Only one row per series and day is put in order.
    """
    day = F.regexp_extract("src_file", FILE_DAY, 0)
    dated = files.select("dataset", F.when(day != "", F.replace("src_file", day, F.lit("*"))).alias("series"), day.try_cast("date").alias("day"))
    days = dated.where("series IS NOT NULL AND day IS NOT NULL").distinct()
    before = F.lag("day").over(Window.partitionBy("dataset", "series").orderBy("day"))
    gaps = days.withColumn("before", before).withColumn("n_days", F.date_diff("day", "before") - 1).where("n_days > 0")
    return gaps.select("dataset", "series", F.date_add("before", 1).alias("first_missing"), F.date_sub("day", 1).alias("last_missing"), "n_days")


def delivery_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a source that delivers daily has no landing file."""
    tables = {"sales": landing.SALES, "events": landing.EVENTS, "logs": landing.LOGS}
    files = [landing.read_landed(spark, source_dir, t).select(F.lit(d).alias("dataset"), "src_file").distinct() for d, t in tables.items()]
    return missing_days(files[0].unionByName(files[1]).unionByName(files[2]))


# Days that no file of a series has, grouped into runs.
DELIVERY_GAPS_SQL = """
WITH f AS (
  SELECT DISTINCT dataset, replace(src_file, d, '*') AS series, TRY_CAST(d AS DATE) AS day FROM (
    SELECT *, regexp_extract(src_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS d FROM (
      SELECT 'sales' AS dataset, src_file FROM sale_records UNION ALL SELECT 'events', src_file FROM event_lines UNION ALL SELECT 'logs', src_file FROM log_lines))
  WHERE TRY_CAST(d AS DATE) IS NOT NULL),
missing AS (
  SELECT dataset, series, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f GROUP BY dataset, series EXCEPT SELECT * FROM f)
SELECT dataset, series, min(day) AS first_missing, max(day) AS last_missing, CAST(count(*) AS INTEGER) AS n_days
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY dataset, series ORDER BY day) AS INTEGER) AS run FROM missing) GROUP BY dataset, series, run
"""

# Clients with at least 1% of valid sales rows.
HOT_CLIENTS_SQL = (
    "SELECT client_id, n_sales, " + sql_percent("n_sales", "(SELECT count(*) FROM (" + sales_plan.VALID_SALES_SQL + ") v)", 2)
    + " AS share_pct, revenue FROM (SELECT client_id, count(*) AS n_sales, CAST(sum(total) AS DECIMAL(38,2)) AS revenue "
    "FROM (" + sales_plan.VALID_SALES_SQL + ") s GROUP BY client_id) c "
    "WHERE CAST(n_sales AS DOUBLE) >= 0.01 * (SELECT count(*) FROM (" + sales_plan.VALID_SALES_SQL + ") v2)"
)

_JUDGED = {
    "sales": sales_plan.JUDGED_SALES_SQL,
    "events": events_plan.JUDGED_EVENTS_SQL,
    "logs": logs_plan.JUDGED_LOGS_SQL,
}

# Reject rate per dataset and UTC landing day.
DAILY_REJECT_RATE_SQL = (
    "SELECT dataset, landed_day, n_rows, n_rejected, " + sql_percent("n_rejected", "n_rows", 2) + " AS reject_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dataset, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, count(*) AS n_rows, "
        f"CAST(count_if(len(failed_rules) > 0) AS BIGINT) AS n_rejected FROM ({sql}) j GROUP BY 2"
        for d, sql in _JUDGED.items()
    )
    + ") r"
)
