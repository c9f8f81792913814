"""User behaviour and service reports from valid events and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.numeric import percent
from silverline.functions.times import truncate_hour
from silverline.operators.ranking import top_n
from silverline.operators.sessions import sessions
from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans.reference_sql import sql_percent

SESSION_GAP_SECONDS = 30 * 60


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per hour and event name."""
    return events.groupBy(truncate_hour(F.col("ts")).alias("hour"), "event").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )


def hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid events per hour and event name, with distinct users."""
    return hourly_counts(events_plan.load_valid_events(spark, source_dir))


def funnel(events: DataFrame) -> DataFrame:
    """Per day: distinct users, and those who viewed, carted, bought, and did all three."""
    per_user_day = events.groupBy(F.to_date("ts").alias("day"), "user_id").agg(
        F.max((F.col("event") == "view").cast("int")).alias("v"),
        F.max((F.col("event") == "add_to_cart").cast("int")).alias("c"),
        F.max((F.col("event") == "purchase").cast("int")).alias("p"),
    )
    return per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("v") == 1).alias("n_viewed"),
        F.count_if(F.col("c") == 1).alias("n_carted"),
        F.count_if(F.col("p") == 1).alias("n_bought"),
        F.count_if((F.col("v") + F.col("c") + F.col("p")) == 3).alias("n_full"),
    )


def purchase_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily shopping funnel of distinct users."""
    return funnel(events_plan.load_valid_events(spark, source_dir))


def user_session_table(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user's events, split at gaps longer than ``gap_seconds``."""
    return sessions(
        events,
        "user_id",
        "ts",
        gap_seconds,
        [F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("event") == "purchase").alias("n_purchases")],
    ).select("user_id", "session_start", "session_end", "n_events", "n_purchases")


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's valid events split into sessions at gaps of more than 30 minutes."""
    return user_session_table(events_plan.load_valid_events(spark, source_dir))


def conversion(sessions_df: DataFrame) -> DataFrame:
    """Per day of session start: sessions, converted sessions, their share and mean events."""
    per_day = sessions_df.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("n_purchases") > 0).alias("n_converted"),
        F.avg("n_events").alias("avg_events"),
    )
    return per_day.select(
        "day",
        "n_sessions",
        "n_converted",
        percent(F.col("n_converted"), F.col("n_sessions"), 2).alias("conversion_pct"),
        "avg_events",
    )


def session_conversion_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of user sessions containing a purchase."""
    return conversion(user_sessions(spark, source_dir))


def most_active(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most events, with purchases and active days."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event") == "purchase").alias("n_purchases"),
        F.count_distinct(F.to_date("ts")).alias("n_days"),
    )
    ranked = top_n(per_user, [F.col("n_events").desc(), F.col("user_id").asc()], n)
    return ranked.select("rank", "user_id", "n_events", "n_purchases", "n_days")


def top_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 users with the most valid events."""
    return most_active(events_plan.load_valid_events(spark, source_dir), 20)


def error_rate(logs: DataFrame) -> DataFrame:
    """Lines, errors and error share per service and hour."""
    agg = logs.groupBy("service", truncate_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_logs"), F.count_if(F.col("level") == "ERROR").alias("n_errors")
    )
    return agg.withColumn("error_pct", percent(F.col("n_errors"), F.col("n_logs"), 2))


def log_error_rate_by_service_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error share of valid log lines per service and hour."""
    return error_rate(logs_plan.load_valid_logs(spark, source_dir))


E = "(" + events_plan.VALID_EVENTS_SQL + ")"

# Valid events per hour and event name.
HOURLY_EVENT_COUNTS_SQL = (
    "SELECT date_trunc('hour', ts) AS hour, event, count(*) AS n_events, count(DISTINCT user_id) AS n_users "
    "FROM " + E + " e GROUP BY ALL"
)

# Daily funnel of distinct users.
PURCHASE_FUNNEL_DAILY_SQL = (
    "SELECT day, count(*) AS n_users, CAST(count_if(v) AS BIGINT) AS n_viewed, CAST(count_if(c) AS BIGINT) AS n_carted, "
    "CAST(count_if(p) AS BIGINT) AS n_bought, CAST(count_if(v AND c AND p) AS BIGINT) AS n_full FROM ("
    "SELECT CAST(ts AS DATE) AS day, user_id, bool_or(event = 'view') AS v, bool_or(event = 'add_to_cart') AS c, "
    "bool_or(event = 'purchase') AS p FROM " + E + " e GROUP BY ALL) u GROUP BY day"
)

# Sessions split at gaps of more than 30 minutes.
USER_SESSIONS_SQL = (
    "SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events, "
    "CAST(count_if(event = 'purchase') AS BIGINT) AS n_purchases FROM ("
    "SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM ("
    "SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s "
    "FROM " + E + " e WINDOW w AS (PARTITION BY user_id ORDER BY ts)) a) b GROUP BY user_id, sid"
)

# Daily session conversion.
SESSION_CONVERSION_DAILY_SQL = (
    "SELECT CAST(session_start AS DATE) AS day, count(*) AS n_sessions, CAST(count_if(n_purchases > 0) AS BIGINT) "
    "AS n_converted, " + sql_percent("count_if(n_purchases > 0)", "count(*)", 2) + " AS conversion_pct, "
    "avg(n_events) AS avg_events FROM (" + USER_SESSIONS_SQL + ") s GROUP BY 1"
)

# The 20 most active users.
TOP_ACTIVE_USERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id ASC) AS INTEGER) AS rank, user_id, n_events, "
    "n_purchases, n_days FROM (SELECT user_id, count(*) AS n_events, CAST(count_if(event = 'purchase') AS BIGINT) "
    "AS n_purchases, count(DISTINCT CAST(ts AS DATE)) AS n_days FROM " + E + " e GROUP BY user_id) u "
    "ORDER BY n_events DESC, user_id ASC LIMIT 20"
)

# Error share per service and hour.
LOG_ERROR_RATE_BY_SERVICE_HOUR_SQL = (
    "SELECT service, hour, n_logs, n_errors, " + sql_percent("n_errors", "n_logs", 2) + " AS error_pct FROM ("
    "SELECT service, date_trunc('hour', ts) AS hour, count(*) AS n_logs, CAST(count_if(level = 'ERROR') AS BIGINT) "
    "AS n_errors FROM (" + logs_plan.VALID_LOGS_SQL + ") l GROUP BY ALL) g"
)
