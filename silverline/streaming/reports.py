"""Streaming reports over landing files: on-time revenue, log windows, sessions, dedup, country revenue.

Whether a row counts, and as what, depends only on the row's own times.  So
each micro-batch is added up by itself and written as partial figures, and
reading a report adds these up.  Nothing is held in a state store: rows may
arrive in any order, none is lost, and a hot key is reduced within each task
before it is shuffled.  A micro-batch that runs again replaces its figures.

Each report has a ``start_*`` function that starts the stream (processing
what has landed and stopping, by default) and a ``read_*`` function that
gives the report's current rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from silverline.functions.times import date_midnight_micros, epoch_micros, from_epoch_micros, instant_micros
from silverline.operators import sessions
from silverline.operators.quality import valid_rows
from silverline.plans import clients as clients_plan
from silverline.plans import events as events_plan
from silverline.plans import gold
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.streaming.io import foreach_epoch, landed_stream, read_epochs, write_epoch
from silverline.streaming.validation import LINE_SCHEMA

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def _write_partials(
    stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Write ``reduce`` of every micro-batch to ``out_path``."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(reduce(batch), out_path, epoch_id)

    return foreach_epoch(stream, sink, checkpoint, "append", available_now)


def _partials(spark: SparkSession, out_path: str, columns: str) -> DataFrame:
    """The partial figures of all micro-batches so far."""
    return read_epochs(spark, out_path, StructType.fromDDL(columns)).drop("epoch")


def _valid_sales_stream(spark, landing_path, max_files):
    raw = landed_stream(spark, landing_path, sales_plan.RAW_SCHEMA, max_files)
    judged = sales_plan.judge_sales(raw)
    return valid_rows(judged).select(*sales_plan.silver_columns(), "landed_at")


def _valid_logs_stream(spark, landing_path, max_files):
    judged = logs_plan.judge_logs(landed_stream(spark, landing_path, LINE_SCHEMA, max_files))
    return valid_rows(judged).select(
        epoch_micros(F.col("v_ts")).alias("ts_us"), "level", "service", instant_micros(F.col("landed_at")).alias("landed_us")
    )


def _valid_events_stream(spark, landing_path, max_files):
    judged = events_plan.judge_events(landed_stream(spark, landing_path, LINE_SCHEMA, max_files))
    return valid_rows(judged).select(
        "line", F.col("v_user_id").alias("user_id"), "event", F.col("v_ts").alias("ts"), instant_micros(F.col("landed_at")).alias("landed_us")
    )


# --- Daily revenue, closing each sale day three days after it ------------------------------------

DAILY_PARTS = "day date, late boolean, n long, revenue decimal(38,2)"


def start_daily_revenue_on_time(
    spark: SparkSession, landing_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, close_after_days: int = 3,
) -> StreamingQuery:
    """Per sale day, totals of rows landing before 00:00 UTC of the day ``close_after_days + 1`` later.

    Rows landing from then on are counted apart, as late.
    """
    sales = _valid_sales_stream(spark, landing_path, max_files_per_trigger)
    deadline = date_midnight_micros(F.date_add("sale_date", close_after_days + 1))
    rows = sales.select(F.col("sale_date").alias("day"), (instant_micros(F.col("landed_at")) >= deadline).alias("late"), "total")

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "late").agg(F.count("*").alias("n"), gold.money_sum("total").alias("revenue"))

    return _write_partials(rows, reduce, out_path, checkpoint, available_now)


def read_daily_revenue_on_time(spark: SparkSession, out_path: str) -> DataFrame:
    """Per sale day: on-time and late rows and revenue written so far."""

    def total(c: str, late: bool):
        return F.sum(F.when(F.col("late") == late, F.col(c)).otherwise(0))

    return _partials(spark, out_path, DAILY_PARTS).groupBy("day").agg(
        total("n", False).alias("n_on_time"),
        total("revenue", False).cast(gold.MONEY).alias("revenue_on_time"),
        total("n", True).alias("n_late"),
        total("revenue", True).cast(gold.MONEY).alias("revenue_late"),
    )


# --- Hourly log levels and sliding service error windows -----------------------------------------

LEVEL_PARTS = "window_us long, level string, n_logs long"
SERVICE_PARTS = "slice_us long, service string, n_windows long, n_logs long, n_errors long"
STEP_US = 15 * MINUTE_US


def start_hourly_log_levels(
    spark: SparkSession, landing_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, allowed_lateness_hours: int = 2,
) -> StreamingQuery:
    """Valid log lines per level in hourly windows; lines landing over 2 hours after the window end are dropped."""
    logs = _valid_logs_stream(spark, landing_path, max_files_per_trigger)
    rows = logs.withColumn("window_us", F.col("ts_us") - F.pmod("ts_us", F.lit(HOUR_US)))
    rows = rows.where(F.col("landed_us") <= F.col("window_us") + (1 + allowed_lateness_hours) * HOUR_US)

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_us", "level").agg(F.count("*").alias("n_logs"))

    return _write_partials(rows.select("window_us", "level"), reduce, out_path, checkpoint, available_now)


def read_hourly_log_levels(spark: SparkSession, out_path: str) -> DataFrame:
    """Log lines per hourly window and level written so far."""
    counts = _partials(spark, out_path, LEVEL_PARTS).groupBy("window_us", "level").agg(F.sum("n_logs").alias("n_logs"))
    return counts.select(*_window_times(), "level", "n_logs")


def start_service_error_rate(
    spark: SparkSession, landing_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, allowed_lateness_hours: int = 2,
) -> StreamingQuery:
    """Lines and errors per service in one-hour windows starting every 15 minutes.

    A line is in the four windows that start in its quarter hour or up to 45
    minutes before.  Windows close one after the other, the earliest first, so
    lines are counted per quarter hour and number of windows still open to them.
    """
    logs = _valid_logs_stream(spark, landing_path, max_files_per_trigger)
    rows = logs.withColumn("slice_us", F.col("ts_us") - F.pmod("ts_us", F.lit(STEP_US)))
    time_left = F.col("slice_us") + (1 + allowed_lateness_hours) * HOUR_US - F.col("landed_us")
    n_windows = F.least(F.floor(time_left / STEP_US) + 1, F.lit(HOUR_US // STEP_US)).cast("long")
    rows = rows.withColumn("n_windows", n_windows).where("n_windows > 0")

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("slice_us", "service", "n_windows").agg(
            F.count("*").alias("n_logs"), F.count_if(F.col("level") == "ERROR").alias("n_errors")
        )

    return _write_partials(rows.select("slice_us", "service", "n_windows", "level"), reduce, out_path, checkpoint, available_now)


def read_service_error_rate(spark: SparkSession, out_path: str) -> DataFrame:
    """Lines and errors per sliding window and service written so far."""
    slices = _partials(spark, out_path, SERVICE_PARTS).withColumn("earlier", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)))
    counts = slices.groupBy((F.col("slice_us") - F.col("earlier") * STEP_US).alias("window_us"), "service").agg(
        F.sum("n_logs").alias("n_logs"), F.sum("n_errors").alias("n_errors")
    )
    return counts.select(*_window_times(), "service", "n_logs", "n_errors")


def _window_times():
    start = F.col("window_us")
    return from_epoch_micros(start).alias("window_start"), from_epoch_micros(start + HOUR_US).alias("window_end")


# --- User sessions ---------------------------------------------------------------------------------

SESSION_PARTS = "user_id long, bucket_us long, first_us long, last_us long, n_events long, n_purchases long"


def start_user_sessions(
    spark: SparkSession, landing_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, gap_minutes: int = 30, max_lateness_hours: int = 24,
) -> StreamingQuery:
    """Activity per user and ``gap_minutes`` of valid events landing at most ``max_lateness_hours`` after their time."""
    events = _valid_events_stream(spark, landing_path, max_files_per_trigger)
    accepted = events.where(F.col("landed_us") - epoch_micros(F.col("ts")) <= max_lateness_hours * HOUR_US)

    def reduce(batch: DataFrame) -> DataFrame:
        measures = [F.count("*").alias("n_events"), F.count_if(F.col("event") == "purchase").alias("n_purchases")]
        return sessions.summarize(batch, "user_id", "ts", gap_minutes * 60, measures)

    return _write_partials(accepted.select("user_id", "ts", "event"), reduce, out_path, checkpoint, available_now)


def read_user_sessions(spark: SparkSession, out_path: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of the events written so far; ``gap_minutes`` must be that of the stream."""
    activity = sessions.add_up(_partials(spark, out_path, SESSION_PARTS), "user_id")
    return sessions.join_buckets(activity, "user_id", gap_minutes * 60)


# --- Replayed event lines ------------------------------------------------------------------------------

LINE_PARTS = "line string, user_id long, event string, ts timestamp_ntz, landed_us long"


def start_event_dedup(
    spark: SparkSession, landing_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Valid event lines, one for each time that a line landed."""
    events = _valid_events_stream(spark, landing_path, max_files_per_trigger)
    return _write_partials(events, DataFrame.distinct, out_path, checkpoint, available_now)


def read_event_dedup(spark: SparkSession, out_path: str, window_hours: int = 24) -> DataFrame:
    """Event lines so far, without copies that landed within ``window_hours`` after a kept one.

    Each line's landing times are gone through in order; a line has at most
    one for each file that landed.
    """
    lines = _partials(spark, out_path, LINE_PARTS).groupBy("line", "user_id", "event", "ts")
    landed = lines.agg(F.sort_array(F.collect_set("landed_us")).alias("landed"))

    def keep(kept, time):
        repeats = time - F.try_element_at(kept, F.lit(-1)) <= window_hours * HOUR_US
        return F.when(repeats, kept).otherwise(F.concat(kept, F.array(time)))

    kept = F.aggregate("landed", F.array().cast("array<bigint>"), keep)
    return landed.withColumn("kept", F.explode(kept)).select("line", "user_id", "event", "ts")


# --- Running revenue per client country ---------------------------------------------------------------

COUNTRY_PARTS = "country string, revenue decimal(38,2)"


def start_country_revenue(
    spark: SparkSession, landing_path: str, clients: DataFrame, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Revenue per client country, updated as sales land; sales of unknown clients are left out."""
    sales = _valid_sales_stream(spark, landing_path, max_files_per_trigger)
    known = clients_plan.silver_clients(clients)

    def reduce(batch: DataFrame) -> DataFrame:
        return gold.revenue_per_country(batch, known)

    return _write_partials(sales, reduce, out_path, checkpoint, available_now)


def read_country_revenue(spark: SparkSession, out_path: str) -> DataFrame:
    """Revenue per client country written so far."""
    return _partials(spark, out_path, COUNTRY_PARTS).groupBy("country").agg(gold.money_sum("revenue").alias("revenue"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
