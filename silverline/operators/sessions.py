"""Gap-based sessions without gathering a user's whole history in one task.

A session starts at a key's first event and at every event more than a gap
after the key's previous event; equal times never split a session.  Two
events of a key in the same time bucket, as long as the gap, always share a
session.  So events are first added up per key and bucket, partly before the
shuffle, and only these summaries are put in order.  Their number per key is
bounded by the time span, not by the number of events, which keeps a hot key
(a crawler, say) small.

Summaries of several batches add up, so streams can write them as they go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.times import epoch_micros, from_epoch_micros

SPAN = ("bucket_us", "first_us", "last_us")


def summarize(df: DataFrame, key: str, ts: str, gap_seconds: int, measures: list[Column]) -> DataFrame:
    """Per ``key`` and bucket of ``gap_seconds``: the first and last time, and ``measures`` over its rows.

    Measures must be counts or sums.  Rows with a NULL key or time are dropped.
    """
    known = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_us", epoch_micros(F.col(ts)))
    bucket = F.col("_us") - F.pmod(F.col("_us"), F.lit(gap_seconds * 1_000_000))
    return known.groupBy(key, bucket.alias("bucket_us")).agg(F.min("_us").alias("first_us"), F.max("_us").alias("last_us"), *measures)


def add_up(summaries: DataFrame, key: str) -> DataFrame:
    """One summary per key and bucket from those of several batches."""
    return summaries.groupBy(key, "bucket_us").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), *_sums(summaries, key))


def join_buckets(summaries: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Sessions from one summary per key and bucket: key, session_start, session_end and the measures."""
    in_order = Window.partitionBy(key).orderBy("bucket_us")
    pause = F.col("first_us") - F.lag("last_us").over(in_order)
    starts = summaries.withColumn("_starts", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("long"))
    numbered = starts.withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = numbered.groupBy(key, "_session").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), *_sums(summaries, key))
    return joined.select(
        key,
        from_epoch_micros(F.col("first_us")).alias("session_start"),
        from_epoch_micros(F.col("last_us")).alias("session_end"),
        *[c for c in summaries.columns if c != key and c not in SPAN],
    )


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, measures: list[Column]) -> DataFrame:
    """One row per session: key, session_start, session_end and ``measures`` (counts or sums) over its rows.

    Rows whose gap to the previous row of the same key is at most
    ``gap_seconds`` share a session.  Rows with a NULL key or time are dropped.
    """
    return join_buckets(summarize(df, key, ts, gap_seconds, measures), key, gap_seconds)


def _sums(summaries: DataFrame, key: str) -> list[Column]:
    return [F.sum(c).alias(c) for c in summaries.columns if c != key and c not in SPAN]
