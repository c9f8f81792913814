"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``); with a
  relative standard deviation of 1% the 5% bound is five standard errors,
  and small sets are counted almost exactly by its linear-counting range.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  whose rank error is ``1 / accuracy`` of the row count and whose answers
  are always input values.
* Heavy hitters: each task pre-aggregates its counts (map-side combine), so
  the shuffle carries at most one row per distinct item and task; items are
  then kept against a threshold between the inclusion and exclusion bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row with one approximate quantile per probability (same type as ``column``)."""
    q = F.percentile_approx(column, probabilities, accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))])


def heavy_hitters(df: DataFrame, item: str, include_share: float, exclude_share: float) -> DataFrame:
    """Items whose share of rows is at least ``include_share``; none below ``exclude_share``.

    Returns ``item, n_est`` ordered by ``n_est`` descending.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("n_est"))
    total = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    cut = (include_share + exclude_share) / 2.0
    kept = counts.where(F.col("n_est").cast("double") >= F.lit(cut) * total)
    return kept.select(item, "n_est").orderBy(F.desc("n_est"), F.asc(item))
