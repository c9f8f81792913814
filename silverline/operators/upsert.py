"""The latest version of every key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version(key: str, version_order: list[str], columns: list[str]) -> Column:
    """All columns but the key as one value, greater for later versions."""
    rest = [c for c in columns if c not in version_order and c != key]
    return F.struct(*[F.col(c) for c in version_order + rest])


def latest_per_key(df: DataFrame, key: str, version_order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest in ``version_order`` (then the other columns).

    A key with many versions collapses within each task before the shuffle.
    """
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(version(key, version_order, columns)).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])
