"""Frequent item pairs by basket support, with Apriori pruning.

A pair can only reach ``min_support`` if each of its items does, so items
below the threshold are removed before any pairing.  Baskets are first
reduced to their distinct items (a reseller's thousands of rows per day
become at most one row per product), and only then are the surviving items
of a basket paired, each unordered pair once.  The work per basket is thus
bounded by the square of its distinct frequent items, never by its rows,
and pair counts use partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(df: DataFrame, basket: list[str], item: str, min_support: float) -> DataFrame:
    """Pairs ``item_a < item_b`` (code point order) with basket support >= ``min_support``.

    Returns ``item_a, item_b, n_baskets, support`` where support is the share
    of all baskets that contain both items.
    """
    items = df.where(F.col(item).isNotNull()).select(*basket, item).distinct()
    n_baskets = items.select(*basket).distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    support_of = items.groupBy(item).agg(F.count(F.lit(1)).alias("_c"))
    frequent = support_of.where((F.col("_c").cast("double") / n_baskets) >= F.lit(min_support)).select(item)
    kept = items.join(frequent, item, "left_semi")
    a = kept.select(*basket, F.col(item).alias("item_a"))
    b = kept.select(*basket, F.col(item).alias("item_b"))
    pairs = a.join(b, basket, "inner").where(F.col("item_a") < F.col("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_baskets"))
    return (
        counted.withColumn("support", F.col("n_baskets").cast("double") / n_baskets)
        .where(F.col("support") >= F.lit(min_support))
        .select("item_a", "item_b", "n_baskets", "support")
    )
