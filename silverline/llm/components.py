"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.sources.workspace import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a`` and ``b``) can reach.

    Every round replaces each node by the smallest of itself and its
    neighbours and keeps only the edges between different replacements, so
    nodes at least halve.  The table of each round is written to the shared
    folder; nothing is collected.  Returns ``node`` and ``component``, one
    row per node that has an edge to another one.
    """
    rounds: list[DataFrame] = []
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("parent")), "parents")
        rounds.append(parents)
        first, second = parents.toDF("a", "first"), parents.toDF("b", "second")
        moved = edges.join(first, "a").join(second, "b").where("first <> second")
        edges = materialize(moved.select(F.greatest("first", "second").alias("a"), F.least("first", "second").alias("b")).distinct(), "edges")
    if not rounds:
        return edges.toDF("node", "component")
    found = rounds[0].withColumnRenamed("parent", "component")
    for parents in rounds[1:]:
        later = parents.toDF("component", "parent")
        found = found.join(later, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
    return materialize(found, "components")
