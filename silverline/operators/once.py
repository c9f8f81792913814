"""Evaluate expensive expressions once per row, however many rules read them.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the filter condition, so a filter on ``failed_rules`` would
re-run every parse (JSON, regex, casts) that the rules read, and the
projection above runs them again.  Producing the values through a
one-element ``inline`` generator stops that: a filter on generator output
is not pushed below the generator, so each value is computed exactly once
and the rules and projections above read plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated exactly once per row."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
