"""Named validity rules and row routing.

A dataset's rules are an ordered list of :class:`Rule`.  :func:`judge` adds
one ``failed_rules`` array per row holding the names of the rules it fails,
in rule order.  A rule whose check is NULL counts as failed, so every input
row is either valid (empty array) or rejected (non-empty array) and never
lost to three-valued logic.  Routing is a pair of filters on that array: a
narrow, shuffle-free projection that runs inside one whole-stage-codegen
span and scales with the number of input files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_RULES = "failed_rules"
QUARANTINE_REASON = "quarantine_reason"
BATCH_ID = "batch_id"


@dataclass(frozen=True)
class Rule:
    """A named check that is True for rows that pass it."""

    name: str
    check: Column


def failed_rules(rules: list[Rule]) -> Column:
    """ARRAY<STRING> of the names of the failed rules, in rule order."""
    flags = [F.when(~F.coalesce(r.check, F.lit(False)), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*flags))


def judge(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rules`` to every row of ``df``."""
    return df.withColumn(FAILED_RULES, failed_rules(rules))


def is_valid() -> Column:
    """True for judged rows that failed no rule."""
    return F.size(F.col(FAILED_RULES)) == 0


def valid_rows(judged: DataFrame) -> DataFrame:
    """Rows of a judged frame that passed every rule."""
    return judged.where(is_valid())


def rejected_rows(judged: DataFrame) -> DataFrame:
    """Rows of a judged frame that failed at least one rule."""
    return judged.where(~is_valid())


def tag_rejects(rejected: DataFrame, reason: str, batch_id: str) -> DataFrame:
    """Add the dataset's constant reason and the batch id to rejected rows."""
    return rejected.withColumn(QUARANTINE_REASON, F.lit(reason)).withColumn(BATCH_ID, F.lit(batch_id))


def split_valid(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Judge ``df`` and return ``(valid, rejected)``; together they are exactly ``df``."""
    judged = judge(df, rules)
    return valid_rows(judged), rejected_rows(judged)
