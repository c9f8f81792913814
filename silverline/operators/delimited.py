"""Splitting a text column into named fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.parsing import split_fields
from silverline.operators.once import evaluate_once


def parse_delimited(df: DataFrame, column: str, names: list[str], sep: str = ",", count_column: str = "n_fields") -> DataFrame:
    """Add one column per name (field i, NULL when absent) and the field count; the split runs once.

    Fields are separated at every ``sep`` with no quoting or trimming, and
    empty fields after a trailing separator count.
    """
    parts = evaluate_once(df, {"_parts": split_fields(F.col(column), sep)})
    fields = {name: F.get(F.col("_parts"), i) for i, name in enumerate(names)}
    fields[count_column] = F.size(F.col("_parts")).cast("int")
    return evaluate_once(parts, fields).drop("_parts")
