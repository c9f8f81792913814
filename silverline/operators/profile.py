"""Exact completeness profile of every column of a table.

Each column is aggregated by itself, twice: first per distinct value (a partial
aggregate, so repeated values collapse before the shuffle), then as a whole.
Every branch reads only its own column, and a task holds the values of one
column at a time, however many columns there are.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

# ASCII white space, as in Java's and RE2's \s.
BLANK = "\\A[ \\t\\n\\x0B\\f\\r]+\\z"


def _as_text(field: StructField) -> Column:
    """A text for each distinct value; instants by their microseconds, since local times repeat when clocks go back."""
    value = F.col(f"`{field.name}`")
    return (F.unix_micros(value) if isinstance(field.dataType, TimestampType) else value).cast("string")


def _profile(df: DataFrame, field: StructField) -> DataFrame:
    """The profile of one column; no row if the table is empty."""
    per_value = df.groupBy(_as_text(field).alias("value")).agg(F.count(F.lit(1)).alias("c"))
    text, value = F.lit(isinstance(field.dataType, StringType)), F.col("value")
    rows_where = lambda condition: F.sum(F.when(condition, F.col("c")).otherwise(0)).cast("bigint")
    figures = per_value.agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        rows_where(value.isNull()).alias("n_null"),
        rows_where(text & (value == "")).alias("n_empty"),
        rows_where(text & value.rlike(BLANK)).alias("n_blank"),
        F.count("value").alias("n_distinct"),
    )
    return figures.where("n_rows IS NOT NULL").select(F.lit(field.name).alias("column_name"), "*")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: n_rows, n_null, n_empty, n_blank, n_distinct (non-NULL values)."""
    columns = functools.reduce(DataFrame.unionByName, (_profile(df, field) for field in df.schema.fields))
    return columns.select(F.lit(table_name).alias("table_name"), "*")
