"""Row-oriented file formats: CSV with a header, JSON Lines, and plain text lines.

Writers and readers are configured as pairs so that a round trip is exact:

* CSV quotes with ``"`` and escapes a quote by doubling it, keeps leading
  and trailing spaces, writes NULL as an unquoted empty field and the empty
  string as ``""``, and is read back with a declared all-text schema.  On
  reading, only an unquoted empty field is NULL: the reader's NULL marker is
  a new random text for each read, so no value can equal it.
* JSON Lines keeps NULL fields as explicit ``null``.
* Text writes one row per line; reading splits at ``\\n`` alone, and a
  carriage return before it is part of the line end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {"emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header; the declared ``schema`` is used as is, never inferred."""
    reader = spark.read.options(**{**CSV_OPTIONS, **CSV_READ_OPTIONS, "nullValue": uuid.uuid4().hex})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines with every key present, NULLs as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines files with a declared schema, or an inferred one if none is given."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_lines(df: DataFrame, path: str, column: str) -> None:
    """Write one text line per row from the string ``column``."""
    df.select(column).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files, one row per line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.regexp_replace("value", r"\r\z", "").alias(column))
