"""Source files as they come: CSV with a header line, JSON Lines and log text.

Every row keeps the name of its file and the time at which it arrived.  How
content is split into files makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from silverline.sources import formats
from silverline.sources.landing import SALE_FIELDS

SALES_SCHEMA = StructType([StructField(c, StringType()) for c in SALE_FIELDS])


def _with_origin(df: DataFrame, *columns) -> DataFrame:
    """``columns`` of a file source with the file of each row and its time of arrival."""
    return df.select(*columns, F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_modification_time").alias("landed_at"))


def read_sales_files(spark: SparkSession, location: str) -> DataFrame:
    """The six sale fields of the CSV files in ``location``, as text.

    Header lines are no rows.  Fields keep their spaces; quoted ones may hold
    commas, quotes and line breaks.  A row with too few fields has NULLs.
    """
    return _with_origin(formats.read_csv(spark, location, SALES_SCHEMA), *SALE_FIELDS)


def read_line_files(spark: SparkSession, location: str) -> DataFrame:
    """The lines of the text files in ``location``, empty ones too.

    Only a line feed ends a line, alone or after a carriage return.
    """
    return _with_origin(spark.read.option("lineSep", "\n").text(location), F.regexp_replace("value", r"\r\z", "").alias("line"))
