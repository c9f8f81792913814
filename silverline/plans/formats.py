"""Round trips through the landing formats: sales CSV, event JSON Lines, log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from silverline.plans import events as events_plan
from silverline.sources import formats, landing
from silverline.sources.workspace import fresh_folder

SALE_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in landing.SALE_FIELDS])
EVENT_FIELDS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("event", StringType()),
        StructField("ts_text", StringType()),
        StructField("is_object", BooleanType()),
    ]
)


def scan_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six sale fields as CSV with a header and read them back as text."""
    path = fresh_folder(spark, "sales-csv")
    formats.write_csv(landing.read_sales(spark, source_dir).select(*landing.SALE_FIELDS), path)
    return formats.read_csv(spark, path, SALE_TEXT_SCHEMA)


def event_fields(lines: DataFrame) -> DataFrame:
    """Declared event fields as text, and whether each line is a JSON object; never fails."""
    v = events_plan.read_values(lines)
    return v.select(
        F.col("user_id_text").alias("user_id"),
        "event",
        "ts_text",
        "is_object",
    )


def scan_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read event lines with declared fields, write them as JSON Lines with nulls, read them back."""
    path = fresh_folder(spark, "events-json")
    formats.write_json(event_fields(landing.read_events(spark, source_dir)), path)
    return formats.read_json(spark, path, EVENT_FIELDS_SCHEMA)


def scan_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write log lines as text files and read them back, one row per line."""
    path = fresh_folder(spark, "logs-text")
    formats.write_lines(landing.read_logs(spark, source_dir), path, "line")
    return formats.read_lines(spark, path, "line")


# The six sale fields.
SCAN_CSV_SQL = "SELECT transaction_id, sale_date, client_id, product, price, quantity FROM sale_records"

# Declared event fields as text and the object flag.
SCAN_JSON_SQL = (
    "SELECT user_id_text AS user_id, event, ts_text, is_object FROM ("
    "SELECT CASE WHEN is_object THEN json_extract_string(line, '$.user_id') END AS user_id_text, "
    "CASE WHEN is_object THEN json_extract_string(line, '$.event') END AS event, "
    "CASE WHEN is_object THEN json_extract_string(line, '$.timestamp') END AS ts_text, is_object FROM ("
    "SELECT line, CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END "
    "AS is_object FROM event_lines) o) t"
)

# Log lines without one trailing carriage return.
SCAN_TEXT_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM log_lines"
