"""Log cleaning: landed text lines to typed Silver logs and a quarantine.

A line's fields are its text split at every comma, with no quoting and no
trimming; an empty line has one empty field.  Rules, in order:

* ``field_count`` exactly three fields
* ``ts_valid``    the first field is a real zone-less ISO date or date-time

Level and service are not judged, so empty, lower-case or space-led values
and a trailing carriage return are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from silverline.functions.parsing import parse_timestamp
from silverline.operators.delimited import parse_delimited
from silverline.operators.once import evaluate_once
from silverline.operators.quality import Rule, judge, rejected_rows, tag_rejects, valid_rows
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import QUARANTINE, SILVER, Zones, with_batch_column

REASON = "malformed_log"
RULE_NAMES = ["field_count", "ts_valid"]

SILVER_SCHEMA = StructType(
    [StructField("ts", TimestampNTZType()), StructField("level", StringType()), StructField("service", StringType())]
)
QUARANTINE_SCHEMA = with_batch_column(
    StructType(
        [
            StructField("line", StringType()),
            StructField("src_file", StringType()),
            StructField("landed_at", TimestampType()),
            StructField("ts_text", StringType()),
            StructField("level", StringType()),
            StructField("service", StringType()),
            StructField("quarantine_reason", StringType()),
            StructField("failed_rules", ArrayType(StringType())),
        ]
    )
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()


def parse_lines(raw: DataFrame, column: str = "line") -> DataFrame:
    """Add ``ts_text``, ``level``, ``service`` (NULL when absent), ``n_fields`` and the typed ``v_ts``."""
    fields = parse_delimited(raw, column, ["ts_text", "level", "service"], ",")
    return evaluate_once(fields, {"v_ts": parse_timestamp(F.col("ts_text"))})


def log_rules() -> list[Rule]:
    """The two log rules over the fields of :func:`parse_lines`."""
    return [
        Rule("field_count", F.col("n_fields") == 3),
        Rule("ts_valid", F.col("v_ts").isNotNull()),
    ]


def judge_logs(raw: DataFrame) -> DataFrame:
    """Landed log lines with their fields and ``failed_rules``."""
    return judge(parse_lines(raw), log_rules())


def silver_from_judged(judged: DataFrame, *kept: str) -> DataFrame:
    """Typed Silver rows of the valid judged log lines, with the ``kept`` columns added."""
    return valid_rows(judged).select(F.col("v_ts").alias("ts"), "level", "service", *kept)


def quarantine_from_judged(judged: DataFrame, batch_id: str) -> DataFrame:
    """Rejected lines with their first three fields, reason, failed rules and batch."""
    return tag_rejects(rejected_rows(judged), REASON, batch_id).select(*QUARANTINE_COLUMNS)


def valid_logs(raw: DataFrame) -> DataFrame:
    """Silver logs computed from landed lines, without writing anything."""
    return silver_from_judged(judge_logs(raw))


def load_valid_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver logs computed from the landed lines in ``source_dir``."""
    return valid_logs(landing.read_logs(spark, source_dir))


def logs_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed log line with its first three fields and field count, unjudged."""
    return parse_lines(landing.read_logs(spark, source_dir)).select("line", "ts_text", "level", "service", "n_fields")


def clean_logs(raw: DataFrame | None, zones: Zones, batch_id: str) -> dict:
    """Write the batch's log quarantine, then Silver logs; an absent source writes empty tables."""
    if raw is None:
        spark = zones.spark
        zones.write_batch(spark.createDataFrame([], QUARANTINE_SCHEMA), QUARANTINE, "logs", batch_id)
        zones.write(spark.createDataFrame([], SILVER_SCHEMA), SILVER, "logs")
        return {"n_input": 0, "n_valid": 0, "n_quarantined": 0}
    judged = judge_logs(raw)
    n_rejected = zones.write_batch(quarantine_from_judged(judged, batch_id), QUARANTINE, "logs", batch_id)
    n_valid = zones.write(silver_from_judged(judged), SILVER, "logs")
    return {"n_input": n_valid + n_rejected, "n_valid": n_valid, "n_quarantined": n_rejected}


def logs_silver(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed logs into a fresh zone root and return the Silver table."""
    zones = Zones(spark, fresh_folder(spark, "logs-silver"))
    clean_logs(landing.read_logs(spark, source_dir), zones, batch_id)
    return zones.read(SILVER, "logs", SILVER_SCHEMA)


def logs_quarantine(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed logs into a fresh zone root and return the batch's quarantine."""
    zones = Zones(spark, fresh_folder(spark, "logs-quarantine"))
    clean_logs(landing.read_logs(spark, source_dir), zones, batch_id)
    return zones.read_batch(QUARANTINE, "logs", QUARANTINE_SCHEMA, batch_id).select(*QUARANTINE_COLUMNS)


# Landed log lines split into fields, typed time and failed rules.
JUDGED_LOGS_SQL = """
SELECT p.*,
  list_filter([
    CASE WHEN n_fields <> 3 THEN 'field_count' END,
    CASE WHEN v_ts IS NULL THEN 'ts_valid' END
  ], lambda x: x IS NOT NULL) AS failed_rules
FROM (
  SELECT s.*,
    CASE WHEN regexp_full_match(ts_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
         THEN TRY_CAST(ts_text AS TIMESTAMP) END AS v_ts
  FROM (
    SELECT line, src_file, landed_at,
      string_split(line, ',')[1] AS ts_text,
      string_split(line, ',')[2] AS level,
      string_split(line, ',')[3] AS service,
      CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
    FROM log_lines) s) p
"""

# Every log line split, unjudged.
LOGS_PARSED_SQL = (
    "SELECT line, string_split(line, ',')[1] AS ts_text, string_split(line, ',')[2] AS level, "
    "string_split(line, ',')[3] AS service, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields "
    "FROM log_lines"
)

# Silver logs.
VALID_LOGS_SQL = "SELECT v_ts AS ts, level, service FROM (" + JUDGED_LOGS_SQL + ") j WHERE len(failed_rules) = 0"
LOGS_SILVER_SQL = VALID_LOGS_SQL

# Log quarantine of batch 'b0'.
LOGS_QUARANTINE_SQL = (
    "SELECT line, src_file, landed_at, ts_text, level, service, 'malformed_log' AS quarantine_reason, "
    "failed_rules, 'b0' AS batch_id FROM (" + JUDGED_LOGS_SQL + ") j WHERE len(failed_rules) > 0"
)
