"""Event cleaning: landed JSON Lines to typed Silver events and a quarantine.

Each line is read as one JSON object (field order and extra fields do not
matter, string escapes are decoded); a line that is not a JSON object has
every field missing.  Rules, in order:

* ``user_present`` user_id is a JSON integer or a string of optionally signed
  digits, fitting BIGINT
* ``event_known``  event is exactly one of the known names (case-sensitive)
* ``ts_valid``     timestamp is a real zone-less ISO date or date-time
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from silverline.functions.json import is_json_object, json_text_fields
from silverline.functions.parsing import SIGNED_WHOLE_PATTERN, full_match, parse_timestamp
from silverline.operators.once import evaluate_once
from silverline.operators.quality import Rule, judge, rejected_rows, tag_rejects, valid_rows
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import QUARANTINE, SILVER, Zones, with_batch_column

REASON = "invalid_event"
# The event names the shop's front end emits.
KNOWN_EVENTS = ["click", "view", "purchase", "add_to_cart", "remove_from_cart"]
RULE_NAMES = ["user_present", "event_known", "ts_valid"]

SILVER_SCHEMA = StructType(
    [StructField("user_id", LongType()), StructField("event", StringType()), StructField("ts", TimestampNTZType())]
)
QUARANTINE_SCHEMA = with_batch_column(
    StructType(
        [
            StructField("line", StringType()),
            StructField("src_file", StringType()),
            StructField("landed_at", TimestampType()),
            StructField("user_id", StringType()),
            StructField("event", StringType()),
            StructField("ts_text", StringType()),
            StructField("quarantine_reason", StringType()),
            StructField("failed_rules", ArrayType(StringType())),
        ]
    )
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()


def read_values(raw: DataFrame) -> DataFrame:
    """Add ``is_object``, the text fields ``user_id_text``, ``event``, ``ts_text`` and typed ``v_user_id``, ``v_ts``.

    Each line is parsed once (see :func:`evaluate_once`); the readings are
    computed once as well, so the rules and outputs read plain columns.
    """
    line = F.col("line")
    parsed = evaluate_once(
        raw, {"_is_object": is_json_object(line), "_f": json_text_fields(line, ["user_id", "event", "timestamp"])}
    )
    obj = F.col("_is_object")
    user_id_text = F.when(obj, F.col("_f.user_id"))
    ts_text = F.when(obj, F.col("_f.timestamp"))
    typed = evaluate_once(
        parsed,
        {
            "user_id_text": user_id_text,
            "event": F.when(obj, F.col("_f.event")),
            "ts_text": ts_text,
            "v_user_id": F.when(full_match(user_id_text, SIGNED_WHOLE_PATTERN), user_id_text.try_cast("bigint")),
            "v_ts": parse_timestamp(ts_text),
        },
    )
    return typed.withColumnRenamed("_is_object", "is_object").drop("_f")


def event_rules(known: list[str] | None = None) -> list[Rule]:
    """The three event rules over the readings of :func:`read_values`."""
    names = KNOWN_EVENTS if known is None else known
    return [
        Rule("user_present", F.col("v_user_id").isNotNull()),
        Rule("event_known", F.col("event").isin(names)),
        Rule("ts_valid", F.col("v_ts").isNotNull()),
    ]


def judge_events(raw: DataFrame) -> DataFrame:
    """Landed event lines with their readings and ``failed_rules``."""
    return judge(read_values(raw), event_rules())


def silver_from_judged(judged: DataFrame, *kept: str) -> DataFrame:
    """Typed Silver rows of the valid judged events, with the ``kept`` columns added."""
    return valid_rows(judged).select(
        F.col("v_user_id").alias("user_id"), F.col("event"), F.col("v_ts").alias("ts"), *kept
    )


def quarantine_from_judged(judged: DataFrame, batch_id: str) -> DataFrame:
    """Rejected lines with their fields as text, reason, failed rules and batch."""
    return (
        tag_rejects(rejected_rows(judged), REASON, batch_id)
        .withColumn("user_id", F.col("user_id_text"))
        .select(*QUARANTINE_COLUMNS)
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Silver events computed from landed lines, without writing anything."""
    return silver_from_judged(judge_events(raw))


def valid_events_landed(raw: DataFrame) -> DataFrame:
    """Silver events with the ``landed_at`` and ``src_file`` of their lines."""
    return valid_rows(judge_events(raw)).select(
        F.col("v_user_id").alias("user_id"), F.col("event"), F.col("v_ts").alias("ts"), "landed_at", "src_file", "line"
    )


def load_valid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver events computed from the landed lines in ``source_dir``."""
    return valid_events(landing.read_events(spark, source_dir))


def clean_events(raw: DataFrame, zones: Zones, batch_id: str) -> dict:
    """Write the batch's event quarantine, then Silver events; return row counts."""
    judged = judge_events(raw)
    n_rejected = zones.write_batch(quarantine_from_judged(judged, batch_id), QUARANTINE, "events", batch_id)
    n_valid = zones.write(silver_from_judged(judged), SILVER, "events")
    return {"n_input": n_valid + n_rejected, "n_valid": n_valid, "n_quarantined": n_rejected}


def events_silver(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed events into a fresh zone root and return the Silver table."""
    zones = Zones(spark, fresh_folder(spark, "events-silver"))
    clean_events(landing.read_events(spark, source_dir), zones, batch_id)
    return zones.read(SILVER, "events", SILVER_SCHEMA)


def events_quarantine(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean the landed events into a fresh zone root and return the batch's quarantine."""
    zones = Zones(spark, fresh_folder(spark, "events-quarantine"))
    clean_events(landing.read_events(spark, source_dir), zones, batch_id)
    return zones.read_batch(QUARANTINE, "events", QUARANTINE_SCHEMA, batch_id).select(*QUARANTINE_COLUMNS)


# Landed event lines with their fields as text, typed readings and failed rules.
JUDGED_EVENTS_SQL = """
SELECT f.*,
  list_filter([
    CASE WHEN v_user_id IS NULL THEN 'user_present' END,
    CASE WHEN NOT coalesce(event IN ('click', 'view', 'purchase', 'add_to_cart', 'remove_from_cart'), false)
         THEN 'event_known' END,
    CASE WHEN v_ts IS NULL THEN 'ts_valid' END
  ], lambda x: x IS NOT NULL) AS failed_rules
FROM (
  SELECT t.*,
    CASE WHEN regexp_full_match(user_id_text, '[+-]?[0-9]+') THEN TRY_CAST(user_id_text AS BIGINT) END AS v_user_id,
    CASE WHEN regexp_full_match(ts_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
         THEN TRY_CAST(ts_text AS TIMESTAMP) END AS v_ts
  FROM (
    SELECT line, src_file, landed_at,
      CASE WHEN is_object THEN json_extract_string(line, '$.user_id') END AS user_id_text,
      CASE WHEN is_object THEN json_extract_string(line, '$.event') END AS event,
      CASE WHEN is_object THEN json_extract_string(line, '$.timestamp') END AS ts_text
    FROM (
      SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
      FROM event_lines) o) t) f
"""

# Silver events.
VALID_EVENTS_SQL = (
    "SELECT v_user_id AS user_id, event, v_ts AS ts FROM (" + JUDGED_EVENTS_SQL + ") j WHERE len(failed_rules) = 0"
)
EVENTS_SILVER_SQL = VALID_EVENTS_SQL

# Event quarantine of batch 'b0'.
EVENTS_QUARANTINE_SQL = (
    "SELECT line, src_file, landed_at, user_id_text AS user_id, event, ts_text, "
    "'invalid_event' AS quarantine_reason, failed_rules, 'b0' AS batch_id FROM (" + JUDGED_EVENTS_SQL + ") j "
    "WHERE len(failed_rules) > 0"
)
