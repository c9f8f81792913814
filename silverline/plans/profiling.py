"""Profiles of the landed inputs: bad files, late rows, repeats, completeness, schema drift.

These read the landed tables directly and judge rows with the same rules as
the cleaning job, so their figures reconcile with the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.json import is_json_object
from silverline.functions.numeric import percent
from silverline.functions.times import epoch_micros, instant_micros, utc_wall_clock
from silverline.operators.profile import column_profile as profile_columns
from silverline.operators.quality import FAILED_RULES
from silverline.plans import clients as clients_plan
from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.reference_sql import sql_percent
from silverline.sources import landing


def judged_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three landed datasets with their readings and ``failed_rules``."""
    return {
        "sales": sales_plan.judge_sales(landing.read_sales(spark, source_dir)),
        "events": events_plan.judge_events(landing.read_events(spark, source_dir)),
        "logs": logs_plan.judge_logs(landing.read_logs(spark, source_dir)),
    }


def reject_rate_per_file(judged: dict[str, DataFrame]) -> DataFrame:
    """Rows, rejects and reject percentage per dataset and source file."""
    out = None
    for dataset, df in judged.items():
        per_file = df.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size(FAILED_RULES) > 0).alias("n_rejected")
        )
        per_file = per_file.select(F.lit(dataset).alias("dataset"), "*")
        out = per_file if out is None else out.unionByName(per_file)
    return out.withColumn("reject_pct", percent(F.col("n_rejected"), F.col("n_rows"), 2))


def reject_rate_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, rejects and reject percentage of every landed file."""
    return reject_rate_per_file(judged_sources(spark, source_dir))


def lateness(business_time: Column, landed_at: Column) -> Column:
    """Hours from a zone-less business time (read as UTC) to the landing instant."""
    micros = instant_micros(landed_at) - epoch_micros(business_time)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def late_rows(spark: SparkSession, source_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Valid rows, late rows and largest lag per dataset and UTC landing day."""
    judged = judged_sources(spark, source_dir)
    times = {
        "sales": F.col("v_sale_ts").cast("date").cast("timestamp_ntz"),
        "events": F.col("v_ts"),
        "logs": F.col("v_ts"),
    }
    out = None
    for dataset, df in judged.items():
        rows = df.where(F.size(FAILED_RULES) == 0).select(
            F.lit(dataset).alias("dataset"),
            F.to_date(utc_wall_clock(F.col("landed_at"))).alias("landed_day"),
            lateness(times[dataset], F.col("landed_at")).alias("lag_hours"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy("dataset", "landed_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_hours") > late_hours).alias("n_late"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and UTC landing day: valid rows, rows over 48 hours late, largest lag."""
    return late_rows(spark, source_dir, 48.0)


def repetition(df: DataFrame, dataset: str, content: list[str], id_column: str | None) -> DataFrame:
    """Rows, distinct contents (NULL equal to NULL) and ids seen in more than one row."""
    groups = df.groupBy(*content).agg(F.count(F.lit(1)).alias("c"))
    counts = groups.agg(F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    if id_column is None:
        multi = F.lit(None).cast("bigint")
        out = counts.select(F.lit(dataset).alias("dataset"), "n_rows", "n_distinct", multi.alias("n_multi_ids"))
    else:
        multi = df.groupBy(id_column).agg(F.count(F.lit(1)).alias("c")).agg(F.count_if(F.col("c") > 1)).scalar()
        out = counts.select(F.lit(dataset).alias("dataset"), "n_rows", "n_distinct", multi.alias("n_multi_ids"))
    return out.select(
        "dataset",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
        "n_multi_ids",
    )


def duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much repetition each landed dataset carries."""
    sales = repetition(landing.read_sales(spark, source_dir), "sales", landing.SALE_FIELDS, "transaction_id")
    events = repetition(landing.read_events(spark, source_dir), "events", ["line"], None)
    logs = repetition(landing.read_logs(spark, source_dir), "logs", ["line"], None)
    return sales.unionByName(events).unionByName(logs)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, empty and blank values and distinct values of every sales and clients column."""
    sales = profile_columns(landing.read_sales(spark, source_dir), landing.SALES)
    clients = profile_columns(landing.read_clients(spark, source_dir), landing.CLIENTS)
    return sales.unionByName(clients)


def field_inventory(lines: DataFrame) -> DataFrame:
    """Top-level keys of JSON-object lines and the kinds of their values."""
    v = lines.where(is_json_object(F.col("line"))).select(F.try_parse_json("line").alias("v"))
    objects = v.where(F.schema_of_variant("v").startswith("OBJECT"))
    fields = objects.select(F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "VOID").alias("n_null"),
        F.count_if(kind == "STRING").alias("n_string"),
        F.count_if(~kind.isin("VOID", "STRING", "BOOLEAN") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")).alias(
            "n_number"
        ),
        F.count_if((kind == "BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY")).alias("n_other"),
    )


def event_field_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which top-level fields the event lines carry, how often, and with what kinds of values."""
    return field_inventory(landing.read_events(spark, source_dir))


def fields_by_day(lines: DataFrame) -> DataFrame:
    """Per UTC landing day, how many JSON-object lines carry each top-level key, and when keys appear or vanish.

    A key appears if the day before with such lines has none that carries it,
    and vanishes if the next one has none; both are NULL where there is no such
    day.  Lines are counted per day and key before anything is put in order.
    """
    keys = lines.where(is_json_object(F.col("line"))).select(F.to_date(utc_wall_clock(F.col("landed_at"))).alias("landed_day"), F.array_distinct(F.json_object_keys("line")).alias("keys"))
    # A NULL key stands for the line itself.
    counted = keys.select("landed_day", F.explode(F.concat("keys", F.array(F.lit(None).cast("string")))).alias("field")).groupBy("landed_day", "field").agg(F.count("*").alias("n_with"))
    totals = counted.where("field IS NULL").select("landed_day", F.col("n_with").alias("n_lines"))
    days = totals.agg(F.array_sort(F.collect_set("landed_day")).alias("days")).select(F.posexplode("days").alias("day_no", "landed_day"), F.size("days").alias("n_days"))
    dated = counted.where("field IS NOT NULL").join(totals.join(days, "landed_day"), "landed_day")
    in_order = Window.partitionBy("field").orderBy("day_no")
    absent = lambda neighbour, other: F.coalesce(neighbour != other, F.lit(True))
    appeared = F.when(F.col("day_no") > 0, absent(F.lag("day_no").over(in_order), F.col("day_no") - 1))
    vanished = F.when(F.col("day_no") < F.col("n_days") - 1, absent(F.lead("day_no").over(in_order), F.col("day_no") + 1))
    return dated.select("landed_day", "field", "n_lines", "n_with", (F.col("n_with") / F.col("n_lines")).alias("share"), appeared.alias("appeared"), vanished.alias("vanished"))


def event_schema_drift_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day, the share of event lines that carry each top-level field."""
    return fields_by_day(landing.read_events(spark, source_dir))


# ASCII white space, as in Java's and RE2's \s.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def normal_form(c: Column) -> Column:
    """Text with surrounding white space removed, in Unicode lower case."""
    stripped = F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(stripped)


def spelling_variants(clients: DataFrame, column: str = "country") -> DataFrame:
    """Normal forms of ``column`` stored under more than one spelling."""
    named = clients.where(F.col(column).isNotNull())
    grouped = named.groupBy(normal_form(F.col(column)).alias("norm_" + column)).agg(
        F.array_sort(F.collect_set(column)).alias("spellings"), F.count(F.lit(1)).alias("n_clients")
    )
    return grouped.where(F.size("spellings") > 1)


def country_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries stored under several spellings differing only in case or surrounding spaces."""
    return spelling_variants(clients_plan.load_clients(spark, source_dir), "country")


_JUDGED = {
    "sales": "(" + sales_plan.JUDGED_SALES_SQL + ")",
    "events": "(" + events_plan.JUDGED_EVENTS_SQL + ")",
    "logs": "(" + logs_plan.JUDGED_LOGS_SQL + ")",
}

# Reject rate per landed file.
REJECT_RATE_BY_FILE_SQL = (
    "SELECT dataset, src_file, n_rows, n_rejected, " + sql_percent("n_rejected", "n_rows", 2) + " AS reject_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dataset, src_file, count(*) AS n_rows, CAST(count_if(len(failed_rules) > 0) AS BIGINT) "
        f"AS n_rejected FROM {sql} j GROUP BY src_file"
        for d, sql in _JUDGED.items()
    )
    + ") r"
)

_LATE = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, "
    f"(epoch_us(landed_at AT TIME ZONE 'UTC') - epoch_us({t})) / 3600000000.0 AS lag_hours "
    f"FROM {_JUDGED[d]} j WHERE len(failed_rules) = 0"
    for d, t in [("sales", "CAST(CAST(v_sale_ts AS DATE) AS TIMESTAMP)"), ("events", "v_ts"), ("logs", "v_ts")]
)

# Valid rows, late rows and largest lag per dataset and landing day.
LATE_ARRIVALS_SQL = (
    "SELECT dataset, landed_day, count(*) AS n_rows, CAST(count_if(lag_hours > 48) AS BIGINT) AS n_late, "
    "max(lag_hours) AS max_lag_hours FROM (" + _LATE + ") l GROUP BY dataset, landed_day"
)

# Repetition per landed dataset.
DUPLICATE_COUNTS_SQL = (
    "SELECT 'sales' AS dataset, count(*) AS n_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT transaction_id, sale_date, client_id, product, price, quantity "
    "FROM sale_records)) AS n_distinct, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, sale_date, client_id, product, price, quantity "
    "FROM sale_records)) AS n_repeated, "
    "(SELECT count(*) FROM (SELECT transaction_id FROM sale_records GROUP BY 1 HAVING count(*) > 1)) AS n_multi_ids "
    "FROM sale_records "
    "UNION ALL SELECT 'events', count(*), (SELECT count(*) FROM (SELECT DISTINCT line FROM event_lines)), "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT line FROM event_lines)), CAST(NULL AS BIGINT) FROM event_lines "
    "UNION ALL SELECT 'logs', count(*), (SELECT count(*) FROM (SELECT DISTINCT line FROM log_lines)), "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT line FROM log_lines)), CAST(NULL AS BIGINT) FROM log_lines"
)


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for col, is_text in columns:
        empty = f"CAST(count_if({col} = '') AS BIGINT)" if is_text else "CAST(0 AS BIGINT)"
        blank = (
            f"CAST(count_if(regexp_full_match({col}, '{WHITE_SPACE}+')) AS BIGINT)" if is_text else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
            f"CAST(count_if({col} IS NULL) AS BIGINT) AS n_null, {empty} AS n_empty, {blank} AS n_blank, "
            f"count(DISTINCT {col}) AS n_distinct FROM {table}"
        )
    return " UNION ALL ".join(parts)


# Completeness profile of every sales and clients column.
COLUMN_PROFILE_SQL = (
    _profile_sql("sale_records", [(c, True) for c in landing.SALE_FIELDS + ["src_file"]] + [("landed_at", False)])
    + " UNION ALL "
    + _profile_sql("client_master", [("client_id", False), ("name", True), ("country", True), ("segment", True)])
)

# Top-level fields of JSON-object event lines and the kinds of their values.
EVENT_FIELD_INVENTORY_SQL = """
SELECT field, count(*) AS n_lines,
  CAST(count_if(t = 'NULL') AS BIGINT) AS n_null,
  CAST(count_if(t = 'VARCHAR') AS BIGINT) AS n_string,
  CAST(count_if(t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')) AS BIGINT) AS n_number,
  CAST(count_if(t IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS BIGINT) AS n_other
FROM (
  SELECT e.key AS field, e.type AS t
  FROM (SELECT line FROM event_lines
        WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END) o,
       json_each(o.line) e) f
GROUP BY field
"""

# Fields per landing day, with a look at the day before and after.
EVENT_SCHEMA_DRIFT_BY_DAY_SQL = """
WITH o AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, line FROM event_lines
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END),
d AS (SELECT landed_day, count(*) AS n_lines, lag(landed_day) OVER w AS before, lead(landed_day) OVER w AS after FROM o GROUP BY landed_day WINDOW w AS (ORDER BY landed_day)),
f AS (SELECT landed_day, unnest(list_distinct(json_keys(line))) AS field FROM o),
c AS (SELECT landed_day, field, count(*) AS n_with FROM f GROUP BY ALL)
SELECT landed_day, field, n_lines, n_with, n_with / n_lines AS share,
  CASE WHEN before IS NOT NULL THEN NOT EXISTS (SELECT 1 FROM c x WHERE x.landed_day = before AND x.field = c.field) END AS appeared,
  CASE WHEN after IS NOT NULL THEN NOT EXISTS (SELECT 1 FROM c x WHERE x.landed_day = after AND x.field = c.field) END AS vanished
FROM c JOIN d USING (landed_day)
"""

# Countries stored under several spellings.
COUNTRY_SPELLING_VARIANTS_SQL = (
    "SELECT norm_country, list_sort(list(DISTINCT country)) AS spellings, count(*) AS n_clients FROM ("
    f"SELECT country, lower(regexp_replace(country, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS norm_country "
    "FROM client_master WHERE country IS NOT NULL) c GROUP BY norm_country HAVING count(DISTINCT country) > 1"
)
