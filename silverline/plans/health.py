"""Data health of one batch: valid versus quarantined rows, reasons and rules.

Everything is read back from the zones, counting only the batch's own
quarantine folder, so re-running a batch never lowers its health.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.numeric import percent
from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.refresh import cleaned_zones
from silverline.plans.reference_sql import sql_percent
from silverline.sources.zones import QUARANTINE, SILVER, Zones

JUDGED = {
    "sales": (sales_plan.SILVER_SCHEMA, sales_plan.QUARANTINE_SCHEMA),
    "events": (events_plan.SILVER_SCHEMA, events_plan.QUARANTINE_SCHEMA),
    "logs": (logs_plan.SILVER_SCHEMA, logs_plan.QUARANTINE_SCHEMA),
}


def batch_quarantine(zones: Zones, batch_id: str) -> DataFrame:
    """The batch's quarantined rows of all datasets: dataset, quarantine_reason, failed_rules."""
    out = None
    for dataset, (_, q_schema) in JUDGED.items():
        q = zones.read_batch(QUARANTINE, dataset, q_schema, batch_id).select(
            F.lit(dataset).alias("dataset"), "quarantine_reason", "failed_rules"
        )
        out = q if out is None else out.unionByName(q)
    return out


def health(zones: Zones, batch_id: str) -> DataFrame:
    """Valid, quarantined and total rows with the health percentage, per dataset."""
    out = None
    for dataset, (s_schema, q_schema) in JUDGED.items():
        silver = sales_plan.silver_sales(zones) if dataset == "sales" else zones.read_or_empty(SILVER, dataset, s_schema)
        valid = silver.agg(F.count(F.lit(1)).alias("n_valid"))
        rejected = zones.read_batch(QUARANTINE, dataset, q_schema, batch_id).agg(F.count(F.lit(1))).scalar()
        row = valid.select(F.lit(dataset).alias("dataset"), "n_valid", rejected.alias("n_quarantined"))
        out = row if out is None else out.unionByName(row)
    total = F.col("n_valid") + F.col("n_quarantined")
    return out.select(
        "dataset",
        "n_valid",
        "n_quarantined",
        total.alias("n_total"),
        F.coalesce(percent(F.col("n_valid"), total, 1), F.lit(100.0)).alias("health_pct"),
    )


def reasons(zones: Zones, batch_id: str) -> DataFrame:
    """The batch's quarantined rows per dataset and reason, most frequent first."""
    q = batch_quarantine(zones, batch_id)
    return (
        q.groupBy("dataset", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), F.asc("dataset"))
    )


def rules(zones: Zones, batch_id: str) -> DataFrame:
    """The batch's quarantined rows per dataset and failed rule, most frequent first."""
    q = batch_quarantine(zones, batch_id)
    return (
        q.select("dataset", F.explode("failed_rules").alias("rule"))
        .groupBy("dataset", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), F.asc("dataset"), F.asc("rule"))
    )


def data_health(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean one batch, then report its health per dataset."""
    return health(cleaned_zones(spark, source_dir, batch_id, "data-health"), batch_id)


def reason_counts(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean one batch, then count its quarantined rows per dataset and reason."""
    return reasons(cleaned_zones(spark, source_dir, batch_id, "reason-counts"), batch_id)


def rule_counts(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean one batch, then count its quarantined rows per dataset and failed rule."""
    return rules(cleaned_zones(spark, source_dir, batch_id, "rule-counts"), batch_id)


_J = {
    "sales": "(" + sales_plan.JUDGED_SALES_SQL + ")",
    "events": "(" + events_plan.JUDGED_EVENTS_SQL + ")",
    "logs": "(" + logs_plan.JUDGED_LOGS_SQL + ")",
}
_ALL = " UNION ALL ".join(f"SELECT '{d}' AS dataset, failed_rules FROM {sql} j{i}" for i, (d, sql) in enumerate(_J.items()))

# Valid, quarantined and total rows with health per dataset.
DATA_HEALTH_SQL = (
    "SELECT dataset, n_valid, n_quarantined, n_total, coalesce(" + sql_percent("n_valid", "n_total", 1) + ", 100.0) "
    "AS health_pct FROM (SELECT dataset, CAST(count_if(len(failed_rules) = 0) AS BIGINT) AS n_valid, "
    "CAST(count_if(len(failed_rules) > 0) AS BIGINT) AS n_quarantined, count(*) AS n_total FROM (" + _ALL + ") a "
    "GROUP BY dataset) c"
)

_REASON = "CASE dataset WHEN 'sales' THEN 'invalid_sale' WHEN 'events' THEN 'invalid_event' ELSE 'malformed_log' END"

# Quarantined rows per dataset and reason.
REASON_COUNTS_SQL = (
    "SELECT dataset, " + _REASON + " AS quarantine_reason, count(*) AS n_rows FROM (" + _ALL + ") a "
    "WHERE len(failed_rules) > 0 GROUP BY ALL ORDER BY n_rows DESC, dataset ASC"
)

# Quarantined rows per dataset and failed rule.
RULE_COUNTS_SQL = (
    "SELECT dataset, rule, count(*) AS n_rows FROM (SELECT dataset, unnest(failed_rules) AS rule FROM (" + _ALL + ") a) r "
    "GROUP BY ALL ORDER BY n_rows DESC, dataset ASC, rule ASC"
)
