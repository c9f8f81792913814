"""Deliveries checked before they are published to Silver and Gold.

The rows of one dataset that landed on one UTC day are a delivery.  It is
published if few enough of its rows are bad, and else held back whole, as it
landed, until somebody releases it.  Each dataset has a :class:`RunStore` with
four tables that change together:

* ``deliveries``  every delivery judged so far, with its verdict
* ``silver``      the valid rows of published deliveries
* ``quarantine``  the rejects of published deliveries
* ``held``        the landed rows of the others

A delivery that got more files is judged again as a whole, and what the new run
says about its day replaces what older ones said.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from silverline.operators.quality import is_valid
from silverline.operators.runs import RunStore, Table
from silverline.plans import clients as clients_plan
from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.deliveries import landing_day, latest_of_each_day, rows_landed_on
from silverline.plans.refresh import run_concurrently, write_gold
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import Zones

LINES_SCHEMA = StructType([StructField("line", StringType()), StructField("src_file", StringType()), StructField("landed_at", TimestampType())])
VERDICTS_SCHEMA = StructType().add("n_rows", "long").add("n_rejected", "long").add("published", "boolean")


@dataclasses.dataclass(frozen=True)
class Dataset:
    """How the rows of a dataset look as they land, how they are judged, and what becomes of them."""

    landed: StructType
    silver: StructType
    quarantine: StructType
    rules: list[str]
    judge: Callable[[DataFrame], DataFrame]
    to_silver: Callable[..., DataFrame]
    to_quarantine: Callable[[DataFrame, str], DataFrame]


DATASETS = {
    "sales": Dataset(
        sales_plan.RAW_SCHEMA, sales_plan.SILVER_SCHEMA, sales_plan.QUARANTINE_SCHEMA, sales_plan.RULE_NAMES, sales_plan.judge_sales, sales_plan.silver_from_judged, sales_plan.quarantine_from_judged
    ),
    "events": Dataset(
        LINES_SCHEMA, events_plan.SILVER_SCHEMA, events_plan.QUARANTINE_SCHEMA, events_plan.RULE_NAMES, events_plan.judge_events, events_plan.silver_from_judged, events_plan.quarantine_from_judged
    ),
    "logs": Dataset(
        LINES_SCHEMA, logs_plan.SILVER_SCHEMA, logs_plan.QUARANTINE_SCHEMA, logs_plan.RULE_NAMES, logs_plan.judge_logs, logs_plan.silver_from_judged, logs_plan.quarantine_from_judged
    ),
}


def delivery_store(spark: SparkSession, root: str, dataset: str) -> RunStore:
    """The store of a dataset's deliveries under zone ``root``; an absent one is empty."""
    kind = DATASETS[dataset]
    schemas = {"deliveries": VERDICTS_SCHEMA, "silver": kind.silver, "quarantine": kind.quarantine, "held": kind.landed}
    dated = lambda schema: StructType([f for f in schema.fields if f.name != "batch_id"]).add("landed_day", "date").add("batch_id", "string")
    return RunStore(spark, f"{root}/deliveries/{dataset}", {name: Table(dated(schema), latest_of_each_day) for name, schema in schemas.items()})


def current(store: RunStore, name: str) -> DataFrame:
    """A table of a store without rows whose delivery was judged again since."""
    judged = store.read("deliveries").select("landed_day", "batch_id")
    return store.rows(name).join(judged, ["landed_day", "batch_id"], "left_semi")


def _publish(store: RunStore, kind: Dataset, raw: DataFrame, days: list[dt.date], max_reject_share: float) -> None:
    """Judge the deliveries of ``days`` and commit what becomes of them as one run."""
    run = store.next_run()
    day = landing_day()
    rows = rows_landed_on(raw.select(*kind.landed.fieldNames()), days)
    judged = kind.judge(rows).withColumn("landed_day", day)
    verdicts = judged.groupBy("landed_day").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~is_valid()).alias("n_rejected"))
    share = F.col("n_rejected") / F.col("n_rows")
    tag = F.lit(run.folder).alias("batch_id")
    n_rows = store.write(run, "deliveries", verdicts.select("landed_day", "n_rows", "n_rejected", (share <= max_reject_share).alias("published"), tag).coalesce(1))
    # One row per day, so the joins need no shuffle of the landed rows.
    verdict = store.rows("deliveries", [run]).select("landed_day", "published")
    good = judged.join(verdict.where("published"), "landed_day", "left_semi")
    bad = rows.withColumn("landed_day", day).join(verdict.where("NOT published"), "landed_day", "left_semi")
    n_rows += store.write(run, "silver", kind.to_silver(good, "landed_day").withColumn("batch_id", tag))
    n_rows += store.write(run, "quarantine", kind.to_quarantine(good, run.folder).withColumn("landed_day", day))
    n_rows += store.write(run, "held", bad.withColumn("batch_id", tag))
    store.commit(run, n_rows)
    store.compact()


def publish_dataset(spark: SparkSession, raw: DataFrame, root: str, dataset: str, max_reject_share: float = 0.1) -> RunStore:
    """Judge the deliveries of ``raw`` that are new or have more rows than when they were judged.

    Those with a share of rejects up to ``max_reject_share`` are published.
    Verdicts on the others stay as they are, so running a delivery again, or
    after its release, changes nothing.  Of them only the landing times are read.
    """
    store = delivery_store(spark, root, dataset)
    done = {row.landed_day: row.n_rows for row in store.read("deliveries").collect()}
    landed = raw.where("landed_at IS NOT NULL").groupBy(landing_day().alias("day")).count().collect()
    days = sorted(row.day for row in landed if row["count"] > done.get(row.day, 0))
    if days:
        _publish(store, DATASETS[dataset], raw, days, max_reject_share)
    return store


def release(spark: SparkSession, root: str, dataset: str, days: list[dt.date]) -> RunStore:
    """Publish held deliveries in spite of their rejects; days that are not held are left alone."""
    store = delivery_store(spark, root, dataset)
    held = [row.landed_day for row in store.read("deliveries").where(~F.col("published") & F.col("landed_day").isin(days)).collect()]
    if held:
        _publish(store, DATASETS[dataset], current(store, "held"), held, 1.0)
    return store


def build_published_gold(spark: SparkSession, root: str, clients: DataFrame) -> DataFrame:
    """Write the four Gold tables under zone ``root`` from the published deliveries; rows per table."""
    sales, logs = (current(delivery_store(spark, root, dataset), "silver") for dataset in ["sales", "logs"])
    return write_gold(Zones(spark, root), sales, clients, logs)


def verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery judged so far, with its number of rows in Silver."""
    n_silver = F.when(F.col("published"), F.col("n_rows") - F.col("n_rejected")).otherwise(0)
    parts = [
        delivery_store(spark, root, dataset).read("deliveries").select(F.lit(dataset).alias("dataset"), "landed_day", "n_rows", "n_rejected", "published", n_silver.alias("n_silver"))
        for dataset in DATASETS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_all(spark: SparkSession, sources: dict[str, DataFrame], root: str, max_reject_share: float = 0.1) -> None:
    """Publish the new deliveries of all datasets under zone ``root``."""
    run_concurrently({d: (lambda d=d: publish_dataset(spark, sources[d], root, d, max_reject_share)) for d in sources})


def landed_deliveries(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The landed rows of every dataset that comes in deliveries."""
    return {"sales": landing.read_sales(spark, source_dir), "events": landing.read_events(spark, source_dir), "logs": landing.read_logs(spark, source_dir)}


def publish_checked_deliveries(spark: SparkSession, source_dir: str, max_reject_share: float = 0.1) -> DataFrame:
    """Publish all landed deliveries with few enough rejects, build Gold from them, and report every verdict."""
    root = fresh_folder(spark, "checked-deliveries")
    publish_all(spark, landed_deliveries(spark, source_dir), root, max_reject_share)
    build_published_gold(spark, root, clients_plan.load_clients(spark, source_dir))
    return verdicts(spark, root)


def rejects_per_rule(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per rule of every stored delivery, next to the share in the dataset's delivery before.

    Reads the stored quarantines; held deliveries have none and are left out.
    """
    parts = []
    for dataset, kind in DATASETS.items():
        store = delivery_store(spark, root, dataset)
        failed = current(store, "quarantine").select("landed_day", F.explode("failed_rules").alias("rule")).groupBy("landed_day", "rule").agg(F.count(F.lit(1)).alias("n_rejected"))
        rules = F.explode(F.array(*map(F.lit, kind.rules))).alias("rule")
        every = store.read("deliveries").where("published").select(F.lit(dataset).alias("dataset"), "landed_day", "n_rows", rules)
        parts.append(every.join(failed, ["landed_day", "rule"], "left"))
    n_rejected = F.coalesce("n_rejected", F.lit(0))
    shares = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "dataset", F.col("landed_day").cast("string").alias("batch_id"), "rule", "n_rows", n_rejected.alias("n_rejected"), (n_rejected / F.col("n_rows")).alias("reject_share")
    )
    return shares.withColumn("prev_share", F.lag("reject_share").over(Window.partitionBy("dataset", "rule").orderBy("batch_id")))


def quarantine_trend_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every landing day as a batch of its own, then compare the rejects per rule from batch to batch."""
    root = fresh_folder(spark, "quarantine-trend")
    publish_all(spark, landed_deliveries(spark, source_dir), root, 1.0)
    return rejects_per_rule(spark, root)


_JUDGED = {"sales": sales_plan.JUDGED_SALES_SQL, "events": events_plan.JUDGED_EVENTS_SQL, "logs": logs_plan.JUDGED_LOGS_SQL}
_ALL = " UNION ALL ".join(f"SELECT '{d}' AS dataset, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, failed_rules FROM ({sql}) j" for d, sql in _JUDGED.items())

# Deliveries with their rejects; at most a tenth may be bad.
PUBLISH_CHECKED_DELIVERIES_SQL = f"""
SELECT *, 10 * n_rejected <= n_rows AS published, CASE WHEN 10 * n_rejected <= n_rows THEN n_rows - n_rejected ELSE 0 END AS n_silver
FROM (
  SELECT dataset, landed_day, count(*) AS n_rows, CAST(count_if(len(failed_rules) > 0) AS BIGINT) AS n_rejected
  FROM ({_ALL}) a GROUP BY dataset, landed_day) d
"""

_RULES = ", ".join(f"('{d}', '{rule}')" for d, kind in DATASETS.items() for rule in kind.rules)

# Rejects per dataset, landing day and rule, with the share of the day before.
QUARANTINE_TREND_BY_BATCH_SQL = f"""
SELECT *, lag(reject_share) OVER (PARTITION BY dataset, rule ORDER BY batch_id) AS prev_share
FROM (
  SELECT a.dataset, CAST(landed_day AS VARCHAR) AS batch_id, rule, count(*) AS n_rows,
    CAST(count_if(list_contains(failed_rules, rule)) AS BIGINT) AS n_rejected, count_if(list_contains(failed_rules, rule)) / count(*) AS reject_share
  FROM ({_ALL}) a JOIN (VALUES {_RULES}) r(dataset, rule) ON a.dataset = r.dataset GROUP BY ALL) s
"""
