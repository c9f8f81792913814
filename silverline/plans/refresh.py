"""Whole runs: land, clean and aggregate, reporting rows written per table.

``full_refresh`` is the entry point of a scheduled run: it lands the raw
sources in Bronze, cleans Bronze into Silver and the batch's quarantine, and
builds Gold from Silver, all in one session, stopping at the first failed
stage.  Every write replaces its target (quarantine: only its batch), so
re-running a batch leaves every table as after one run.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from silverline.plans import clients as clients_plan
from silverline.plans import events as events_plan
from silverline.plans import gold
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.sources import bronze, landing, raw_files
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import BRONZE, GOLD, QUARANTINE, SILVER, Zones, path_exists

DATASETS = ["sales", "events", "logs", "clients"]
GOLD_TABLES = ["revenue_by_product", "revenue_by_country", "daily_sales", "log_level_counts"]
LANDED_TABLES = {"sales": landing.SALES, "events": landing.EVENTS, "logs": landing.LOGS, "clients": landing.CLIENTS}

CLEAN_COUNTS_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("n_input", LongType()),
        StructField("n_valid", LongType()),
        StructField("n_quarantined", LongType()),
    ]
)
GOLD_COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType())])
ZONE_COUNTS_SCHEMA = StructType(
    [StructField("zone", StringType()), StructField("table_name", StringType()), StructField("n_rows", LongType())]
)


def landed_locations(source_dir: str) -> dict[str, str]:
    """Where each dataset's landed table is if all are in one folder."""
    return {dataset: landing.table_path(source_dir, table) for dataset, table in LANDED_TABLES.items()}


def landed_sources(spark: SparkSession, locations: dict[str, str]) -> dict[str, DataFrame | None]:
    """The landed table of each dataset; logs are optional and None when absent."""
    return {d: None if d == "logs" and not path_exists(spark, path) else spark.read.parquet(path) for d, path in locations.items()}


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from a thread pool; the first failure is raised.

    Datasets of one run do not depend on each other, so their jobs can share
    the cluster instead of queueing; within a task, writes keep their order.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def clean_all(spark: SparkSession, sources: dict[str, DataFrame | None], zones: Zones, batch_id: str) -> DataFrame:
    """Write all Silver tables and the batch's quarantines; one row of counts per dataset."""
    counts = run_concurrently(
        {
            "sales": lambda: sales_plan.clean_sales(sources["sales"], zones, batch_id),
            "events": lambda: events_plan.clean_events(sources["events"], zones, batch_id),
            "clients": lambda: clients_plan.clean_clients(sources["clients"], zones),
            "logs": lambda: logs_plan.clean_logs(sources.get("logs"), zones, batch_id),
        }
    )
    rows = [(d, counts[d]["n_input"], counts[d]["n_valid"], counts[d]["n_quarantined"]) for d in DATASETS]
    return spark.createDataFrame(rows, CLEAN_COUNTS_SCHEMA)


def write_gold(zones: Zones, sales: DataFrame, clients: DataFrame, logs: DataFrame) -> DataFrame:
    """Write the four Gold tables from Silver frames; rows per table."""
    n = run_concurrently(
        {
            "revenue_by_product": lambda: zones.write(gold.revenue_per_product(sales), GOLD, "revenue_by_product"),
            "revenue_by_country": lambda: zones.write(gold.revenue_per_country(sales, clients), GOLD, "revenue_by_country"),
            "daily_sales": lambda: zones.write(gold.sales_per_day(sales), GOLD, "daily_sales"),
            "log_level_counts": lambda: zones.write(gold.logs_per_level(logs), GOLD, "log_level_counts"),
        }
    )
    return zones.spark.createDataFrame([(t, n[t]) for t in GOLD_TABLES], GOLD_COUNTS_SCHEMA)


def build_gold(spark: SparkSession, zones: Zones) -> DataFrame:
    """Write the four Gold tables from Silver; missing Silver logs give an empty log table."""
    clients = zones.read(SILVER, "clients", clients_plan.SCHEMA)
    return write_gold(zones, sales_plan.silver_sales(zones), clients, zones.read_or_empty(SILVER, "logs", logs_plan.SILVER_SCHEMA))


def refresh_from_bronze(spark: SparkSession, zones: Zones, landed_counts: dict[str, int], batch_id: str) -> DataFrame:
    """Clean and aggregate what Bronze holds; rows written per zone table, Bronze included."""
    rows = [(BRONZE, d, landed_counts[d]) for d in DATASETS if d in landed_counts]
    landed = {d: zones.read(BRONZE, d) for d in landed_counts}
    cleaned = {r["dataset"]: r for r in clean_all(spark, landed, zones, batch_id).collect()}
    for dataset in DATASETS:
        rows.append((SILVER, dataset, cleaned[dataset]["n_valid"]))
    for dataset in ["sales", "events", "logs"]:
        rows.append((QUARANTINE, dataset, cleaned[dataset]["n_quarantined"]))
    for r in build_gold(spark, zones).collect():
        rows.append((GOLD, r["table_name"], r["n_rows"]))
    return spark.createDataFrame(rows, ZONE_COUNTS_SCHEMA)


def land_all(zones: Zones, sources: dict[str, DataFrame | None]) -> dict[str, int]:
    """Replace the Bronze copy of every source that is there; rows landed per dataset."""
    return run_concurrently({d: (lambda d=d: bronze.land(zones, d, sources[d])) for d in sources if sources[d] is not None})


def full_refresh(spark: SparkSession, locations: dict[str, str], root: str, batch_id: str) -> DataFrame:
    """Land, clean and aggregate one batch under zone ``root``; rows written per zone table.

    ``locations`` names the landed Parquet table of each dataset; that of the
    logs may be absent.
    """
    zones = Zones(spark, root)
    return refresh_from_bronze(spark, zones, land_all(zones, landed_sources(spark, locations)), batch_id)


def refresh_from_files(spark: SparkSession, sales: str, events: str, logs: str, root: str, batch_id: str) -> DataFrame:
    """Land raw files, then clean and aggregate one batch under zone ``root``; rows written per zone table.

    ``sales`` is a folder of CSV files, ``events`` one of JSON Lines and ``logs``
    one of text files; the last may be absent.  Clients are read from Bronze,
    where the database snapshot (:mod:`silverline.plans.ingest`) has left them.
    """
    zones = Zones(spark, root)
    n_clients = zones.read(BRONZE, "clients").count()
    sources = {
        "sales": raw_files.read_sales_files(spark, sales),
        "events": raw_files.read_line_files(spark, events),
        "logs": raw_files.read_line_files(spark, logs) if path_exists(spark, logs) else None,
    }
    return refresh_from_bronze(spark, zones, land_all(zones, sources) | {"clients": n_clients}, batch_id)


def clean_all_sources(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Run the cleaning job for one batch into a fresh zone root; counts per dataset."""
    zones = Zones(spark, fresh_folder(spark, "clean-all"))
    return clean_all(spark, landed_sources(spark, landed_locations(source_dir)), zones, batch_id)


def build_gold_tables(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """Clean one batch, then build all Gold tables from its Silver; rows per Gold table."""
    zones = Zones(spark, fresh_folder(spark, "build-gold"))
    clean_all(spark, landed_sources(spark, landed_locations(source_dir)), zones, batch_id)
    return build_gold(spark, zones)


def full_refresh_counts(spark: SparkSession, source_dir: str, batch_id: str = "b0") -> DataFrame:
    """One full refresh into a fresh zone root; rows written per zone and table."""
    return full_refresh(spark, landed_locations(source_dir), fresh_folder(spark, "full-refresh"), batch_id)


def land_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sales, event and log files in Bronze; rows landed per dataset and file."""
    zones = Zones(spark, fresh_folder(spark, "land-raw"))
    sources = {d: landing.read_landed(spark, source_dir, LANDED_TABLES[d]) for d in ["sales", "events", "logs"]}
    return bronze.land_raw_files(spark, sources, zones)


def cleaned_zones(spark: SparkSession, source_dir: str, batch_id: str, label: str) -> Zones:
    """A fresh zone root holding one cleaning run of ``batch_id``."""
    zones = Zones(spark, fresh_folder(spark, label))
    clean_all(spark, landed_sources(spark, landed_locations(source_dir)), zones, batch_id)
    return zones


def _count_sql(sql: str) -> str:
    return "(SELECT count(*) FROM (" + sql + ") x)"


def _valid_count(judged: str) -> str:
    return "(SELECT count(*) FROM (" + judged + ") j WHERE len(failed_rules) = 0)"


def _rejected_count(judged: str) -> str:
    return "(SELECT count(*) FROM (" + judged + ") j WHERE len(failed_rules) > 0)"


_JUDGED = {
    "sales": sales_plan.JUDGED_SALES_SQL,
    "events": events_plan.JUDGED_EVENTS_SQL,
    "logs": logs_plan.JUDGED_LOGS_SQL,
}
_INPUT = {"sales": "sale_records", "events": "event_lines", "logs": "log_lines", "clients": "client_master"}

# Rows in, valid and quarantined per dataset for one cleaning run.
CLEAN_ALL_SOURCES_SQL = " UNION ALL ".join(
    [
        f"SELECT '{d}' AS dataset, (SELECT count(*) FROM {_INPUT[d]}) AS n_input, {_valid_count(j)} AS n_valid, "
        f"{_rejected_count(j)} AS n_quarantined"
        for d, j in _JUDGED.items()
    ]
    + [
        "SELECT 'clients', (SELECT count(*) FROM client_master), (SELECT count(*) FROM client_master), "
        "CAST(0 AS BIGINT)"
    ]
)

_GOLD_SQL = {
    "revenue_by_product": gold.REVENUE_BY_PRODUCT_SQL,
    "revenue_by_country": gold.REVENUE_BY_COUNTRY_SQL,
    "daily_sales": gold.DAILY_SALES_SQL,
    "log_level_counts": gold.LOG_LEVEL_COUNTS_SQL,
}

# Rows written per Gold table.
BUILD_GOLD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_count_sql(_GOLD_SQL[t])} AS n_rows" for t in GOLD_TABLES
)

# Rows written per zone and table in one full refresh.
FULL_REFRESH_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS zone, '{d}' AS table_name, (SELECT count(*) FROM {_INPUT[d]}) AS n_rows" for d in DATASETS]
    + [f"SELECT 'silver', '{d}', {_valid_count(j)}" for d, j in _JUDGED.items()]
    + ["SELECT 'silver', 'clients', (SELECT count(*) FROM client_master)"]
    + [f"SELECT 'quarantine', '{d}', {_rejected_count(j)}" for d, j in _JUDGED.items()]
    + [f"SELECT 'gold', '{t}', {_count_sql(_GOLD_SQL[t])}" for t in GOLD_TABLES]
)

# Rows landed per dataset and source file.
LAND_RAW_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, src_file, count(*) AS n_rows FROM {_INPUT[d]} GROUP BY src_file"
    for d in ["sales", "events", "logs"]
)


def main(argv: list[str] | None = None) -> int:
    """Command line: one full refresh; prints rows written per table, exit status 1 on failure."""
    from silverline.session import build_session

    p = argparse.ArgumentParser(description="Land, clean and aggregate one batch.")
    p.add_argument("--source-dir", help="folder holding all landed tables; or name each one:")
    for dataset in DATASETS:
        p.add_argument(f"--{dataset}", help=f"location of the {dataset}")
    p.add_argument("--raw-files", action="store_true", help="the locations hold CSV, JSON Lines and log files; clients are taken from Bronze")
    p.add_argument("--root", required=True, help="zone root for Bronze, Silver, Quarantine and Gold")
    p.add_argument("--batch-id", required=True)
    a = p.parse_args(argv)
    named = {dataset: getattr(a, dataset) for dataset in DATASETS if getattr(a, dataset)}
    locations = named if a.raw_files else (landed_locations(a.source_dir) if a.source_dir else {}) | named
    absent = set(DATASETS[:3] if a.raw_files else DATASETS) - set(locations)
    if absent:
        p.error(f"no location for {', '.join(sorted(absent))}")
    spark = build_session("silverline-full-refresh")
    try:
        if a.raw_files:
            counts = refresh_from_files(spark, locations["sales"], locations["events"], locations["logs"], a.root, a.batch_id)
        else:
            counts = full_refresh(spark, locations, a.root, a.batch_id)
        counts.show(50, truncate=False)
        return 0
    except Exception as err:  # a failed stage stops the run with a non-zero status
        print(f"full refresh failed: {type(err).__name__}: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
