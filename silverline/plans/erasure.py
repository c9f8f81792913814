"""Erase what is held about clients that the shop database has deleted.

Spark cannot replace a table while reading it, and a table that is half replaced
must not be lost.  So the rows to keep are first written to a folder of the
erasure, for all tables; only then are the tables replaced from there.  An
erasure that stopped is done again under the same name and goes on from what it
had written.  In the end its copies are emptied, so that no row outlives a later
erasure in them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.functions.parsing import parse_whole
from silverline.plans import clients as clients_plan
from silverline.plans import refresh
from silverline.plans import sales as sales_plan
from silverline.sources import bronze, landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import BRONZE, QUARANTINE, SILVER, Zones

SNAPSHOTS = "client_snapshots"
REPORT_SCHEMA = StructType().add("zone", "string").add("table_name", "string").add("n_removed", "long").add("n_left", "long")


@dataclasses.dataclass(frozen=True)
class Held:
    """A table with rows about clients, and how to read the client's id in it."""

    zone: str
    name: str
    client_id: Column
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()


def held_tables(zones: Zones) -> list[Held]:
    """The tables under a zone root that hold rows about clients by their id."""
    written, typed = parse_whole(F.col("client_id"), "bigint"), F.col("client_id")
    tables = [
        Held(BRONZE, "sales", written),
        Held(BRONZE, SNAPSHOTS, typed),
        Held(SILVER, "sales", typed, sales_plan.SILVER_SCHEMA),
        Held(QUARANTINE, "sales", written, sales_plan.QUARANTINE_SCHEMA, ("batch_id",)),
    ]
    if zones.exists(SILVER, sales_plan.RECOVERED):
        tables.append(Held(SILVER, sales_plan.RECOVERED, typed, sales_plan.RECOVERED_SCHEMA, ("batch_id",)))
    return tables


def former_clients(zones: Zones) -> DataFrame:
    """The ids of clients that some snapshot has and the clients table lacks."""
    return zones.read(BRONZE, SNAPSHOTS).select("client_id").distinct().join(zones.read(BRONZE, "clients"), "client_id", "left_anti")


def erase(zones: Zones, name: str) -> DataFrame:
    """Remove all rows about former clients under a zone root, then build Gold again; rows removed and left per table.

    ``name`` names the erasure.  One that has finished is not done again, but
    reported again.  Rows without a readable client id stay.  Nothing may be
    landed between a stop and the next attempt.
    """
    spark, own = zones.spark, Zones(zones.spark, f"{zones.root}/erasures/{name}")
    report = lambda step: own.read_or_empty("report", step, REPORT_SCHEMA)
    tables = held_tables(zones)
    if report("finished").isEmpty():
        if report("copied").isEmpty():
            own.write(spark.createDataFrame(_copy_kept(zones, own, tables), REPORT_SCHEMA), "report", "copied")
        for table in tables:
            schema = table.schema or own.read(table.zone, table.name).schema
            zones.write(own.read(table.zone, table.name, schema), table.zone, table.name, list(table.partition_by))
        refresh.build_gold(spark, zones)
        own.write(report("copied"), "report", "finished")
    for table in tables:
        own.write(spark.createDataFrame([], "client_id long"), table.zone, table.name)
    return report("finished")


def _copy_kept(zones: Zones, own: Zones, tables: list[Held]) -> list[tuple[str, str, int, int]]:
    """Copy the rows that stay to ``own``; zone, table, rows removed and left."""
    former = former_clients(zones).select(F.col("client_id").alias("_former"))
    counts = []
    for table in tables:
        rows = zones.read(table.zone, table.name, table.schema)
        n_left = own.write(rows.join(former, table.client_id == F.col("_former"), "left_anti"), table.zone, table.name, list(table.partition_by))
        counts.append((table.zone, table.name, rows.count() - n_left, n_left))
    return counts


def zones_with_history(spark: SparkSession, source_dir: str, root: str, batch_id: str = "b0") -> Zones:
    """A zone root with the landed sales, clients and client snapshots, and the cleaned sales."""
    zones = Zones(spark, root)
    sources = {"sales": landing.read_sales(spark, source_dir), "clients": landing.read_clients(spark, source_dir), SNAPSHOTS: landing.read_client_snapshots(spark, source_dir)}
    for name, rows in sources.items():
        bronze.land(zones, name, rows)
    sales_plan.clean_sales(zones.read(BRONZE, "sales"), zones, batch_id)
    clients_plan.clean_clients(zones.read(BRONZE, "clients"), zones)
    return zones


def erase_former_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and clean the sales, then erase the clients that the shop database no longer has."""
    return erase(zones_with_history(spark, source_dir, fresh_folder(spark, "erasure")), "former-clients")


_SALES = f"SELECT v_client_id AS client_id, len(failed_rules) = 0 AS is_valid FROM ({sales_plan.JUDGED_SALES_SQL}) j"

# Rows of each table with and without the clients that only old snapshots have.
ERASE_FORMER_CLIENTS_SQL = f"""
WITH sales AS ({_SALES}),
held AS (
  SELECT 'bronze' AS zone, 'sales' AS table_name, client_id FROM sales
  UNION ALL SELECT 'bronze', 'client_snapshots', client_id FROM client_snapshots
  UNION ALL SELECT CASE WHEN is_valid THEN 'silver' ELSE 'quarantine' END, 'sales', client_id FROM sales),
former AS (SELECT client_id FROM client_snapshots EXCEPT SELECT client_id FROM client_master)
SELECT zone, table_name, count(f.client_id) AS n_removed, count(*) - count(f.client_id) AS n_left
FROM held h LEFT JOIN former f ON h.client_id = f.client_id GROUP BY ALL
"""
