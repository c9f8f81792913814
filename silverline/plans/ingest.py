"""Snapshotting the shop database's clients table into Bronze.

The snapshot job takes the clients as a DataFrame, so the same code serves a
JDBC read (:func:`silverline.sources.jdbc.read_jdbc`) or any other source.
It writes Bronze once, counting rows with an observation on that write (no
second read of the database), and reports the count and a preview ordered
by client id.  Failures propagate; :func:`main` turns them into exit status 1.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from silverline.plans import clients as clients_plan
from silverline.sources import landing
from silverline.sources.jdbc import read_jdbc
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import BRONZE, Zones

COUNT_SCHEMA = StructType([StructField("n_rows", LongType())])


def snapshot_clients(clients: DataFrame, zones: Zones, preview_rows: int = 20) -> tuple[int, DataFrame]:
    """Replace Bronze clients with ``clients``; return the rows written and a preview."""
    n = zones.write(clients.select(*clients_plan.COLUMNS), BRONZE, "clients")
    written = zones.read(BRONZE, "clients", clients_plan.SCHEMA)
    return n, written.orderBy(F.asc_nulls_last("client_id")).limit(preview_rows)


def snapshot_clients_jdbc(
    spark: SparkSession, url: str, table: str, zones: Zones, options: dict | None = None, **partitioning
) -> tuple[int, DataFrame]:
    """Snapshot a clients table over JDBC into Bronze; see :func:`read_jdbc` for partitioning."""
    return snapshot_clients(read_jdbc(spark, url, table, options, **partitioning), zones)


def ingest_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows ingested by a snapshot of the clients table into a fresh Bronze zone."""
    zones = Zones(spark, fresh_folder(spark, "ingest"))
    n, _ = snapshot_clients(landing.read_clients(spark, source_dir), zones)
    return spark.createDataFrame([(n,)], COUNT_SCHEMA)


def main(argv: list[str] | None = None) -> int:
    """Command line: snapshot a clients table over JDBC; exit status 1 on any failure."""
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--url", required=True)
    p.add_argument("--table", default="clients")
    p.add_argument("--root", required=True, help="zone root")
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--driver")
    p.add_argument("--partition-column")
    p.add_argument("--lower-bound", type=int)
    p.add_argument("--upper-bound", type=int)
    p.add_argument("--num-partitions", type=int)
    a = p.parse_args(argv)
    from silverline.session import build_session

    spark = build_session("silverline-clients-snapshot")
    try:
        options = {k: v for k, v in {"user": a.user, "password": a.password, "driver": a.driver}.items() if v}
        part = {}
        if a.partition_column:
            part = dict(
                partition_column=a.partition_column,
                lower_bound=a.lower_bound,
                upper_bound=a.upper_bound,
                num_partitions=a.num_partitions,
            )
        n, preview = snapshot_clients_jdbc(spark, a.url, a.table, Zones(spark, a.root), options, **part)
        print(f"{n} client rows written to Bronze")
        preview.show(truncate=False)
        return 0
    except Exception as err:  # the snapshot must fail loudly with a non-zero status
        print(f"clients snapshot failed: {type(err).__name__}: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


# Rows ingested from the clients table.
INGEST_COUNT_SQL = "SELECT count(*) AS n_rows FROM client_master"

if __name__ == "__main__":
    sys.exit(main())
