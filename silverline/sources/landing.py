"""The landed inputs: one Parquet table per source, as delivered.

``sale_records``, ``event_lines`` and ``log_lines`` hold source-file content
with the file name and its UTC arrival time; ``client_master`` is a snapshot
of the shop database's clients table, ``client_snapshots`` that table on
several days.  Nothing in them is cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "sale_records"
EVENTS = "event_lines"
LOGS = "log_lines"
CLIENTS = "client_master"
CLIENT_SNAPSHOTS = "client_snapshots"

SALE_FIELDS = ["transaction_id", "sale_date", "client_id", "product", "price", "quantity"]


def table_path(source_dir: str, name: str) -> str:
    """Path of landed table ``name`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed sales rows."""
    return read_landed(spark, source_dir, SALES)


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed event lines."""
    return read_landed(spark, source_dir, EVENTS)


def read_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed log lines."""
    return read_landed(spark, source_dir, LOGS)


def read_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clients snapshot."""
    return read_landed(spark, source_dir, CLIENTS)


def read_client_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated snapshots of the clients table."""
    return read_landed(spark, source_dir, CLIENT_SNAPSHOTS)
