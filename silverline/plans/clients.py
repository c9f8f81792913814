"""Clients: the database snapshot promoted to Silver with no checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import SILVER, Zones

COLUMNS = ["client_id", "name", "country", "segment"]
SCHEMA = StructType(
    [
        StructField("client_id", LongType()),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("segment", StringType()),
    ]
)


def silver_clients(raw: DataFrame) -> DataFrame:
    """Clients unchanged: no trimming, case change or checks."""
    return raw.select(*COLUMNS)


def load_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver clients computed from the landed snapshot, without writing anything."""
    return silver_clients(landing.read_clients(spark, source_dir))


def clean_clients(raw: DataFrame, zones: Zones) -> dict:
    """Write Silver clients; the counts of a dataset that has no rules."""
    n = zones.write(silver_clients(raw), SILVER, "clients")
    return {"n_input": n, "n_valid": n, "n_quarantined": 0}


def clients_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote the clients snapshot into a fresh zone root and return the Silver table."""
    zones = Zones(spark, fresh_folder(spark, "clients-silver"))
    clean_clients(landing.read_clients(spark, source_dir), zones)
    return zones.read(SILVER, "clients", SCHEMA)


# Clients, unchanged.
CLIENTS_SILVER_SQL = "SELECT client_id, name, country, segment FROM client_master"
