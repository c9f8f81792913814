"""Zone tables: Bronze, Silver, Quarantine and Gold folders of Parquet.

Tables are addressed as ``<root>/<zone>/<name>`` on any Hadoop filesystem.
Zone tables are replaced on every write.  Quarantine tables instead keep one
``batch_id=<id>`` folder per batch: a new batch adds a folder, and a retried
batch overwrites only its own folder (explicitly, so that a retry with no
rejects still empties it).  Writes report the rows written through an
``Observation`` on the write itself, so counting costs no second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
GOLD = "gold"


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("n", 0) or 0)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``, on any filesystem that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


class Zones:
    """The zone folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, zone: str, name: str) -> str:
        """Folder of table ``name`` in ``zone``."""
        return f"{self.root}/{zone}/{name}"

    def write(self, df: DataFrame, zone: str, name: str, partition_by: list[str] | None = None) -> int:
        """Replace table ``zone/name`` with ``df``; return the rows written."""
        return write_counted(df, self.path(zone, name), partition_by)

    def write_batch(self, df: DataFrame, zone: str, name: str, batch_id: str) -> int:
        """Replace only batch ``batch_id`` of table ``zone/name``; return the rows written."""
        target = f"{self.path(zone, name)}/batch_id={batch_id}"
        return write_counted(df.drop("batch_id"), target)

    def read(self, zone: str, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``zone/name``, with a declared schema when given."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(zone, name))

    def exists(self, zone: str, name: str) -> bool:
        """True if table ``zone/name`` has been written."""
        return path_exists(self.spark, self.path(zone, name))

    def read_or_empty(self, zone: str, name: str, schema: StructType) -> DataFrame:
        """Read a table, treating a missing table as an empty one; other errors propagate."""
        return self.read(zone, name, schema) if self.exists(zone, name) else self.spark.createDataFrame([], schema)

    def read_batches(self, zone: str, name: str, schema: StructType) -> DataFrame:
        """All batches of a batch-keyed table; ``schema`` must end with ``batch_id`` STRING."""
        return self.read_or_empty(zone, name, schema)

    def read_batch(self, zone: str, name: str, schema: StructType, batch_id: str) -> DataFrame:
        """The rows of one batch of a batch-keyed table."""
        return self.read_batches(zone, name, schema).where(F.col("batch_id") == batch_id)


def with_batch_column(schema: StructType) -> StructType:
    """``schema`` with a trailing ``batch_id`` STRING, as stored by :meth:`Zones.write_batch`."""
    if "batch_id" in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField("batch_id", StringType(), True)])
