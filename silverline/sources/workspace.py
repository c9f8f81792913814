"""Scratch space for jobs that write intermediate or round-trip tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or set with ``SparkContext.setCheckpointDir``); every run takes a fresh,
uniquely named folder under it, so concurrent or repeated runs never touch
each other's files.  A local session without a checkpoint folder (a test
session) gets a private temporary one; on a cluster a missing setting is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="silverline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``label``."""
    return f"{checkpoint_root(spark)}/silverline/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage of a frame that several branches of a plan read, so the
    source is scanned and parsed once instead of once per branch, and a lost
    executor recomputes from the written table rather than from raw input.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
