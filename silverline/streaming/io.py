"""Stream sources and per-micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from silverline.sources.zones import path_exists


def landed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's output to ``path/epoch=<id>``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def run(stream_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream writer with its checkpoint; with ``available_now`` process what has landed, then stop."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def foreach_epoch(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append",
                  available_now: bool = True) -> StreamingQuery:
    """Run ``sink(batch_df, epoch_id)`` for every micro-batch of ``stream``."""
    return run(stream.writeStream.outputMode(output_mode).foreachBatch(sink), checkpoint, available_now)


def read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``epoch``; empty if none were written."""
    full = StructType(list(schema.fields) + [StructField("epoch", LongType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
