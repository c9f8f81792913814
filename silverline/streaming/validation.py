"""Continuous validation: the cleaning rules applied to landing files as they arrive.

Each micro-batch is judged like a batch run and written as two outputs:
its quarantine rows under ``quarantine/<dataset>/batch_id=mb-<epoch>`` and
its valid rows under ``silver/<dataset>/epoch=<epoch>``, the quarantine
first.  A replayed micro-batch replaces both folders, so once every landed
file has been processed the outputs equal one batch cleaning run, whatever
the micro-batch boundaries and however often the stream was restarted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.sources.zones import QUARANTINE, Zones
from silverline.streaming.io import foreach_epoch, landed_stream, read_epochs, write_epoch

LINE_SCHEMA = StructType(
    [StructField("line", StringType()), StructField("src_file", StringType()), StructField("landed_at", TimestampType())]
)


@dataclass(frozen=True)
class Dataset:
    raw_schema: StructType
    judge: object
    silver: object
    quarantine: object
    silver_schema: StructType
    quarantine_schema: StructType


DATASETS = {
    "sales": Dataset(
        sales_plan.RAW_SCHEMA,
        sales_plan.judge_sales,
        sales_plan.silver_from_judged,
        sales_plan.quarantine_from_judged,
        sales_plan.SILVER_SCHEMA,
        sales_plan.QUARANTINE_SCHEMA,
    ),
    "events": Dataset(
        LINE_SCHEMA,
        events_plan.judge_events,
        events_plan.silver_from_judged,
        events_plan.quarantine_from_judged,
        events_plan.SILVER_SCHEMA,
        events_plan.QUARANTINE_SCHEMA,
    ),
    "logs": Dataset(
        LINE_SCHEMA,
        logs_plan.judge_logs,
        logs_plan.silver_from_judged,
        logs_plan.quarantine_from_judged,
        logs_plan.SILVER_SCHEMA,
        logs_plan.QUARANTINE_SCHEMA,
    ),
}


def micro_batch_id(epoch_id: int) -> str:
    """The quarantine batch id of a micro-batch."""
    return f"mb-{epoch_id:08d}"


def start_validation(
    spark: SparkSession,
    dataset: str,
    landing_path: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start validating ``dataset`` files landing in ``landing_path`` into ``out_root``."""
    d = DATASETS[dataset]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        # A micro-batch is bounded by the trigger, so it is kept for its two writes.
        judged = d.judge(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            zones = Zones(batch.sparkSession, out_root)
            batch_id = micro_batch_id(epoch_id)
            zones.write_batch(d.quarantine(judged, batch_id), QUARANTINE, dataset, batch_id)
            write_epoch(d.silver(judged), f"{out_root}/silver/{dataset}", epoch_id)
        finally:
            judged.unpersist()

    stream = landed_stream(spark, landing_path, d.raw_schema, max_files_per_trigger)
    return foreach_epoch(stream, sink, checkpoint, "append", available_now)


def validated_silver(spark: SparkSession, dataset: str, out_root: str) -> DataFrame:
    """The valid rows written so far by the validation stream of ``dataset``."""
    d = DATASETS[dataset]
    return read_epochs(spark, f"{out_root}/silver/{dataset}", d.silver_schema).select(*d.silver_schema.fieldNames())


def validated_quarantine(spark: SparkSession, dataset: str, out_root: str) -> DataFrame:
    """The quarantined rows written so far, each with the micro-batch that wrote it."""
    d = DATASETS[dataset]
    return Zones(spark, out_root).read_batches(QUARANTINE, dataset, d.quarantine_schema)


def validate_landed(
    spark: SparkSession, dataset: str, landing_path: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file landed so far, then return the valid rows written."""
    q = start_validation(spark, dataset, landing_path, out_root, checkpoint, max_files_per_trigger, True)
    q.awaitTermination()
    return validated_silver(spark, dataset, out_root)


def main(argv: list[str] | None = None) -> int:
    """Command line: validate one dataset's landing folder continuously, or once with --available-now."""
    import argparse
    import sys

    from silverline.session import build_session

    p = argparse.ArgumentParser(description="Validate landing files of one dataset as they arrive.")
    p.add_argument("--dataset", required=True, choices=sorted(DATASETS))
    p.add_argument("--landing", required=True, help="folder where Parquet files of landed rows arrive")
    p.add_argument("--out", required=True, help="zone root for the Silver and quarantine outputs")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    a = p.parse_args(argv)
    spark = build_session(f"silverline-validate-{a.dataset}")
    try:
        q = start_validation(
            spark, a.dataset, a.landing, a.out, a.checkpoint, a.max_files_per_trigger, available_now=a.available_now
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return 0
    except Exception as err:  # a failed stream stops with a non-zero status
        print(f"validation stream failed: {type(err).__name__}: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
