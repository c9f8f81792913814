"""Landing source content in the Bronze zone, unchanged.

Bronze keeps every landed row as delivered, with its source file name, so
later stages can always be re-run from Bronze.  Each dataset's Bronze copy
is replaced as a whole on every landing, so landing the same input twice
leaves a single copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources.zones import BRONZE, Zones


def land(zones: Zones, dataset: str, df: DataFrame) -> int:
    """Replace the Bronze copy of ``dataset`` with ``df``; return the rows landed."""
    return zones.write(df, BRONZE, dataset)


def rows_per_file(zones: Zones, dataset: str) -> DataFrame:
    """Rows landed per source file of a dataset, read back from Bronze."""
    return (
        zones.read(BRONZE, dataset)
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(dataset).alias("dataset"), "src_file", "n_rows")
    )


def land_raw_files(spark: SparkSession, sources: dict[str, DataFrame], zones: Zones) -> DataFrame:
    """Land each dataset of ``sources`` (name to landed rows) and report rows per file."""
    out = None
    for dataset, df in sources.items():
        land(zones, dataset, df)
        per_file = rows_per_file(zones, dataset)
        out = per_file if out is None else out.unionByName(per_file)
    return out
