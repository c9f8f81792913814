"""A SparkSession configured the way the jobs expect to run.

Adaptive execution re-plans joins and shuffle sizes from measured sizes,
coalesces small shuffle partitions and splits skewed ones; the session
time zone is UTC so that displayed instants match the UTC landing times.
Jobs read ``spark.checkpoint.dir`` for scratch tables; on a cluster point it
at shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    # No web UI by default; pass {"spark.ui.enabled": "true"} in ``conf`` to get one.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "silverline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS`, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
