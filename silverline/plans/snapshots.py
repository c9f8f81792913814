"""The history of the clients table, from its dated snapshots.

A snapshot may list a client more than once; the row loaded last counts.
Values are compared exactly: case and spaces matter, and NULL equals NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from silverline.plans.clients import SCHEMA
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder
from silverline.sources.zones import SILVER, Zones

VALUES = ["name", "country", "segment"]
HISTORY_SCHEMA = StructType([*SCHEMA.fields, StructField("valid_from", DateType()), StructField("valid_to", DateType())])


def listed_clients(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot day and client: ``snapshot_date``, ``client_id`` and the values in ``listed``."""
    last = F.max(F.struct("snapshot_row", *VALUES)).alias("last")
    return snapshots.groupBy("snapshot_date", "client_id").agg(last).select("snapshot_date", "client_id", F.struct(*(F.col(f"last.{c}").alias(c) for c in VALUES)).alias("listed"))


def snapshot_days(snapshots: DataFrame) -> DataFrame:
    """The days with a snapshot: ``snapshot_date``, its place ``day_no`` and the ``next_date``, NULL for the last.

    One row per day, so the table stays small enough to be broadcast.
    """
    days = snapshots.agg(F.array_sort(F.collect_set("snapshot_date")).alias("days"))
    return days.select("days", F.posexplode("days").alias("day_no", "snapshot_date")).select("snapshot_date", "day_no", F.get("days", F.col("day_no") + 1).alias("next_date"))


def client_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version of a client, with the period in which it held.

    A version is a longest run of successive snapshot days that list the client
    with the same values.  ``valid_to`` is the snapshot day after its last one,
    NULL if it lasts to the final snapshot.
    """
    dated = listed_clients(snapshots).join(snapshot_days(snapshots), "snapshot_date")
    in_order = Window.partitionBy("client_id").orderBy("day_no")
    before = F.lag(F.struct("day_no", "listed")).over(in_order)
    goes_on = (before["day_no"] == F.col("day_no") - 1) & before["listed"].eqNullSafe(F.col("listed"))
    numbered = dated.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("begins").over(in_order))
    last = F.max_by("next_date", "day_no").alias("valid_to")
    versions = numbered.groupBy("client_id", "version").agg(F.any_value("listed").alias("listed"), F.min("snapshot_date").alias("valid_from"), last)
    return versions.select("client_id", "listed.*", "valid_from", "valid_to")


def client_changes(snapshots: DataFrame) -> DataFrame:
    """Clients added, removed or changed from each snapshot day to the next, with old and new values.

    Every listing is the new side of its own day and the old side of the next
    one, so both sides meet in one grouping.
    """
    dated = listed_clients(snapshots).join(snapshot_days(snapshots), "snapshot_date")
    nothing = F.lit(None).cast("struct<name:string,country:string,segment:string>")
    sides = F.inline(
        F.array(
            F.struct(F.col("snapshot_date").alias("later_date"), nothing.alias("old"), F.col("listed").alias("new")),
            F.struct(F.col("next_date").alias("later_date"), F.col("listed").alias("old"), nothing.alias("new")),
        )
    )
    first = dated.select(F.min("snapshot_date").alias("first_date"))
    rows = dated.select("client_id", sides).where("later_date IS NOT NULL")
    met = rows.groupBy("later_date", "client_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differ = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in VALUES]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    columns = F.when(both, F.array_compact(F.array(*differ))).otherwise(F.array().cast("array<string>"))
    found = met.where(F.col("later_date") > first.scalar()).where(~F.col("old").eqNullSafe(F.col("new")))
    return found.select(
        F.col("later_date").alias("snapshot_date"), "client_id", change.alias("change"), columns.alias("changed_columns"), *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in VALUES)
    )


def client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every client's versions as the Silver table ``client_history`` and read it back."""
    zones = Zones(spark, fresh_folder(spark, "client-history"))
    zones.write(client_versions(landing.read_client_snapshots(spark, source_dir)), SILVER, "client_history")
    return zones.read(SILVER, "client_history", HISTORY_SCHEMA)


def client_master_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients added, removed or changed between successive snapshots."""
    return client_changes(landing.read_client_snapshots(spark, source_dir))


# The listing of each client and snapshot day, with the number of the day.
LISTED_SQL = """
SELECT l.*, d.day_no, d.next_date
FROM (SELECT * FROM client_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_date, client_id ORDER BY snapshot_row DESC) = 1) l
JOIN (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
      FROM (SELECT DISTINCT snapshot_date FROM client_snapshots)) d USING (snapshot_date)
"""

# Runs of equal listings: within one, the day's number minus the row's number stays the same.
CLIENT_HISTORY_SQL = f"""
SELECT client_id, name, country, segment, min(snapshot_date) AS valid_from, max_by(coalesce(next_date, DATE '9999-01-01'), day_no) AS valid_to
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY client_id, name, country, segment ORDER BY day_no) AS run FROM ({LISTED_SQL}))
GROUP BY client_id, name, country, segment, run
"""
CLIENT_HISTORY_SQL = f"SELECT * REPLACE (nullif(valid_to, DATE '9999-01-01') AS valid_to) FROM ({CLIENT_HISTORY_SQL})"

# A full outer join of each snapshot day with the one before.
CLIENT_MASTER_CHANGES_SQL = f"""
WITH l AS ({LISTED_SQL}), j AS (
  SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date, coalesce(n.client_id, o.client_id) AS client_id,
    CASE WHEN o.client_id IS NULL THEN 'added' WHEN n.client_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN o.client_id IS NULL OR n.client_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END, CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
      CASE WHEN o.segment IS DISTINCT FROM n.segment THEN 'segment' END], lambda x: x IS NOT NULL) END AS changed_columns,
    o.name AS old_name, o.country AS old_country, o.segment AS old_segment, n.name AS new_name, n.country AS new_country, n.segment AS new_segment
  FROM (SELECT * FROM l WHERE next_date IS NOT NULL) o FULL JOIN (SELECT * FROM l WHERE day_no > 1) n
    ON o.client_id = n.client_id AND o.next_date = n.snapshot_date)
SELECT * FROM j WHERE change <> 'changed' OR len(changed_columns) > 0
"""
