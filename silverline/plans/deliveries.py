"""Sales kept up to date delivery by delivery, without reading earlier deliveries again.

The sales files of one UTC landing day are a delivery.  Merging one changes
five tables of one :class:`RunStore` together:

* ``versions``    the latest valid version of every transaction
* ``quarantine``  the invalid rows of every landing day
* ``figures``     revenue and number of sales per product, client and day
* ``feed``        what each landing day changed, for systems that follow the sales
* ``days``        which landing days are merged, and how many rows each had

A correction takes the revenue of the version that it replaces out of its
groups and puts its own in.  Small deliveries share a write: of at most
``rows_per_run`` rows, or a few times as many as the store has merged already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from silverline.functions.times import DAY_US, instant_micros
from silverline.operators.quality import FAILED_RULES, is_valid
from silverline.operators.runs import Run, RunStore, Table
from silverline.operators.upsert import latest_per_key, version
from silverline.plans import clients as clients_plan
from silverline.plans import sales as sales_plan
from silverline.plans.gold import MONEY, money_sum
from silverline.sources import landing
from silverline.sources.workspace import fresh_folder, materialize
from silverline.sources.zones import GOLD, Zones

KEY = "transaction_id"
UPSERT_SCHEMA = StructType([*sales_plan.SILVER_SCHEMA.fields, StructField("landed_at", TimestampType())])
VERSIONS_SCHEMA = StructType([*UPSERT_SCHEMA.fields, StructField("src_file", StringType())])
#: What makes a version the later one, from the most to the least important.
VERSION_ORDER = ["landed_at", "src_file", "total", "quantity", "product", "sale_date", "client_id"]
QUARANTINE_SCHEMA = StructType([*sales_plan.QUARANTINE_SCHEMA.fields, StructField("landed_day", DateType())])
FIGURES_SCHEMA = StructType().add("grouping", "string").add("group_key", "string").add("revenue", MONEY).add("n_sales", "long")
#: What a change in the feed may consist of.
FEED_VALUES = ["sale_date", "client_id", "product", "price", "quantity", "total"]
FEED_SCHEMA = StructType(
    [
        StructField("landed_day", DateType()),
        sales_plan.SILVER_SCHEMA[KEY],
        StructField("change", StringType()),
        *(sales_plan.SILVER_SCHEMA[c] for c in FEED_VALUES),
        *(StructField(f"old_{c}", sales_plan.SILVER_SCHEMA[c].dataType) for c in FEED_VALUES),
    ]
)
DAYS_SCHEMA = StructType().add("day", "date").add("n_rows", "long")
#: How many times the rows merged so far a run may merge.
GROWTH = 4


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per transaction id, the latest version."""
    return latest_per_key(rows, KEY, VERSION_ORDER, VERSIONS_SCHEMA.fieldNames())


def latest_of_each_day(rows: DataFrame) -> DataFrame:
    """The rows of each landing day as of the last run that read it."""
    last = rows.groupBy("landed_day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["landed_day", "batch_id"], "left_semi")


def _added_up(rows: DataFrame) -> DataFrame:
    """The figures of each group; groups left without sales and revenue disappear."""
    sums = rows.groupBy("grouping", "group_key").agg(money_sum("revenue").alias("revenue"), F.sum("n_sales").alias("n_sales"))
    return sums.where("n_sales <> 0 OR revenue <> 0")


def _rows_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.max("n_rows").alias("n_rows"))


def sales_store(spark: SparkSession, path: str) -> RunStore:
    """The store at ``path``; an absent one is empty."""
    return RunStore(
        spark,
        path,
        {
            "versions": Table(VERSIONS_SCHEMA, latest_versions),
            "quarantine": Table(QUARANTINE_SCHEMA, latest_of_each_day),
            "figures": Table(FIGURES_SCHEMA, _added_up),
            "feed": Table(FEED_SCHEMA, lambda rows: rows),
            "days": Table(DAYS_SCHEMA, _rows_per_day),
        },
    )


def landing_day(c: str = "landed_at"):
    """The UTC calendar day of a landing instant."""
    return F.date_from_unix_date(F.floor(instant_micros(F.col(c)) / F.lit(DAY_US)).cast("int"))


def figures(sales: DataFrame) -> DataFrame:
    """Revenue and sales per product, client and day; each row counts ``sign`` times."""
    groups = {"product": F.col("product"), "client": F.col("client_id").cast("string"), "day": F.col("sale_date").cast("string")}
    keys = F.inline(F.array(*(F.struct(F.lit(name).alias("grouping"), key.alias("group_key")) for name, key in groups.items())))
    counted = sales.select(keys, (F.col("total") * F.col("sign")).alias("revenue"), F.col("sign").cast("long").alias("n_sales"))
    return _added_up(counted)


def changed_figures(feed: DataFrame) -> DataFrame:
    """What the changes in ``feed`` add to the figures: new values are counted, old ones taken out."""
    counted = ["sale_date", "client_id", "product", "total"]
    new = F.struct(F.lit(1).alias("sign"), *counted)
    old = F.struct(F.lit(-1).alias("sign"), *(F.col(f"old_{c}").alias(c) for c in counted))
    return figures(feed.select(F.inline(F.when(F.col("change") == "updated", F.array(new, old)).otherwise(F.array(new)))))


def latest_per_day(rows: DataFrame) -> DataFrame:
    """One row per transaction id and landing day, the latest version that landed on it."""
    whole = version(KEY, VERSION_ORDER, VERSIONS_SCHEMA.fieldNames())
    best = rows.where(F.col(KEY).isNotNull()).groupBy(KEY, landing_day().alias("landed_day")).agg(F.max(whole).alias("v"))
    return best.select(KEY, "v.*")


def changes_by_day(stored: DataFrame, daily: DataFrame) -> DataFrame:
    """The transactions that each landing day of ``daily`` added or changed, with old and new values.

    ``daily`` has one version per transaction and day, ``stored`` any number.
    A version counts only if it is later than all ``stored`` ones and has other
    values than the one before.
    """
    whole = version(KEY, VERSION_ORDER, VERSIONS_SCHEMA.fieldNames()).alias("v")
    known = stored.join(daily.select(KEY), KEY, "left_semi").select(KEY, F.lit(None).cast("date").alias("landed_day"), whole)
    in_order = Window.partitionBy(KEY).orderBy(F.col("v"), F.col("landed_day").desc_nulls_last())
    values = lambda row: F.struct(*(row[c].alias(c) for c in FEED_VALUES))
    steps = known.unionByName(daily.select(KEY, landing_day().alias("landed_day"), whole)).select(KEY, "landed_day", values(F.col("v")).alias("new"), F.lag(values(F.col("v"))).over(in_order).alias("old"), F.max(F.col("landed_day").isNull()).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("is_older"))
    changed = steps.where("landed_day IS NOT NULL AND NOT coalesce(is_older, false)").where(~F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change")
    return changed.select("landed_day", KEY, change, "new.*", *(F.col(f"old.{c}").alias(f"old_{c}") for c in FEED_VALUES))


def _shared_runs(days: dict[dt.date, int], rows_per_run: int, n_merged: int = 0) -> list[list[dt.date]]:
    """Successive days in groups of at most ``rows_per_run`` rows, or ``GROWTH`` times what is merged before them.

    Every run reads the stored versions, so runs of one size would read a
    growing store ever more often.  Runs that grow with the store read less
    than they merge.  A day with more rows than its group may have is alone.
    """
    groups: list[list[dt.date]] = []
    size = 0
    for day, n_rows in sorted(days.items()):
        if not groups or size + n_rows > max(rows_per_run, GROWTH * n_merged):
            groups.append([])
            n_merged += size
            size = 0
        groups[-1].append(day)
        size += n_rows
    return groups


def rows_landed_on(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The rows that landed on ``days``.

    The range reaches the Parquet statistics; the list leaves out days within it.
    """
    first, end = days[0], days[-1] + dt.timedelta(days=1)
    low, high = (F.timestamp_seconds(F.lit(int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp()))) for day in (first, end))
    return raw.where((F.col("landed_at") >= low) & (F.col("landed_at") < high) & landing_day().isin(days))


def merge_deliveries(spark: SparkSession, raw: DataFrame, path: str, rows_per_run: int = 1_000_000) -> RunStore:
    """Merge the landed sales that the store at ``path`` lacks, landing days in order.

    A landing day is read if no committed run has merged it, or if it has more
    rows than then: files that came late complete it.  Of earlier days only the
    landing times are counted.  A stopped call resumes after the last committed
    run.  The result does not depend on ``rows_per_run``.
    """
    store = sales_store(spark, path)
    done = {row.day: row.n_rows for row in store.read("days").collect()}
    landed = {row.day: row["count"] for row in raw.groupBy(landing_day().alias("day")).count().collect()}
    new = {day: n_rows for day, n_rows in landed.items() if day and n_rows > done.get(day, 0)}
    for days in _shared_runs(new, rows_per_run, sum(done.values())):
        merge_days(store, store.next_run(), raw, {day: new[day] for day in days})
    store.compact()
    return store


def merge_days(store: RunStore, run: Run, raw: DataFrame, days: dict[dt.date, int]) -> None:
    """Merge the rows of some landing days, given with their number of rows, as one run."""
    judged = sales_plan.judge_sales(rows_landed_on(raw, list(days)))
    # Both kinds of rows come from one pass over the text fields, each with its own columns only.
    valid = F.when(is_valid(), F.struct(*sales_plan.silver_columns(), "landed_at", "src_file")).alias("valid")
    rejected = F.when(~is_valid(), F.struct(*sales_plan.RAW_SCHEMA.fieldNames(), FAILED_RULES)).alias("rejected")
    sorted_out = materialize(judged.select(valid, rejected), "judged-sales")
    valid, rejected = (sorted_out.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in ("valid", "rejected"))
    n_rows = store.write(run, "quarantine", sales_plan.quarantine_from_judged(rejected, run.folder).withColumn("landed_day", landing_day()))
    n_rows += store.write(run, "versions", latest_per_day(valid))
    n_rows += store.write(run, "feed", changes_by_day(store.rows("versions"), store.rows("versions", [run])))
    n_rows += store.write(run, "figures", changed_figures(store.rows("feed", [run])))
    n_rows += store.write(run, "days", store.spark.createDataFrame(list(days.items()), DAYS_SCHEMA).coalesce(1))
    store.commit(run, n_rows)


def sales_upsert_by_id(spark: SparkSession, source_dir: str, rows_per_run: int = 1_000_000) -> DataFrame:
    """Merge all landed sales by landing day into a fresh store; latest valid version per id."""
    store = merge_deliveries(spark, landing.read_sales(spark, source_dir), fresh_folder(spark, "sales-upsert"), rows_per_run)
    return store.read("versions").select(*UPSERT_SCHEMA.fieldNames())


def sales_change_feed(spark: SparkSession, source_dir: str, rows_per_run: int = 1_000_000) -> DataFrame:
    """Merge all landed sales into a fresh store; what each landing day inserted or updated."""
    store = merge_deliveries(spark, landing.read_sales(spark, source_dir), fresh_folder(spark, "change-feed"), rows_per_run)
    return store.read("feed")


GOLD_SCHEMA = StructType().add("table_name", "string").add("group_key", "string").add("revenue", MONEY).add("n_sales", "long")


def gold_from_figures(store: RunStore, clients: DataFrame) -> DataFrame:
    """The sales Gold tables as the figures of a store give them, one row per table and group.

    Countries come from the clients as they are now, so a client that moved
    needs no sale to be read again.
    """
    now = store.read("figures").where("n_sales > 0")
    kept = now.where("grouping <> 'client'").select(
        F.when(F.col("grouping") == "product", "revenue_by_product").otherwise("daily_sales").alias("table_name"), "group_key", "revenue", "n_sales"
    )
    per_client = now.where("grouping = 'client'").select(F.col("group_key").cast("long").alias("client_id"), "revenue", "n_sales")
    joined = per_client.join(clients.select("client_id", "country"), "client_id").groupBy(F.col("country").alias("group_key"))
    per_country = joined.agg(money_sum("revenue").alias("revenue"), F.sum("n_sales").alias("n_sales"))
    return kept.unionByName(per_country.withColumn("table_name", F.lit("revenue_by_country")))


def refresh_gold(spark: SparkSession, raw: DataFrame, clients: DataFrame, root: str, rows_per_run: int = 1_000_000) -> DataFrame:
    """Merge new deliveries into the store under zone ``root`` and bring its Gold table ``sales_figures`` up to date."""
    store = merge_deliveries(spark, raw, f"{root}/silver/sales_store", rows_per_run)
    zones = Zones(spark, root)
    zones.write(gold_from_figures(store, clients), GOLD, "sales_figures")
    return zones.read(GOLD, "sales_figures", GOLD_SCHEMA)


def incremental_gold_refresh(spark: SparkSession, source_dir: str, rows_per_run: int = 1_000_000) -> DataFrame:
    """Bring a fresh store and its Gold table up to date from all deliveries so far."""
    root = fresh_folder(spark, "incremental-gold")
    return refresh_gold(spark, landing.read_sales(spark, source_dir), clients_plan.load_clients(spark, source_dir), root, rows_per_run)


# Latest valid version per transaction id.
SALES_UPSERT_BY_ID_SQL = (
    "SELECT transaction_id, sale_date, client_id, product, price, quantity, total, landed_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, src_file DESC, total DESC, "
    "quantity DESC, product DESC, sale_date DESC, client_id DESC) AS rn FROM ("
    "SELECT v_transaction_id AS transaction_id, CAST(v_sale_ts AS DATE) AS sale_date, v_client_id AS client_id, "
    "product, v_price AS price, v_quantity AS quantity, CAST(v_price * v_quantity AS DECIMAL(23,2)) AS total, "
    "landed_at, src_file FROM (" + sales_plan.JUDGED_SALES_SQL + ") j WHERE len(failed_rules) = 0) v "
    "WHERE transaction_id IS NOT NULL) r WHERE rn = 1"
)

# The last version per transaction and landing day, next to the one before.
SALES_CHANGE_FEED_SQL = (
    "SELECT landed_day, transaction_id, CASE WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS change, "
    + ", ".join(FEED_VALUES) + ", " + ", ".join(f"old.{c} AS old_{c}" for c in FEED_VALUES)
    + " FROM (SELECT *, lag(new) OVER (PARTITION BY transaction_id ORDER BY landed_day) AS old FROM (SELECT *, struct_pack("
    + ", ".join(f"{c} := {c}" for c in FEED_VALUES)
    + ") AS new FROM ("
    + SALES_UPSERT_BY_ID_SQL.replace("SELECT transaction_id,", "SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, transaction_id,", 1).replace(
        "PARTITION BY transaction_id", "PARTITION BY transaction_id, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)"
    )
    + "))) WHERE new IS DISTINCT FROM old"
)

# Revenue and sales per product, client country and day, rebuilt from the latest versions.
INCREMENTAL_GOLD_REFRESH_SQL = f"""
WITH s AS ({SALES_UPSERT_BY_ID_SQL}),
g AS (
  SELECT 'revenue_by_product' AS table_name, product AS group_key, total FROM s
  UNION ALL SELECT 'daily_sales', CAST(sale_date AS VARCHAR), total FROM s
  UNION ALL SELECT 'revenue_by_country', c.country, total FROM s JOIN client_master c ON s.client_id = c.client_id)
SELECT table_name, group_key, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS n_sales FROM g GROUP BY ALL
"""
