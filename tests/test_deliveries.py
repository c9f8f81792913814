"""Sales merged delivery by delivery equal a rebuild, and corrections move their revenue."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from silverline.operators.runs import COMMIT_COLUMNS, Run
from silverline.plans import clients as clients_plan
from silverline.plans import deliveries
from silverline.plans import sales as sales_plan
from silverline.sources import landing
from tests.sqlcheck import assert_same

CASES = [
    ("sales_upsert_by_id", deliveries.sales_upsert_by_id, deliveries.SALES_UPSERT_BY_ID_SQL),
    ("incremental_gold_refresh", deliveries.incremental_gold_refresh, deliveries.INCREMENTAL_GOLD_REFRESH_SQL),
    ("sales_change_feed", deliveries.sales_change_feed, deliveries.SALES_CHANGE_FEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def contents(store):
    """The tables of a store, without the names of runs; the feed depends on the order of deliveries."""
    return {name: sorted(map(repr, store.read(name).drop("batch_id").collect())) for name in store.tables if name != "feed"}


def test_the_feed_is_the_same_in_several_runs(spark, sf_small):
    assert_same(deliveries.sales_change_feed(spark, sf_small, rows_per_run=1000), sf_small, deliveries.SALES_CHANGE_FEED_SQL)


def test_split_days_and_stopped_runs_change_nothing(spark, sf_small, tmp_path):
    raw = landing.read_sales(spark, sf_small)
    day = deliveries.landing_day()
    early, split = dt.date(2024, 9, 1), dt.date(2025, 3, 3)
    one_file = F.col("src_file").endswith("_00.csv")
    whole = contents(deliveries.merge_deliveries(spark, raw, str(tmp_path / "whole")))
    path = str(tmp_path / "parts")
    deliveries.merge_deliveries(spark, raw.where((day < early) | (day == split) & one_file), path, rows_per_run=500)
    # A run that wrote a made-up sale and stopped before its commit.
    store = deliveries.sales_store(spark, path)
    store.write(store.next_run(), "versions", store.read("versions").limit(1).withColumn("product", F.lit("never sold")).withColumn("landed_at", F.lit(dt.datetime(2030, 1, 1))))
    assert store.read("versions").where("product = 'never sold'").isEmpty()
    # Earlier deliveries are gone from the landing area, but for the day that was incomplete.
    deliveries.merge_deliveries(spark, raw.where((day >= early) & (day <= split)), path)
    parts = deliveries.merge_deliveries(spark, raw, path, rows_per_run=1000)
    assert contents(parts) == whole
    # Whatever came late, each sale is inserted once, and its last change gives its latest version.
    feed, latest = parts.read("feed").collect(), {row.transaction_id: row for row in parts.read("versions").collect()}
    assert sorted(row.transaction_id for row in feed if row.change == "inserted") == sorted(latest)
    outdated = {(row.transaction_id, *(row[f"old_{c}"] for c in deliveries.FEED_VALUES)) for row in feed if row.change == "updated"}
    news = {(row.transaction_id, *(row[c] for c in deliveries.FEED_VALUES)) for row in feed}
    assert outdated <= news and {(i, *(row[c] for c in deliveries.FEED_VALUES)) for i, row in latest.items()} <= news
    runs = parts.runs()
    assert [run.first for run in runs[1:]] == [run.last + 1 for run in runs[:-1]]
    assert all(older.n_rows >= 2 * newer.n_rows for older, newer in zip(runs[:-1], runs[1:]))
    before = sorted(os.listdir(f"{path}/commits"))
    assert contents(deliveries.merge_deliveries(spark, raw, path)) == whole and sorted(os.listdir(f"{path}/commits")) == before


def sale(number, date, client, product, price, landed, quantity="1"):
    """A made-up landed sale."""
    return str(number), date, client, product, price, quantity, f"sales/{landed}.csv", dt.datetime.fromisoformat(f"{landed}T12:00:00+00:00")


def test_a_correction_moves_its_revenue(spark, tmp_path):
    clients = spark.createDataFrame([(1, "A", "France", "Premium"), (2, "B", None, "Standard")], clients_plan.SCHEMA)
    first = [sale(1, "2024-01-01", "1", "Pen", "2.50", "2024-01-02"), sale(2, "2024-01-01", "2", "Cup", "4", "2024-01-02"), sale(3, "2024-01-01", "9", "Pen", "1", "2024-01-02")]
    second = [sale(1, "2024-01-03", "2", "Cup", "3", "2024-01-05", "2"), sale(2, "2024-01-01", "2", "Cup", "N/A", "2024-01-05")]
    gold = lambda rows: {row[:2]: row[2:] for row in deliveries.refresh_gold(spark, spark.createDataFrame(rows, sales_plan.RAW_SCHEMA), clients, str(tmp_path)).collect()}
    assert gold(first) == {
        ("revenue_by_product", "Pen"): (Decimal("3.50"), 2),
        ("revenue_by_product", "Cup"): (Decimal("4.00"), 1),
        ("revenue_by_country", "France"): (Decimal("2.50"), 1),
        ("revenue_by_country", None): (Decimal("4.00"), 1),
        ("daily_sales", "2024-01-01"): (Decimal("7.50"), 3),
    }
    # The second delivery alone: sale 1 moves to another product, client and day; that of sale 2 is invalid.
    assert gold(second) == {
        ("revenue_by_product", "Pen"): (Decimal("1.00"), 1),
        ("revenue_by_product", "Cup"): (Decimal("10.00"), 2),
        ("revenue_by_country", None): (Decimal("10.00"), 2),
        ("daily_sales", "2024-01-01"): (Decimal("5.00"), 2),
        ("daily_sales", "2024-01-03"): (Decimal("6.00"), 1),
    }
    rejects = deliveries.sales_store(spark, f"{tmp_path}/silver/sales_store").read("quarantine").collect()
    assert [(row.transaction_id, row.landed_day) for row in rejects] == [("2", dt.date(2024, 1, 5))]


def test_runs_grow_with_the_store():
    days = {dt.date(2020, 1, 1) + dt.timedelta(days=i): 100 for i in range(2000)}
    runs = deliveries._shared_runs(days, rows_per_run=200)
    assert [day for run in runs for day in run] == sorted(days)
    # Each run reads what is stored before it; together they read no more than they merge.
    assert sum(len(run) * (len(runs) - 1 - i) for i, run in enumerate(runs)) <= len(days)
    # A store that is up to date merges the next days with what it has, in one run.
    assert len(deliveries._shared_runs(days, 200, n_merged=100 * len(days))) == 1


def test_a_backlog_is_rewritten_once_at_most(spark, sf_small, tmp_path):
    store = deliveries.merge_deliveries(spark, landing.read_sales(spark, sf_small), str(tmp_path), rows_per_run=100)
    written = [Run(*row[:3]) for row in spark.read.schema(COMMIT_COLUMNS).parquet(f"{store.path}/commits").collect()]
    folded = [run for run in written if run.last > run.first]
    assert folded and sum(run.n_rows for run in folded) <= sum(run.n_rows for run in written if run not in folded)


def test_the_feed_gives_the_changes_of_the_figures(spark):
    day, price = dt.date(2024, 1, 1), Decimal("2.00")
    # Made-up changes: a new sale, which then moves to another product.
    rows = [(day, 1, "inserted", day, 7, "Pen", price, 1, price, *[None] * 6), (day, 1, "updated", day, 7, "Cup", price, 2, 2 * price, day, 7, "Pen", price, 1, price)]
    found = deliveries.changed_figures(spark.createDataFrame(rows, deliveries.FEED_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("client", "7", 2 * price, 1), ("day", "2024-01-01", 2 * price, 1), ("product", "Cup", 2 * price, 1)]


def test_runs_held_by_a_compaction_are_not_read(spark, tmp_path):
    store = deliveries.sales_store(spark, str(tmp_path))
    for run, size in [(Run(0, 0), 5), (Run(1, 1), 5), (Run(0, 1), 10), (Run(2, 2), 1)]:
        store.commit(run, size)
    assert store.runs() == [Run(0, 1, 10), Run(2, 2, 1)]
    assert store.next_run() == Run(3, 3)
