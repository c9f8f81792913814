"""Deliveries with too many rejects stay out of Silver and Gold until they are released."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from silverline.plans import clients as clients_plan
from silverline.plans import health, publishing, refresh
from silverline.plans import sales as sales_plan
from silverline.sources.zones import GOLD, Zones
from tests.sqlcheck import assert_same

CASES = [
    ("publish_checked_deliveries", publishing.publish_checked_deliveries, publishing.PUBLISH_CHECKED_DELIVERIES_SQL),
    ("quarantine_trend_by_batch", publishing.quarantine_trend_by_batch, publishing.QUARANTINE_TREND_BY_BATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def contents(df):
    return sorted(map(repr, df.drop("batch_id", "landed_day").collect()))


def made_up_sales(spark, day, n_good, n_bad):
    """Sales that landed on a day of January, some without a price."""
    rows = [(str(i), "2024-01-01", "1", "Pen", "2" if i < n_good else None, "1", "s.csv", dt.datetime(2024, 1, day, 12)) for i in range(n_good + n_bad)]
    return spark.createDataFrame(rows, sales_plan.RAW_SCHEMA)


def test_a_held_delivery_is_kept_whole_and_can_be_released(spark, tmp_path):
    root = str(tmp_path)
    at_limit, above, clean = made_up_sales(spark, 1, 9, 1), made_up_sales(spark, 2, 8, 1), made_up_sales(spark, 3, 2, 0)
    publish = lambda raw: publishing.publish_dataset(spark, raw, root, "sales")
    table = lambda store, name: {(row.landed_day.day, row["count"]) for row in publishing.current(store, name).groupBy("landed_day").count().collect()}
    tables = lambda store: [table(store, name) for name in ["silver", "quarantine", "held"]]

    publish(at_limit)
    store = publish(at_limit.union(above).union(clean))
    assert tables(store) == [{(1, 9), (3, 2)}, {(1, 1)}, {(2, 9)}]
    assert contents(publishing.current(store, "held")) == contents(above)
    n_runs = store.next_run().first
    assert publish(above).next_run().first == n_runs  # nothing new

    released = publishing.release(spark, root, "sales", [dt.date(2024, 1, 2), dt.date(2024, 1, 3)])
    assert tables(released) == [{(1, 9), (2, 8), (3, 2)}, {(1, 1), (2, 1)}, set()]
    assert tables(publish(above)) == tables(released)
    # More files make it a new delivery, which is judged as a whole.
    assert tables(publish(above.union(made_up_sales(spark, 2, 0, 1)))) == [{(1, 9), (3, 2)}, {(1, 1)}, {(2, 10)}]
    assert tables(publish(above.union(made_up_sales(spark, 2, 5, 0)))) == [{(1, 9), (2, 13), (3, 2)}, {(1, 1), (2, 1)}, set()]


def test_everything_published_equals_a_full_refresh(spark, sf_small, tmp_path):
    sources, split = publishing.landed_deliveries(spark, sf_small), dt.datetime(2025, 2, 2)
    refresh.full_refresh(spark, refresh.landed_locations(sf_small), str(tmp_path / "whole"), "b0")
    root = str(tmp_path / "parts")
    publishing.publish_all(spark, {d: df.where(F.col("landed_at") < split) for d, df in sources.items()}, root, 1.0)
    publishing.publish_all(spark, sources, root, 1.0)
    publishing.build_published_gold(spark, root, clients_plan.load_clients(spark, sf_small))
    for name in refresh.GOLD_TABLES:
        assert contents(Zones(spark, root).read(GOLD, name)) == contents(Zones(spark, str(tmp_path / "whole")).read(GOLD, name))
    counts = {(row.dataset, row.rule): row.n for row in publishing.rejects_per_rule(spark, root).groupBy("dataset", "rule").agg(F.sum("n_rejected").alias("n")).where("n > 0").collect()}
    assert counts == {(row.dataset, row.rule): row.n_rows for row in health.rule_counts(spark, sf_small).collect()}
