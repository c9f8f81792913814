"""Client versions, changes between snapshots and restated revenue, with hand-written snapshots."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from silverline.plans import monitoring, restatements, snapshots
from silverline.plans import sales as sales_plan
from silverline.sources import landing
from tests.sqlcheck import assert_same

CASES = [
    ("client_history", snapshots.client_history, snapshots.CLIENT_HISTORY_SQL),
    ("client_master_changes", snapshots.client_master_changes, snapshots.CLIENT_MASTER_CHANGES_SQL),
    ("country_revenue_restated", restatements.country_revenue_restated, restatements.COUNTRY_REVENUE_RESTATED_SQL),
    ("revenue_development", restatements.revenue_development, restatements.REVENUE_DEVELOPMENT_SQL),
    ("delivery_gaps", monitoring.delivery_gaps, monitoring.DELIVERY_GAPS_SQL),
]
COLUMNS = "snapshot_row long, snapshot_date date, client_id long, name string, country string, segment string"
DAYS = [dt.date(2024, month, 1) for month in (1, 4, 7, 10)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def listed(spark, clients):
    """Made-up snapshots from ``{client_id: [values on each day, or None]}``; values are name, country and segment."""
    rows = [(DAYS[i], client, *values) for client, days in clients.items() for i, values in enumerate(days) if values]
    return spark.createDataFrame([(number, *row) for number, row in enumerate(rows)], COLUMNS)


CLIENTS = {
    1: [("Ann", "France", "Premium")] * 4,
    2: [("Bob", "Spain", None), ("Bob", "Spain", None), ("Bob", "spain", None), ("Bob", "Spain", None)],
    3: [None, ("Cem", None, "Standard"), None, ("Cem", None, "Standard")],
    4: [("Dee", "Italy", "Premium"), None, None, None],
}


def test_versions_end_when_a_client_changes_or_is_absent(spark):
    found = {(row.client_id, row.valid_from): (row.country, row.valid_to) for row in snapshots.client_versions(listed(spark, CLIENTS)).collect()}
    assert found == {
        (1, DAYS[0]): ("France", None),
        (2, DAYS[0]): ("Spain", DAYS[2]),
        (2, DAYS[2]): ("spain", DAYS[3]),
        (2, DAYS[3]): ("Spain", None),
        (3, DAYS[1]): (None, DAYS[2]),
        (3, DAYS[3]): (None, None),
        (4, DAYS[0]): ("Italy", DAYS[1]),
    }


def test_versions_hold_exactly_the_clients_of_each_day(spark, sf_small):
    table = landing.read_client_snapshots(spark, sf_small)
    versions = snapshots.client_versions(table).collect()
    for day in [row.snapshot_date for row in table.select("snapshot_date").distinct().collect()]:
        held = sorted(row.client_id for row in versions if row.valid_from <= day and (row.valid_to is None or row.valid_to > day))
        assert held == sorted(row.client_id for row in table.where(table.snapshot_date == day).select("client_id").distinct().collect())


def test_changes_name_what_differs(spark):
    rows = snapshots.client_changes(listed(spark, CLIENTS)).collect()
    assert sorted((row.snapshot_date, row.client_id, row.change, row.changed_columns, row.old_country, row.new_country) for row in rows) == [
        (DAYS[1], 3, "added", [], None, None),
        (DAYS[1], 4, "removed", [], "Italy", None),
        (DAYS[2], 2, "changed", ["country"], "Spain", "spain"),
        (DAYS[2], 3, "removed", [], None, None),
        (DAYS[3], 2, "changed", ["country"], "spain", "Spain"),
        (DAYS[3], 3, "added", [], None, None),
    ]


def test_the_row_loaded_last_counts(spark):
    twice = listed(spark, {1: [("Ann", "France", "Premium")]}).unionByName(spark.createDataFrame([(9, DAYS[0], 1, None, "Spain", None)], COLUMNS))
    assert [tuple(row) for row in snapshots.client_versions(twice).collect()] == [(1, None, "Spain", None, DAYS[0], None)]
    assert snapshots.client_versions(twice.where("false")).count() == snapshots.client_changes(twice.where("false")).count() == 0


def test_revenue_counts_for_the_country_at_the_time_of_sale(spark):
    moved = {1: [None, ("Ann", "France", None), ("Ann", "Spain", None), None], 2: [("Bob", "Italy", None), ("Bob", None, None)]}
    sold = [(1, dt.date(2024, 1, 5), 1), (1, dt.date(2024, 6, 30), 10), (1, dt.date(2024, 7, 1), 100), (2, dt.date(2024, 3, 1), 1000), (3, dt.date(2024, 3, 1), 10_000)]
    sales = spark.createDataFrame([(i, day, client, "Pen", Decimal(total), 1, Decimal(total)) for i, (client, day, total) in enumerate(sold)], sales_plan.SILVER_SCHEMA)
    found = {row.country: (int(row.revenue_then), int(row.revenue_now)) for row in restatements.restated_country_revenue(sales, listed(spark, moved)).collect()}
    assert found == {"France": (11, 0), "Spain": (100, 111), "Italy": (1000, 0), None: (0, 1000)}


def test_revenue_is_as_known_at_each_month(spark):
    def sale(number, date, price, landed):
        return str(number), date, "1", "Pen", price, "1", "sales.csv", dt.datetime.fromisoformat(f"{landed}+00:00")

    rows = [
        sale(1, "2024-01-05", "10", "2024-01-06T00:00"),
        sale(1, "2024-01-05", "12", "2024-02-29T23:59"),  # corrected late
        sale(2, "2024-01-31", "5", "2024-02-01T00:00"),  # lands as February begins
        sale(3, "2024-03-01", "7", "2024-01-20T00:00"),  # dated ahead
        sale(2, "2024-02-01", "5", "2024-04-10T00:00"),  # moved to another month
    ]
    found = restatements.revenue_as_of(spark.createDataFrame(rows, sales_plan.RAW_SCHEMA)).orderBy("sale_month", "as_of").collect()
    assert [(row.sale_month.month, row.as_of.month, row.n_sales, int(row.revenue), row.change if row.change is None else int(row.change)) for row in found] == [
        (1, 2, 1, 10, None),
        (1, 3, 2, 17, 7),
        (1, 4, 2, 17, 0),
        (1, 5, 1, 12, -5),
        (2, 5, 1, 5, None),
        (3, 4, 1, 7, None),
        (3, 5, 1, 7, 0),
    ]


def test_gaps_are_runs_of_missing_days(spark):
    names = ["a/2024-02-27/x_1.csv", "a/2024-03-01/x_1.csv", "a/2024-03-02/x_1.csv", "a/2024-03-02/x_1.csv", "a/2024-03-04/x_1.csv", "b/2024-01-01", "b/2024-02-30", "none"]
    found = monitoring.missing_days(spark.createDataFrame([("sales", name) for name in names], "dataset string, src_file string")).collect()
    assert sorted(map(tuple, found)) == [
        ("sales", "a/*/x_1.csv", dt.date(2024, 2, 28), dt.date(2024, 2, 29), 2),
        ("sales", "a/*/x_1.csv", dt.date(2024, 3, 3), dt.date(2024, 3, 3), 1),
    ]
