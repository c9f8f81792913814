"""Repaired sales move from the quarantine to Silver once, wherever a run stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from silverline.plans import recovery, refresh
from silverline.plans import sales as sales_plan
from silverline.sources.zones import QUARANTINE, Zones
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert_same(recovery.quarantine_recovery(spark, source), source, recovery.QUARANTINE_RECOVERY_SQL)


# Made-up sales: what is written, and whether it can be repaired.
WRITTEN = [
    (("2024-01-01", "1", "Pen", "€40", "1"), True),
    (("2024-01-01", "1", "Pen", "1 299,50", "2.0"), True),
    (("31/01/2024", "1", "Pen", "40", "1"), True),
    (("2024-01-01T10:00:00+02:00", "1", "Pen", "40", "1"), True),
    (("2024-01-01 10:00:00Z", "1", "Pen", "40", "1"), True),
    (("31/02/2024", "1", "Pen", "40", "1"), False),
    (("2024-01-01Z", "1", "Pen", "40", "1"), False),
    (("2024-01-01", "x", "Pen", "€40", "1"), False),
    (("2024-01-01", "1", "", "€40", "1"), False),
    (("2024-01-01", "1", "Pen", "€-40", "1.5"), False),
    (("2024-01-01", "1", "Pen", None, "1"), False),
    (("2024-01-01", "1", "Pen", "3", "1"), None),
]


def test_rows_move_once_wherever_a_run_stops(spark, tmp_path):
    rows = [(str(i), *fields, "s.csv", dt.datetime(2024, 2, 2)) for i, (fields, _) in enumerate(WRITTEN)]
    rows.append(rows[0])  # repeats are kept
    raw, zones = spark.createDataFrame(rows, sales_plan.RAW_SCHEMA), Zones(spark, str(tmp_path))
    silver = lambda: sorted(row.transaction_id for row in sales_plan.silver_sales(zones).collect())
    left = lambda: sorted(int(row.transaction_id) for row in zones.read_batch(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA, "b1").collect())
    sound = sorted([0, *(i for i, (_, repaired) in enumerate(WRITTEN) if repaired)])
    unsound = [i for i, (_, repaired) in enumerate(WRITTEN) if repaired is False]
    for _ in range(2):  # cleaning the batch again takes the repaired rows back
        sales_plan.clean_sales(raw, zones, "b1")
        before = zones.read_batch(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA, "b1").where("transaction_id = '5'").collect()
        assert (silver(), left()) == ([11], sorted(sound + unsound))
        assert recovery.recover_quarantined(zones, "b1", stop_after_silver=True) == len(sound)
        assert (silver(), left()) == (sorted([11, *sound]), sorted(sound + unsound))
        assert recovery.recover_quarantined(zones, "b1") == len(sound)
        assert recovery.recover_quarantined(zones, "b1") == 0
        assert (silver(), left()) == (sorted([11, *sound]), unsound)
        assert zones.read_batch(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA, "b1").where("transaction_id = '5'").collect() == before
    assert silver() == sorted([11, *sound])
    zones.write(spark.createDataFrame([(1, "A", "France", None)], "client_id long, name string, country string, segment string"), "silver", "clients")
    counts = {row.table_name: row.n_rows for row in refresh.build_gold(spark, zones).collect()}
    assert counts["revenue_by_product"] == 1 and counts["daily_sales"] == 2
