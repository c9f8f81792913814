"""Former clients disappear from every table, also when an erasure stops midway."""

from __future__ import annotations

import os

import pytest

from silverline.plans import erasure, refresh
from silverline.sources import bronze, landing
from silverline.sources.zones import BRONZE, GOLD, SILVER, Zones
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert_same(erasure.erase_former_clients(spark, source), source, erasure.ERASE_FORMER_CLIENTS_SQL)


def contents(zones):
    tables = [(t.zone, t.name) for t in erasure.held_tables(zones)] + [(GOLD, name) for name in refresh.GOLD_TABLES]
    return {table: sorted(map(repr, zones.read(*table).collect())) for table in tables}


def zones_without_some_clients(spark, source, root):
    """The landed tables, with a clients table that a third of the clients have left."""
    zones = erasure.zones_with_history(spark, source, str(root))
    bronze.land(zones, "clients", landing.read_clients(spark, source).where("client_id % 3 <> 1"))
    return zones


def test_a_stopped_erasure_goes_on(spark, sf_small, tmp_path, monkeypatch):
    whole = zones_without_some_clients(spark, sf_small, tmp_path / "whole")
    removed = sorted(erasure.erase(whole, "first").collect())
    assert all(row.n_removed > 0 for row in removed)
    assert whole.read(SILVER, "sales").where("client_id = 1").isEmpty() and whole.read(BRONZE, "sales").where("trim(client_id) = '1'").isEmpty()
    # Another erasure finds nothing left, and no copy keeps a row.
    assert [(row.n_removed, row.n_left) for row in sorted(erasure.erase(whole, "second").collect())] == [(0, row.n_left) for row in removed]
    assert all(Zones(spark, f"{whole.root}/erasures/first").read(t.zone, t.name).isEmpty() for t in erasure.held_tables(whole))

    stopped = zones_without_some_clients(spark, sf_small, tmp_path / "stopped")
    write = Zones.write
    for last in [(BRONZE, "sales"), (BRONZE, erasure.SNAPSHOTS), (GOLD, "daily_sales")]:

        def stop(zones, df, zone, name, *rest, last=last):
            if (zone, name) == last and (zones is stopped or zone == BRONZE and name == "sales"):
                raise InterruptedError("stopped by the test")
            return write(zones, df, zone, name, *rest)

        monkeypatch.setattr(Zones, "write", stop)
        with pytest.raises(InterruptedError):
            erasure.erase(stopped, "first")
    monkeypatch.setattr(Zones, "write", write)
    assert sorted(erasure.erase(stopped, "first").collect()) == removed
    assert contents(stopped) == contents(whole)
