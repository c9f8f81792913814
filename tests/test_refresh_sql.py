"""Whole-run jobs report the row counts that their reference SQL states."""

from __future__ import annotations

import os

import pytest

from silverline.plans import refresh
from tests.sqlcheck import assert_same

CASES = [
    ("clean_all_sources", refresh.clean_all_sources, refresh.CLEAN_ALL_SOURCES_SQL),
    ("build_gold_tables", refresh.build_gold_tables, refresh.BUILD_GOLD_TABLES_SQL),
    ("full_refresh_counts", refresh.full_refresh_counts, refresh.FULL_REFRESH_COUNTS_SQL),
    ("land_raw_files", refresh.land_raw_files, refresh.LAND_RAW_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def test_rerun_of_a_batch_changes_nothing(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "zones")
    first = sorted(refresh.full_refresh(spark, refresh.landed_locations(source), root, "b7").collect())
    second = sorted(refresh.full_refresh(spark, refresh.landed_locations(source), root, "b7").collect())
    assert first == second
    from silverline.plans import sales as sales_plan
    from silverline.sources.zones import QUARANTINE, Zones

    stored = Zones(spark, root).read_batches(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA)
    n_q = [r for r in first if r["zone"] == "quarantine" and r["table_name"] == "sales"][0]["n_rows"]
    assert stored.count() == n_q


def test_absent_log_source_gives_empty_log_tables(spark, data_root, tmp_path):
    from silverline.sources.zones import Zones

    source = os.path.join(data_root, "sf0.001")
    sources = refresh.landed_sources(spark, refresh.landed_locations(source))
    sources["logs"] = None
    zones = Zones(spark, str(tmp_path / "z"))
    counts = {r["dataset"]: r for r in refresh.clean_all(spark, sources, zones, "b1").collect()}
    assert (counts["logs"]["n_input"], counts["logs"]["n_valid"], counts["logs"]["n_quarantined"]) == (0, 0, 0)
    gold_counts = {r["table_name"]: r["n_rows"] for r in refresh.build_gold(spark, zones).collect()}
    assert gold_counts["log_level_counts"] == 0
    for d in ["sales", "events"]:
        assert counts[d]["n_input"] == counts[d]["n_valid"] + counts[d]["n_quarantined"]
