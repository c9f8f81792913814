"""Health, profiling and whole-run queries agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from silverline.plans import health, profiling
from tests.sqlcheck import assert_same

CASES = [
    ("data_health", health.data_health, health.DATA_HEALTH_SQL, False),
    ("reason_counts", health.reason_counts, health.REASON_COUNTS_SQL, True),
    ("rule_counts", health.rule_counts, health.RULE_COUNTS_SQL, True),
    ("reject_rate_by_file", profiling.reject_rate_by_file, profiling.REJECT_RATE_BY_FILE_SQL, False),
    ("late_arrivals", profiling.late_arrivals, profiling.LATE_ARRIVALS_SQL, False),
    ("duplicate_counts", profiling.duplicate_counts, profiling.DUPLICATE_COUNTS_SQL, False),
    ("column_profile", profiling.column_profile, profiling.COLUMN_PROFILE_SQL, False),
    ("event_field_inventory", profiling.event_field_inventory, profiling.EVENT_FIELD_INVENTORY_SQL, False),
    ("event_schema_drift_by_day", profiling.event_schema_drift_by_day, profiling.EVENT_SCHEMA_DRIFT_BY_DAY_SQL, False),
    ("country_spelling_variants", profiling.country_spelling_variants, profiling.COUNTRY_SPELLING_VARIANTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql, ordered):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql, ordered=ordered)
