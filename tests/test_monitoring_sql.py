"""Monitoring reports agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from silverline.plans import monitoring
from tests.sqlcheck import assert_same

CASES = [
    ("hot_clients", monitoring.hot_clients, monitoring.HOT_CLIENTS_SQL),
    ("daily_reject_rate", monitoring.daily_reject_rate, monitoring.DAILY_REJECT_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def test_reseller_is_a_hot_client(spark, data_root):
    rows = monitoring.hot_clients(spark, os.path.join(data_root, "sf0.01")).collect()
    assert 1 in {r["client_id"] for r in rows}
