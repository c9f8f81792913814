"""Cleaning and Gold queries agree with their reference SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from silverline.plans import clients, events, gold, logs, sales
from tests.sqlcheck import assert_same

CASES = [
    ("sales_silver", sales.sales_silver, sales.SALES_SILVER_SQL, False),
    ("sales_quarantine", sales.sales_quarantine, sales.SALES_QUARANTINE_SQL, False),
    ("events_silver", events.events_silver, events.EVENTS_SILVER_SQL, False),
    ("events_quarantine", events.events_quarantine, events.EVENTS_QUARANTINE_SQL, False),
    ("logs_parsed", logs.logs_parsed, logs.LOGS_PARSED_SQL, False),
    ("logs_silver", logs.logs_silver, logs.LOGS_SILVER_SQL, False),
    ("logs_quarantine", logs.logs_quarantine, logs.LOGS_QUARANTINE_SQL, False),
    ("clients_silver", clients.clients_silver, clients.CLIENTS_SILVER_SQL, False),
    ("revenue_by_product", gold.revenue_by_product, gold.REVENUE_BY_PRODUCT_SQL, False),
    ("revenue_by_country", gold.revenue_by_country, gold.REVENUE_BY_COUNTRY_SQL, False),
    ("daily_sales", gold.daily_sales, gold.DAILY_SALES_SQL, True),
    ("log_level_counts", gold.log_level_counts, gold.LOG_LEVEL_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql, ordered):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql, ordered=ordered)
