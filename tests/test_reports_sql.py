"""Sales reports agree with their reference SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from silverline.plans import reports
from tests.sqlcheck import assert_same

CASES = [
    ("sales_kpis", reports.sales_kpis, reports.SALES_KPIS_SQL, False),
    ("country_share", reports.country_share, reports.COUNTRY_SHARE_SQL, False),
    ("sales_with_clients", reports.sales_with_clients, reports.SALES_WITH_CLIENTS_SQL, False),
    ("orphan_sales_by_client", reports.orphan_sales_by_client, reports.ORPHAN_SALES_BY_CLIENT_SQL, False),
    ("revenue_by_segment", reports.revenue_by_segment, reports.REVENUE_BY_SEGMENT_SQL, False),
    ("monthly_revenue_growth", reports.monthly_revenue_growth, reports.MONTHLY_REVENUE_GROWTH_SQL, True),
    ("rolling_7day_revenue", reports.rolling_7day_revenue, reports.ROLLING_7DAY_REVENUE_SQL, True),
    ("top_products_by_country", reports.top_products_by_country, reports.TOP_PRODUCTS_BY_COUNTRY_SQL, False),
    ("price_variance_by_product", reports.price_variance_by_product, reports.PRICE_VARIANCE_BY_PRODUCT_SQL, False),
    ("latest_events", reports.latest_events, reports.LATEST_EVENTS_SQL, True),
    ("quarantine_sample", reports.quarantine_sample, reports.QUARANTINE_SAMPLE_SQL, True),
    ("clients_preview", reports.clients_preview, reports.CLIENTS_PREVIEW_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql, ordered):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql, ordered=ordered)
