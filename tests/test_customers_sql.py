"""Client analytics agree with their reference SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from silverline.plans import customers
from tests.sqlcheck import assert_same

CASES = [
    ("client_rfm", customers.client_rfm, customers.CLIENT_RFM_SQL),
    ("client_cohort_retention", customers.client_cohort_retention, customers.CLIENT_COHORT_RETENTION_SQL),
    ("frequent_product_pairs", customers.frequent_product_pairs, customers.FREQUENT_PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)
