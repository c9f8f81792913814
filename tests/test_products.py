"""The product list agrees with its reference SQL and joins the spellings it should."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from silverline.plans import products, reports
from silverline.sources.zones import Zones
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert_same(products.product_master(spark, source), source, products.PRODUCT_MASTER_SQL)


# Made-up spellings: how often each is sold, and the name it should get.
SPELLINGS = {
    "GRÖ\u1e9eE ": (1, "Größe"),
    "Größe": (2, "Größe"),
    "\u3000größe\xa0": (1, "Größe"),
    "Grösse": (1, "Grösse"),
    "\u039f\u0394\u039f\u03a3": (1, "\u039f\u0394\u039f\u03a3"),  # a capital sigma at the end
    "\u03bf\u03b4\u03bf\u03c2": (1, "\u039f\u0394\u039f\u03a3"),  # is this one in lower case,
    "\u03bf\u03b4\u03bf\u03c3": (1, "\u03bf\u03b4\u03bf\u03c3"),  # not this one
    "Tea  pot": (3, "Tea  pot"),
    "tea pot": (1, "TEA POT"),
    "TEA POT": (1, "TEA POT"),
    " \u2003": (1, "\t"),
    "\t": (1, "\t"),
    "x\u200b": (1, "x\u200b"),  # not white space
    "x": (1, "x"),
}


def test_spellings_share_the_most_used_name(spark, tmp_path):
    zones = Zones(spark, str(tmp_path))
    rows = [(spelling, Decimal("2.50")) for spelling, (n, _) in SPELLINGS.items() for _ in range(n)]
    sales = spark.createDataFrame(rows, "product string, total decimal(23,2)")
    products.write_product_master(sales.limit(1), zones)
    found = products.write_product_master(sales, zones).collect()
    assert {row.spelling: (row.n_sales, row.product) for row in found} == SPELLINGS
    assert len(found) == len(SPELLINGS) and sum(row.revenue for row in found) == Decimal("2.50") * len(rows)


def test_no_revenue_is_lost(spark, sf_small):
    total = sum(row.revenue for row in products.product_master(spark, sf_small).collect())
    assert total == reports.sales_kpis(spark, sf_small).first()[0]
