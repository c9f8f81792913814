"""Approximate reports stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from silverline.plans import estimates
from silverline.plans import events as events_plan
from silverline.plans import sales as sales_plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def within(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_daily_active_users(spark, source):
    exact = {
        r["day"]: r["n"]
        for r in events_plan.load_valid_events(spark, source)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    est = {r["day"]: r["n_users_est"] for r in estimates.approx_daily_active_users(spark, source).collect()}
    assert set(est) == set(exact)
    assert all(within(est[d], exact[d]) for d in exact)


def test_distinct_clients_by_product(spark, source):
    exact = {
        r["product"]: r["n"]
        for r in sales_plan.load_valid_sales(spark, source)
        .groupBy("product")
        .agg(F.count_distinct("client_id").alias("n"))
        .collect()
    }
    est = {r["product"]: r["n_clients_est"] for r in estimates.approx_distinct_clients_by_product(spark, source).collect()}
    assert set(est) == set(exact)
    assert all(within(est[p], exact[p]) for p in exact)


def test_quantiles_have_bounded_rank_error(spark, source):
    values = sorted(r["total"] for r in sales_plan.load_valid_sales(spark, source).select("total").collect())
    n = len(values)
    row = estimates.approx_sale_total_quantiles(spark, source).collect()[0]
    for q, est in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
        positions = [i + 1 for i, v in enumerate(values) if v == est]
        assert positions, est
        assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_top_products_bounds(spark, source):
    sales = sales_plan.load_valid_sales(spark, source)
    n = sales.count()
    exact = {r["product"]: r["count"] for r in sales.groupBy("product").count().collect()}
    rows = estimates.approx_top_products(spark, source).collect()
    listed = {r["product"]: r["n_sales_est"] for r in rows}
    assert [r["n_sales_est"] for r in rows] == sorted((r["n_sales_est"] for r in rows), reverse=True)
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in listed
        if c < 0.005 * n:
            assert p not in listed
    assert all(abs(listed[p] - exact[p]) <= 0.001 * n for p in listed)


def test_sampled_reject_rate_bounds(spark, source):
    raw = spark.read.parquet(os.path.join(source, "sale_records.parquet"))
    n = raw.count()
    p = sales_plan.judge_sales(raw).where(F.size("failed_rules") > 0).count() / n
    fraction = 0.01
    m = fraction * n
    row = estimates.sampled_reject_rate(spark, source, fraction, 7).collect()[0]
    assert abs(row["n_sampled"] - m) <= 4 * math.sqrt(m) + 1
    assert abs(row["est_reject_rate"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m
    again = estimates.sampled_reject_rate(spark, source, fraction, 7).collect()[0]
    assert again == row
