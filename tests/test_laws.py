"""Laws that hold between the jobs, and parsers checked against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.functions.parsing import parse_decimal, parse_timestamp, parse_whole
from silverline.plans import gold, reports
from silverline.plans import sales as sales_plan
from silverline.plans.clients import load_clients
from silverline.sources import landing


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_valid_plus_rejected_is_the_input(spark, source):
    raw = landing.read_sales(spark, source)
    judged = sales_plan.judge_sales(raw)
    cols = landing.SALE_FIELDS + ["src_file", "landed_at"]
    valid_raw = judged.where(F.size("failed_rules") == 0).select(*cols)
    rejected_raw = sales_plan.quarantine_from_judged(judged, "b").select(*cols)
    assert valid_raw.unionAll(rejected_raw).exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(valid_raw.unionAll(rejected_raw)).count() == 0


def test_revenue_totals_reconcile(spark, source):
    sales = sales_plan.load_valid_sales(spark, source)
    clients = load_clients(spark, source)
    kpi = reports.kpis(sales).collect()[0]
    by_product = gold.revenue_per_product(sales).agg(F.sum("revenue")).collect()[0][0]
    by_day = gold.sales_per_day(sales).agg(F.sum("revenue"), F.sum("n_sales")).collect()[0]
    by_country = gold.revenue_per_country(sales, clients).agg(F.sum("revenue")).collect()[0][0]
    orphans = reports.orphan_sales(sales, clients).agg(F.sum("revenue")).collect()[0][0] or 0
    assert by_product == by_day[0] == kpi["revenue"]
    assert by_day[1] == kpi["transactions"]
    assert by_country <= kpi["revenue"]
    assert by_country + orphans == kpi["revenue"]


def test_results_do_not_depend_on_partitioning(spark, source):
    raw = landing.read_sales(spark, source)
    one = gold.revenue_per_product(sales_plan.valid_sales(raw.coalesce(1))).collect()
    many = gold.revenue_per_product(sales_plan.valid_sales(raw.repartition(7))).collect()
    assert sorted(one) == sorted(many)


DECIMAL_RE = re.compile(r"[+-]?[0-9]+([.][0-9]+)?")
WHOLE_RE = re.compile(r"[+-]?[0-9]+")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]{1,6}))?)?")


def py_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL_RE.fullmatch(t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal("10000000000") else None


def py_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not WHOLE_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_timestamp(text):
    if text is None:
        return None
    m = TS_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,4})? ?\Z"),
    st.text(alphabet="0123456789.,-+ e€", max_size=8),
)
time_text = st.one_of(
    st.none(),
    st.from_regex(r"\A20[0-9]{2}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-6][0-9]:[0-6][0-9](\.[0-9]{1,7})?)?\Z"),
    st.text(alphabet="0123456789-: T.Z+", max_size=20),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(number_text, time_text), min_size=1, max_size=40))
def test_parsers_agree_with_a_plain_reading(spark, values):
    df = spark.createDataFrame(values, "n string, t string")
    got = df.select(
        parse_decimal(F.col("n")).alias("d"), parse_whole(F.col("n")).alias("w"), parse_timestamp(F.col("t")).alias("ts")
    ).collect()
    for (n, t), row in zip(values, got):
        assert row["d"] == py_decimal(n), n
        assert row["w"] == py_whole(n), n
        assert row["ts"] == py_timestamp(t), t
