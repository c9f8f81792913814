"""Learned reports: shapes, ranges and held-out quality."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from silverline.plans import learning
from silverline.plans import events as events_plan
from silverline.plans import sales as sales_plan
from silverline.plans.clients import load_clients


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_kmeans_assigns_every_client_one_cluster(spark, source):
    out = learning.client_kmeans_segments(spark, source, k=4)
    n_clients = sales_plan.load_valid_sales(spark, source).select("client_id").distinct().count()
    rows = out.collect()
    assert len(rows) == n_clients
    assert {r["cluster"] for r in rows} <= {0, 1, 2, 3}
    assert len({r["client_id"] for r in rows}) == n_clients


def test_recommendations_are_new_products(spark, source):
    recs = learning.product_recommendations(spark, source)
    sales = sales_plan.load_valid_sales(spark, source)
    owned = sales.select("client_id", "product").distinct()
    assert recs.join(owned, ["client_id", "product"]).count() == 0
    assert recs.groupBy("client_id").count().where(F.col("count") > 5).count() == 0
    assert recs.count() > 0


def test_every_client_gets_recommendations(spark):
    # Made-up sales: clients 1 to 3 buy A and B together; client 4 only buys C, which goes with nothing.
    import datetime as dt

    day = dt.date(2025, 1, 1)
    rows = [(c, day, p) for c in (1, 2, 3) for p in "AB"] + [(1, day, "D"), (4, day, "C"), (5, day, "A")]
    sales = spark.createDataFrame(rows, "client_id long, sale_date date, product string")
    got = {}
    for r in learning.recommend(sales, n=2).orderBy("client_id", "rank").collect():
        got.setdefault(r["client_id"], []).append(r["product"])
    assert got == {1: ["C"], 2: ["D", "C"], 3: ["D", "C"], 4: ["A", "B"], 5: ["B", "D"]}


def test_a_weak_partner_of_several_products_is_recommended(spark):
    # Made-up sales: A and B each sell three times with each of 25 others of their own, and twice with X.
    import datetime as dt

    baskets = [(a, f"{a}{i}") for a in "AB" for i in range(25) for _ in range(3)] + [("A", "X"), ("B", "X")] * 2
    rows = [(c, dt.date(2025, 1, 1), p) for c, basket in enumerate(baskets, 1) for p in basket]
    rows += [(0, dt.date(2025, 1, 1), "A"), (0, dt.date(2025, 1, 2), "B")]
    found = learning.recommend(spark.createDataFrame(rows, "client_id long, sale_date date, product string"), n=1)
    assert [r["product"] for r in found.where("client_id = 0").collect()] == ["X"]


def test_active_days_are_counted_without_a_group_per_day(spark):
    days = [1, 1, 2, 27, 28, 29]  # before the cutoff; the last is too old for it
    rows = [(7, "view", dt.datetime(2024, 3, 1) - dt.timedelta(days=n)) for n in days]
    events = spark.createDataFrame(rows, "user_id long, event string, ts timestamp_ntz")
    examples = learning.propensity_examples(events, dt.date(2024, 3, 1))
    latest = examples.where("cutoff = DATE '2024-03-01'").first()
    assert (latest.n_events, latest.n_days, latest.days_since_last) == (5, 4, 1)
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert "keys=[user_id" in plan and not [line for line in plan.split("\n") if "keys=[user_id" in line and "day#" in line.split("functions=")[0]]


def test_propensity_covers_all_recent_users(spark, source):
    import datetime as dt

    events = events_plan.load_valid_events(spark, source)
    last = events.agg(F.max(F.to_date("ts"))).first()[0]
    recent = {r[0] for r in events.where(F.to_date("ts") > last - dt.timedelta(days=28)).select("user_id").distinct().collect()}
    scored = learning.propensity(events)[0].collect()
    assert {r["user_id"] for r in scored} == recent and len(scored) == len(recent)
    assert {r["as_of"] for r in scored} == {last + dt.timedelta(days=1)}


def test_propensity_scores_real_events(spark, source):
    events = events_plan.load_valid_events(spark, source)
    scored, held_out = learning.propensity(events)
    probs = [r["p_purchase_7d"] for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    rows = held_out.select("label", "p").collect()
    pos = [r["p"] for r in rows if r["label"] == 1.0]
    neg = [r["p"] for r in rows if r["label"] == 0.0]
    assert pos and neg
    assert exact_auc(pos, neg) >= 0.5


def test_propensity_learns_a_planted_signal(spark):
    # Made-up events: every user views weekly; users who add to cart in a week buy the next week
    # 80% of the time, others 3% of the time.  The held-out weeks must rank buyers first.
    import datetime as dt
    import random

    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1, 12)
    rows = []
    for user in range(1, 301):
        for week in range(30):
            day = base + dt.timedelta(days=7 * week + rng.randrange(7))
            rows.append((user, "view", day))
            carted = rng.random() < 0.3
            if carted:
                rows.append((user, "add_to_cart", day + dt.timedelta(hours=1)))
            if rng.random() < (0.8 if carted else 0.03):
                rows.append((user, "purchase", day + dt.timedelta(days=7)))
    events = spark.createDataFrame(rows, "user_id long, event string, ts timestamp_ntz")
    _, held_out = learning.propensity(events)
    got = held_out.select("label", "p").collect()
    pos = [r["p"] for r in got if r["label"] == 1.0]
    neg = [r["p"] for r in got if r["label"] == 0.0]
    assert exact_auc(pos, neg) > 0.75


def exact_auc(pos, neg):
    """Mann-Whitney AUC over all positive/negative pairs, ties counted as one half."""
    import bisect

    neg_sorted = sorted(neg)
    total = 0.0
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg_sorted))


def test_forecast_covers_the_next_thirty_days(spark, source):
    out = learning.daily_revenue_forecast(spark, source).orderBy("day").collect()
    last = sales_plan.load_valid_sales(spark, source).agg(F.max("sale_date")).collect()[0][0]
    assert len(out) == 30
    assert (out[0]["day"] - last).days == 1 and (out[-1]["day"] - last).days == 30
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in out)


def test_segment_classifier_outputs(spark, source):
    out, held_out = learning.segment_model(sales_plan.load_valid_sales(spark, source), load_clients(spark, source))
    rows = out.collect()
    assert rows and all(0.0 <= r["p_premium"] <= 1.0 for r in rows)
    assert {r["predicted_segment"] for r in rows} <= {"Premium", "Standard"}
    assert held_out.count() > 0


def test_log_anomalies_flag_an_injected_burst(spark, data_root):
    # Made-up log rows: a service logging 10 lines an hour, one hour with 200 lines, mostly errors.
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    rows = [(base + dt.timedelta(hours=h, minutes=m), "INFO", "svc") for h in range(48) for m in range(10)]
    rows += [(base + dt.timedelta(hours=30, seconds=s), "ERROR", "svc") for s in range(200)]
    logs = spark.createDataFrame(rows, "ts timestamp_ntz, level string, service string")
    flagged = learning.log_anomalies(logs).where("is_anomaly").collect()
    assert [r["hour"] for r in flagged] == [base + dt.timedelta(hours=30)]


def test_log_anomalies_ignore_single_errors_and_flag_an_outage(spark):
    # Made-up log rows: 30 lines an hour, two hours with one error each, one hour without lines.
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    rows = [(base + dt.timedelta(hours=h, minutes=m), "ERROR" if h in (5, 9) and m == 0 else "INFO", "svc") for h in range(48) if h != 20 for m in range(30)]
    logs = spark.createDataFrame(rows, "ts timestamp_ntz, level string, service string")
    out = learning.log_anomalies(logs).collect()
    assert len(out) == 48
    assert [(r["hour"], r["n_logs"]) for r in out if r["is_anomaly"]] == [(base + dt.timedelta(hours=20), 0)]
