"""Row-level outcomes of the cleaning rules on hand-made inputs, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.formats import event_fields

LANDED = dt.datetime(2025, 2, 1)

# Made-up sales rows: (transaction_id, sale_date, client_id, product, price, quantity) -> failed rules.
SALES = [
    (("1", "2025-01-05", "3", "Lamp", "40", "2"), []),
    (("2", "2025-01-05", "3", "Lamp", "0", "2"), ["price_positive"]),
    (("3", "2025-01-05", "3", "Lamp", "40", "0"), ["quantity_positive"]),
    (("4", "2025-01-05", "3", "", "40", "2"), ["product_present"]),
    (("5", "2025-01-05", None, "Lamp", "40", "2"), ["client_present"]),
    (("6", "2025-02-30", "3", "Lamp", "40", "2"), ["date_valid"]),
    (("7", "invalid-date", "3", "Lamp", "-5", "2"), ["price_positive", "date_valid"]),
    (("8", "2025-01-05", "3", " ", "40", "2"), []),
    (("9", "2025-01-05", "999", "Lamp", "40", "2"), []),
    (("10", "2025-01-05", "3", "Lamp", "100000", "100000"), []),
    (("11", "10:30:00", "3", "Lamp", "40", "2"), ["date_valid"]),
    (("12", "2025-01-05", "3", "Lamp", "abc", "2"), ["price_positive"]),
    (("13", "2025-01-05", " 3 ", "Lamp", " 19.995 ", "+2"), []),
    (("14", "2025-01-05", "3", "Lamp", "12,50", "1.5"), ["price_positive", "quantity_positive"]),
    (("15", "2025-01-05T10:30:00+01:00", "3", "Lamp", "€40", "two"), ["price_positive", "quantity_positive", "date_valid"]),
    (("16", "2025-01-05 10:30:00.123456", "C-17", None, "N/A", None), ["price_positive", "quantity_positive", "product_present", "client_present"]),
    (("x", "2025-01-05", "3", "Lamp", "99999999999", "2"), ["price_positive"]),
    (("18", "01/09/2024", "12a", "Lamp", "1e3", "2"), ["price_positive", "client_present", "date_valid"]),
]

# Made-up event lines -> failed rules.
EVENTS = [
    ('{"user_id":1,"event":"view","timestamp":"2025-01-05T10:30:00"}', []),
    ('{"user_id":null,"event":"view","timestamp":"2025-01-05T10:30:00"}', ["user_present"]),
    ('{"user_id":1,"event":"VIEW","timestamp":"2025-01-05T10:30:00"}', ["event_known"]),
    ('{"user_id":1,"timestamp":"2025-01-05T10:30:00"}', ["event_known"]),
    ("{oops", ["user_present", "event_known", "ts_valid"]),
    ("", ["user_present", "event_known", "ts_valid"]),
    ('[{"user_id":1}]', ["user_present", "event_known", "ts_valid"]),
    ('"view"', ["user_present", "event_known", "ts_valid"]),
    ('{"timestamp": "2025-01-05", "event": "vi\\u0065w", "user_id": "42", "extra": {"a": [1]}}', []),
    ('{"user_id":" 4","event":"view","timestamp":"2025-01-05 10:30:00"}', ["user_present"]),
    ('{"user_id":1.5,"event":"view","timestamp":1735689600}', ["user_present", "ts_valid"]),
    ('{"user_id":1,"event":"view","timestamp":"2025-01-05T10:30:00Z"}', ["ts_valid"]),
    ("{'user_id':1,'event':'view','timestamp':'2025-01-05'}", ["user_present", "event_known", "ts_valid"]),
]

# Made-up log lines -> failed rules.
LOGS = [
    ("2025-01-05 10:30:00,INFO,api", []),
    ("2025-01-05 10:30:00,,", []),
    ("2025-01-05 10:30:00,INFO,api,extra", ["field_count"]),
    ("soon,INFO,api", ["ts_valid"]),
    ("garbled", ["field_count", "ts_valid"]),
    ("", ["field_count", "ts_valid"]),
    ("2025-01-05T10:30:00,info, api\r", []),
    ("2025-01-05", ["field_count"]),
    ("2025-01-05 10:30:00\r,INFO,api", ["ts_valid"]),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_sales_rules(spark, ansi):
    raw = spark.createDataFrame([r + ("f.csv", LANDED) for r, _ in SALES], sales_plan.RAW_SCHEMA)
    judged = {r["transaction_id"]: r["failed_rules"] for r in sales_plan.judge_sales(raw).collect()}
    for r, expected in SALES:
        assert judged[r[0]] == expected, r


def test_sales_values(spark, ansi):
    raw = spark.createDataFrame([r + ("f.csv", LANDED) for r, _ in SALES], sales_plan.RAW_SCHEMA)
    silver = {r["transaction_id"]: r for r in sales_plan.valid_sales(raw).collect()}
    assert silver[10]["total"] == decimal.Decimal("10000000000.00")
    assert silver[13]["price"] == decimal.Decimal("20.00") and silver[13]["client_id"] == 3 and silver[13]["quantity"] == 2
    assert silver[8]["product"] == " "
    n_valid = len(silver)
    n_rejected = sales_plan.quarantine_from_judged(sales_plan.judge_sales(raw), "b").count()
    assert n_valid + n_rejected == len(SALES)


def test_event_rules(spark, ansi):
    raw = spark.createDataFrame([(l, "e.jsonl", LANDED) for l, _ in EVENTS], "line string, src_file string, landed_at timestamp")
    judged = {r["line"]: r for r in events_plan.judge_events(raw).collect()}
    for line, expected in EVENTS:
        assert judged[line]["failed_rules"] == expected, line
    assert judged[EVENTS[8][0]]["v_ts"] == dt.datetime(2025, 1, 5)
    assert judged[EVENTS[8][0]]["event"] == "view"
    fields = {r["user_id"]: r for r in event_fields(raw).where(F.col("is_object")).collect()}
    assert "1.5" in fields and fields["1.5"]["ts_text"] == "1735689600"


def test_log_rules(spark, ansi):
    raw = spark.createDataFrame([(l, "n.log", LANDED) for l, _ in LOGS], "line string, src_file string, landed_at timestamp")
    judged = {r["line"]: r for r in logs_plan.judge_logs(raw).collect()}
    for line, expected in LOGS:
        assert judged[line]["failed_rules"] == expected, line
    assert judged["2025-01-05T10:30:00,info, api\r"]["service"] == " api\r"
    assert judged[""]["n_fields"] == 1 and judged[""]["level"] is None
    parsed = logs_plan.parse_lines(spark.createDataFrame([("a,,b,",)], "line string")).collect()[0]
    assert (parsed["ts_text"], parsed["level"], parsed["service"], parsed["n_fields"]) == ("a", "", "b", 4)


def test_session_zone_does_not_change_times(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame([('{"user_id":1,"event":"view","timestamp":"2025-03-09T02:30:00"}', "e", LANDED)],
                                    "line string, src_file string, landed_at timestamp")
        row = events_plan.valid_events(raw).collect()[0]
        assert row["ts"] == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
