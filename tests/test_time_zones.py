"""Landing-day and lateness figures do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from silverline.plans import behaviour, deliveries, monitoring, profiling
from tests.sqlcheck import assert_same

CASES = [
    ("late_arrivals", profiling.late_arrivals, profiling.LATE_ARRIVALS_SQL),
    ("daily_reject_rate", monitoring.daily_reject_rate, monitoring.DAILY_REJECT_RATE_SQL),
    ("sales_upsert_by_id", deliveries.sales_upsert_by_id, deliveries.SALES_UPSERT_BY_ID_SQL),
    ("hourly_event_counts", behaviour.hourly_event_counts, behaviour.HOURLY_EVENT_COUNTS_SQL),
    ("log_error_rate_by_service_hour", behaviour.log_error_rate_by_service_hour, behaviour.LOG_ERROR_RATE_BY_SERVICE_HOUR_SQL),
    ("user_sessions", behaviour.user_sessions, behaviour.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_another_session_zone(spark, data_root, zone, name, query, sql):
    source = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = query(spark, source)
        assert_same(df, source, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
