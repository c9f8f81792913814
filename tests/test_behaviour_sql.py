"""Behaviour reports agree with their reference SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from silverline.plans import behaviour
from tests.sqlcheck import assert_same

CASES = [
    ("hourly_event_counts", behaviour.hourly_event_counts, behaviour.HOURLY_EVENT_COUNTS_SQL, False),
    ("purchase_funnel_daily", behaviour.purchase_funnel_daily, behaviour.PURCHASE_FUNNEL_DAILY_SQL, False),
    ("user_sessions", behaviour.user_sessions, behaviour.USER_SESSIONS_SQL, False),
    ("session_conversion_daily", behaviour.session_conversion_daily, behaviour.SESSION_CONVERSION_DAILY_SQL, False),
    ("top_active_users", behaviour.top_active_users, behaviour.TOP_ACTIVE_USERS_SQL, True),
    ("log_error_rate_by_service_hour", behaviour.log_error_rate_by_service_hour, behaviour.LOG_ERROR_RATE_BY_SERVICE_HOUR_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql, ordered):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql, ordered=ordered)
