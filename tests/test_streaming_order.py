"""Streams lose no row and give the same figures in whatever order files arrive."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from silverline.sources import landing
from silverline.streaming import reports

STREAMS = [
    (landing.SALES, reports.start_daily_revenue_on_time, reports.read_daily_revenue_on_time),
    (landing.LOGS, reports.start_hourly_log_levels, reports.read_hourly_log_levels),
    (landing.LOGS, reports.start_service_error_rate, reports.read_service_error_rate),
    (landing.EVENTS, reports.start_user_sessions, reports.read_user_sessions),
    (landing.EVENTS, reports.start_event_dedup, reports.read_event_dedup),
    (landing.SALES, reports.start_country_revenue, reports.read_country_revenue),
]


@pytest.mark.parametrize("table,start,read", STREAMS, ids=[s[1].__name__ for s in STREAMS])
def test_late_files_count_as_early_ones(spark, sf_small, tmp_path, table, start, read):
    rows = pq.read_table(landing.table_path(sf_small, table)).sort_by([("landed_at", "descending")])
    results = []
    for files in (1, 4):
        root = tmp_path / str(files)
        os.makedirs(root / "landing")
        size = -(-len(rows) // files)
        for i in range(files):  # with several files, the rows that landed last come first
            path = root / "landing" / f"{i}.parquet"
            pq.write_table(rows.slice(i * size, size), path)
            os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        extra = [landing.read_clients(spark, sf_small)] if start is reports.start_country_revenue else []
        query = start(spark, str(root / "landing"), *extra, str(root / "out"), str(root / "checkpoint"), 1)
        reports.run_to_end(query)
        assert query.lastProgress["stateOperators"] == []
        results.append(sorted(map(repr, read(spark, str(root / "out")).collect())))
    assert results[0] == results[1] and results[0]
