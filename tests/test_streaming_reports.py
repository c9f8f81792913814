"""Daily revenue closes its days on time, and a restart changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from silverline.streaming import reports

UTC = dt.timezone.utc
SALES_ARROW = pa.schema(
    [(c, pa.string()) for c in ["transaction_id", "sale_date", "client_id", "product", "price", "quantity", "src_file"]]
    + [("landed_at", pa.timestamp("us", tz="UTC"))]
)


def land(folder: str, files: list[list[dict]]) -> None:
    """Write each group of rows as one Parquet file, modification times in list order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=SALES_ARROW), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def sale(tid: int, day: dt.date, landed: dt.datetime, price: str = "10.00") -> dict:
    return {
        "transaction_id": str(tid),
        "sale_date": day.isoformat(),
        "client_id": "1",
        "product": "Lamp",
        "price": price,
        "quantity": "1",
        "src_file": f"f{landed:%Y%m%d}.csv",
        "landed_at": landed,
    }


def test_daily_revenue_closes_days_and_reports_late_rows(spark, tmp_path):
    # Made-up sales: 20 sale days, each landing the next morning; every third day also gets a
    # copy landing six days later (late, since a day closes at 00:00 UTC four days after it).
    start = dt.date(2025, 1, 1)
    files = []
    expected = {}
    late_rows = {}
    tid = 0
    for d in range(26):
        landing = dt.datetime(2025, 1, 1, 6, tzinfo=UTC) + dt.timedelta(days=d + 1)
        rows = []
        if d < 20:
            day = start + dt.timedelta(days=d)
            for _ in range(3):
                tid += 1
                rows.append(sale(tid, day, landing))
            expected[day] = [3, 30.0, 0, 0.0]
        late_day = start + dt.timedelta(days=d - 6)
        if 0 <= d - 6 < 20 and (d - 6) % 3 == 0:
            tid += 1
            rows.append(sale(tid, late_day, landing, "5.00"))
            late_rows[late_day] = late_rows.get(late_day, 0) + 1
        files.append(rows)
    for day, n in late_rows.items():
        expected[day][2] += n
        expected[day][3] += 5.0 * n
    landing_dir = str(tmp_path / "landing")
    land(landing_dir, files)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = reports.start_daily_revenue_on_time(spark, landing_dir, out, ck, max_files_per_trigger=2)
    reports.run_to_end(q)
    got = {
        r["day"]: [r["n_on_time"], float(r["revenue_on_time"]), r["n_late"], float(r["revenue_late"])]
        for r in reports.read_daily_revenue_on_time(spark, out).collect()
    }
    assert got == expected
    assert q.lastProgress["stateOperators"] == []


def test_restart_gives_the_same_result(spark, tmp_path):
    # Made-up sales for 10 days; the stream is stopped after the first half and restarted.
    files = [[sale(d * 10 + i, dt.date(2025, 3, 1) + dt.timedelta(days=d),
                   dt.datetime(2025, 3, 2, 1, tzinfo=UTC) + dt.timedelta(days=d)) for i in range(4)] for d in range(10)]
    one = str(tmp_path / "one")
    land(str(tmp_path / "l1"), files)
    reports.run_to_end(reports.start_daily_revenue_on_time(spark, str(tmp_path / "l1"), one, str(tmp_path / "c1"), 3))
    two_landing = str(tmp_path / "l2")
    land(two_landing, files[:5])
    two, ck = str(tmp_path / "two"), str(tmp_path / "c2")
    reports.run_to_end(reports.start_daily_revenue_on_time(spark, two_landing, two, ck, 2))
    for i, rows in enumerate(files[5:], start=5):
        path = os.path.join(two_landing, f"{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=SALES_ARROW), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    reports.run_to_end(reports.start_daily_revenue_on_time(spark, two_landing, two, ck, 2))
    a = sorted(reports.read_daily_revenue_on_time(spark, one).collect())
    b = sorted(reports.read_daily_revenue_on_time(spark, two).collect())
    assert a == b and len(a) == 10
