"""Raw files are landed row by row, and clients come from Bronze."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from silverline.plans import refresh
from silverline.sources import raw_files
from silverline.sources.zones import BRONZE, Zones

HEADER = "transaction_id,sale_date,client_id,product,price,quantity\n"
# Made-up sales: quoted commas, quotes and line breaks, kept spaces, too few and too many fields.
SALES = ['1,2024-01-01,1,"Pen, ""red""\nand blue",2.50,1\n', "2,2024-01-01, 1 ,  Cup ,3,2\n", "3,2024-01-02\n", "4,2024-01-02,1,Mug,1,1,extra\n"]
EVENTS = '{"user_id": 1, "event": "click", "timestamp": "2024-01-01T00:00:00"}\r\n\n{"broken\n'
LOGS = "2024-01-01 00:00:00,INFO,auth\n\nlast line without an end"


def write(path, **files):
    path.mkdir(parents=True)
    for name, text in files.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def test_a_refresh_from_raw_files(spark, tmp_path):
    root = str(tmp_path / "zones")
    Zones(spark, root).write(spark.createDataFrame([(1, "Ann", "France", "Premium")], "client_id long, name string, country string, segment string"), BRONZE, "clients")
    events, logs = write(tmp_path / "events", one=EVENTS), write(tmp_path / "logs", one=LOGS)
    whole = write(tmp_path / "whole", one=HEADER + "".join(SALES))
    parts = write(tmp_path / "parts", one=HEADER + "".join(SALES[:1]), two=HEADER + "".join(SALES[1:]), three=HEADER)
    run = lambda sales, logs=logs: {row[:2]: row.n_rows for row in refresh.refresh_from_files(spark, sales, events, logs, root, "b1").collect()}
    counts = run(whole)
    assert {table: n for (zone, table), n in counts.items() if zone == "bronze"} == {"sales": 4, "events": 3, "logs": 3, "clients": 1}
    assert {table: n for (zone, table), n in counts.items() if zone == "silver"} == {"sales": 3, "events": 1, "logs": 1, "clients": 1}
    assert run(parts) == counts and run(parts) == counts
    products = {row["product"]: row.src_file for row in Zones(spark, root).read(BRONZE, "sales").where("landed_at IS NOT NULL").collect()}
    assert set(products) == {'Pen, "red"\nand blue', "  Cup ", None, "Mug"} and products["Mug"].endswith("/parts/two")
    assert run(parts, logs=str(tmp_path / "absent"))[("silver", "logs")] == 0


def test_a_run_stops_at_the_first_failure(spark, tmp_path):
    with pytest.raises(AnalysisException):  # no clients in Bronze
        refresh.refresh_from_files(spark, str(tmp_path), str(tmp_path), str(tmp_path), str(tmp_path / "zones"), "b1")
    assert not (tmp_path / "zones").exists()


def test_lines_end_at_line_feeds_alone(spark, tmp_path):
    found = raw_files.read_line_files(spark, write(tmp_path / "text", one="a\rb\r\n\n c  \x0b\n")).collect()
    assert sorted(row.line for row in found) == ["", " c  \x0b", "a\rb"]
