"""Format round trips, the clients snapshot and fault injection agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from silverline.plans import faults, formats, ingest
from tests.sqlcheck import assert_same

CASES = [
    ("scan_csv", formats.scan_csv, formats.SCAN_CSV_SQL),
    ("scan_json", formats.scan_json, formats.SCAN_JSON_SQL),
    ("scan_text", formats.scan_text, formats.SCAN_TEXT_SQL),
    ("ingest_count", ingest.ingest_count, ingest.INGEST_COUNT_SQL),
    ("inject_faults", faults.inject_faults, faults.INJECT_FAULTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def test_every_injected_fault_is_caught(spark, data_root):
    rows = faults.inject_faults(spark, os.path.join(data_root, "odd")).collect()
    assert {r["fault"] for r in rows} >= set(faults.FAULTS)
    assert all(r["n_caught"] == r["n_injected"] for r in rows)


def test_csv_round_trip_of_awkward_values(spark, tmp_path):
    from silverline.sources import formats as fmt

    # Made-up sale fields covering quotes, commas, spaces, NULL versus empty and non-ASCII text.
    rows = [
        ("1", "2025-01-05", " 3", 'Adapter "travel" kit', "12,50", "2"),
        ("2", "", None, "  padded  ", "N/A", ""),
        ("3", "2025-01-05", "7", "Ünïcødé, 日本", "-5", None),
        ("4", None, "", "", " ", "two"),
        ("5", "x" * 500, "1", "a\\\"b", '""', "1"),
    ]
    df = spark.createDataFrame(rows, formats.SALE_TEXT_SCHEMA)
    path = str(tmp_path / "csv")
    fmt.write_csv(df, path)
    back = fmt.read_csv(spark, path, formats.SALE_TEXT_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_json_lines_keep_explicit_nulls(spark, tmp_path):
    import glob

    from silverline.sources import formats as fmt

    df = spark.createDataFrame([("1", None, "x", True)], formats.EVENT_FIELDS_SCHEMA)
    path = str(tmp_path / "json")
    fmt.write_json(df, path)
    text = "".join(open(f).read() for f in glob.glob(path + "/*.json"))
    assert '"event":null' in text
    assert fmt.read_json(spark, path, formats.EVENT_FIELDS_SCHEMA).collect() == df.collect()
