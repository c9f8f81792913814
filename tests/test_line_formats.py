"""What counts as a JSON object line, and exact round trips of CSV and text files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.functions.json import is_json_object
from silverline.plans.profiling import field_inventory
from silverline.sources import formats

# Deliberately broken lines, made up for the test.
OBJECTS = ['{"a": 1}', ' {"a": {"b": "}"}} ', "{}", '{"a": "x, y"}']
OTHERS = ['{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}}', '{"a": 1}, {"a": 2}', '{"a": 1', "[1]", "3", "", "null", None]


def test_only_a_whole_line_object_counts(spark):
    lines = spark.createDataFrame([(line,) for line in OBJECTS + OTHERS], "line string")
    found = lines.select("line", is_json_object(F.col("line")).alias("is_object")).collect()
    assert [row.line for row in found if row.is_object] == OBJECTS
    assert [(row.field, row.n_lines) for row in field_inventory(lines).collect()] == [("a", 3)]


@pytest.mark.parametrize("value", ["\u0001", "a\rb", "", None, "plain"])
def test_csv_keeps_every_value(spark, tmp_path, value):
    rows = spark.createDataFrame([(value, 1)], "text string, n int")
    formats.write_csv(rows, str(tmp_path / "csv"))
    assert formats.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect() == rows.collect()


def test_a_carriage_return_inside_a_line_does_not_split_it(spark, tmp_path):
    rows = spark.createDataFrame([("a\rb",), ("c\r",), ("",), ("d",)], "line string")
    formats.write_lines(rows, str(tmp_path / "text"), "line")
    assert sorted(row.line for row in formats.read_lines(spark, str(tmp_path / "text")).collect()) == ["", "a\rb", "c", "d"]
