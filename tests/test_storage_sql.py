"""Storage jobs agree with their reference SQL, and keep their replacement rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from silverline.plans import sales as sales_plan
from silverline.plans import storage
from tests.sqlcheck import assert_same

CASES = [
    ("parquet_overwrite", storage.parquet_overwrite, storage.PARQUET_OVERWRITE_SQL),
    ("quarantine_append", storage.quarantine_append, storage.QUARANTINE_APPEND_SQL),
    ("sales_batch_retry", storage.sales_batch_retry, storage.SALES_BATCH_RETRY_SQL),
    ("sales_dedup", storage.sales_dedup, storage.SALES_DEDUP_SQL),
    ("sales_partitioned_write", storage.sales_partitioned_write, storage.SALES_PARTITIONED_WRITE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), source, sql)


def test_rewriting_a_month_replaces_only_that_month(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    sales = sales_plan.load_valid_sales(spark, source)
    path = str(tmp_path / "by_month")
    storage.write_by_month(sales, path)
    before = {r["month"]: r["n_rows"] for r in storage.monthly_totals(storage.read_by_month(spark, path)).collect()}
    month = sorted(before)[0]
    storage.write_by_month(sales.limit(0), path, [month])
    storage.write_by_month(sales.where(F.date_format("sale_date", "yyyy-MM") == month).limit(1), path, [month])
    after = {r["month"]: r["n_rows"] for r in storage.monthly_totals(storage.read_by_month(spark, path)).collect()}
    assert after[month] == 1
    assert {m: n for m, n in after.items() if m != month} == {m: n for m, n in before.items() if m != month}
    plan = storage.read_by_month(spark, path).where(F.col("month") == month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and month in plan


def test_retry_with_no_rejects_empties_its_batch(spark, data_root, tmp_path):
    from silverline.sources.zones import QUARANTINE, Zones

    source = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(source, "sale_records.parquet"))
    zones = Zones(spark, str(tmp_path / "z"))
    sales_plan.clean_sales(raw, zones, "b1")
    sales_plan.clean_sales(raw, zones, "b2")
    valid_only = sales_plan.judge_sales(raw).where(F.size("failed_rules") == 0).select(*raw.columns)
    sales_plan.clean_sales(valid_only, zones, "b1")
    stored = zones.read_batches(QUARANTINE, "sales", sales_plan.QUARANTINE_SCHEMA)
    counts = {r["batch_id"]: r["count"] for r in stored.groupBy("batch_id").count().collect()}
    assert counts.get("b1", 0) == 0 and counts["b2"] > 0
