"""Reports over empty inputs give their stated neutral figures instead of failing."""

from __future__ import annotations

import decimal

from silverline.plans import gold, reports
from silverline.plans import clients as clients_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.health import health
from silverline.sources.zones import QUARANTINE, SILVER, Zones


def test_kpis_of_no_sales_are_zero(spark):
    empty = spark.createDataFrame([], sales_plan.SILVER_SCHEMA)
    row = reports.kpis(empty).collect()[0]
    assert (row["revenue"], row["transactions"], row["avg_basket"], row["n_products"]) == (
        decimal.Decimal("0.00"), 0, decimal.Decimal("0.00"), 0
    )


def test_share_and_gold_of_no_sales_are_empty(spark):
    empty = spark.createDataFrame([], sales_plan.SILVER_SCHEMA)
    clients = spark.createDataFrame([(1, "A", "France", "Premium")], clients_plan.SCHEMA)
    assert reports.share_of_total(gold.revenue_per_country(empty, clients), "revenue").count() == 0
    assert gold.logs_per_level(spark.createDataFrame([], logs_plan.SILVER_SCHEMA)).count() == 0


def test_health_of_an_empty_batch_is_full(spark, tmp_path):
    zones = Zones(spark, str(tmp_path / "z"))
    for name, s_schema, q_schema in [
        ("sales", sales_plan.SILVER_SCHEMA, sales_plan.QUARANTINE_SCHEMA),
        ("logs", logs_plan.SILVER_SCHEMA, logs_plan.QUARANTINE_SCHEMA),
    ]:
        zones.write(spark.createDataFrame([], s_schema), SILVER, name)
        zones.write_batch(spark.createDataFrame([], q_schema), QUARANTINE, name, "b0")
    rows = {r["dataset"]: r for r in health(zones, "b0").collect()}
    assert rows["sales"]["health_pct"] == 100.0 and rows["sales"]["n_total"] == 0
    assert rows["events"]["health_pct"] == 100.0
