"""Physical plans have the shape the design relies on."""

from __future__ import annotations


from silverline.plans import gold, reports
from silverline.plans import sales as sales_plan
from silverline.sources import landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_shuffle_and_no_python(spark, sf_small):
    silver = sales_plan.valid_sales(landing.read_sales(spark, sf_small))
    plan = plan_of(silver)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_json_is_parsed_once_per_row(spark, sf_small):
    from silverline.plans import events as events_plan

    silver = events_plan.valid_events(landing.read_events(spark, sf_small))
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("jsonObjectKeys") == 1


def test_gold_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(gold.revenue_per_product(sales_plan.load_valid_sales(spark, sf_small)))
    assert "src_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_latest_events_is_a_top_k(spark, sf_small):
    plan = plan_of(reports.latest_events(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_country_join_sees_one_row_per_client(spark, sf_small):
    df = gold.revenue_per_country(sales_plan.load_valid_sales(spark, sf_small), landing.read_clients(spark, sf_small))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate [client_id" in optimized[join_at:]


def test_reports_have_no_cross_joins_or_python_udfs(spark, sf_small):
    from silverline.plans import behaviour, customers, estimates, health, monitoring, profiling

    jobs = [
        reports.sales_kpis, reports.country_share, reports.sales_with_clients, reports.orphan_sales_by_client,
        reports.revenue_by_segment, reports.monthly_revenue_growth, reports.rolling_7day_revenue,
        reports.top_products_by_country, reports.price_variance_by_product, reports.latest_events,
        behaviour.hourly_event_counts, behaviour.purchase_funnel_daily, behaviour.user_sessions,
        behaviour.top_active_users, behaviour.log_error_rate_by_service_hour,
        customers.client_rfm, customers.client_cohort_retention, customers.frequent_product_pairs,
        estimates.approx_top_products, estimates.approx_sale_total_quantiles, health.data_health,
        profiling.duplicate_counts, profiling.column_profile, profiling.late_arrivals, monitoring.hot_clients,
    ]
    for job in jobs:
        df = job(spark, sf_small)
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("NestedLoop", "Cartesian", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_each_profiled_column_is_read_and_grouped_by_itself(spark, sf_small):
    from silverline.operators.profile import column_profile

    sales = landing.read_sales(spark, sf_small)
    schemas = [part.split("\n")[0] for part in plan_of(column_profile(sales, "sales")).split("ReadSchema: ")[1:]]
    assert sorted(schemas) == sorted(f"struct<{f.name}:{f.dataType.simpleString()}>" for f in sales.schema.fields)
