"""Approximate reports and a sampled reject rate, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.quality import FAILED_RULES
from silverline.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from silverline.plans import events as events_plan
from silverline.plans import sales as sales_plan
from silverline.sources import landing


def daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per calendar day."""
    return events.groupBy(F.to_date("ts").alias("day")).agg(approx_distinct("user_id").alias("n_users_est"))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per day (within 5%, or 1 below 20 users)."""
    return daily_active_users(events_plan.load_valid_events(spark, source_dir))


def distinct_clients_per_product(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying clients per product."""
    return sales.groupBy("product").agg(approx_distinct("client_id").alias("n_clients_est"))


def approx_distinct_clients_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying clients per product (within 5%, or 1 below 20 clients)."""
    return distinct_clients_per_product(sales_plan.load_valid_sales(spark, source_dir))


def total_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the line total."""
    q = approx_quantiles(sales, "total", [0.5, 0.9, 0.99])
    return q.select(
        F.col("q0").cast("decimal(23,2)").alias("p50"),
        F.col("q1").cast("decimal(23,2)").alias("p90"),
        F.col("q2").cast("decimal(23,2)").alias("p99"),
    )


def approx_sale_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the sale line total (rank error 1e-4 N)."""
    return total_quantiles(sales_plan.load_valid_sales(spark, source_dir))


def top_products(sales: DataFrame) -> DataFrame:
    """Products with at least 1% of sales rows (none below 0.5%)."""
    hh = heavy_hitters(sales, "product", include_share=0.01, exclude_share=0.005)
    return hh.select("product", F.col("n_est").alias("n_sales_est"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1% of valid sales (none below 0.5%), by estimated count."""
    return top_products(sales_plan.load_valid_sales(spark, source_dir))


def sampled_rejects(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Judge a seeded Bernoulli sample of landed sales; one row of counts and the rate.

    ``raw`` must be read from Parquet files: a row is drawn by its file and its
    place there, so a seed gives the same sample however the files are split.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    sample = raw.where(F.pmod(draw, F.lit(1 << 52)) < int(fraction * (1 << 52)))
    judged = sales_plan.judge_sales(sample)
    counts = judged.agg(
        F.count(F.lit(1)).alias("n_sampled"), F.count_if(F.size(FAILED_RULES) > 0).alias("n_rejected")
    )
    return counts.select(
        "n_sampled",
        "n_rejected",
        F.coalesce(F.try_divide(F.col("n_rejected").cast("double"), F.col("n_sampled").cast("double")), F.lit(0.0)).alias(
            "est_reject_rate"
        ),
    )


def sampled_reject_rate(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sales reject rate estimated from a seeded random sample of landed rows."""
    return sampled_rejects(landing.read_sales(spark, source_dir), fraction, seed)
