"""Shopping carts, followed from their first product to purchase or abandonment.

A cart opens with a product added while the user has none open.  A purchase
closes it, and so does a pause of more than a week.  Carts are cut out hour by
hour first; of each user and hour, only the pieces that may go on into another
hour are then put in order.  So the longest sequence that one task sorts is
bounded by the time span, however many events a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.times import DAY_US, HOUR_US, epoch_micros, from_epoch_micros
from silverline.plans import events as events_plan

CART_EVENTS = ["add_to_cart", "remove_from_cart", "purchase"]


def _pieces(events: DataFrame) -> DataFrame:
    """What each user did to one cart within one hour; a piece ends with a purchase or the hour.

    Removals before the piece's first added product are counted apart: they
    belong to a cart only if an earlier piece has opened one.
    """
    kind = F.col("event")
    moments = events.where(kind.isin(CART_EVENTS)).groupBy("user_id", epoch_micros(F.col("ts")).alias("us")).agg(
        F.count_if(kind == "add_to_cart").alias("added"), F.count_if(kind == "remove_from_cart").alias("removed"), F.max(kind == "purchase").alias("bought")
    )
    hourly = moments.withColumn("hour", F.floor(F.col("us") / HOUR_US))
    in_order = Window.partitionBy("user_id", "hour").orderBy("us")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last_added = F.max(F.when(F.col("added") > 0, F.col("us"))).over(in_order)
    last_bought = F.max(F.when(F.col("bought"), F.col("us"))).over(earlier)
    followed = hourly.select(
        "*",
        F.coalesce(F.count_if("bought").over(earlier), F.lit(0)).alias("piece"),
        F.coalesce(last_added > F.coalesce(last_bought, F.lit(-(1 << 62))), F.lit(False)).alias("is_open"),
    )
    return followed.groupBy("user_id", "hour", "piece").agg(
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.min(F.when(F.col("added") > 0, F.col("us"))).alias("opened_us"),
        F.sum("added").alias("added"),
        F.sum(F.when(F.col("is_open"), F.col("removed")).otherwise(0)).alias("removed"),
        F.sum(F.when(F.col("is_open"), 0).otherwise(F.col("removed"))).alias("removed_before"),
        F.max("bought").alias("bought"),
    )


def follow_carts(events: DataFrame, max_pause_days: int = 7) -> DataFrame:
    """One row per cart of valid ``events`` (``user_id``, ``event``, ``ts``), with its outcome.

    ``bought`` ends with a purchase.  ``abandoned`` had no cart event of its user
    for more than ``max_pause_days`` after its last one.  Other carts are still
    ``open`` at the latest event of all users.  At equal times products are
    added first, then removed, then bought.  Removals and purchases without an
    open cart are ignored.
    """
    pause = F.lit(max_pause_days * DAY_US)
    pieces = _pieces(events)
    # A piece after a purchase that ends with another one is a whole cart.
    is_whole = (F.col("piece") > 0) & F.col("bought")
    columns = ["user_id", "opened_us", "last_us", "added", "removed", "bought"]
    whole = pieces.where(is_whole).select(columns)

    in_order = Window.partitionBy("user_id").orderBy("first_us")
    goes_on = ~F.lag("bought").over(in_order) & (F.col("first_us") - F.lag("last_us").over(in_order) <= pause)
    numbered = pieces.where(~is_whole).withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("cart", F.sum("begins").over(in_order))
    earlier = Window.partitionBy("user_id", "cart").orderBy("first_us").rowsBetween(Window.unboundedPreceding, -1)
    was_open = F.min("opened_us").over(earlier).isNotNull()
    counted = numbered.withColumn("removed", F.col("removed") + F.when(was_open, F.col("removed_before")).otherwise(0))
    joined = counted.groupBy("user_id", "cart").agg(
        F.min("opened_us").alias("opened_us"), F.max("last_us").alias("last_us"), F.sum("added").alias("added"), F.sum("removed").alias("removed"), F.max("bought").alias("bought")
    )

    end = events.agg(epoch_micros(F.max("ts"))).scalar()
    outcome = F.when(F.col("bought"), "bought").when(end - F.col("last_us") > pause, "abandoned").otherwise("open")
    return joined.select(columns).unionByName(whole).where("opened_us IS NOT NULL").select(
        "user_id",
        from_epoch_micros(F.col("opened_us")).alias("opened_at"),
        from_epoch_micros(F.col("last_us")).alias("last_at"),
        F.col("added").alias("n_added"),
        F.col("removed").alias("n_removed"),
        outcome.alias("outcome"),
    )


def cart_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cart of the valid events: when it was filled, and whether it was bought, abandoned or is open."""
    return follow_carts(events_plan.load_valid_events(spark, source_dir))


# Carts as runs of a user's cart events, cut after purchases and pauses of more than a week.
CART_OUTCOMES_SQL = f"""
WITH v AS ({events_plan.VALID_EVENTS_SQL}),
e AS (
  SELECT user_id, ts, CASE event WHEN 'add_to_cart' THEN 0 WHEN 'remove_from_cart' THEN 1 ELSE 2 END AS kind FROM v
  WHERE event IN ('add_to_cart', 'remove_from_cart', 'purchase')),
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, kind) AS n FROM e),
cut AS (
  SELECT *, coalesce(lag(kind) OVER w = 2 OR ts - lag(ts) OVER w > INTERVAL 7 DAY, true) AS begins
  FROM numbered WINDOW w AS (PARTITION BY user_id ORDER BY n)),
runs AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY n) AS run FROM cut),
opened AS (SELECT *, min(CASE WHEN kind = 0 THEN ts END) OVER (PARTITION BY user_id, run) AS opened_at FROM runs)
SELECT user_id, opened_at, max(ts) AS last_at, CAST(count_if(kind = 0) AS BIGINT) AS n_added,
  CAST(count_if(kind = 1) AS BIGINT) AS n_removed,
  CASE WHEN max(kind) = 2 THEN 'bought' WHEN (SELECT max(ts) FROM v) - max(ts) > INTERVAL 7 DAY THEN 'abandoned' ELSE 'open' END AS outcome
FROM opened WHERE ts >= opened_at GROUP BY user_id, run, opened_at
"""
