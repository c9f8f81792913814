"""Learned reports: client segments, recommendations, purchase propensity, revenue forecast,
segment prediction and log anomalies.

Features are built with DataFrame aggregates and equi-joins; models are
Spark MLlib estimators, so training and scoring are distributed.  No step
pairs every user with every product or every date: candidate products come
from co-purchase pairs, and training examples come from fanning each event
out to the few cutoff dates it describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.times import truncate_hour
from silverline.operators.baskets import frequent_pairs
from silverline.operators.ranking import top_n_per_group
from silverline.plans import events as events_plan
from silverline.plans import logs as logs_plan
from silverline.plans import sales as sales_plan
from silverline.plans.clients import load_clients
from silverline.plans.customers import rfm
from silverline.sources.workspace import materialize

SEED = 42


# Fitted models are applied as column expressions built from their parameters (a dot product
# and a sigmoid, or the distance to each centre), so scoring is plain JVM code and no task
# has to ship a model object.


def _dot(features: str, weights, intercept: float):
    arr = vector_to_array(features)
    total = F.lit(float(intercept))
    for i, w in enumerate(weights):
        total = total + arr[i] * F.lit(float(w))
    return total


def _sigmoid(c):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def _nearest_centre(features: str, centres):
    arr = vector_to_array(features)
    dists = []
    for centre in centres:
        d = F.lit(0.0)
        for i, v in enumerate(centre):
            d = d + F.pow(arr[i] - F.lit(float(v)), 2)
        dists.append(d)
    ds = F.array(*dists)
    return (F.array_position(ds, F.array_min(ds)) - 1).cast("int")


def _prepare_and_fit(stages: list, estimator, df: DataFrame):
    """Fit the feature ``stages`` and then ``estimator``; return (feature model, estimator model)."""
    prep = Pipeline(stages=stages).fit(df)
    return prep, estimator.fit(prep.transform(df))


# --- Client segments by k-means on recency, frequency and spend ------------------------------------


def rfm_features(sales: DataFrame) -> DataFrame:
    """RFM per client with log-scaled frequency and spend, ready for scaling."""
    return rfm(sales).select(
        "client_id",
        "recency_days",
        "n_sales",
        F.col("revenue").cast("double").alias("revenue"),
        F.log1p("recency_days").alias("f_recency"),
        F.log1p("n_sales").alias("f_frequency"),
        F.log1p(F.col("revenue").cast("double")).alias("f_monetary"),
    )


def kmeans_segments(sales: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Clients clustered by k-means on scaled, log-transformed RFM figures."""
    feats = materialize(rfm_features(sales), "rfm-features")
    stages = [
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]
    prep, model = _prepare_and_fit(stages, KMeans(k=k, seed=seed, featuresCol="features", maxIter=50), feats)
    centres = [c.tolist() for c in model.clusterCenters()]
    return prep.transform(feats).select(
        "client_id", _nearest_centre("features", centres).alias("cluster"), "recency_days", "n_sales", "revenue"
    )


def client_kmeans_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Behavioural clusters of clients with valid sales, with the clients table's name and segment."""
    segments = kmeans_segments(sales_plan.load_valid_sales(spark, source_dir), k)
    clients = load_clients(spark, source_dir).select("client_id", "name", "segment")
    return segments.join(clients, "client_id", "left")


# --- Next products per client from co-purchase pairs ------------------------------------------------------


def recommend(sales: DataFrame, n: int = 5, min_support: float = 0.0001) -> DataFrame:
    """Top ``n`` products per client that it has not bought, scored by co-purchase confidence.

    A candidate ``b`` for a client who bought ``a`` scores
    ``baskets(a, b) / baskets(a)`` (how often buyers of ``a`` also take ``b``
    in the same basket); scores add up over all the client's products, because
    a weak partner of many can be the best of all.  Where these give fewer than
    ``n`` products, the most popular ones that the client has not bought
    follow, with a score of 0.
    """
    pairs = frequent_pairs(sales, ["client_id", "sale_date"], "product", min_support)
    both = pairs.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"), "n_baskets").unionByName(
        pairs.select(F.col("item_b").alias("a"), F.col("item_a").alias("b"), "n_baskets")
    )
    baskets = sales.select("client_id", "sale_date", "product").distinct()
    item_baskets = baskets.groupBy(F.col("product").alias("a")).agg(F.count(F.lit(1)).alias("n_a"))
    rules = both.join(item_baskets, "a").withColumn("confidence", F.col("n_baskets") / F.col("n_a"))
    bought = sales.select("client_id", F.col("product").alias("a")).distinct()
    scored = (
        bought.join(rules, "a")
        .groupBy("client_id", F.col("b").alias("product"))
        .agg(F.sum("confidence").alias("score"))
    )
    owned = bought.select("client_id", F.col("a").alias("product"))
    # A client with m products has n others among the m + n most popular ones.
    by_sales = Window.orderBy(F.col("n_a").desc(), F.col("a").asc())  # one row per product
    popular = item_baskets.select(F.col("a").alias("product"), F.row_number().over(by_sales).alias("place"))
    places = owned.groupBy("client_id").agg(F.explode(F.sequence(F.lit(1), (F.count("*") + n).cast("int"))).alias("place"))
    fallback = places.join(popular, "place").select("client_id", "product", F.lit(0.0).alias("score"), "place")
    either = scored.withColumn("place", F.lit(None).cast("int")).unionByName(fallback)
    either = either.groupBy("client_id", "product").agg(F.max("score").alias("score"), F.min("place").alias("place"))
    fresh = either.join(owned, ["client_id", "product"], "left_anti")
    ranked = top_n_per_group(fresh, ["client_id"], [F.col("score").desc(), F.col("place").asc_nulls_last(), F.col("product").asc()], n)
    return ranked.select("client_id", "rank", "product", "score")


def product_recommendations(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """For each client, ``n`` products it has not bought: those bought with its own first, then popular ones."""
    return recommend(sales_plan.load_valid_sales(spark, source_dir), n)


# --- Purchase propensity over the next seven days ------------------------------------------------------------

LOOKBACK_DAYS = 28
HORIZON_DAYS = 7


def propensity_examples(events: DataFrame, as_of: dt.date, step_days: int = 7) -> DataFrame:
    """One row per (user, cutoff day) with activity in the lookback and the next-7-day label.

    Cutoffs fall on ``as_of`` and every ``step_days`` days before.  Each event is copied to the
    cutoffs whose lookback window contains it (at most lookback / step of
    them), and each purchase to the cutoffs whose horizon contains it.
    """
    day = F.to_date("ts")
    origin = F.lit(as_of)
    ev = events.select("user_id", "event", day.alias("day"))
    # Cutoffs c with c - LOOKBACK <= day < c: c in (day, day + LOOKBACK], aligned to the step.
    first = F.date_add(origin, (F.floor(F.datediff("day", origin) / step_days).cast("int") + 1) * step_days)
    n_back = LOOKBACK_DAYS // step_days
    past = ev.select(
        "user_id", "event", "day", F.explode(F.sequence(F.lit(0), F.lit(n_back - 1))).alias("k")
    ).withColumn("cutoff", F.date_add(first, F.col("k") * step_days)).where(F.col("cutoff") <= origin)
    feats = past.groupBy("user_id", "cutoff").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event") == "view").alias("n_view"),
        F.count_if(F.col("event") == "click").alias("n_click"),
        F.count_if(F.col("event") == "add_to_cart").alias("n_cart"),
        F.count_if(F.col("event") == "remove_from_cart").alias("n_uncart"),
        F.count_if(F.col("event") == "purchase").alias("n_purchase"),
        # A bit for each day of the lookback: a distinct count would group by day as well.
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, datediff(cutoff, day))"))).cast("long").alias("n_days"),
        F.min(F.datediff("cutoff", "day")).alias("days_since_last"),
        F.count_if(F.datediff("cutoff", "day") <= 7).alias("n_events_7d"),
        F.count_if((F.datediff("cutoff", "day") <= 7) & (F.col("event") == "add_to_cart")).alias("n_cart_7d"),
        F.count_if((F.datediff("cutoff", "day") <= 7) & (F.col("event") == "purchase")).alias("n_purchase_7d"),
    )
    # Cutoffs c with c <= day < c + HORIZON: the aligned cutoff at or before the day.
    at_or_before = F.date_add(origin, F.floor(F.datediff("day", origin) / step_days).cast("int") * step_days)
    future = ev.where(F.col("event") == "purchase").select("user_id", at_or_before.alias("cutoff")).distinct()
    labelled = feats.join(future.withColumn("label", F.lit(1.0)), ["user_id", "cutoff"], "left")
    return labelled.withColumn("label", F.coalesce("label", F.lit(0.0)))


PROPENSITY_FEATURES = [
    "n_events",
    "n_view",
    "n_click",
    "n_cart",
    "n_uncart",
    "n_purchase",
    "n_days",
    "days_since_last",
    "n_events_7d",
    "n_cart_7d",
    "n_purchase_7d",
]


def propensity(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores as of the day after the last event, held-out examples with predictions).

    Trains on cutoffs whose horizon lies fully in the past, holding out the
    last four weeks of them for evaluation, and scores every user with an
    event in the last four weeks.
    """
    as_of = events.agg(F.date_add(F.max(F.to_date("ts")), 1)).first()[0]
    ex = materialize(propensity_examples(events, as_of), "propensity-examples")
    known = ex.where(F.date_add("cutoff", HORIZON_DAYS) <= F.lit(as_of))
    latest_cutoff = known.agg(F.max("cutoff")).scalar()
    train = known.where(F.col("cutoff") <= F.date_sub(latest_cutoff, 28))
    test = known.where(F.col("cutoff") > F.date_sub(latest_cutoff, 28))
    stages = [
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    prep, model = _prepare_and_fit(stages, lr, train.select(*PROPENSITY_FEATURES, "label"))
    p = _sigmoid(_dot("features", model.coefficients.toArray(), model.intercept))
    current = ex.where(F.col("cutoff") == F.lit(as_of))
    scored = prep.transform(current).select("user_id", F.col("cutoff").alias("as_of"), p.alias("p_purchase_7d"))
    held_out = prep.transform(test).select("user_id", "cutoff", "label", p.alias("p"))
    return scored, held_out


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recently active user's estimated chance of a purchase in the next seven days."""
    scored, _ = propensity(events_plan.load_valid_events(spark, source_dir))
    return scored


# --- Daily revenue forecast with trend and weekday pattern ---------------------------------------------------


def forecast_daily(sales: DataFrame, horizon: int = 30) -> DataFrame:
    """Linear trend plus weekday effects fitted to daily revenue, projected ``horizon`` days ahead."""
    daily = materialize(
        sales.groupBy(F.col("sale_date").alias("day")).agg(F.sum("total").cast("double").alias("revenue")), "daily-revenue"
    )
    first = daily.agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    d0 = daily.agg(F.min("day")).scalar()
    hist = daily.withColumn("t", F.datediff("day", d0).cast("double"))
    hist = hist.withColumn("dow", (F.dayofweek("day") - 1).cast("double"))
    stages = [
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
    ]
    lr = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0)
    prep, model = _prepare_and_fit(stages, lr, hist)
    prediction = _dot("features", model.coefficients.toArray(), model.intercept)
    future = first.select(
        "_d0", F.explode(F.sequence(F.date_add("_d1", 1), F.date_add("_d1", horizon))).alias("day")
    ).select(
        "day",
        F.datediff("day", "_d0").cast("double").alias("t"),
        (F.dayofweek("day") - 1).cast("double").alias("dow"),
    )
    predicted = prep.transform(future).select("day", F.greatest(prediction, F.lit(0.0)).alias("forecast"))
    sd = prep.transform(hist).select(F.stddev_samp(F.col("revenue") - prediction)).scalar()
    return predicted.select(
        "day",
        F.round("forecast", 2).alias("forecast"),
        F.round(F.greatest(F.col("forecast") - 1.96 * sd, F.lit(0.0)), 2).alias("lower"),
        F.round(F.col("forecast") + 1.96 * sd, 2).alias("upper"),
    )


def daily_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    """Revenue forecast for each of the next ``horizon`` days after the last sale day."""
    return forecast_daily(sales_plan.load_valid_sales(spark, source_dir), horizon)


# --- Premium or Standard from purchase behaviour -------------------------------------------------------------


def segment_label(c):
    """1.0 for Premium, 0.0 for Standard, NULL otherwise; case and surrounding spaces ignored."""
    s = F.lower(F.trim(c))
    return F.when(s == "premium", 1.0).when(s == "standard", 0.0)


def segment_model(sales: DataFrame, clients: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(predictions for every client with sales, held-out rows with labels and predictions)."""
    feats = rfm_features(sales).withColumn(
        "avg_basket", F.log1p(F.col("revenue") / F.col("n_sales"))
    )
    labelled = materialize(
        feats.join(clients.select("client_id", "segment"), "client_id", "left").withColumn(
            "label", segment_label(F.col("segment"))
        ),
        "segment-features",
    )
    train_all = labelled.where(F.col("label").isNotNull())
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("client_id")), F.lit(5))
    train = train_all.where(bucket != 0)
    test = train_all.where(bucket == 0)
    cols = ["f_recency", "f_frequency", "f_monetary", "avg_basket"]
    stages = [
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    prep, model = _prepare_and_fit(stages, lr, train)
    p = _sigmoid(_dot("features", model.coefficients.toArray(), model.intercept))
    out = prep.transform(labelled).select(
        "client_id",
        "segment",
        F.when(p > 0.5, "Premium").otherwise("Standard").alias("predicted_segment"),
        p.alias("p_premium"),
    )
    held_out = prep.transform(test).select("client_id", "label", F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"), p.alias("p"))
    return out, held_out


def client_segment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted Premium/Standard segment of every client with valid sales."""
    out, _ = segment_model(sales_plan.load_valid_sales(spark, source_dir), load_clients(spark, source_dir))
    return out


# --- Unusual service-hours in the logs ------------------------------------------------------------------------


def log_anomalies(logs: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Service-hours whose volume or error share is far from the service's usual hours.

    Per service, the median and median absolute deviation of hourly volume
    and error share are learned from all its hours (exact percentiles over a
    per-service aggregate); an hour is flagged when its robust z-score
    ``0.6745 |x - median| / MAD`` exceeds ``threshold`` for either figure.
    A deviation counts for at least the noise of a count: the square root of
    the usual volume, and of the expected errors among the hour's lines (one at
    least), so that a single error in a quiet service is not unusual.  Hours
    without lines between a service's first and last one are included.
    """
    hourly = logs.groupBy("service", truncate_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_logs"), F.count_if(F.col("level") == "ERROR").alias("n_errors")
    )
    spans = hourly.groupBy("service").agg(F.expr("explode(sequence(min(hour), max(hour), interval 1 hour))").alias("hour"))
    hourly = spans.join(hourly, ["service", "hour"], "left").fillna(0, ["n_logs", "n_errors"])
    hourly = hourly.withColumn("error_share", F.coalesce(F.try_divide("n_errors", "n_logs"), F.lit(0.0))).withColumn(
        "volume", F.col("n_logs").cast("double")
    )
    med = hourly.groupBy("service").agg(
        F.median("volume").alias("_mv"), F.median("error_share").alias("_me")
    )
    dev = hourly.join(med, "service").groupBy("service").agg(
        F.first("_mv").alias("_mv"),
        F.first("_me").alias("_me"),
        F.median(F.abs(F.col("volume") - F.col("_mv"))).alias("_dv"),
        F.median(F.abs(F.col("error_share") - F.col("_me"))).alias("_de"),
    )

    lines = F.greatest(F.col("volume"), F.lit(1.0))
    noise = {"volume": F.sqrt(F.greatest(F.col("_mv"), F.lit(1.0))), "error_share": F.sqrt(F.greatest(F.col("_me") * lines, F.lit(1.0))) / lines}

    def z(x, m, d):
        return F.abs(F.col(x) - F.col(m)) / F.greatest(F.col(d) / 0.6745, noise[x])

    scored = hourly.join(dev, "service").select(
        "service",
        "hour",
        "n_logs",
        "n_errors",
        F.round("error_share", 4).alias("error_share"),
        z("volume", "_mv", "_dv").alias("volume_z"),
        z("error_share", "_me", "_de").alias("error_z"),
    )
    return scored.withColumn("is_anomaly", (F.col("volume_z") > threshold) | (F.col("error_z") > threshold))


def log_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every service-hour with its robust z-scores and whether it is unusual."""
    return log_anomalies(logs_plan.load_valid_logs(spark, source_dir))
