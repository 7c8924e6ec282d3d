"""Models over the warehouse: out-of-stock risk, demand forecast and client segments.

Features come from grouped aggregates and per-product (or per-client)
windows over daily rows, so their cost grows with the number of active
(product, day) pairs and a bounded number of training rows. Models are Spark ML
estimators, which train over the partitioned feature table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import feed
from tillroll.plans import specs
from tillroll.plans.tables import feed_replies, silver, silver_orders
from tillroll.sinks.files import kept

RISK_FEATURES = ("lines_1d", "units_1d", "lines_7d", "units_7d", "listed_1d", "listed_7d", "listed_28d")
# Product-days that the risk model is fitted on, about, at most.
TRAINING_ROWS = 1_000_000
SEGMENT_FEATURES = ("orders", "basket_size", "recency_days", "store_count", "top_store_share")
SEGMENTS = 4
SEED = 7


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01"))


def daily_activity(lines: DataFrame) -> DataFrame:
    """``product_id, day, lines, units``: what was ordered of each product on each day."""
    return lines.where(F.col("order_date").isNotNull()).groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.count("*").alias("lines"), F.sum(F.coalesce("quantity", F.lit(0).cast("bigint"))).alias("units"))


def risk_features(lines: DataFrame, listed: DataFrame, keys: DataFrame) -> DataFrame:
    """``activity_features`` of order lines."""
    return activity_features(daily_activity(lines), listed, keys)


def activity_features(activity: DataFrame, listed: DataFrame, keys: DataFrame) -> DataFrame:
    """For each (product_id, day) of ``keys``: recent order and listing activity and tomorrow's label.

    ``activity`` is that of ``daily_activity``. Days without any activity count as zeros, so ``keys`` may hold any day.
    """
    none = F.lit(0).cast("bigint")
    ordered = activity.where("product_id is not null").select("product_id", "day", "lines", "units", none.alias("listed"), none.alias("wanted"))
    marks = listed.select("product_id", "day", none.alias("lines"), none.alias("units"), F.lit(1).alias("listed"), none.alias("wanted"))
    asked = keys.select("product_id", "day", none.alias("lines"), none.alias("units"), none.alias("listed"), F.lit(1).alias("wanted"))
    # One shuffle by product serves both the days and the windows over them.
    daily = ordered.unionByName(marks).unionByName(asked).repartition("product_id").groupBy("product_id", "day").agg(
        F.sum("lines").alias("lines_1d"), F.sum("units").alias("units_1d"), F.max("listed").alias("listed_1d"),
        F.max("wanted").alias("wanted")).withColumn("n", _day_number("day"))
    w = Window.partitionBy("product_id").orderBy("n")
    sums = {f"{c}_{n}d": F.sum(f"{c}_1d").over(w.rangeBetween(1 - n, 0))
            for c, n in (("lines", 7), ("units", 7), ("listed", 7), ("listed", 28))}
    label = F.coalesce(F.max("listed_1d").over(w.rangeBetween(1, 1)), F.lit(0))
    return daily.withColumns(sums | {"label": label}).where("wanted = 1").select(
        "product_id", "day", *[F.col(c).cast("double").alias(c) for c in (*RISK_FEATURES, "label")])


def product_days(products: DataFrame, first: dt.date, last: dt.date, most: int | None = None) -> DataFrame:
    """Every product on every day from ``first`` to ``last``, or about ``most`` of these rows, chosen by a hash.

    The choice knows nothing of what happened on a day.
    """
    days = F.sequence(F.lit(first), F.lit(last))
    out = products.select("product_id", F.explode(days).alias("day"))
    rows = products.count() * ((last - first).days + 1) if most else 0
    if most and rows > most:
        out = out.where(F.pmod(F.xxhash64("product_id", "day"), F.lit(1 << 40)) < int(most / rows * (1 << 40)))
    return out


def fit_risk_model(features: DataFrame):
    assembler = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model]).fit(features)


def risk_score(fitted) -> F.Column:
    """The fitted model's probability of a listing as a native column expression.

    The model is seven weights, so scoring is a sigmoid of a weighted sum of
    the feature columns, evaluated in generated code rather than through the
    model's vector functions.
    """
    _, scaler, model = fitted.stages
    weights = [
        (w / sd if sd else 0.0) for w, sd in zip(model.coefficients.toArray(), scaler.std.toArray())
    ]
    margin = F.lit(float(model.intercept))
    for name, w in zip(RISK_FEATURES, weights):
        margin = margin + F.lit(float(w)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def out_of_stock_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk that each product is listed out of stock on the day after the data ends.

    Trains on product-days before the last day, with or without activity
    (label: listed the next day): all of them, or ``TRAINING_ROWS`` chosen by a
    hash. Scores every known product (the catalogue and any product ordered or
    listed) on the last day. Returns (product_id, score_date, risk).
    """
    # Both are far smaller than the order lines and replies they come from, which are read once.
    activity = kept(daily_activity(silver_orders(spark, root)))
    listed = kept(feed.listings(feed_replies(spark, root)))
    first_day, last_day = activity.select("day").unionByName(listed.select("day")).agg(F.min("day"), F.max("day")).first()
    known = kept(_products_of(silver(spark, root, specs.PRODUCTS), activity, listed))
    if last_day is None:
        return known.select("product_id", F.lit(None).cast("date").alias("score_date"), F.lit(0.0).alias("risk")).where("false")
    past = product_days(known, first_day, last_day - dt.timedelta(days=1), TRAINING_ROWS)
    training = activity_features(activity, listed, past).persist()
    fitted = fit_risk_model(training)
    training.unpersist()
    recent = F.col("day") > F.date_sub(F.lit(last_day), 28)
    features = activity_features(activity.where(recent), listed.where(recent), product_days(known, last_day, last_day))
    return features.select("product_id", F.date_add("day", 1).alias("score_date"), risk_score(fitted).alias("risk"))


def _products_of(*tables: DataFrame) -> DataFrame:
    """The distinct products that any of the tables names."""
    return reduce(DataFrame.unionByName, (t.select("product_id") for t in tables)).where("product_id is not null").distinct()


def known_products(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the catalogue's products and of any product ordered or listed."""
    return _products_of(silver(spark, root, specs.PRODUCTS), silver_orders(spark, root), feed.listings(feed_replies(spark, root)))


def demand_forecast(lines: DataFrame, as_of: dt.date, horizon: int = 7, half_life: float = 28.0,
                    weekday_weight: float = 0.5) -> DataFrame:
    """Per product ordered up to ``as_of`` and day after it: expected units.

    Means are over the whole history (days without lines count as zero), a day
    counting half as much as one ``half_life`` days later. The forecast for a
    day blends the product's mean units on that weekday with its mean daily
    units, ``weekday_weight`` on the weekday part: the weekday profile alone
    rests on few days and is noisy, the blend shrinks it toward the steadier
    overall level.
    """
    past = lines.where(F.col("product_id").isNotNull() & (F.col("order_date") <= F.lit(as_of)))
    first = past.agg(F.min("order_date")).first()[0] or as_of
    total = dict.fromkeys(range(1, 8), 0.0)  # weight of all days so far, by day of the week from Sunday
    for age in range((as_of - first).days + 1):
        total[(as_of - dt.timedelta(days=age)).isoweekday() % 7 + 1] += 0.5 ** (age / half_life)
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(as_of), "order_date") / half_life)
    units = F.coalesce(F.sum(F.col("quantity") * weight), F.lit(0.0))
    weights = F.create_map(*[F.lit(x) for day, w in total.items() for x in (day, max(w, 1e-9))])
    by_weekday = past.groupBy("product_id", F.dayofweek("order_date").alias("weekday")).agg(units.alias("units")).select(
        "product_id", "weekday", (F.col("units") / weights[F.col("weekday")]).alias("weekday_mean"))
    overall = past.groupBy("product_id").agg((units / F.lit(sum(total.values()))).alias("daily_mean"))
    days = lines.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon)))).alias(
            "forecast_date"
        )
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    # Every product with lines gets all seven weekdays, so a weekday
    # it never sold on still gets the overall part of the blend.
    expanded = overall.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    blended = expanded.join(by_weekday, ["product_id", "weekday"], "left").select(
        "product_id",
        "weekday",
        (F.lit(weekday_weight) * F.coalesce("weekday_mean", F.lit(0.0))
         + F.lit(1.0 - weekday_weight) * F.col("daily_mean")).alias("units_forecast"),
    )
    return blended.join(days, "weekday").select(
        "product_id", "forecast_date", F.greatest(F.col("units_forecast"), F.lit(0.0)).alias("units_forecast")
    )


def product_demand_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Daily units per product for the ``horizon`` days after the last order date."""
    lines = silver_orders(spark, root)
    as_of = lines.agg(F.max("order_date")).first()[0]
    return demand_forecast(lines, as_of or dt.date(1970, 1, 1), horizon)


def client_features(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Per known client with orders: frequency, basket size, recency and store mix."""
    known = clients.where(F.col("id").isNotNull()).select(F.col("id").alias("client_id")).distinct()
    mine = lines.where(F.col("client_id").isNotNull()).join(known, "client_id", "left_semi")
    end = mine.agg(F.max("order_date")).first()[0]
    per_store = mine.groupBy("client_id", "store_id").agg(F.count(F.lit(1)).alias("store_lines"))
    mix = per_store.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("store_count"),
        (F.max("store_lines") / F.sum("store_lines")).alias("top_store_share"),
    )
    activity = mine.groupBy("client_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.max("order_date").alias("last_order"),
    )
    return activity.join(mix, "client_id").select(
        "client_id",
        F.col("orders").cast("double").alias("orders"),
        (F.col("lines") / F.greatest(F.col("orders"), F.lit(1))).alias("basket_size"),
        F.datediff(F.lit(end), F.col("last_order")).cast("double").alias("recency_days"),
        F.col("store_count").cast("double").alias("store_count"),
        F.col("top_store_share").cast("double").alias("top_store_share"),
    )


def segment_inputs(features: DataFrame) -> DataFrame:
    """Client features with their log-scaled copies, the space segments are found in."""
    return features.select(
        "client_id", *SEGMENT_FEATURES,
        *[F.log1p(c).alias(f"log_{c}") for c in SEGMENT_FEATURES],
    )


def fit_segments(logged: DataFrame, k: int = SEGMENTS):
    """Standardise the log features and fit k-means; returns (means, stds, centres) as plain lists."""
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    _, scale, model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged).stages
    return (
        [float(x) for x in scale.mean.toArray()],
        [float(x) for x in scale.std.toArray()],
        [[float(x) for x in c] for c in model.clusterCenters()],
    )


def nearest_segment(means: list[float], stds: list[float], centres: list[list[float]]) -> F.Column:
    """The index of the nearest centre in the standardised space, as a native expression.

    Ties go to the lower index, as k-means assigns them.
    """
    scaled = [
        ((F.col(f"log_{c}") - F.lit(m)) / F.lit(sd)) if sd else F.lit(0.0)
        for c, m, sd in zip(SEGMENT_FEATURES, means, stds)
    ]
    distances = [
        sum(((x - F.lit(v)) ** 2 for x, v in zip(scaled, centre)), F.lit(0.0)) for centre in centres
    ]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    return F.coalesce(*[F.when(d == nearest, F.lit(i)) for i, d in enumerate(distances)]).cast("int")


def client_segments(spark: SparkSession, root: str, k: int = SEGMENTS) -> DataFrame:
    """Cluster clients into ``k`` segments with k-means over standardised log features.

    The fitted centres (k small vectors) become a native expression: each
    client joins the segment whose centre is nearest.
    """
    features = client_features(silver_orders(spark, root), silver(spark, root, specs.CLIENTS)).persist()
    if features.isEmpty():
        return features.select("client_id", F.lit(0).alias("segment"), *SEGMENT_FEATURES)
    logged = segment_inputs(features)
    means, stds, centres = fit_segments(logged, k)
    return logged.select("client_id", nearest_segment(means, stds, centres).alias("segment"), *SEGMENT_FEATURES)
