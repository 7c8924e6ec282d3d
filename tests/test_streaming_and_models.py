"""Streaming loads survive restarts; models beat trivial baselines on held-out days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import feed
from tillroll.plans import models, specs
from tillroll.plans.tables import feed_replies, raw, silver_orders
from tillroll.sources.bronze import BronzeLayout
from tillroll.streaming import feed as feed_stream
from tillroll.streaming import orders as order_stream


def _split_files(df, folder, column, parts):
    df.repartitionByRange(parts, column).write.parquet(folder)


def _rows(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_orders_stream_restart_matches_batch(spark, sf01, work):
    orders = raw(spark, sf01, specs.ORDERS)
    land = f"{work}/landing"
    _split_files(orders.where(F.col("created_at") < "2022-01-01"), f"{land}/a", "created_at", 3)
    source = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(f"{land}/*")
    order_stream.start_orders_to_silver(source, f"{work}/silver", f"{work}/ck").awaitTermination()
    # More lines arrive, late ones included; the stream restarts from its checkpoint.
    _split_files(orders.where(F.col("created_at") >= "2022-01-01"), f"{land}/b", "created_at", 3)
    source = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 2).parquet(f"{land}/*")
    order_stream.start_orders_to_silver(source, f"{work}/silver", f"{work}/ck").awaitTermination()
    got = order_stream.read_orders_silver(spark, f"{work}/silver")
    assert got.count() == got.distinct().count()
    assert _rows(got) == _rows(silver_orders(spark, sf01))


def test_daily_counts_stream_counts_late_lines(spark, sf01, work):
    orders = raw(spark, sf01, specs.ORDERS)
    _split_files(orders, f"{work}/landing", "created_at", 4)
    source = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
    order_stream.start_daily_counts(source, f"{work}/counts", f"{work}/ck").awaitTermination()
    got = {r["order_date"]: (r["lines"], r["units"]) for r in order_stream.read_daily_counts(spark, f"{work}/counts").collect()}
    from tillroll.functions.typing import lenient_int, parse_date

    exact = orders.select(parse_date("order_date").alias("d"), lenient_int("quantity").alias("q")).where("d is not null")
    want = {r["d"]: (r["n"], r["u"]) for r in exact.groupBy("d").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("q"), F.lit(0)).alias("u")).collect()}
    assert got == want


def test_feed_stream_any_order_matches_backfill(spark, sf01, work):
    replies = feed_replies(spark, sf01)
    # Replies arrive in reverse id order, two files at a time.
    _split_files(replies.withColumn("k", -F.col("response_id")), f"{work}/landing", "k", 4)
    schema = replies.schema.add("k", "long")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(f"{work}/landing").drop("k")
    layout = BronzeLayout(f"{work}/bronze", "shop")
    feed_stream.start_feed_to_bronze(source, layout, f"{work}/state", f"{work}/ck").awaitTermination()
    final = feed.final_records(replies)
    assert _rows(feed_stream.read_final_files(spark, f"{work}/state")) == _rows(final)
    for day in {r["request_date"] for r in final.collect()}:
        assert layout.read_feed(spark, day)[0].count() == final.where(F.col("request_date") == day).count()
    listed = feed.listings(replies).groupBy("product_id").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count(F.lit(1)).alias("days"))
    assert _rows(feed_stream.read_first_seen(spark, f"{work}/state")) == _rows(listed)


def test_forecast_beats_baselines_on_held_out_week(spark, sf01):
    """Squared error, the loss a forecast of expected units minimises, on the last week."""
    lines = silver_orders(spark, sf01)
    end = lines.agg(F.max("order_date")).first()[0]
    cutoff = end - dt.timedelta(days=7)
    forecast = models.demand_forecast(lines.where(F.col("order_date") <= F.lit(cutoff)), cutoff, horizon=7)
    actual = lines.where(F.col("order_date") > F.lit(cutoff)).groupBy(
        "product_id", F.col("order_date").alias("forecast_date")).agg(F.sum("quantity").alias("units"))
    flat = models.demand_forecast(lines.where(F.col("order_date") <= F.lit(cutoff)), cutoff, horizon=7,
                                  weekday_weight=0.0).withColumnRenamed("units_forecast", "flat")
    joined = (
        forecast.join(actual, ["product_id", "forecast_date"], "full")
        .join(flat, ["product_id", "forecast_date"], "left")
        .fillna(0.0, ["units_forecast", "units", "flat"])
    )
    errors = joined.agg(
        F.avg((F.col("units_forecast") - F.col("units")) ** 2).alias("model"),
        F.avg((F.col("flat") - F.col("units")) ** 2).alias("flat"),
        F.avg(F.col("units") ** 2).alias("zero"),
    ).first()
    assert errors["model"] < errors["zero"] and errors["model"] <= errors["flat"]


def test_risk_model_scores_every_known_product(spark, sf01):
    from tillroll.plans.tables import silver

    scores = models.out_of_stock_risk_model(spark, sf01).collect()
    assert scores and all(0.0 <= r["risk"] <= 1.0 for r in scores)
    assert len({r["product_id"] for r in scores}) == len(scores)
    catalogue = {r["product_id"] for r in silver(spark, sf01, specs.PRODUCTS).collect() if r["product_id"] is not None}
    assert catalogue <= {r["product_id"] for r in scores}
    assert len({r["score_date"] for r in scores}) == 1


def test_segments_cover_each_client_once(spark, sf01):
    seg = models.client_segments(spark, sf01).collect()
    ids = [r["client_id"] for r in seg]
    assert len(ids) == len(set(ids)) and {r["segment"] for r in seg} <= set(range(models.SEGMENTS))
    assert len({r["segment"] for r in seg}) > 1


def test_feed_stream_restart_keeps_each_reply_once(spark, sf01, work):
    replies = feed_replies(spark, sf01)
    layout = BronzeLayout(f"{work}/bronze", "shop")
    first = replies.where(F.col("fetched_at") < F.lit("2022-01-01"))
    _split_files(first, f"{work}/landing/a", "response_id", 2)
    source = spark.readStream.schema(replies.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing/*")
    feed_stream.start_feed_to_bronze(source, layout, f"{work}/state", f"{work}/ck").awaitTermination()
    # Later replies arrive after the stop; the stream resumes from its checkpoint.
    _split_files(replies.where(F.col("fetched_at") >= F.lit("2022-01-01")), f"{work}/landing/b", "response_id", 2)
    source = spark.readStream.schema(replies.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing/*")
    feed_stream.start_feed_to_bronze(source, layout, f"{work}/state", f"{work}/ck").awaitTermination()
    assert _rows(feed_stream.read_final_files(spark, f"{work}/state")) == _rows(feed.final_records(replies))


def test_orders_stream_stops_on_unparseable_date(spark, work):
    import pytest

    # Made-up raw order lines, the second with an impossible date.
    rows = [("1", "1", "1", "1", "1", "2021-06-01", "2021-06-01 10:00:00", None),
            ("2", "1", "1", "1", "1", "2021-02-30", "2021-06-01 10:00:00", None)]
    cols = ("order_id", "product_id", "client_id", "store_id", "quantity", "order_date", "created_at", "order_note")
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    df.write.parquet(f"{work}/landing")
    source = spark.readStream.schema(df.schema).parquet(f"{work}/landing")
    query = order_stream.start_orders_to_silver(source, f"{work}/silver", f"{work}/ck")
    with pytest.raises(Exception, match="order_date"):
        query.awaitTermination()


def test_risk_scores_match_the_true_rate_on_held_out_days(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    lines, listed = silver_orders(spark, folder), feed.listings(feed_replies(spark, folder))
    known = models.known_products(spark, folder)
    first, last = lines.agg(F.min("order_date"), F.max("order_date")).first()
    cut = last - dt.timedelta(days=60)
    past = models.product_days(known, first, cut - dt.timedelta(days=1), 300_000)
    fitted = models.fit_risk_model(models.risk_features(lines, listed, past))
    # Every known product on every later day, whatever happened on it.
    held_out = models.risk_features(lines, listed, models.product_days(known, cut, last - dt.timedelta(days=1)))
    n, rate, mean = held_out.agg(F.count("*"), F.avg("label"), F.avg(models.risk_score(fitted))).first()
    assert n == known.count() * 60
    assert 0 < rate and 0.5 * rate < mean < 2 * rate


def test_risk_features_of_quiet_and_busy_days(spark):
    day = dt.date(2022, 1, 10)
    lines = spark.createDataFrame([(1, day, 3), (1, day, None), (1, day - dt.timedelta(days=6), 2), (1, day - dt.timedelta(days=7), 9)],
                                  "product_id int, order_date date, quantity int")
    listed = spark.createDataFrame([(1, day + dt.timedelta(days=1)), (1, day - dt.timedelta(days=27))], "product_id int, day date")
    keys = spark.createDataFrame([(1, day), (2, day)], "product_id int, day date")
    rows = {r["product_id"]: tuple(r)[2:] for r in models.risk_features(lines, listed, keys).collect()}
    # lines and units of a day and a week, listings of a day, a week and four weeks, the label
    assert rows == {1: (2, 3, 3, 5, 0, 0, 1, 1), 2: (0,) * 8}


def test_segment_assignment_is_the_nearest_centre(spark, sf01):
    import numpy as np

    from tillroll.plans.tables import silver

    features = models.client_features(silver_orders(spark, sf01), silver(spark, sf01, specs.CLIENTS))
    logged = models.segment_inputs(features)
    means, stds, centres = models.fit_segments(logged)
    rows = logged.select(
        "client_id", *[f"log_{c}" for c in models.SEGMENT_FEATURES],
        models.nearest_segment(means, stds, centres).alias("segment"),
    ).collect()
    x = np.array([[r[f"log_{c}"] for c in models.SEGMENT_FEATURES] for r in rows])
    scaled = np.where(np.array(stds) > 0, (x - np.array(means)) / np.where(np.array(stds) > 0, stds, 1.0), 0.0)
    distances = ((scaled[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)
    assert [r["segment"] for r in rows] == list(distances.argmin(axis=1))


def test_the_risk_model_reads_the_order_lines_once(spark, data_dir, monkeypatch):
    reads = []
    monkeypatch.setattr(models, "silver_orders", lambda *where: reads.append(where) or silver_orders(*where))
    assert models.out_of_stock_risk_model(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(reads) == 1
