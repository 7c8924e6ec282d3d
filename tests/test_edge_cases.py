"""Cases at the edges: long chains, damaged replies, empty files, failed swaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.typing import lenient_int
from tillroll.operators import feed
from tillroll.plans import clients, models
from tillroll.sinks import files
from tillroll.sources.bronze import BronzeLayout
from tillroll.streaming import feed as feed_stream


def test_a_long_chain_is_one_cluster(spark):
    links = [(k, f"address {k // 2}") for k in range(300)] + [(k, f"shared {(k + 1) // 2}") for k in range(300)]
    got = clients.connected_components(spark.createDataFrame(links, "id int, email string")).collect()
    assert {r["component"] for r in got} == {0} and len(got) == 300


def test_every_product_ever_ordered_has_a_forecast(spark):
    lines = spark.createDataFrame(
        [(1, dt.date(2021, 6, 1), 5), (2, dt.date(2022, 5, 31), 7)], "product_id int, order_date date, quantity int")
    got = models.demand_forecast(lines, dt.date(2022, 5, 31)).groupBy("product_id").agg(F.count("*").alias("n"), F.sum("units_forecast").alias("u"))
    got = {r["product_id"]: r for r in got.collect()}
    assert got[1]["n"] == got[2]["n"] == 7 and 0 < got[1]["u"] < got[2]["u"]


def test_int_text_ends_at_its_last_character(spark):
    texts = ["7.0", "7.0 ", "7 ", "7.0\u0085"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int("t").alias("n")).collect()
    assert [r["n"] for r in got] == [7, None, None, None]


def test_text_after_the_json_makes_a_reply_an_error(spark):
    record = '{"product_id": 1, "date": "2022-01-01"}'
    # Damaged bodies made up for the test.
    bodies = {f"[{record}]": "records", f" [{record}]\n": "records", f"[{record}] <html>": "error", "[] trailing": "error", "[]] []": "error",
              "[]": "empty", "{}": "empty", "[{'product_id': 1}]": "error", "": "error", "null": "error"}
    replies = spark.createDataFrame([(k, 200, b) for k, b in enumerate(bodies)], "response_id int, status int, body string")
    got = feed.with_outcome(replies).orderBy("response_id").collect()
    assert [r["outcome"] for r in got] == list(bodies.values())
    assert {r["response_id"] for r in feed.array_object_values(replies, "date").collect()} == {0, 1}


def test_the_feed_stream_starts_without_records(spark, work):
    schema = "response_id bigint, request_date date, fetched_at timestamp, status int, body string"
    day, at = dt.date(2022, 1, 1), dt.datetime(2022, 1, 1, 12)
    layout = BronzeLayout(f"{work}/bronze", "shop")
    for k, (status, body) in enumerate([(200, "[]"), (500, "oops"), (200, '[{"product_id": 1, "date": "2022-01-01"}]')]):
        spark.createDataFrame([(k, day, at, status, body)], schema).write.mode("append").parquet(f"{work}/replies")
        replies = spark.readStream.schema(schema).parquet(f"{work}/replies")
        feed_stream.start_feed_to_bronze(replies, layout, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    assert [r["product_id"] for r in feed_stream.read_final_files(spark, f"{work}/state").collect()] == ["1"]


def test_a_file_with_just_a_header_is_present(spark, work):
    layout, day = BronzeLayout(f"{work}/bronze", "shop"), dt.date(2022, 1, 1)
    files.write_csv(spark.createDataFrame([], "product_id string, date string"), layout.feed_path(day))
    days = spark.createDataFrame([(day,), (dt.date(2022, 1, 2),)], "run_date date")
    got = {r["run_date"]: (r["present"], r["row_count"]) for r in layout.feed_presence(spark, days).collect()}
    assert got == {day: (True, 0), dt.date(2022, 1, 2): (False, 0)}
    assert [r["row_count"] for r in layout.inventory(spark).collect()] == [0]


def test_a_failed_swap_leaves_the_old_content(spark, work):
    spark.range(3).write.parquet(f"{work}/table")
    with pytest.raises(Exception):
        files.replace_path(spark, f"{work}/never-written", f"{work}/table", work)
    assert spark.read.parquet(f"{work}/table").count() == 3
