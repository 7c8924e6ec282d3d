"""Out-of-stock feed: reply decoding, the replayed daily files and stock reports.

Replies from the service are kept in a log (``feed_responses``). These plans
decode the log, decide each request date's final file the way the daily
landing would, and report on what the shop listed as out of stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.typing import lenient_int
from tillroll.operators import feed
from tillroll.plans.tables import feed_replies, silver_orders
from tillroll.sources.feed_api import RecordedFeed, request_dates


def api_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every reply that yields records, with its 1-based position."""
    return feed.reply_records(feed_replies(spark, root)).select("response_id", "position", "product_id", "date")


def feed_response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each reply's outcome and record count, and whether it decides its day's file."""
    replies = feed_replies(spark, root)
    decided = feed.with_outcome(replies)
    finals = feed.final_reply_ids(replies).select("response_id", F.lit(True).alias("is_final"))
    return decided.join(finals, "response_id", "left").select(
        "response_id",
        "request_date",
        "status",
        "outcome",
        "record_count",
        F.coalesce("is_final", F.lit(False)).alias("is_final"),
    )


def feed_backfill_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every request date's final file, as the backfill leaves them."""
    return feed.final_records(feed_replies(spark, root))


def feed_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per requested day: how the service answered and whether the day got a raw file.

    Counts replies by outcome, takes the outcome of the latest reply, and
    marks whether some reply yielded records (the day has a file). Days whose
    latest reply is an error but which still have a file keep an older
    answer; days with only errors have no file at all.
    """
    decided = feed.with_outcome(feed_replies(spark, root))
    return decided.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("outcome") == feed.RECORDS).alias("records_replies"),
        F.count_if(F.col("outcome") == feed.EMPTY).alias("empty_replies"),
        F.count_if(F.col("outcome") == feed.ERROR).alias("error_replies"),
        F.max_by("outcome", F.struct("fetched_at", "response_id")).alias("latest_outcome"),
        (F.count_if(F.col("outcome") == feed.RECORDS) > 0).alias("has_file"),
        F.max(F.datediff(F.to_date("fetched_at"), F.col("request_date"))).cast("int").alias("max_fetch_delay_days"),
    )


def feed_conflicting_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Request dates whose records replies disagree, compared as multisets of records."""
    replies = feed_replies(spark, root)
    decided = feed.with_outcome(replies).where(F.col("outcome") == feed.RECORDS)
    # A reply's answer: its records sorted, so equal multisets give equal arrays.
    answers = decided.select("request_date", "response_id", F.array_sort("records").alias("answer"))
    per_day = answers.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("record_replies"),
        F.count_distinct(F.sha2(F.to_json("answer"), 256)).alias("answers"),
    )
    final_counts = (
        feed.final_records(replies).groupBy("request_date").agg(F.count(F.lit(1)).alias("final_records"))
    )
    return (
        per_day.where(F.col("answers") >= 2)
        .join(final_counts, "request_date", "left")
        .select("request_date", "record_replies", "answers", "final_records")
    )


def out_of_stock_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per request date with a file: records landed and distinct typed products."""
    rows = feed.final_records(feed_replies(spark, root))
    return rows.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(lenient_int("product_id")).alias("products"),
    )


def out_of_stock_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive days on which each product was listed.

    Gaps and islands: within a product, days minus their rank is constant
    along a run. The window is per product over its distinct listed days.
    """
    listed = feed.listings(feed_replies(spark, root))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy("day"))
    islands = listed.withColumn("run", F.date_sub("day", rank))
    return islands.groupBy("product_id", "run").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("days"),
    ).select("product_id", "start_date", "end_date", "days")


def out_of_stock_ordered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines for a product on a day the feed listed it out of stock."""
    listed = feed.listings(feed_replies(spark, root)).withColumnRenamed("day", "order_date")
    lines = silver_orders(spark, root).where(F.col("product_id").isNotNull())
    joined = lines.join(listed, ["product_id", "order_date"], "left_semi")
    return joined.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


# Days of history behind a product's expected daily units.
LOST_UNITS_WINDOW_DAYS = 56


def out_of_stock_lost_units(spark: SparkSession, root: str, window_days: int = LOST_UNITS_WINDOW_DAYS) -> DataFrame:
    """Per product and listed day: expected units, units sold and the shortfall.

    Expected units are the product's mean daily units over the ``window_days``
    days before the listed day (days without lines count as zero, days before
    the first order of all don't count; NULL without any day). Each
    listing is expanded into its window's days and joined to the product's
    daily units on (product, day), a bounded expansion rather than a range
    join. Returns (product_id, day, expected_units, sold_units, lost_units).
    """
    listed = feed.listings(feed_replies(spark, root))
    daily = (
        silver_orders(spark, root)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.col("order_date").alias("d"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    window = listed.select(
        "product_id", "day",
        F.explode(F.sequence(F.date_sub("day", window_days), F.date_sub("day", 1))).alias("d"),
    )
    start = daily.agg(F.min("d")).first()[0]
    known_days = F.least(F.lit(window_days), F.datediff("day", F.lit(start).cast("date")))
    history = window.join(daily, ["product_id", "d"], "left").groupBy("product_id", "day").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    ).select("product_id", "day", F.when(known_days > 0, F.col("units") / known_days).alias("expected_units"))
    sold = daily.select("product_id", F.col("d").alias("day"), F.col("units").alias("sold_units"))
    return history.join(sold, ["product_id", "day"], "left").select(
        "product_id",
        "day",
        "expected_units",
        F.coalesce("sold_units", F.lit(0)).cast("bigint").alias("sold_units"),
        F.when(F.col("expected_units").isNotNull(), F.greatest(
            F.col("expected_units") - F.coalesce("sold_units", F.lit(0)), F.lit(0.0))).alias("lost_units"),
    )


def api_feed_scan(spark: SparkSession, root: str, first: dt.date = dt.date(2021, 6, 1),
                  last: dt.date = dt.date(2022, 5, 31)) -> DataFrame:
    """Replies the service gave for every date from ``first`` to ``last`` (by default the shop's trading year).

    The recorded reply log stands in for the live service, so the scan is a
    semi-join of the requested dates with the log.
    """
    dates = request_dates(spark, first, last)
    return RecordedFeed(feed_replies(spark, root)).fetch(dates)
