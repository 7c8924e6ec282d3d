"""Feed replies as a stream: keep each request date's raw file current.

Replies may arrive in any order, days late, or repeated. Each micro-batch
decides, per request date, the winning reply among the batch's records
replies and the winner stored so far, the later in (fetched_at,
response_id) order winning. Dates whose winner changed get their raw file
replaced (staged, then swapped) and their product listings rewritten.

Two Parquet tables carry the stream's state besides Spark's checkpoint:

``decisions``  one row per (batch, request_date) that changed, with the
               winning reply's stamp and records; partitioned by request date
               and batch id, so a batch reads only its own days.
``listings``   one row per (day, typed product) listed in the day's
               current file; partitioned by day and replaced day by day.

Every batch overwrites only its own partitions, so replaying a batch after
a restart gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.typing import lenient_int
from tillroll.operators import feed
from tillroll.plans.jobs import land_feed_files
from tillroll.sinks.files import FileSystem
from tillroll.sources.bronze import BronzeLayout

BATCH = "batch_id"
DECISIONS = (
    "request_date date, fetched_at timestamp, response_id bigint, "
    f"records array<struct<product_id:string,date:string>>, {BATCH} bigint"
)


def _decided(spark: SparkSession, decisions: str) -> DataFrame | None:
    if not FileSystem(spark).exists(decisions):
        return None
    return spark.read.schema(DECISIONS).parquet(decisions)


def _winners(replies: DataFrame) -> DataFrame:
    """The latest records reply of every request date."""
    return replies.groupBy("request_date").agg(
        F.max_by(F.struct("fetched_at", "response_id", "records"), F.struct("fetched_at", "response_id")).alias("w")
    ).select("request_date", "w.fetched_at", "w.response_id", "w.records")


def start_feed_to_bronze(reply_stream: DataFrame, layout: BronzeLayout, state_root: str, checkpoint: str,
                         trigger_available_now: bool = True) -> StreamingQuery:
    """Apply arriving replies to the raw layer as the daily landing would."""
    decisions = f"{state_root.rstrip('/')}/decisions"
    listings = f"{state_root.rstrip('/')}/listings"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = _winners(feed.with_outcome(batch).where(F.col("outcome") == feed.RECORDS))
        earlier = _decided(spark, decisions)
        if earlier is not None:
            # Only the stamps of the batch's own days are read, not their records.
            days = [r[0] for r in batch.select("request_date").distinct().collect()]
            old = earlier.where(F.col("request_date").isin(days) & (F.col(BATCH) < batch_id)).groupBy("request_date").agg(
                F.max(F.struct("fetched_at", "response_id")).alias("old"))
            candidates = candidates.join(old, "request_date", "left").where(
                F.col("old").isNull() | (F.struct("fetched_at", "response_id") > F.col("old"))
            ).drop("old")
        changed = candidates.persist()
        rows = changed.select("request_date", F.posexplode("records").alias("pos", "r")).select(
            "request_date",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("r.product_id").alias("product_id"),
            F.col("r.date").alias("date"),
        )
        if not changed.isEmpty():
            land_feed_files(spark, rows, layout)
            # One NULL placeholder per changed day makes the overwrite replace
            # that day's partition even when its new file lists no typed product.
            listed = rows.select(
                F.col("request_date").alias("day"), lenient_int("product_id").alias("product_id")
            ).unionByName(
                changed.select(F.col("request_date").alias("day"), F.lit(None).cast("int").alias("product_id"))
            ).distinct()
            (
                listed.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day")
                .parquet(listings)
            )
        (
            changed.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("request_date", BATCH)
            .parquet(decisions)
        )
        changed.unpersist()

    writer = reply_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_final_files(spark: SparkSession, state_root: str) -> DataFrame:
    """(request_date, position, product_id, date) of every date's current file."""
    decided = _decided(spark, f"{state_root.rstrip('/')}/decisions")
    if decided is None:
        return spark.createDataFrame([], "request_date date, position int, product_id string, date string")
    return _winners(decided).select("request_date", F.posexplode("records").alias("pos", "r")).select(
        "request_date",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.product_id").alias("product_id"),
        F.col("r.date").alias("date"),
    )


def read_first_seen(spark: SparkSession, state_root: str) -> DataFrame:
    """Per product listed on any day: first and last listed day and the number of days."""
    listings = f"{state_root.rstrip('/')}/listings"
    if not FileSystem(spark).exists(listings):
        return spark.createDataFrame([], "product_id int, first_date date, last_date date, days_listed bigint")
    listed = spark.read.parquet(listings).where(F.col("product_id").isNotNull())
    return listed.groupBy("product_id").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("days_listed"),
    )
