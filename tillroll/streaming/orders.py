"""Order lines as a stream: a continuously deduplicated warehouse table and running daily counts.

Both streams write through ``foreachBatch`` into Parquet tables partitioned
by micro-batch id and overwrite only their own batch's partition, so a batch
replayed after a restart replaces what its first attempt wrote instead of
adding to it. Progress is kept in the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.typing import lenient_int, parse_date
from tillroll.operators.refine import type_table
from tillroll.plans import specs
from tillroll.sinks.files import FileSystem

BATCH = "batch_id"
MONTH = "order_month"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not FileSystem(spark).exists(path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


def start_orders_to_silver(raw_stream: DataFrame, sink: str, checkpoint: str,
                           trigger_available_now: bool = True) -> StreamingQuery:
    """Type and deduplicate arriving order lines into the Parquet table at ``sink``.

    Each batch keeps its distinct typed lines that no earlier batch stored
    (compared with NULL equal to NULL), however late they arrive. The sink
    is partitioned by order month and batch id, so the check reads only the
    months the batch touches. A line whose order date fails the date rule
    fails the batch and stops the stream.
    """
    columns = specs.ORDERS.distinct_on

    def upsert(batch: DataFrame, batch_id: int) -> None:
        lines = type_table(specs.ORDERS, batch, date_mode="strict").select(*columns)
        month = F.date_format("order_date", "yyyy-MM")
        arrived = lines.withColumn("stored", F.lit(False))
        earlier = _earlier_batches(batch.sparkSession, sink, batch_id)
        if earlier is not None:
            months = [r[0] for r in lines.select(month).distinct().collect()]
            arrived = arrived.unionByName(earlier.where(F.col(MONTH).isin(months)).select(*columns, F.lit(True).alias("stored")))
        # Repeats within the batch and lines stored before fall away in the same grouping.
        fresh = arrived.groupBy(*columns).agg(F.bool_or("stored").alias("stored")).where("not stored").select(*columns, month.alias(MONTH))
        (
            fresh.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, BATCH)
            .parquet(sink)
        )

    writer = raw_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stored(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    if not FileSystem(spark).exists(sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def read_orders_silver(spark: SparkSession, sink: str) -> DataFrame:
    """The stored lines; none if no line has come yet."""
    kinds = {c: "date" if c in specs.ORDERS.date_columns else "int" for c in specs.ORDERS.distinct_on}
    return _stored(spark, sink, ", ".join(f"{c} {kind}" for c, kind in kinds.items())).select(*kinds)


def start_daily_counts(raw_stream: DataFrame, sink: str, checkpoint: str,
                       trigger_available_now: bool = True) -> StreamingQuery:
    """Running per-day raw line counts and units, updated when late lines arrive.

    A stateful streaming aggregation keyed by order date emits each day's
    new totals when lines for it arrive (update mode). No line is dropped for
    lateness: the state holds one small row per calendar day, so it stays
    small for years.
    """
    typed = raw_stream.select(
        parse_date("order_date").alias("order_date"), lenient_int("quantity").alias("quantity")
    ).where(F.col("order_date").isNotNull())
    totals = typed.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    ).select("order_date", "lines", "units")

    def record(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id)

    writer = (
        totals.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    )
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest totals of every day."""
    changes = _stored(spark, sink, f"order_date date, lines bigint, units bigint, {BATCH} bigint")
    latest = changes.groupBy("order_date").agg(
        F.max_by(F.struct("lines", "units"), F.col(BATCH)).alias("t")
    )
    return latest.select("order_date", "t.lines", "t.units")
