"""Erasing clients who ask for it from the raw layer and the warehouse, while sales figures stay."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.typing import lenient_int
from tillroll.plans import jobs, specs
from tillroll.plans.compaction import CompactHistory
from tillroll.sinks.files import FileSystem, kept
from tillroll.sources.bronze import BronzeLayout

log = logging.getLogger(__name__)

#: Per raw table: the column that names a client, and the columns that are blanked; without any the row itself goes.
TRACES = {"clients": ("id", ()), "orders": ("client_id", ("client_id", "order_note"))}


def erase_clients(spark: SparkSession, requests: DataFrame, layout: BronzeLayout, warehouse, run_date: dt.date) -> DataFrame:
    """Remove the clients in ``requests`` (``client_id``) from every raw day, then load the warehouse anew from ``run_date``.

    Their rows in the clients files go; their order lines stay without client and note. An id counts however it is
    written ('0050' is 50). Each file is replaced when its new version is complete, and only if it has a requested
    client, so a stopped run can be repeated and a second one changes nothing. Returns per client the rows removed
    (``client_rows``), the lines cleared (``order_lines``) and what still names the client (``rows_left``, which is 0).

    Days that a ``CompactHistory`` keeps are cleaned too, without being counted.

    Replaced files are moved aside like those of any load. They still hold what was erased, so their owner has to delete
    them to complete the erasure; a warning says where they are.
    """
    requests = kept(requests.select(F.col("client_id").alias("erased")).where("erased is not null").distinct())
    days = [dt.date.fromisoformat(name) for name in FileSystem(spark).list_names(layout.root) if name[:1].isdigit()]
    files = [(day, table) for day in sorted(days) for table in TRACES if FileSystem(spark).exists(layout.table_path(day, table))]
    nothing = spark.createDataFrame([], "erased int, source string, count bigint")

    def named(rows: DataFrame, client, source: str) -> DataFrame:
        return rows.select(client.alias("erased")).join(requests, "erased", "left_semi").groupBy("erased").count().select(
            "erased", F.lit(source).alias("source"), "count")

    def cleaned(rows: DataFrame, table: str) -> DataFrame:
        column, blanked = TRACES[table]
        marked = rows.join(requests, lenient_int(column) == F.col("erased"), "left")
        clean = marked.withColumns({c: F.when(F.col("erased").isNull(), F.col(c)) for c in blanked}) if blanked else marked.where("erased is null")
        return clean.select(rows.columns)

    found = [nothing]
    for day, table in files:
        column = TRACES[table][0]
        raw = layout.read_snapshot(spark, table, day)
        counts = kept(named(raw, lenient_int(column), table))  # before the file is replaced
        if counts.isEmpty():
            continue
        found.append(counts)
        layout.land_table(spark, cleaned(raw, table), day, table)
    histories = [(CompactHistory(layout, table), table) for table in TRACES]
    rewritten = [history.rewrite(spark, lambda rows: cleaned(rows, table), lambda rows: named(rows, lenient_int(TRACES[table][0]), table))
                 for history, table in histories]
    if len(found) > 1 or any(rewritten):
        log.warning("delete the files in %s/_replaced, and tables that the warehouse replaced: they hold clients that were erased", layout.root)
    for spec in (specs.CLIENTS, specs.ORDERS):
        jobs.refresh_table(spark, spec, layout, warehouse, run_date)

    left = [named(layout.read_snapshot(spark, table, day), lenient_int(TRACES[table][0]), "left") for day, table in files]
    left += [named(history.changes(spark, date), lenient_int(TRACES[table][0]), "left") for history, table in histories for date in history.dates(spark)]
    left += [named(warehouse.read(spark, table), F.col(column), "left") for table, (column, _) in TRACES.items()]
    every = reduce(DataFrame.unionByName, [*found, *left]).groupBy("erased").pivot("source", [*TRACES, "left"]).agg(F.sum("count"))
    total = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return requests.join(every, "erased", "left").select(
        F.col("erased").alias("client_id"), total("clients").alias("client_rows"), total("orders").alias("order_lines"), total("left").alias("rows_left"))
