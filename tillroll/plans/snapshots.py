"""From one daily snapshot to the next: changes of a warehouse table, and the history of a table's rows.

A warehouse load replaces a table by the day's snapshot. The jobs here compare
snapshots instead. ``refresh_by_changes`` brings a deduplicated table up to date
by the rows that were added or removed; ``SnapshotHistory`` keeps what a key's
values were, and from when to when.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.refine import grouped, type_table
from tillroll.plans.specs import TableSpec
from tillroll.sinks.files import FileSystem, move_aside, replace_path, stage_path, write_parts
from tillroll.sources.bronze import BronzeLayout

log = logging.getLogger(__name__)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two DataFrames has, ``change`` being 'removed' or 'added'; repeats don't matter.

    The first column is a whole number, as for ``grouped``, and NULL equals NULL.
    """
    sides = old.select("*", F.lit(True).alias("in_old")).unionByName(new.select("*", F.lit(False).alias("in_old")))
    found = grouped(sides, new.columns).agg(F.bool_or("in_old").alias("was"), F.bool_and("in_old").alias("is_gone"))
    return found.where("was = is_gone").select(F.when(F.col("was"), "removed").otherwise("added").alias("change"), *new.columns)


def month_part(date: str) -> Column:
    """A date's month as a whole number such as 202206."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def refresh_by_changes(spark: SparkSession, spec: TableSpec, layout: BronzeLayout, warehouse, run_date: dt.date,
                       part: Column) -> DataFrame:
    """Bring a deduplicated warehouse table to the day's snapshot by its changes alone; returns them.

    The changes are published as the table ``<table>_changes`` and then applied. ``part`` divides the stored table, best
    so that a day's changes fall into few parts. A date that fails the date rule raises before anything is published. A
    run that was stopped can be repeated: it applies what is left. A second run finds no changes.
    """
    new = type_table(spec, layout.read_snapshot(spark, spec.name, run_date), date_mode="null").select(*spec.distinct_on)
    old = warehouse.read(spark, spec.name).select(new.columns) if warehouse.exists(spark, spec.name) else new.where("false")
    name = f"{spec.name}_changes"
    # The stored table has no NULL dates, so every line whose date fails the rule is among those added.
    failing = F.count_if(F.greatest(*(F.col(c).isNull() for c in spec.date_columns), F.lit(False), F.lit(False)))
    observed = Observation(f"changes_{spec.name}")
    staged = warehouse.stage(spark, name, row_changes(old, new).observe(observed, failing.alias("bad_dates")))
    if bad_dates := observed.get["bad_dates"]:
        warehouse.discard(spark, staged)
        raise ValueError(f"table {spec.name}: {bad_dates} lines fail the date rule; the warehouse table was not changed")
    warehouse.publish(spark, staged)
    warehouse.apply(spark, spec.name, name, part)
    return warehouse.read(spark, name)


@dataclass(frozen=True)
class SnapshotHistory:
    """Every value that a key's attributes had in daily snapshots, with the dates, stored below ``root``.

    Each snapshot adds a folder of the rows that it ended and replaces the folder of rows that still hold. The latter's
    arrival is what makes a snapshot count, so a stopped run leaves the history as it was.
    """

    root: str
    key: str
    attributes: tuple[str, ...]

    def _dates(self, spark: SparkSession, kind: str) -> list[dt.date]:
        names = FileSystem(spark).list_names(f"{self.root}/{kind}")
        return sorted(dt.date.fromisoformat(name.split("=")[1]) for name in names if "=" in name)

    def _rows(self, spark: SparkSession, kind: str, dates: list[dt.date], schema: str) -> DataFrame:
        if not dates:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self.root}/{kind}/date={date}" for date in dates))

    def extend(self, snapshot: DataFrame, date: dt.date) -> None:
        """Add the snapshot of one further date; a date already added changes nothing, an earlier one raises.

        Rows without a key are skipped. Where a key has several rows, each attribute takes its smallest value.
        """
        spark = snapshot.sparkSession
        current = self._dates(spark, "open")[-1:]
        if current and date <= current[0]:
            if date in self._dates(spark, "ended"):
                log.info("the snapshot of %s is already part of the history", date)
                return
            raise ValueError(f"the history goes up to {current[0]}, so {date} can't be added any more")
        new = snapshot.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(*(F.min(c).alias(c) for c in self.attributes))
        columns = [f"`{c}` {kind}" for c, kind in new.dtypes]
        old = self._rows(spark, "open", current, ", ".join([*columns, "valid_from date"]))
        both = old.select(F.col(self.key), F.struct(*old.columns).alias("old")).join(
            new.select(F.col(self.key), F.struct(*new.columns, F.lit(date).alias("valid_from")).alias("new")), self.key, "full_outer")
        same = F.col("old").isNotNull() & F.col("new").isNotNull()
        for c in self.attributes:
            same &= F.col("old")[c].eqNullSafe(F.col("new")[c])
        rows = both.select(F.explode(F.when(same, F.array(F.struct(F.lit("open").alias("state"), F.col("old").alias("row")))).otherwise(F.array(
            F.struct(F.lit("ended").alias("state"), F.col("old").alias("row")), F.struct(F.lit("open").alias("state"), F.col("new").alias("row"))))))
        staged = stage_path(self.root, "history")
        write_parts(rows.where("col.row is not null").select("col.state", "col.row.*"), staged, "state", ("ended", "open"))
        for state in ("ended", "open"):  # the second makes the snapshot count
            replace_path(spark, f"{staged}/state={state}", f"{self.root}/{state}/date={date}", self.root)
        for before in current:
            move_aside(spark, f"{self.root}/open/date={before}", self.root)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows with ``valid_from``, ``valid_to`` and ``is_current``; ``schema`` has the key's and the attributes' types.

        ``valid_to`` is the first snapshot in which the values no longer held, NULL while they do.
        """
        current = self._dates(spark, "open")[-1:]
        ended = [date for date in self._dates(spark, "ended") if current and date <= current[0]]
        schema = f"{schema}, valid_from date"
        day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
        past = self._rows(spark, "ended", ended, schema)
        past = past.select("*", (day if ended else F.lit(None).cast("date")).alias("valid_to"), F.lit(False).alias("is_current"))
        return past.unionByName(self._rows(spark, "open", current, schema).select(
            "*", F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")))
