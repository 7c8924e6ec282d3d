"""Raw history as one full copy and daily changes, from which any day can be restored.

The raw layer keeps every table whole for every day, though most rows stay the same. ``CompactHistory`` stores for each
day the rows it has more or fewer of than the day before; the first day's are its full copy. A day is the sum of the
changes up to it, so adding one never rewrites earlier ones.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.files import FileSystem, move_aside, replace_path, stage_path
from tillroll.sources.bronze import BronzeLayout

log = logging.getLogger(__name__)

#: Column with how many more of a row a day has; fewer are below zero.
COPIES = "stored_copies"


def copies(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Each row with its count of one; empty text becomes NULL, as both stand for the same raw value."""
    return rows.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns), F.lit(sign).cast("bigint").alias(COPIES))


def summed(*parts: DataFrame) -> DataFrame:
    """Different rows with the sum of their counts, without those that cancel out; a column that a part lacks is NULL there."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    columns = [f"`{c}`" for c in every.columns if c != COPIES]
    return every.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


def checksum(rows: DataFrame, columns: list[str]) -> tuple:
    """The number of rows and sums of their hashes, alike for the same rows in any order and however they are divided.

    A column that the rows lack counts as NULL. Nothing but the sums leaves a task.
    """
    values = [F.coalesce(f"`{c}`", F.lit("")) if c in rows.columns else F.lit("") for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return tuple(rows.agg(*(F.coalesce(F.sum((F.col(COPIES) * half).cast("decimal(20,0)")), F.lit(0)) for half in (F.lit(1), *halves))).first())


@dataclass(frozen=True)
class DayCopy:
    """What a day's full copy held and how it differs from the day before."""

    table_name: str
    run_date: dt.date
    raw_rows: int
    added_rows: int
    removed_rows: int
    wrong_rows: int


@dataclass(frozen=True)
class CompactHistory:
    """One table's compacted history, stored beside the days of a raw layer."""

    layout: BronzeLayout
    table: str

    @property
    def path(self) -> str:
        return f"{self.layout.root.rstrip('/')}/_changes/{self.layout.database}/{self.table}"

    def dates(self, spark: SparkSession) -> list[dt.date]:
        return sorted(dt.date.fromisoformat(name.split("=")[1]) for name in FileSystem(spark).list_names(self.path) if "=" in name)

    def _stored(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.option("mergeSchema", "true").parquet(*paths)

    def changes(self, spark: SparkSession, date: dt.date) -> DataFrame:
        """The rows that a day has more or fewer of than the day before, and how many."""
        return self._stored(spark, [f"{self.path}/date={date}"])

    def rewrite(self, spark: SparkSession, clean: Callable[[DataFrame], DataFrame], affected: Callable[[DataFrame], DataFrame]) -> int:
        """Change or drop rows of all days alike; returns for how many days.

        ``clean`` works on each row by itself. Days for which ``affected`` gives no rows stay as they are; each other one
        is replaced when its new version is complete.
        """
        dates = [date for date in self.dates(spark) if not affected(self.changes(spark, date)).isEmpty()]
        for date in dates:
            staged = stage_path(self.layout.root, self.table)
            summed(clean(self.changes(spark, date))).write.parquet(staged)
            replace_path(spark, staged, f"{self.path}/date={date}", self.layout.root)
        return len(dates)

    def restore(self, spark: SparkSession, date: dt.date) -> DataFrame:
        """The rows of a day, repeats included, in any order. A column that only other days have is NULL."""
        dates = self.dates(spark)
        if date not in dates:
            raise ValueError(f"the history of {self.table} has no {date}")
        rows = summed(self._stored(spark, [f"{self.path}/date={d}" for d in dates if d <= date]))
        return rows.withColumn(COPIES, F.explode(F.sequence(F.lit(1), COPIES))).drop(COPIES)

    def add(self, spark: SparkSession, date: dt.date) -> DayCopy | None:
        """Add a day's raw file to the history and move the file aside; a day already added changes nothing.

        The day is restored and compared first. If a single row differs, it raises and all stays as it was. Days are
        added in order. Files moved aside are left to the raw layer's retention, as replaced ones are.
        """
        raw_path, dates = self.layout.table_path(date, self.table), self.dates(spark)
        if date in dates:
            if FileSystem(spark).exists(raw_path):
                self._check_and_drop(spark, date, raw_path)  # a run stopped before it came to this
            return None
        if dates and date < dates[-1]:
            raise ValueError(f"the history of {self.table} goes up to {dates[-1]}, so {date} can't be added any more")
        raw = copies(self.layout.read_snapshot(spark, self.table, date))
        earlier = [f"{self.path}/date={d}" for d in dates]
        before = [self._stored(spark, earlier).withColumn(COPIES, -F.col(COPIES))] if earlier else []
        staged = stage_path(self.layout.root, self.table)
        # The first day is kept as it is; only later ones have to be compared.
        (summed(raw, *before) if before else raw).write.parquet(staged)
        more = F.col(COPIES) > 0
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.abs(COPIES))), F.lit(0))
        added, removed = spark.read.parquet(staged).agg(total(more), total(~more)).first()
        raw_rows = raw.count()
        wrong = self._differing(spark, raw, [*earlier, staged])
        if wrong:
            FileSystem(spark).delete_own(staged)
            raise RuntimeError(f"{self.table} of {date} would be restored with {wrong} wrong rows; its full copy stays")
        replace_path(spark, staged, f"{self.path}/date={date}", self.layout.root)
        move_aside(spark, raw_path, self.layout.root)
        log.info("%s of %s: %d rows kept as %d added and %d removed", self.table, date, raw_rows, added, removed)
        return DayCopy(self.table, date, raw_rows, added, removed, wrong)

    def _differing(self, spark: SparkSession, raw: DataFrame, paths: list[str]) -> int:
        """How many rows the day stored in these folders has too many or too few; they are compared if checksums differ."""
        restored = self._stored(spark, paths)
        columns = sorted({*raw.columns, *restored.columns} - {COPIES})
        if checksum(raw, columns) == checksum(restored, columns):
            return 0
        return summed(raw, restored.withColumn(COPIES, -F.col(COPIES))).agg(F.coalesce(F.sum(F.abs(COPIES)), F.lit(0))).first()[0]

    def _check_and_drop(self, spark: SparkSession, date: dt.date, raw_path: str) -> None:
        paths = [f"{self.path}/date={d}" for d in self.dates(spark) if d <= date]
        if wrong := self._differing(spark, copies(self.layout.read_snapshot(spark, self.table, date)), paths):
            log.warning("the raw file of %s for %s differs from the history in %d rows and stays", self.table, date, wrong)
        else:
            move_aside(spark, raw_path, self.layout.root)


def compact(spark: SparkSession, layout: BronzeLayout, tables: tuple[str, ...], dates: list[dt.date]) -> DataFrame:
    """Add the days of several tables to their histories, in order; one row for each day that was new."""
    added = [CompactHistory(layout, table).add(spark, date) for table in tables for date in sorted(dates)]
    return spark.createDataFrame([tuple(vars(day).values()) for day in added if day],
                                 "table_name string, run_date date, raw_rows bigint, added_rows bigint, removed_rows bigint, wrong_rows bigint")
