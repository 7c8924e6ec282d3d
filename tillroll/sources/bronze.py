"""The raw ("bronze") layer: one dated header CSV per table and day.

Layout under a root folder::

    <root>/<YYYY-MM-DD>/<database>/<table>.csv      database snapshots
    <root>/<YYYY-MM-DD>/out_of_stock/data.csv       the day's feed records

Each ``.csv`` name is a folder of part files, so large tables are written
and read in parallel; a single file of that name reads the same way. Every
day keeps its own folder, so history stays readable and a day can be
replayed. Paths are checked segment by segment against the root, so a
sibling such as ``<root>2/...`` or a ``..`` segment is rejected.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.files import RECORDS_PER_FILE, FileSystem, read_csv, replace_path, stage_path, write_csv
from tillroll.sources.database import check_identifier

log = logging.getLogger(__name__)

FEED_FOLDER = "out_of_stock"
FEED_FILE = "data"
FEED_COLUMNS = ("product_id", "date")


class SnapshotMissing(FileNotFoundError):
    """A required raw snapshot is absent for the run date."""


def _segments(path: str) -> tuple[str, list[str]]:
    scheme, sep, rest = path.partition("://")
    if not sep:
        scheme, rest = "", path
    else:
        authority, _, rest = rest.partition("/")
        scheme = f"{scheme}://{authority}"
    parts = [p for p in rest.split("/") if p not in ("", ".")]
    return scheme, parts


@dataclass(frozen=True)
class BronzeLayout:
    """Where raw snapshots live: a root folder and the source database's name.

    Every day keeps a full copy of each table, so part files are compressed; CSV readers such as Spark's open both
    these and plain ones. ``compression="none"`` writes plain text.
    """

    root: str
    database: str
    compression: str = "gzip"

    def __post_init__(self):
        check_identifier(self.database)
        _, parts = _segments(self.root)
        if ".." in parts:
            raise ValueError(f"bronze root may not contain '..': {self.root}")

    def day(self, run_date: dt.date) -> str:
        return f"{self.root.rstrip('/')}/{run_date.isoformat()}"

    def table_path(self, run_date: dt.date, table: str) -> str:
        return f"{self.day(run_date)}/{self.database}/{check_identifier(table)}.csv"

    def feed_path(self, run_date: dt.date) -> str:
        return f"{self.day(run_date)}/{FEED_FOLDER}/{FEED_FILE}.csv"

    def check_path(self, path: str) -> str:
        """Return ``path`` if it lies under the root and names a ``.csv``; else raise."""
        root_scheme, root_parts = _segments(self.root)
        scheme, parts = _segments(path)
        if ".." in parts or scheme != root_scheme or parts[: len(root_parts)] != root_parts:
            raise ValueError(f"path is outside the bronze root: {path}")
        if len(parts) <= len(root_parts) or posixpath.splitext(parts[-1])[1] != ".csv":
            raise ValueError(f"bronze path must name a .csv: {path}")
        return path

    # Reading

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a raw CSV as text columns named from its header."""
        return read_csv(spark, self.check_path(path))

    def read_snapshot(self, spark: SparkSession, table: str, run_date: dt.date) -> DataFrame:
        """One table's snapshot for one day; raises ``SnapshotMissing`` naming both if absent."""
        path = self.table_path(run_date, table)
        if not FileSystem(spark).exists(path):
            raise SnapshotMissing(f"no raw snapshot of table {table} for {run_date.isoformat()} at {path}")
        return self.read(spark, path)

    def read_optional(
        self, spark: SparkSession, path: str, columns: tuple[str, ...]
    ) -> tuple[DataFrame, bool]:
        """(frame, present): the file's rows, or zero rows of text ``columns`` if it is absent."""
        if FileSystem(spark).exists(path):
            return self.read(spark, path), True
        log.warning("optional raw file is absent, reading it as empty: %s", path)
        schema = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], schema), False

    def read_feed(self, spark: SparkSession, run_date: dt.date) -> tuple[DataFrame, bool]:
        return self.read_optional(spark, self.feed_path(run_date), FEED_COLUMNS)

    def feed_presence(self, spark: SparkSession, dates: DataFrame) -> DataFrame:
        """(run_date, present, row_count) for each date of ``dates`` (column ``run_date``).

        Presence comes from one listing of the root plus a lookup per day
        folder found; all present files are then read in one scan and counted
        per file, so an absent day costs no job and reads as zero rows.
        """
        fs = FileSystem(spark)
        days = [r["run_date"] for r in dates.select("run_date").distinct().collect()]
        # One listing of the root finds the day folders; only those are probed.
        folders = set(fs.list_names(self.root))
        present = {
            d: self.feed_path(d) for d in days
            if d.isoformat() in folders and fs.exists(self.feed_path(d))
        }
        counts = spark.createDataFrame([], "file_day date, row_count bigint")
        if present:
            day_of = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
            rows = read_csv(spark, list(present.values())).select(day_of.alias("file_day"))
            counts = rows.groupBy("file_day").agg(F.count(F.lit(1)).alias("row_count"))
        return dates.select("run_date").distinct().join(
            counts, F.col("run_date") == F.col("file_day"), "left"
        ).select(
            "run_date",
            F.col("run_date").isin(list(present)).alias("present"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )

    def inventory(self, spark: SparkSession) -> DataFrame:
        """(run_date, table_name, row_count) for every raw file present under the root."""
        fs = FileSystem(spark)
        paths = []
        for day in fs.list_names(self.root):
            try:
                dt.date.fromisoformat(day)
            except ValueError:
                continue
            for folder in fs.list_names(f"{self.root.rstrip('/')}/{day}"):
                for name in fs.list_names(f"{self.root.rstrip('/')}/{day}/{folder}"):
                    if name.endswith(".csv"):
                        paths.append(f"{self.root.rstrip('/')}/{day}/{folder}/{name}")
        if not paths:
            return spark.createDataFrame([], "run_date date, table_name string, row_count bigint")
        path = F.col("_metadata.file_path")
        day = F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+/[^/]+[.]csv(/|$)", 1)
        table = F.regexp_extract(path, r"/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+/([^/]+)[.]csv(/|$)", 1)
        # One scan over every file: each file's header line is skipped and
        # its rows counted, whatever its columns.
        rows = read_csv(spark, paths).select(F.to_date(day).alias("run_date"), table.alias("table_name"))
        counts = rows.groupBy("run_date", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
        # A file with just a header has no rows to count but is present.
        names = [p.removeprefix(f"{self.root.rstrip('/')}/").split("/") for p in paths]
        present = spark.createDataFrame(
            [(dt.date.fromisoformat(day), name.removesuffix(".csv")) for day, _, name in names], "run_date date, table_name string"
        ).distinct()
        return present.join(counts, ["run_date", "table_name"], "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))

    # Writing

    def replace(self, spark: SparkSession, df: DataFrame, path: str,
                max_records_per_file: int | None = RECORDS_PER_FILE) -> int:
        """Write ``df`` completely to staging, then swap it onto ``path``; returns rows written."""
        self.check_path(path)
        staged = stage_path(self.root, "part.csv")
        counted = _counting(df)
        try:
            write_csv(counted.frame, staged, max_records_per_file, self.compression)
        except Exception:
            FileSystem(spark).delete_own(staged)
            raise
        replace_path(spark, staged, path, self.root)
        return counted.rows()

    def land_table(self, spark: SparkSession, df: DataFrame, run_date: dt.date, table: str,
                   max_records_per_file: int | None = RECORDS_PER_FILE) -> int:
        return self.replace(spark, df, self.table_path(run_date, table), max_records_per_file)

    def land_feed(self, spark: SparkSession, df: DataFrame, run_date: dt.date) -> int:
        return self.replace(spark, df.select(*FEED_COLUMNS), self.feed_path(run_date))


class _counting:
    """Count rows of a frame during the action that writes it (no second scan)."""

    def __init__(self, df: DataFrame):
        from pyspark.sql import Observation

        self._obs = Observation(f"rows_{id(self)}")
        self.frame = df.observe(self._obs, F.count(F.lit(1)).alias("rows"))

    def rows(self) -> int:
        return int(self._obs.get["rows"])
