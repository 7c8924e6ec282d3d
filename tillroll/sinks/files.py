"""File sinks and the staged replace that keeps readers from seeing half a write.

CSV is written so that any standard reader gets the values back: header
line in every part file, comma separator, double-quote quoting with quotes
inside a field doubled, and no trimming. NULL is written as an empty field.
JSON Lines keeps NULL fields as explicit nulls.

``replace_path`` publishes a finished write: the new content is written
completely under a staging folder, then the previous content (if any) is
moved aside into ``_replaced`` and the staged folder renamed onto the final
path. Both steps are metadata renames on the cluster file system; nothing
is deleted, and a failed write never touches the old content.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Writer options that make Spark's CSV output standard CSV.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# Reader options matching the writer; values may span lines. Rows with too
# few fields are padded with NULL and rows with too many are cut.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


# Rows per CSV part file. Values may span lines, so a file is read by one task;
# bounded files keep the read parallel however large the table.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, max_records_per_file: int | None = RECORDS_PER_FILE, compression: str = "none") -> None:
    """Write a frame as header CSV part files under ``path`` (which must not exist)."""
    writer = df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS, compression=compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV written by ``write_csv`` as text columns named by the header."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


class FileSystem:
    """Thin access to the cluster file system through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Remove a staging folder this process created itself."""
        self._fs(path).delete(self._path(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]


def stage_path(root: str, name: str) -> str:
    """A fresh staging location under ``root`` for a write of ``name``."""
    return f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}/{name}"


def move_aside(spark: SparkSession, path: str, aside_root: str) -> str:
    """Move what is at a path into ``_replaced`` below a root; returns where it is then."""
    fs = FileSystem(spark)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    aside = f"{aside_root.rstrip('/')}/_replaced/{stamp}-{uuid.uuid4().hex[:8]}"
    fs.mkdirs(aside)
    fs.rename(path, f"{aside}/{_name(path)}")
    return f"{aside}/{_name(path)}"


def replace_path(spark: SparkSession, staged: str, final: str, aside_root: str) -> None:
    """Publish a completed staged write at ``final``, moving any old content aside, or back if that fails."""
    fs = FileSystem(spark)
    fs.mkdirs(_parent(final))
    if fs.exists(final):
        aside = move_aside(spark, final, aside_root)
        try:
            fs.rename(staged, final)
        except Exception:
            fs.rename(aside, final)
            raise
    else:
        fs.rename(staged, final)


def write_parts(df: DataFrame, path: str, column: str, parts: Iterable = ()) -> list[str]:
    """Write a frame into a new folder with a folder for each value of a column; returns their names.

    ``parts`` are values that get a folder even without rows, so that a reader finds the columns there.
    """
    spark = df.sparkSession
    # Rows of one part are spread over tasks, each of which writes a file of its own.
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    fs = FileSystem(spark)
    for part in parts:
        if not fs.exists(f"{path}/{column}={part}"):
            spark.createDataFrame([], df.drop(column).schema).coalesce(1).write.parquet(f"{path}/{column}={part}")
    return [name for name in fs.list_names(path) if name.startswith(f"{column}=")]


def kept(df: DataFrame) -> DataFrame:
    """The frame's rows computed once for several uses: a reliable checkpoint, or a cache where no folder is set for it."""
    return df.checkpoint(eager=True) if checkpoint_folder(df.sparkSession) else df.persist()


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    If the session names one but its context has none set yet, the context
    is pointed at it, so reliable checkpoints land in the shared folder.
    Returns None when neither names a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None
