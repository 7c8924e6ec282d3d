"""Warehouse ("silver") tables: whole-table replacement in two phases.

A load first *stages* a table's new content completely, counting rows and
checking it in the same pass, and only then *publishes* it, so a failed
check or a failed write leaves the old table as it was and a table never
holds a mix of two loads.

``PathWarehouse``
    tables as Parquet folders under a root; publishing moves the old folder
    aside and renames the staged one into place.
``JdbcWarehouse``
    tables in a relational warehouse; the content is written to a staging
    table over JDBC in parallel, then moved into the table in one
    transaction. The table stays the same object, so its views, grants and
    indexes go on working.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.files import FileSystem, replace_path, stage_path, write_parts
from tillroll.sources.database import check_identifier

log = logging.getLogger(__name__)

#: Column that names the parts of a Parquet table in which changes are applied; readers don't see it.
PART = "stored_part"


def same_row(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    """Whether the columns of two DataFrames are equal, NULL equal to NULL."""
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in columns))


@dataclass
class Staged:
    """A table's new content, written but not yet visible."""

    table: str
    location: str


@dataclass(frozen=True)
class PathWarehouse:
    """Warehouse tables stored as Parquet folders ``<root>/<table>``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{check_identifier(table)}"

    def stage(self, spark: SparkSession, table: str, df: DataFrame) -> Staged:
        location = stage_path(self.root, check_identifier(table))
        try:
            df.write.mode("errorifexists").parquet(location)
        except Exception:
            # The partial staging folder belongs to this failed write only.
            FileSystem(spark).delete_own(location)
            raise
        return Staged(table, location)

    def publish(self, spark: SparkSession, staged: Staged) -> None:
        replace_path(spark, staged.location, self.path(staged.table), self.root)

    def discard(self, spark: SparkSession, staged: Staged) -> None:
        FileSystem(spark).delete_own(staged.location)

    def exists(self, spark: SparkSession, table: str) -> bool:
        return FileSystem(spark).exists(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table)).drop(PART)

    def apply(self, spark: SparkSession, table: str, changes: str, part: Column) -> None:
        """Remove and add the rows that the table ``changes`` lists (``change`` of 'removed' or 'added', then the columns).

        ``part`` gives each row's part of the table, a whole number. Only parts with changes are written again, each
        swapped in when all are complete. A table that has no parts yet is laid out in them first. If a run stops between
        two swaps, comparing the table with its source again gives the changes that are left.
        """
        listed = self.read(spark, changes).withColumn(PART, part)
        columns = [c for c in listed.columns if c not in ("change", PART)]
        touched = [row[0] for row in listed.select(PART).distinct().collect()]
        stored = spark.read.parquet(self.path(table)) if self.exists(spark, table) else None
        whole = stored is None or PART not in stored.columns
        if stored is None:
            stored = listed.limit(0)
        old = stored.withColumn(PART, part) if whole else stored.where(F.col(PART).isin(touched))
        removed = listed.where("change = 'removed'")
        left = old.join(removed, same_row(old, removed, columns), "left_anti").select(*columns, PART)
        staged = stage_path(self.root, table)
        names = write_parts(left.unionByName(listed.where("change = 'added'").select(*columns, PART)), staged, PART, () if whole else touched)
        if whole:
            replace_path(spark, staged, self.path(table), self.root)
            return
        for name in names:
            replace_path(spark, f"{staged}/{name}", f"{self.path(table)}/{name}", self.root)

    def overwrite(self, spark: SparkSession, table: str, df: DataFrame) -> None:
        self.publish(spark, self.stage(spark, table, df))


@dataclass(frozen=True)
class JdbcWarehouse:
    """Warehouse tables in a database reached over JDBC (for example PostgreSQL).

    ``num_partitions`` bounds the concurrent insert connections and
    ``batchsize`` the rows per insert batch.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10_000
    num_partitions: int = 8

    def stage(self, spark: SparkSession, table: str, df: DataFrame) -> Staged:
        staged = Staged(table, f"{check_identifier(table)}__staging_{uuid.uuid4().hex[:8]}")
        props = dict(self.properties, batchsize=str(self.batchsize), numPartitions=str(self.num_partitions))
        try:
            df.write.jdbc(self.url, staged.location, mode="errorifexists", properties=props)
        except Exception:
            try:
                self.discard(spark, staged)
            except Exception as exc:  # the failed write is what the caller must see
                log.warning("staging table %s could not be dropped: %s", staged.location, exc)
            raise
        return staged

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k not in ("driver",):
                props.setProperty(k, v)
        if "driver" in self.properties:
            # Register the driver the way Spark's JDBC source does, so jars
            # shipped with the job are found.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            yield conn
        finally:
            conn.close()

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run the statements in one transaction."""
        with self._connection(spark) as conn:
            try:
                conn.setAutoCommit(False)
                stmt = conn.createStatement()
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise

    def _columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Names and types of a table's columns; none if there is no such table."""
        with self._connection(spark) as conn:
            meta = conn.getMetaData()
            if meta.storesLowerCaseIdentifiers():
                table = table.lower()
            elif meta.storesUpperCaseIdentifiers():
                table = table.upper()
            pattern = table.replace("_", f"{meta.getSearchStringEscape()}_")
            found, columns = meta.getColumns(conn.getCatalog(), conn.getSchema(), pattern, None), {}
            while found.next():
                columns[found.getString("COLUMN_NAME")] = found.getString("TYPE_NAME")
            return columns

    def publish(self, spark: SparkSession, staged: Staged) -> None:
        """Make the staged rows the table's only rows, for all readers at once.

        An existing table is emptied and refilled, which keeps everything that depends on it. If its columns differ from
        the staged ones, the old table is renamed instead and the staged one takes its name; what depended on the old
        table then has to be made anew.
        """
        table, staging = check_identifier(staged.table), check_identifier(staged.location)
        old, new = self._columns(spark, table), self._columns(spark, staging)
        if old and old == new:
            names = ", ".join(f'"{c}"' for c in new)
            self._execute(spark, [
                f"TRUNCATE TABLE {table}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}", f"DROP TABLE {staging}"])
            return
        swap = [f"ALTER TABLE {staging} RENAME TO {table}"]
        if old:
            previous = f"{table}__replaced_{uuid.uuid4().hex[:8]}"
            log.warning("table %s has other columns now; the old one, with its views and grants, is %s", table, previous)
            swap.insert(0, f"ALTER TABLE {table} RENAME TO {previous}")
        self._execute(spark, swap)

    def discard(self, spark: SparkSession, staged: Staged) -> None:
        # The staging table was created by this load, so it is dropped.
        self._execute(spark, [f"DROP TABLE IF EXISTS {check_identifier(staged.location)}"])

    def exists(self, spark: SparkSession, table: str) -> bool:
        return bool(self._columns(spark, check_identifier(table)))

    def apply(self, spark: SparkSession, table: str, changes: str, part: Column | None = None) -> None:
        """Remove and add the rows that the table ``changes`` lists, in one transaction; ``part`` isn't needed here."""
        table, changes = check_identifier(table), check_identifier(changes)
        columns = [f'"{c}"' for c in self._columns(spark, changes) if c != "change"]
        if not self.exists(spark, table):
            self._execute(spark, [f"CREATE TABLE {table} AS SELECT {', '.join(columns)} FROM {changes} WHERE change = 'added'"])
            return
        same = " AND ".join(f"{changes}.{c} IS NOT DISTINCT FROM {table}.{c}" for c in columns)
        self._execute(spark, [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {changes} WHERE change = 'removed' AND {same})",
            f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {changes} WHERE change = 'added'",
        ])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, check_identifier(table), properties=self.properties)

    def overwrite(self, spark: SparkSession, table: str, df: DataFrame) -> None:
        self.publish(spark, self.stage(spark, table, df))
