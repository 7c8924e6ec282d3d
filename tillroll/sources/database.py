"""Reading whole source tables from the shop's operational database.

Two sources share one method, ``table(spark, name, num_partitions)``, which
returns every row and column of a table as text:

``JdbcDatabase``
    a live database over JDBC. The read is split into ``num_partitions``
    range queries on a key column when one is given, or into hash
    predicates written by the caller; one partition keeps a single
    consistent snapshot. The ranges can be taken from the keys themselves,
    so that each has about as many rows however the keys are spread.
``ParquetExport``
    a folder holding one ``<table>.parquet`` per table, as an export or a
    replica dump leaves it. Parquet splits by row group, so the scan is
    parallel by itself.

Table names are checked to be plain identifiers before they reach SQL or a
path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_identifier(name: str) -> str:
    """Return the name if it is a plain SQL identifier, else raise."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, order and names kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


@dataclass(frozen=True)
class ParquetExport:
    """Source tables stored as ``<root>/<table>.parquet``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{check_identifier(name)}.parquet"

    def table(self, spark: SparkSession, name: str, num_partitions: int | None = None) -> DataFrame:
        df = as_text(spark.read.parquet(self.path(name)))
        if num_partitions and df.rdd.getNumPartitions() < num_partitions:
            # Spread a scan with fewer splits than asked; rows do not change.
            df = df.repartition(num_partitions)
        return df


def range_ends_query(table: str, column: str, parts: int) -> str:
    """SQL for the last key of each of ``parts`` ranges of keys with about equally many rows."""
    column = check_identifier(column)
    return (f"SELECT MAX({column}) AS last_key FROM (SELECT {column}, NTILE({int(parts)}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) AS keyed GROUP BY part")


def range_predicates(column: str, ends: list) -> list[str]:
    """WHERE clauses for the ranges that end at the given keys; every row, also one without a key, meets exactly one.

    The last range is open, so rows added since the ends were read are not lost. A key with more rows than a range
    should have stays whole.
    """
    column = check_identifier(column)
    text = lambda key: "'" + key.replace("'", "''") + "'" if isinstance(key, str) else str(key)
    ends = [text(key) for key in sorted(set(ends))[:-1]]
    if not ends:
        return ["1 = 1"]
    between = [f"{column} > {low} AND {column} <= {high}" for low, high in zip(ends, ends[1:])]
    return [f"{column} <= {ends[0]} OR {column} IS NULL", *between, f"{column} > {ends[-1]}"]


@dataclass(frozen=True)
class JdbcDatabase:
    """A live operational database reached over JDBC.

    ``schema`` qualifies table names (``public`` by default).
    ``partition_columns`` maps a table to the key column that splits its
    read: a name alone, for ranges taken from the keys (one more query, best
    on an indexed column), or a numeric column with its bounds ``(column,
    lower, upper)``, for ranges of equal width. ``predicates`` maps a
    table to explicit WHERE clauses, one per partition. Tables with neither
    are read in one partition.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str = "public"
    fetchsize: int = 10_000
    partition_columns: dict[str, str | tuple[str, int, int]] = field(default_factory=dict)
    predicates: dict[str, list[str]] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str, num_partitions: int | None = None) -> DataFrame:
        qualified = f"{check_identifier(self.schema)}.{check_identifier(name)}"
        props = dict(self.properties, fetchsize=str(self.fetchsize))
        if name in self.predicates:
            df = spark.read.jdbc(self.url, qualified, predicates=self.predicates[name], properties=props)
        elif name in self.partition_columns and num_partitions and num_partitions > 1:
            split = self.partition_columns[name]
            if isinstance(split, str):
                query = range_ends_query(qualified, split, num_partitions)
                ends = spark.read.jdbc(self.url, f"({query}) AS ends", properties=props).collect()  # one key for each range
                df = spark.read.jdbc(self.url, qualified, predicates=range_predicates(split, [r[0] for r in ends]), properties=props)
            else:
                column, lower, upper = split
                df = spark.read.jdbc(
                    self.url,
                    qualified,
                    column=check_identifier(column),
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=num_partitions,
                    properties=props,
                )
        else:
            df = spark.read.jdbc(self.url, qualified, properties=props)
        return as_text(df)
