"""Spec-driven refinement of a raw text table into a warehouse table.

The steps are one projection (typing), one aggregate (the audit) and, for
deduplicated tables, one grouping. Typing is a single ``withColumns`` of
native expressions, so Catalyst collapses it into the scan's code-generated
stage; the grouping is done behind a shuffle whose tasks grow in number with
the table, not in size (``grouped``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.functions.typing import date_rule_ok, lenient_int, parse_date, strict_date
from tillroll.plans.specs import TableSpec

#: Tasks that group rows, for each task that reads them: that one may read ten million compressed rows, which take about
#: 400 bytes each in memory to group.
GROUPING_TASKS = 8


def cast_int_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Type the named text columns by the int rule in place, keeping order."""
    return df.withColumns({c: lenient_int(c) for c in columns})


def any_below_one(keys: tuple[str, ...] | list[str], typed: bool = True) -> Column:
    """True when any key is below one; NULL keys alone never make it true.

    With ``typed=False`` the keys are raw text and are typed on the fly.
    """
    if not keys:
        return F.lit(False)
    terms = [(F.col(k) if typed else lenient_int(k)) < 1 for k in keys]
    return F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False))


def invalid_key_rows(typed: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows of a typed frame in which any audited key is below one."""
    return typed.where(any_below_one(keys))


def type_table(spec: TableSpec, raw: DataFrame, date_mode: str = "strict") -> DataFrame:
    """Type a raw table by its spec, keeping every row and the column order.

    Int columns follow the int rule; date columns the date rule, raising on
    failure (``date_mode="strict"``) or giving NULL (``"null"``). Other text
    columns pass through, with empty text read as NULL as a header CSV
    reader does.
    """
    if date_mode not in ("strict", "null"):
        raise ValueError("date_mode must be 'strict' or 'null'")
    exprs: dict[str, Column] = {}
    kinds = dict(raw.dtypes)
    for name in raw.columns:
        if name in spec.int_columns:
            exprs[name] = lenient_int(name)
        elif name in spec.date_columns:
            exprs[name] = strict_date(name, name) if date_mode == "strict" else parse_date(name)
        elif kinds[name] == "string":
            exprs[name] = F.nullif(F.col(name), F.lit(""))
    missing = set(spec.int_columns) | set(spec.date_columns)
    missing -= set(raw.columns)
    if missing:
        raise ValueError(f"table {spec.name} lacks columns {sorted(missing)}")
    return raw.withColumns(exprs)


def grouped(df: DataFrame, columns: tuple[str, ...] | list[str]) -> GroupedData:
    """Rows grouped by typed columns, of which the first is a whole number that related rows share, such as an order's.

    Related rows stay side by side, which keeps shuffled and written data small. Rows whose first value is missing or
    below one aren't related, so their other values spread them over the tasks; the result has that column as ``apart``.
    Few rows of large tables are repeated, so they are not combined before the shuffle, which would take memory for each.
    """
    first, *others = columns
    rows = df.withColumn("apart", F.when(F.coalesce(F.col(first) < 1, F.lit(True)), F.xxhash64(*others)))
    readers = df.rdd.getNumPartitions()
    tasks = [GROUPING_TASKS * readers] if readers > 1 else []
    return rows.repartition(*tasks, first, "apart").groupBy(*columns, "apart")


def distinct_on(typed: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Each distinct combination of the columns once; other columns dropped.

    NULLs compare equal, as in SQL ``DISTINCT``. The first column is a whole number, as for ``grouped``.
    """
    return grouped(typed.select(*columns), columns).agg(F.lit(1)).select(*columns)


def refine(spec: TableSpec, raw: DataFrame, date_mode: str = "strict") -> DataFrame:
    """The warehouse table for a raw table: typed, and deduplicated if the spec says so."""
    typed = type_table(spec, raw, date_mode)
    if spec.distinct_on:
        typed = distinct_on(typed, spec.distinct_on)
    return typed


@dataclass(frozen=True)
class AuditResult:
    """Counts over a raw table before any deduplication."""

    table_name: str
    rows_in: int
    invalid_rows: int | None
    bad_dates: int


def audit_columns(spec: TableSpec) -> list[Column]:
    """Aggregate expressions over the raw table: rows, invalid rows, bad dates."""
    bad_dates = [~date_rule_ok(c) for c in spec.date_columns]
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(any_below_one(spec.audit_keys, typed=False)).alias("invalid_rows"),
        (
            F.count_if(reduce(lambda a, b: a | b, bad_dates)) if bad_dates else F.lit(0).cast("bigint")
        ).alias("bad_dates"),
    ]


def typed_audit_columns(spec: TableSpec) -> list[Column]:
    """The audit aggregates over a frame typed with ``date_mode="null"``.

    There a NULL date marks a value that fails the date rule (NULL text
    fails it too), so keys and dates are typed once for both the audit and
    the load.
    """
    bad_dates = [F.col(c).isNull() for c in spec.date_columns]
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(any_below_one(spec.audit_keys)).alias("invalid_rows"),
        (
            F.count_if(reduce(lambda a, b: a | b, bad_dates)) if bad_dates else F.lit(0).cast("bigint")
        ).alias("bad_dates"),
    ]


def audit(spec: TableSpec, raw: DataFrame) -> AuditResult:
    """One pass over the raw table counting rows, invalid keys and bad dates."""
    row = raw.agg(*audit_columns(spec)).first()
    return AuditResult(
        table_name=spec.name,
        rows_in=row["rows_in"],
        invalid_rows=row["invalid_rows"] if spec.audit_keys else None,
        bad_dates=row["bad_dates"],
    )


def invalid_key_count(spec: TableSpec, raw: DataFrame) -> DataFrame:
    """One row (table_name, invalid_rows) for a raw table; removes nothing."""
    return raw.agg(
        F.lit(spec.name).alias("table_name"),
        F.count_if(any_below_one(spec.audit_keys, typed=False)).alias("invalid_rows"),
    )
