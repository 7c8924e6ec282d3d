"""Command line: run the daily refresh, one of its jobs, one table of a job, or any report.

    python -m tillroll daily-refresh --run-date 2022-06-01 --export /data/export \\
        --bronze hdfs:///shop/bronze --warehouse hdfs:///shop/silver --feed-log /data/feed.parquet
    python -m tillroll database-to-bronze --run-date 2022-06-01 --bronze hdfs:///shop/bronze --table orders \\
        --jdbc-url jdbc:postgresql://db/shop --jdbc-user etl --jdbc-password-file /run/secrets/db \\
        --partitions 64 --split shop_orders:order_id
    python -m tillroll feed-to-bronze --run-date 2022-06-01 --bronze hdfs:///shop/bronze --feed-log /data/feed.parquet
    python -m tillroll bronze-to-silver --run-date 2022-06-01 --bronze hdfs:///shop/bronze --table orders \\
        --warehouse jdbc:postgresql://dwh/shop --warehouse-user etl --warehouse-password-file /run/secrets/dwh
    python -m tillroll refresh-tables --run-date 2022-06-01 --bronze hdfs:///shop/bronze --table products \\
        --export /data/export --warehouse hdfs:///shop/silver
    python -m tillroll guarded-refresh --run-date 2022-06-02 --sound-date 2022-06-01 --bronze hdfs:///shop/bronze \\
        --warehouse hdfs:///shop/silver
    python -m tillroll report daily_store_volume --export /data/export --out /reports/volume [--format csv]

The session is the one ``spark-submit`` (or ``SparkSession.builder``)
configures; nothing here sets cluster options. Source tables come from a folder
of Parquet exports (``--export``) or a database (``--jdbc-url``); the feed is
replayed from a reply log (``--feed-log``) or called live (``--feed-url``).
Passwords are read from files, so they never appear in the process list.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import advice, approx, baskets, clients, jobs, load, models, quality, returns, sales, specs, stock
from tillroll.plans.specs import TableSpec
from tillroll.sinks.warehouse import JdbcWarehouse, PathWarehouse
from tillroll.sources.bronze import BronzeLayout
from tillroll.sources.database import JdbcDatabase, ParquetExport
from tillroll.sources.feed_api import HttpFeed, RecordedFeed

REPORT_MODULES = (load, quality, sales, stock, clients, baskets, approx, models, returns, advice)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, root) -> DataFrame`` plan, by name."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_optional:
                found[name] = fn
    return found


def _secret(path: str) -> str:
    with open(path, encoding="utf-8") as handle:
        return handle.read().strip()


def _login(user: str | None, password_file: str | None, driver: str | None) -> dict[str, str]:
    given = {"user": user, "password": password_file and _secret(password_file), "driver": driver}
    return {name: value for name, value in given.items() if value}


def feed_of(args: argparse.Namespace, spark: SparkSession) -> RecordedFeed | HttpFeed:
    if args.feed_log:
        return RecordedFeed(spark.read.parquet(args.feed_log))
    return HttpFeed(args.feed_url, args.feed_user, _secret(args.feed_password_file))


def source_of(args: argparse.Namespace) -> ParquetExport | JdbcDatabase:
    if args.export:
        return ParquetExport(args.export)
    return JdbcDatabase(args.jdbc_url, _login(args.jdbc_user, args.jdbc_password_file, args.jdbc_driver),
                        schema=args.jdbc_schema, partition_columns=dict(args.split))


def warehouse_of(args: argparse.Namespace) -> PathWarehouse | JdbcWarehouse:
    if args.warehouse.startswith("jdbc:"):
        return JdbcWarehouse(args.warehouse, _login(args.warehouse_user, args.warehouse_password_file, args.warehouse_driver))
    return PathWarehouse(args.warehouse)


def source_tables(args: argparse.Namespace) -> tuple[TableSpec, ...]:
    """All source tables, under the names that ``--source-table`` gives them."""
    names = dict(args.source_table)
    if unknown := names.keys() - {spec.name for spec in specs.DATABASE_TABLES}:
        raise SystemExit(f"--source-table names no source table: {', '.join(sorted(unknown))}")
    return tuple(replace(spec, source=names.get(spec.name, spec.source)) for spec in specs.DATABASE_TABLES)


def _chosen(args: argparse.Namespace, tables: tuple[TableSpec, ...]) -> tuple[TableSpec, ...]:
    return tuple(spec for spec in tables if not args.table or spec.name in args.table)


def _renamed(text: str) -> tuple[str, str]:
    table, source = text.split("=")
    return table, source


def _range(text: str) -> tuple[str, str | tuple[str, int, int]]:
    table, column, *bounds = text.split(":")
    if not bounds:
        return table, column
    low, high = bounds
    return table, (column, int(low), int(high))


def _source_options(parser: argparse.ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--export", help="folder of <table>.parquet source exports")
    where.add_argument("--jdbc-url", help="source database")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-file")
    parser.add_argument("--jdbc-driver", help="driver class, if the URL does not tell")
    parser.add_argument("--jdbc-schema", default="public")
    parser.add_argument("--partitions", type=int, help="parallel reads of a source table")
    parser.add_argument("--split", type=_range, action="append", default=[], metavar="SOURCE:COLUMN[:LOW:HIGH]",
                        help="key column that splits a database table's read, into ranges of about as many rows each, "
                             "or of equal width between two bounds; repeatable")
    parser.add_argument("--source-table", type=_renamed, action="append", default=[], metavar="TABLE=SOURCE",
                        help="the database's own name for a table, such as orders=orders_2022; repeatable")


def _feed_options(parser: argparse.ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--feed-log", help="Parquet log of replies to replay")
    where.add_argument("--feed-url", help="live service")
    parser.add_argument("--feed-user")
    parser.add_argument("--feed-password-file")


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root folder of a Parquet warehouse, or a JDBC URL")
    parser.add_argument("--warehouse-user")
    parser.add_argument("--warehouse-password-file")
    parser.add_argument("--warehouse-driver")


def _table_option(parser: argparse.ArgumentParser, tables: tuple[TableSpec, ...]) -> None:
    parser.add_argument("--table", action="append", choices=[spec.name for spec in tables],
                        help="only this table; repeatable")


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)

    def job(name: str, text: str) -> argparse.ArgumentParser:
        added = sub.add_parser(name, help=text)
        added.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
        added.add_argument("--bronze", required=True, help="root of the raw layer")
        added.add_argument("--database", default="shop", help="the database's folder in the raw layer")
        return added

    daily = job("daily-refresh", "snapshot sources, land the feed, refresh the warehouse")
    _source_options(daily)
    _feed_options(daily)
    _warehouse_options(daily)
    snapshot = job("database-to-bronze", "snapshot source tables into the raw layer")
    _source_options(snapshot)
    _table_option(snapshot, specs.DATABASE_TABLES)
    some = job("refresh-tables", "snapshot source tables and load them into the warehouse, leaving the others as they are")
    _source_options(some)
    _warehouse_options(some)
    _table_option(some, specs.DATABASE_TABLES)
    _feed_options(job("feed-to-bronze", "land the feed's records of the day in the raw layer"))
    refresh = job("bronze-to-silver", "refresh warehouse tables from the day's raw layer")
    _warehouse_options(refresh)
    _table_option(refresh, specs.WAREHOUSE_TABLES)
    guarded = job("guarded-refresh", "refresh the warehouse tables whose raw snapshots are sound")
    guarded.add_argument("--sound-date", required=True, type=dt.date.fromisoformat, help="a day whose snapshots are right, to compare with")
    _warehouse_options(guarded)
    _table_option(guarded, specs.DATABASE_TABLES)

    report = sub.add_parser("report", help="write one report")
    report.add_argument("name", choices=sorted(reports()), metavar="NAME",
                        help="one of: " + ", ".join(sorted(reports())))
    report.add_argument("--export", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    return parser


def _run_job(args: argparse.Namespace, spark: SparkSession) -> None:
    layout = BronzeLayout(args.bronze, args.database)
    if args.command == "feed-to-bronze":
        jobs.api_to_bronze(spark, feed_of(args, spark), layout, args.run_date)  # logs what it lands
        return
    if args.command == "database-to-bronze":
        summary = jobs.database_to_bronze(spark, source_of(args), layout, args.run_date,
                                          tables=_chosen(args, source_tables(args)), num_partitions=args.partitions)
    elif args.command == "refresh-tables":
        summary = jobs.refresh_from_source(spark, source_of(args), layout, warehouse_of(args), args.run_date, args.table or (),
                                           source_tables(args), args.partitions)
    elif args.command == "guarded-refresh":
        summary = jobs.guarded_refresh(spark, layout, warehouse_of(args), args.run_date, args.sound_date, _chosen(args, specs.DATABASE_TABLES))
    elif args.command == "bronze-to-silver":
        summary = jobs.bronze_to_silver(spark, layout, warehouse_of(args), args.run_date,
                                        tables=_chosen(args, specs.WAREHOUSE_TABLES))
    else:
        summary = jobs.daily_refresh(spark, source_of(args), feed_of(args, spark), layout, warehouse_of(args), args.run_date,
                                     num_partitions=args.partitions, tables=source_tables(args))
    for row in summary.collect():
        logging.getLogger("tillroll").info("%s", row.asDict())


def main(argv: list[str] | None = None) -> int:
    args = arguments().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tillroll {args.command}").getOrCreate()
    if args.command != "report":
        _run_job(args, spark)
        return 0

    result = reports()[args.name](spark, args.export)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        from tillroll.sinks.files import CSV_WRITE_OPTIONS

        writer.options(**CSV_WRITE_OPTIONS).csv(args.out)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        writer.parquet(args.out)
    return 0
