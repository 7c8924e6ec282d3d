"""The daily jobs: database to raw layer, feed to raw layer, raw layer to warehouse.

Every job takes one explicit ``run_date`` used for all paths and requests,
so any day can be replayed. Tables are independent: a job attempts every
table, then raises ``JobFailed`` naming all failures. Writes are staged and
swapped in, so a failure never leaves a half-written file or table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import feed
from tillroll.operators.refine import distinct_on, grouped, type_table, typed_audit_columns
from tillroll.plans import specs
from tillroll.plans.specs import TableSpec
from tillroll.sinks.files import CSV_WRITE_OPTIONS, FileSystem, replace_path, stage_path
from tillroll.sources.bronze import BronzeLayout

log = logging.getLogger(__name__)


# Tables handled at once. Each table is its own Spark job; running a few
# together keeps executors busy while one table waits on a small stage.
TABLES_AT_ONCE = 4


def attempt_tables(job: str, specs_: tuple[TableSpec, ...], work, key=lambda spec: spec.name,
                   parallel: int = TABLES_AT_ONCE) -> tuple[dict, dict]:
    """Run ``work(spec)`` for every table, a few at a time; returns (results, failures) by table key.

    A failing table does not stop the others.
    """
    results: dict[str, object] = {}
    failures: dict[str, BaseException] = {}

    def attempt(spec: TableSpec):
        try:
            results[key(spec)] = work(spec)
        except Exception as exc:  # keep going, report all at the end
            log.error("%s failed for %s: %s", job, key(spec), exc)
            failures[key(spec)] = exc

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(attempt, specs_))
    ordered = {key(s): failures[key(s)] for s in specs_ if key(s) in failures}
    return results, ordered


def for_each_table(job: str, specs_: tuple[TableSpec, ...], work, key=lambda spec: spec.name,
                   parallel: int = TABLES_AT_ONCE) -> list:
    """Results of ``work(spec)`` in table order; raises ``JobFailed`` naming every failed table."""
    results, failures = attempt_tables(job, specs_, work, key, parallel)
    if failures:
        raise JobFailed(job, failures)
    return [results[key(s)] for s in specs_]


class JobFailed(RuntimeError):
    """Raised after a job attempted every table and some failed."""

    def __init__(self, job: str, failures: dict[str, BaseException]):
        self.failures = failures
        detail = "; ".join(f"{name}: {type(exc).__name__}: {exc}" for name, exc in failures.items())
        super().__init__(f"{job} failed for {len(failures)} table(s): {detail}")


# Database to raw layer


def database_to_bronze(
    spark: SparkSession,
    source,
    layout: BronzeLayout,
    run_date: dt.date,
    tables: tuple[TableSpec, ...] = specs.DATABASE_TABLES,
    num_partitions: int | None = None,
    parallel: int = TABLES_AT_ONCE,
) -> DataFrame:
    """Snapshot each source table whole into ``<root>/<run_date>/<database>/<table>.csv``.

    ``source`` is any object with ``table(spark, name, num_partitions)``
    (``JdbcDatabase`` or ``ParquetExport``). Returns (table_name, row_count)
    with the source table names.
    """
    def snapshot(spec: TableSpec) -> tuple[str, int]:
        df = source.table(spark, spec.source, num_partitions)
        return spec.source, layout.land_table(spark, df, run_date, spec.name)

    counts = for_each_table("database_to_bronze", tables, snapshot, key=lambda spec: spec.source, parallel=parallel)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Feed to raw layer


@dataclass(frozen=True)
class FeedLanding:
    run_date: dt.date
    row_count: int
    written: bool


def api_to_bronze(spark: SparkSession, fetcher, layout: BronzeLayout, run_date: dt.date) -> FeedLanding:
    """Land the day's out-of-stock records from the service's replies for ``run_date``.

    ``fetcher`` has ``fetch(dates_frame)`` returning replies (``HttpFeed`` or
    ``RecordedFeed``). Replies apply in (fetched_at, response_id) order:
    each records reply replaces the day's file, empty and error replies
    leave it. Nothing is written when no reply yields records. An error as
    the latest reply raises after the landing.
    """
    dates = spark.createDataFrame([(run_date,)], "request_date date")
    replies = fetcher.fetch(dates)
    finals = feed.final_reply_ids(replies).select("response_id")
    records = feed.reply_records(replies.join(finals, "response_id", "left_semi"))
    latest = feed.latest_reply_outcome(replies).first()
    has_records = records.limit(1).count() > 0
    written = False
    rows = 0
    if has_records:
        rows = layout.land_feed(spark, records.orderBy("position"), run_date)
        written = True
    else:
        log.info("no records to land for %s; the raw feed file is left as it was", run_date)
    log.info("feed landing for %s: %d rows%s", run_date, rows, "" if written else " (nothing written)")
    if latest is not None and latest["latest_outcome"] == feed.ERROR:
        raise RuntimeError(f"the latest feed reply for {run_date} is an error")
    return FeedLanding(run_date, rows, written)


def land_feed_files(spark: SparkSession, records: DataFrame, layout: BronzeLayout) -> list[dt.date]:
    """Replace the raw feed file of every request date present in ``records``.

    ``records`` holds (request_date, position, product_id, date). All dates
    are written in one distributed write, partitioned by date into a
    staging folder, and each date's part is then moved onto its dated path.
    Returns the dates written.
    """
    staged = stage_path(layout.root, "feed")
    (
        records.repartition("request_date")
        .sortWithinPartitions("request_date", "position")
        .select(F.col("request_date").cast("string").alias("request_date"), *specs.OUT_OF_STOCK.text_columns)
        .write.mode("errorifexists")
        .partitionBy("request_date")
        .options(**CSV_WRITE_OPTIONS)
        .csv(staged)
    )
    written = []
    for name in sorted(FileSystem(spark).list_names(staged)):
        if name.startswith("request_date="):
            day = dt.date.fromisoformat(name.split("=", 1)[1])
            replace_path(spark, f"{staged}/{name}", layout.feed_path(day), layout.root)
            written.append(day)
    return written


def feed_backfill_to_bronze(spark: SparkSession, replies: DataFrame, layout: BronzeLayout) -> DataFrame:
    """Replay the landing for every request date in a reply log; returns the final files' rows.

    Each date gets the records of its last records reply; dates without one
    get no file. Rerunning or resuming rewrites the same content, so no
    file is duplicated. Returns (request_date, position, product_id, date).
    """
    final = feed.final_records(replies).persist()
    days = land_feed_files(spark, final, layout)
    # One small row per date written: the backfill's report.
    per_day = {r["request_date"]: r["rows"] for r in
               final.groupBy("request_date").agg(F.count(F.lit(1)).alias("rows")).collect()}
    log.info("feed backfill wrote %d dated files", len(days))
    for day in days:
        log.info("feed file for %s: %d rows", day, per_day.get(day, 0))
    return final


# Raw layer to warehouse


@dataclass(frozen=True)
class TableLoad:
    table_name: str
    rows_in: int
    invalid_rows: int | None
    rows_out: int


class HeldBack(ValueError):
    """A snapshot that was not loaded; ``reason`` says why in a few words."""

    def __init__(self, table: str, reason: str, detail: str):
        self.reason = reason
        super().__init__(f"table {table}: {detail}; the warehouse table was not replaced")


def refresh_table(spark: SparkSession, spec: TableSpec, layout: BronzeLayout, warehouse,
                  run_date: dt.date, least_rows: int = 0) -> TableLoad:
    """Refresh one warehouse table from the day's raw snapshot.

    A single pass over the raw file stages the refined table while two
    observations count rows in, invalid keys and dates failing the rule, and
    rows out. Where rows are deduplicated, each distinct row carries its
    counts through the shuffle and they are added up behind it, so a map
    stage that runs again is not counted twice. Only if no date failed and the
    raw file has ``least_rows`` rows is the staged table published; otherwise
    it is discarded, the old table stays and ``HeldBack`` is raised.
    """
    if spec.optional:
        raw, present = layout.read_feed(spark, run_date)
        if not present:
            log.warning("feed input for %s is absent; table %s becomes empty", run_date, spec.name)
    else:
        raw = layout.read_snapshot(spark, spec.name, run_date)
    audit_obs = Observation(f"audit_{spec.name}")
    out_obs = Observation(f"out_{spec.name}")
    refined, audit = type_table(spec, raw, date_mode="null"), typed_audit_columns(spec)
    if spec.distinct_on:
        refined = grouped(refined.select(*spec.distinct_on), spec.distinct_on).agg(*audit).drop("apart")
        audit = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in refined.columns[len(spec.distinct_on):]]
    refined = refined.observe(audit_obs, *audit)
    if spec.distinct_on:
        refined = refined.select(*spec.distinct_on)
    staged = warehouse.stage(spark, spec.name, refined.observe(out_obs, F.count(F.lit(1)).alias("rows_out")))
    metrics = audit_obs.get
    rows_in, bad_dates = int(metrics["rows_in"]), int(metrics["bad_dates"])
    if rows_in < least_rows or bad_dates:
        warehouse.discard(spark, staged)
        if rows_in < least_rows:
            raise HeldBack(spec.name, "too few rows", f"{rows_in} raw rows where at least {least_rows} are expected")
        raise HeldBack(spec.name, "bad date", f"{bad_dates} rows fail the date rule")
    invalid = int(metrics["invalid_rows"]) if spec.audit_keys else None
    if invalid:
        log.warning("table %s has %d rows with keys below 1", spec.name, invalid)
    rows_out = int(out_obs.get["rows_out"])
    warehouse.publish(spark, staged)
    return TableLoad(spec.name, rows_in, invalid, rows_out)


def load_with_quarantine(spark: SparkSession, spec: TableSpec, raw: DataFrame, warehouse) -> tuple[int, int]:
    """Set aside raw rows whose keys or dates cannot be typed, and load only the rest.

    Writes ``<table>_quarantine`` (the raw rows with a ``reason`` naming the
    failing columns) and the refined table from the remaining rows. Both are
    staged before either is published. Returns (quarantined rows, rows out).
    """
    from tillroll.plans.quality import split_quarantine

    quarantined, clean = split_quarantine(spec, raw)
    q_obs, out_obs = Observation(f"quarantine_{spec.name}"), Observation(f"kept_{spec.name}")
    refined = type_table(spec, clean, date_mode="null")
    if spec.distinct_on:
        refined = distinct_on(refined, spec.distinct_on)
    staged_q = warehouse.stage(
        spark, f"{spec.name}_quarantine", quarantined.observe(q_obs, F.count(F.lit(1)).alias("n"))
    )
    staged = warehouse.stage(spark, spec.name, refined.observe(out_obs, F.count(F.lit(1)).alias("n")))
    warehouse.publish(spark, staged_q)
    warehouse.publish(spark, staged)
    return int(q_obs.get["n"]), int(out_obs.get["n"])


LOAD_SCHEMA = "table_name string, rows_in bigint, invalid_rows bigint, rows_out bigint"
REFRESH_SCHEMA = "table_name string, bronze_rows bigint, invalid_rows bigint, silver_rows bigint"


def bronze_to_silver(spark: SparkSession, layout: BronzeLayout, warehouse, run_date: dt.date,
                     tables: tuple[TableSpec, ...] = specs.WAREHOUSE_TABLES,
                     parallel: int = TABLES_AT_ONCE) -> DataFrame:
    """Refresh all warehouse tables from the day's raw layer; one summary row per table."""
    loads = for_each_table(
        "bronze_to_silver", tables, lambda spec: refresh_table(spark, spec, layout, warehouse, run_date),
        parallel=parallel,
    )
    return spark.createDataFrame([tuple(vars(t).values()) for t in loads], LOAD_SCHEMA)


def refresh_sound_table(spark: SparkSession, spec: TableSpec, layout: BronzeLayout, warehouse, run_date: dt.date,
                        sound_date: dt.date) -> tuple[str, bool, str | None, int]:
    """Refresh a table only if its snapshot is sound, judged by the one of ``sound_date``.

    It must exist, have all columns that the sound one has and at least half its rows, and no date that fails the date
    rule. Returns the table's name, whether it was replaced, the first fault found and the rows it has now.
    """
    exists = lambda date: FileSystem(spark).exists(layout.table_path(date, spec.name))
    try:
        if not exists(run_date):
            raise HeldBack(spec.name, "no file", f"no raw snapshot for {run_date}")
        expected, least_rows = {*spec.int_columns, *spec.date_columns}, 0
        if exists(sound_date):
            sound = layout.read_snapshot(spark, spec.name, sound_date)
            expected, least_rows = expected | set(sound.columns), (sound.count() + 1) // 2
        if missing := expected - set(layout.read_snapshot(spark, spec.name, run_date).columns):
            raise HeldBack(spec.name, "missing column", f"the snapshot lacks {', '.join(sorted(missing))}")
        return spec.name, True, None, refresh_table(spark, spec, layout, warehouse, run_date, least_rows).rows_out
    except HeldBack as fault:
        log.warning("held back: %s", fault)
        rows = warehouse.read(spark, spec.name).count() if warehouse.exists(spark, spec.name) else 0
        return spec.name, False, fault.reason, rows


def guarded_refresh(spark: SparkSession, layout: BronzeLayout, warehouse, run_date: dt.date, sound_date: dt.date,
                    tables: tuple[TableSpec, ...] = specs.DATABASE_TABLES, parallel: int = TABLES_AT_ONCE) -> DataFrame:
    """Refresh the tables whose snapshots are sound; the others keep what they have, with a warning.

    ``sound_date`` is an earlier day whose snapshots are known to be right, mostly the day before. After a day that held
    tables back, go on comparing with the one before it. A mended snapshot is loaded by running its day again.
    """
    rows = for_each_table("guarded_refresh", tables,
                          lambda spec: refresh_sound_table(spark, spec, layout, warehouse, run_date, sound_date), parallel=parallel)
    return spark.createDataFrame(rows, "table_name string, published boolean, reason string, warehouse_rows bigint")


# Some tables from the database to the warehouse


def refresh_from_source(spark: SparkSession, source, layout: BronzeLayout, warehouse, run_date: dt.date,
                        names: Collection[str] = (), tables: tuple[TableSpec, ...] = specs.DATABASE_TABLES,
                        num_partitions: int | None = None, parallel: int = TABLES_AT_ONCE) -> DataFrame:
    """Snapshot the named tables (all if none is named) and load them into the warehouse; other tables stay as they are.

    An unknown name raises before anything is done. A table that fails keeps its warehouse content. Returns
    (table_name, bronze_rows, invalid_rows, silver_rows) for the tables refreshed.
    """
    if unknown := set(names) - {spec.name for spec in tables}:
        raise ValueError(f"no such table: {', '.join(sorted(unknown))}")

    def refresh(spec: TableSpec) -> tuple:
        landed = layout.land_table(spark, source.table(spark, spec.source, num_partitions), run_date, spec.name)
        load = refresh_table(spark, spec, layout, warehouse, run_date)
        return spec.name, landed, load.invalid_rows, load.rows_out

    chosen = tuple(spec for spec in tables if not names or spec.name in names)
    return spark.createDataFrame(for_each_table("refresh_from_source", chosen, refresh, parallel=parallel), REFRESH_SCHEMA)


# The whole day


def daily_refresh(spark: SparkSession, source, fetcher, layout: BronzeLayout, warehouse,
                  run_date: dt.date, parallel: int = TABLES_AT_ONCE, num_partitions: int | None = None,
                  tables: tuple[TableSpec, ...] = specs.DATABASE_TABLES) -> DataFrame:
    """Snapshot sources, land the feed, then refresh the warehouse, all for ``run_date``.

    ``num_partitions`` splits the reads of the source tables. ``tables`` are the
    specs of the source tables; where the database names them otherwise, pass
    specs with another ``source``.
    Returns (table_name, bronze_rows, invalid_rows, silver_rows) per
    warehouse table; raises at the end naming every failed table.
    """
    bronze_rows, failures = attempt_tables(
        "daily_refresh", tables,
        lambda spec: layout.land_table(spark, source.table(spark, spec.source, num_partitions), run_date, spec.name),
        parallel=parallel,
    )
    try:
        api_to_bronze(spark, fetcher, layout, run_date)
    except Exception as exc:  # keep going, report all at the end
        failures["out_of_stock"] = exc
    # A table whose snapshot failed is not refreshed; the feed table is
    # refreshed from whatever file the day has even if its landing failed.
    refreshable = tuple(s for s in specs.WAREHOUSE_TABLES if s.optional or s.name not in failures)
    loads, refresh_failures = attempt_tables(
        "daily_refresh", refreshable, lambda spec: refresh_table(spark, spec, layout, warehouse, run_date),
        parallel=parallel,
    )
    for name, exc in refresh_failures.items():
        failures.setdefault(name, exc)
    if failures:
        raise JobFailed("daily_refresh", failures)
    # The feed's raw rows are those of the file present for the day, which an
    # empty reply leaves as an earlier run wrote it.
    bronze_rows["out_of_stock"] = loads["out_of_stock"].rows_in
    rows = [
        (name, bronze_rows.get(name, 0), loads[name].invalid_rows, loads[name].rows_out)
        for name in (s.name for s in specs.WAREHOUSE_TABLES)
    ]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
