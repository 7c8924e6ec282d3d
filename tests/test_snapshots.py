"""Refreshing by changes and the history of snapshots, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.plans import snapshots, specs
from tillroll.sinks.warehouse import JdbcWarehouse, PathWarehouse
from tillroll.sources.bronze import BronzeLayout

DAYS = [dt.date(2022, 6, day) for day in range(1, 7)]
ORDER = "order_id string, product_id string, client_id string, store_id string, quantity string, order_date string"


def order_rows(rng: random.Random) -> list[tuple]:
    """Lines of three months with repeats, missing and badly written values."""
    value = lambda *options: rng.choice(options)
    return [(value("1", "01", "2", "x", None), value("5", "6"), value("7", None), "1", value("3", "3.0", ""), f"2022-{value('4', '05', '06')}-{value('1', '09')}")
            for _ in range(rng.randint(1, 40))]


@pytest.fixture()
def orders(spark, work):
    layout, warehouse = BronzeLayout(f"{work}/bronze", "shop"), PathWarehouse(f"{work}/warehouse")

    def load(day: dt.date, rows: list[tuple]) -> list[tuple]:
        layout.land_table(spark, spark.createDataFrame(rows, ORDER), day, "orders")
        changes = snapshots.refresh_by_changes(spark, specs.ORDERS, layout, warehouse, day, snapshots.month_part("order_date"))
        return sorted(map(str, changes.collect()))

    def typed(rows: list[tuple]) -> set[tuple]:
        number = lambda text: int(float(text)) if text and text[0].isdigit() else None
        return {(*map(number, row[:5]), dt.date(*map(int, row[5].split("-")))) for row in rows}

    return warehouse, load, typed


def test_changes_lead_from_day_to_day(spark, orders):
    warehouse, load, typed = orders
    rng, before = random.Random(2), set()
    for day in DAYS:
        rows = order_rows(rng)
        changes = load(day, rows)
        assert len(changes) == len(before ^ typed(rows))
        before = typed(rows)
        stored = [tuple(r) for r in warehouse.read(spark, "orders").collect()]
        assert len(stored) == len(before) and set(stored) == before
        assert load(day, rows) == []
    assert load(dt.date(2022, 7, 1), rows[:0]) and warehouse.read(spark, "orders").count() == 0


def test_changes_of_an_order_are_found_by_one_task(spark):
    lines = lambda first: spark.range(first, 400, 1, 4).selectExpr("cast(id % 20 + 1 as int) as order_id", "cast(id as int) as product_id")
    changes = snapshots.row_changes(lines(0), lines(200)).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = changes.groupBy("order_id", "change").agg(F.count("*").alias("lines"), F.count_distinct("task").alias("tasks")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == [(order, "removed", 10, 1) for order in range(1, 21)]


def test_only_parts_with_changes_are_written(spark, orders):
    warehouse, load, _ = orders
    line = lambda order, month: (str(order), "1", "1", "1", "1", f"2022-{month}-1")
    load(DAYS[0], [line(1, 4), line(2, 5)])
    load(DAYS[1], [line(1, 4), line(2, 5), line(3, 6)])
    files = set(spark.read.parquet(warehouse.path("orders")).where("order_id = 1").inputFiles())
    load(DAYS[2], [line(1, 4), line(3, 6), line(4, 6)])
    assert {f for f in files if "=202204" in f} <= set(spark.read.parquet(warehouse.path("orders")).inputFiles())
    assert warehouse.read(spark, "orders").columns == list(specs.ORDERS.distinct_on)


def test_a_bad_date_changes_nothing(spark, orders):
    warehouse, load, _ = orders
    good = ("1", "1", "1", "1", "1", "2022-05-01")
    load(DAYS[0], [good])
    with pytest.raises(ValueError, match="1 lines fail the date rule"):
        load(DAYS[1], [good, ("2", "1", "1", "1", "1", "2022-02-30")])
    assert warehouse.read(spark, "orders").count() == 1


def test_a_stopped_run_is_finished_by_the_next(spark, orders, monkeypatch):
    from tillroll.sinks import warehouse as module

    warehouse, load, typed = orders
    rows = [(str(k), "1", "1", "1", "1", f"2022-{month}-1") for k in range(4) for month in (4, 5, 6)]
    load(DAYS[0], rows[:6])
    swap, swaps = module.replace_path, []

    def stops(spark_, staged, final, root):
        if "stored_part=" in final:
            swaps.append(final)
            if len(swaps) == 2:
                raise OSError("stopped")
        swap(spark_, staged, final, root)

    monkeypatch.setattr(module, "replace_path", stops)
    with pytest.raises(OSError):
        load(DAYS[1], rows)
    assert load(DAYS[1], rows)
    assert {tuple(r) for r in warehouse.read(spark, "orders").collect()} == typed(rows)


def test_database_changes_are_one_transaction(spark, monkeypatch):
    issued, columns = [], {"orders": {"order_id": "int4"}, "orders_changes": {"change": "text", "order_id": "int4"}}
    monkeypatch.setattr(JdbcWarehouse, "_execute", lambda self, spark_, statements: issued.append(statements))
    monkeypatch.setattr(JdbcWarehouse, "_columns", lambda self, spark_, table: columns.get(table, {}))
    warehouse = JdbcWarehouse("jdbc:postgresql://warehouse.invalid/shop")
    warehouse.apply(spark, "orders", "orders_changes")
    assert issued == [[
        "DELETE FROM orders WHERE EXISTS (SELECT 1 FROM orders_changes WHERE change = 'removed' AND "
        'orders_changes."order_id" IS NOT DISTINCT FROM orders."order_id")',
        "INSERT INTO orders (\"order_id\") SELECT \"order_id\" FROM orders_changes WHERE change = 'added'",
    ]]


SCHEMA = "id int, name string, area int"


def expected_history(days: list[list[tuple]]) -> set[tuple]:
    least = lambda values: min((v for v in values if v is not None), default=None)
    held = [{i: (least(r[1] for r in rows if r[0] == i), least(r[2] for r in rows if r[0] == i)) for i in {r[0] for r in rows} - {None}} for rows in days]
    out = set()
    for i in {i for day in held for i in day}:
        start = None
        for k in range(len(days) + 1):
            now = held[k].get(i) if k < len(days) else None
            if start is not None and (k == len(days) or now != held[start].get(i)):
                out.add((i, *held[start][i], DAYS[start], DAYS[k] if k < len(days) else None, k == len(days)))
                start = None
            if start is None and now is not None:
                start = k
    return out


def test_history_of_snapshots(spark, work):
    rng = random.Random(6)
    days = [[(rng.choice([1, 2, 3, 4, None]), rng.choice(["a", "b", None]), rng.choice([1, 10, 9])) for _ in range(rng.randint(0, 6))] for _ in DAYS]
    days[3] = days[2]
    history = snapshots.SnapshotHistory(f"{work}/history", "id", ("name", "area"))
    assert history.read(spark, SCHEMA).count() == 0
    for k, rows in enumerate(days):
        history.extend(spark.createDataFrame(rows, SCHEMA), DAYS[k])
        history.extend(spark.createDataFrame([(99, "other", 1)], SCHEMA), DAYS[k])  # a date counts once
        got = [tuple(r) for r in history.read(spark, SCHEMA).collect()]
        assert len(got) == len(set(got)) and set(got) == expected_history(days[: k + 1])
    with pytest.raises(ValueError, match="can't be added"):
        history.extend(spark.createDataFrame([], SCHEMA), dt.date(2022, 5, 1))


def test_a_stopped_extension_leaves_the_history(spark, work, monkeypatch):
    history = snapshots.SnapshotHistory(f"{work}/history", "id", ("name", "area"))
    history.extend(spark.createDataFrame([(1, "a", 1)], SCHEMA), DAYS[0])
    before = history.read(spark, SCHEMA).collect()
    swap = snapshots.replace_path

    def stops(spark_, staged, final, root):
        if "/open/" in final:
            raise OSError("stopped")
        swap(spark_, staged, final, root)

    monkeypatch.setattr(snapshots, "replace_path", stops)
    changed = spark.createDataFrame([(1, "b", 1)], SCHEMA)
    with pytest.raises(OSError):
        history.extend(changed, DAYS[1])
    assert history.read(spark, SCHEMA).collect() == before
    monkeypatch.setattr(snapshots, "replace_path", swap)
    history.extend(changed, DAYS[1])
    assert sorted(r.name for r in history.read(spark, SCHEMA).collect()) == ["a", "b"]
