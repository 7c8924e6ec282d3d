"""Refreshing sound snapshots only, and single tables from their source; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs, specs
from tillroll.sinks.warehouse import PathWarehouse
from tillroll.sources.bronze import BronzeLayout

FIRST, SECOND = dt.date(2022, 6, 1), dt.date(2022, 6, 2)
TABLES = (specs.AISLES, specs.DEPARTMENTS, specs.ORDERS)


class MadeUpSource:
    """Tables of a few rows; ``only`` has a condition for each table that gives just some of them."""

    def __init__(self, **only: str):
        self.only = only

    def table(self, spark, name, num_partitions=None):
        ids = spark.range(1, 11).select(F.col("id").cast("string").alias("id"))
        if name == "shop_orders":
            rows = ids.select(*(F.col("id").alias(c) for c in specs.ORDERS.int_columns), F.concat(F.lit("2022-05-"), "id").alias("order_date"))
        else:
            rows = ids.select(F.col("id").alias(f"{name[:-1]}_id"), F.lit("x").alias("label"))
        return rows.where(self.only.get(name, "true"))


@pytest.fixture()
def shop(spark, work):
    layout, warehouse = BronzeLayout(f"{work}/bronze", "shop"), PathWarehouse(f"{work}/warehouse")
    jobs.refresh_from_source(spark, MadeUpSource(), layout, warehouse, FIRST, tables=TABLES)
    return layout, warehouse


def test_one_table_is_refreshed_and_others_stay(spark, shop):
    layout, warehouse = shop
    files = {s.name: (layout.read_snapshot(spark, s.name, FIRST).inputFiles(), warehouse.read(spark, s.name).inputFiles()) for s in TABLES}
    some = MadeUpSource(aisles="aisle_id < 4")
    got = jobs.refresh_from_source(spark, some, layout, warehouse, FIRST, ["aisles"], TABLES).collect()
    assert [tuple(r) for r in got] == [("aisles", 3, 0, 3)] and warehouse.read(spark, "aisles").count() == 3
    for name in ("departments", "orders"):
        assert (layout.read_snapshot(spark, name, FIRST).inputFiles(), warehouse.read(spark, name).inputFiles()) == files[name]
    with pytest.raises(ValueError, match="no such table: shelves"):
        jobs.refresh_from_source(spark, some, layout, warehouse, FIRST, ["departments", "shelves"], TABLES)
    assert warehouse.read(spark, "departments").inputFiles() == files["departments"][1]


def test_a_failed_refresh_leaves_the_table(spark, shop):
    layout, warehouse = shop

    class Broken(MadeUpSource):
        def table(self, spark, name, num_partitions=None):
            return super().table(spark, name).withColumn("order_date", F.lit("tomorrow"))

    with pytest.raises(jobs.JobFailed, match="date rule"):
        jobs.refresh_from_source(spark, Broken(), layout, warehouse, FIRST, ["orders"], TABLES)
    assert warehouse.read(spark, "orders").count() == 10


def test_unsound_snapshots_are_held_back_until_mended(spark, shop, caplog):
    layout, warehouse = shop
    source = MadeUpSource()
    land = lambda spec, rows: layout.land_table(spark, rows, SECOND, spec.name)
    refresh = lambda: {r.table_name: tuple(r)[1:] for r in jobs.guarded_refresh(spark, layout, warehouse, SECOND, FIRST, TABLES).collect()}
    aisles, orders = source.table(spark, "aisles"), source.table(spark, "shop_orders")
    land(specs.AISLES, aisles.drop("label"))
    land(specs.ORDERS, orders.withColumn("order_date", F.when(F.col("order_id") != "3", F.col("order_date"))))
    assert refresh() == {"aisles": (False, "missing column", 10), "departments": (False, "no file", 10), "orders": (False, "bad date", 10)}
    assert sum("held back" in r.getMessage() for r in caplog.records) == 3
    land(specs.AISLES, aisles.where("aisle_id <= 4"))
    land(specs.DEPARTMENTS, source.table(spark, "departments").where("department_id <= 5"))
    land(specs.ORDERS, orders.where("false"))
    assert refresh() == {"aisles": (False, "too few rows", 10), "departments": (True, None, 5), "orders": (False, "too few rows", 10)}
    land(specs.ORDERS, orders.where("order_id < 8"))
    assert refresh()["orders"] == (True, None, 7)


@pytest.fixture()
def long_orders(spark, shop):
    """Two equal days with four raw files of orders, whose lines are spread over all files; small shuffle partitions stay apart."""
    lines = spark.range(0, 400, 1, 4).select(
        *((F.col("id") % 20 + 1 if c == "order_id" else F.col("id") + 1).cast("string").alias(c) for c in specs.ORDERS.int_columns),
        F.lit("2022-05-01").alias("order_date"))
    for day in (FIRST, SECOND):
        shop[0].land_table(spark, lines, day, "orders")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield shop
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def files_of_an_order(spark, warehouse) -> set[int]:
    orders = warehouse.read(spark, "orders").withColumn("file", F.input_file_name())
    assert orders.count() == 400
    return {r.files for r in orders.groupBy("order_id").agg(F.count_distinct("file").alias("files")).collect()}


def test_a_load_keeps_lines_of_an_order_together(spark, long_orders):
    layout, warehouse = long_orders
    load = jobs.refresh_table(spark, specs.ORDERS, layout, warehouse, FIRST)
    assert (load.rows_in, load.invalid_rows, load.rows_out) == (400, 0, 400)
    assert files_of_an_order(spark, warehouse) == {1}


def test_a_sound_day_keeps_lines_of_an_order_together(spark, long_orders):
    layout, warehouse = long_orders
    got = jobs.guarded_refresh(spark, layout, warehouse, SECOND, FIRST, (specs.ORDERS,)).collect()
    assert [tuple(r) for r in got] == [("orders", True, None, 400)]
    assert files_of_an_order(spark, warehouse) == {1}
