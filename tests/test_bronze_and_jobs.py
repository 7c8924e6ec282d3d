"""Raw-layer files, the staged warehouse sink and the daily jobs, on small built tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs, specs
from tillroll.sinks.files import FileSystem, read_csv, write_csv, write_json_lines
from tillroll.sinks.warehouse import PathWarehouse
from tillroll.sources.bronze import BronzeLayout, SnapshotMissing
from tillroll.sources.database import ParquetExport, check_identifier

DAY = dt.date(2022, 6, 1)

# Made-up names with quotes, commas, line breaks and edge spaces.
QUOTED = [
    ("1", 'a "b", c'), ("2", "x\ny"), ("3", None), ("4", ""), ("5", " pad "), ("6", "end,\\"), ("7", "last"),
    ("8", "tab\there"), ("9", "ünï 漢字 🙂"),
]


def test_csv_round_trip_keeps_quotes_newlines_and_spaces(spark, work):
    df = spark.createDataFrame(QUOTED, "id string, name string")
    write_csv(df.repartition(3), f"{work}/t.csv")
    back = {r["id"]: r["name"] for r in read_csv(spark, f"{work}/t.csv").collect()}
    expected = {k: (v if v != "" else None) for k, v in QUOTED}
    assert back == expected


def test_json_lines_keep_nulls_and_empty_text(spark, work, tmp_path):
    df = spark.createDataFrame(QUOTED, "id string, name string")
    write_json_lines(df.coalesce(1), f"{work}/t.jsonl")
    lines = [json.loads(x) for f in (tmp_path / "t.jsonl").glob("part-*") for x in f.read_text().splitlines()]
    assert {d["id"]: d["name"] for d in lines} == dict(QUOTED)
    assert all(set(d) == {"id", "name"} for d in lines)


def test_bronze_path_guard(work):
    layout = BronzeLayout(f"{work}/bronze", "shop")
    assert layout.check_path(layout.table_path(DAY, "orders"))
    for bad in (f"{work}/bronze2/2022-06-01/shop/orders.csv", f"{work}/bronze/2022-06-01/shop/orders.txt",
                f"{work}/bronze/../x/orders.csv", f"{work}/other/orders.csv"):
        with pytest.raises(ValueError):
            layout.check_path(bad)
    with pytest.raises(ValueError):
        check_identifier("orders; drop table x")


def test_snapshot_replace_keeps_other_days(spark, work):
    layout = BronzeLayout(f"{work}/bronze", "shop")
    first = spark.createDataFrame([("1",), ("2",)], "id string")
    second = spark.createDataFrame([("3",)], "id string")
    layout.land_table(spark, first, DAY, "orders")
    layout.land_table(spark, first, DAY + dt.timedelta(days=1), "orders")
    assert layout.land_table(spark, second, DAY, "orders") == 1
    assert [r["id"] for r in layout.read_snapshot(spark, "orders", DAY).collect()] == ["3"]
    assert layout.read_snapshot(spark, "orders", DAY + dt.timedelta(days=1)).count() == 2
    inventory = {(r["run_date"], r["table_name"]): r["row_count"] for r in layout.inventory(spark).collect()}
    assert inventory == {(DAY, "orders"): 1, (DAY + dt.timedelta(days=1), "orders"): 2}


def test_failed_write_leaves_previous_file(spark, work):
    layout = BronzeLayout(f"{work}/bronze", "shop")
    layout.land_table(spark, spark.createDataFrame([("1",)], "v string"), DAY, "orders")
    failing = spark.createDataFrame([("1",), ("x",)], "v string").select(
        F.when(F.col("v") == "x", F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v")
    )
    with pytest.raises(Exception):
        layout.land_table(spark, failing, DAY, "orders")
    assert [r["v"] for r in layout.read_snapshot(spark, "orders", DAY).collect()] == ["1"]


def test_missing_snapshot_names_table_and_date(spark, work):
    layout = BronzeLayout(f"{work}/bronze", "shop")
    with pytest.raises(SnapshotMissing, match="orders.*2022-06-01"):
        layout.read_snapshot(spark, "orders", DAY)
    empty, present = layout.read_feed(spark, DAY)
    assert not present and empty.columns == ["product_id", "date"] and empty.count() == 0


def _source(spark, folder, orders_dates=("2021-06-01", "2021-6-1")):
    """Write a tiny made-up shop database as Parquet exports."""
    tables = {
        "shop_orders": (["order_id", "product_id", "client_id", "store_id", "quantity", "order_date", "created_at",
                         "order_note"],
                        [("1", "10", "100", "1", "2", orders_dates[0], "2021-06-01 10:00:00", "a, \"b\""),
                         ("01", "10", "100", "1", "2", orders_dates[1], "2021-06-02 10:00:00", None),
                         ("0", "10", "100", "1", "2", orders_dates[0], "2021-06-01 10:00:00", "x\ny")]),
        "shop_clients": (["id", "fullname", "location_area_id", "email"], [("100", "Ann", "1", "ann@example.com")]),
        "location_areas": (["area_id", "area"], [("0", "unknown"), ("1", "north ")]),
        "products": (["product_id", "product_name", "aisle_id", "department_id"], [("10", "tea", "1", "1")]),
        "store_types": (["store_type_id", "type"], [("0", "unassigned"), ("1", "online")]),
        "stores": (["store_id", "location_area_id", "store_type_id", "address"],
                   [("1", "1", "1", "web"), ("001", "1", "1", "web")]),
        "departments": (["department_id", "department"], [("1", "drinks")]),
        "aisles": (["aisle_id", "aisle"], [("1", None)]),
    }
    for name, (cols, rows) in tables.items():
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).write.parquet(f"{folder}/{name}.parquet")
    return ParquetExport(folder)


def test_bad_date_keeps_old_table_and_other_tables_load(spark, work):
    layout = BronzeLayout(f"{work}/bronze", "shop")
    warehouse = PathWarehouse(f"{work}/silver")
    jobs.database_to_bronze(spark, _source(spark, f"{work}/good"), layout, DAY)
    jobs.bronze_to_silver(spark, layout, warehouse, DAY)
    before = sorted(tuple(r) for r in warehouse.read(spark, "orders").collect())
    jobs.database_to_bronze(spark, _source(spark, f"{work}/bad", ("2021-06-01", "2021-02-30")), layout, DAY)
    with pytest.raises(jobs.JobFailed, match="orders"):
        jobs.bronze_to_silver(spark, layout, warehouse, DAY)
    assert sorted(tuple(r) for r in warehouse.read(spark, "orders").collect()) == before
    assert warehouse.read(spark, "out_of_stock").count() == 0


def test_missing_snapshot_fails_at_the_end(spark, work):
    layout = BronzeLayout(f"{work}/bronze", "shop")
    warehouse = PathWarehouse(f"{work}/silver")
    jobs.database_to_bronze(spark, _source(spark, f"{work}/db"), layout, DAY, tables=specs.DATABASE_TABLES[1:])
    with pytest.raises(jobs.JobFailed) as err:
        jobs.bronze_to_silver(spark, layout, warehouse, DAY)
    assert list(err.value.failures) == ["orders"]
    assert warehouse.read(spark, "clients").count() == 1


def test_feed_backfill_is_idempotent(spark, work, sf01):
    from tillroll.operators import feed
    from tillroll.plans.tables import feed_replies

    layout = BronzeLayout(f"{work}/bronze", "shop")
    replies = feed_replies(spark, sf01)
    first = jobs.feed_backfill_to_bronze(spark, replies, layout).collect()
    jobs.feed_backfill_to_bronze(spark, replies, layout)
    days = sorted({r["request_date"] for r in first})
    for day in days:
        got = [(r["product_id"], r["date"]) for r in layout.read_feed(spark, day)[0].collect()]
        want = [(r["product_id"], r["date"]) for r in sorted(
            (r for r in first if r["request_date"] == day), key=lambda r: r["position"])]
        assert got == want
    decided = feed.final_reply_ids(replies).count()
    assert decided == len(days)


def test_quarantine_load_keeps_only_typeable_rows(spark, work):
    # Made-up order lines: one clean, one with a junk quantity, one with an impossible date.
    rows = [("1", "10", "100", "1", "2", "2021-06-01", "2021-06-01 10:00:00", None),
            ("2", "10", "100", "1", "x", "2021-06-01", "2021-06-01 10:00:00", None),
            ("3", "10", "100", "1", "1", "2021-02-30", "2021-06-01 10:00:00", "n")]
    raw_orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "order_id", "product_id", "client_id", "store_id", "quantity", "order_date", "created_at", "order_note")))
    warehouse = PathWarehouse(f"{work}/silver")
    assert jobs.load_with_quarantine(spark, specs.ORDERS, raw_orders, warehouse) == (2, 1)
    reasons = sorted(r["reason"] for r in warehouse.read(spark, "orders_quarantine").collect())
    assert reasons == ["order_date", "quantity"]
    assert [r["order_id"] for r in warehouse.read(spark, "orders").collect()] == [1]


def test_short_rows_pad_and_long_rows_cut(spark, tmp_path):
    # A made-up raw file with one short and one long row.
    (tmp_path / "t.csv").write_text("a,b,c\n1,2,3\n4,5\n6,7,8,9\n")
    rows = [tuple(r) for r in read_csv(spark, "file:" + str(tmp_path / "t.csv")).collect()]
    assert rows == [("1", "2", "3"), ("4", "5", None), ("6", "7", "8")]


def test_invalid_keys_are_logged_and_kept(spark, work, caplog):
    import logging

    layout = BronzeLayout(f"{work}/bronze", "shop")
    warehouse = PathWarehouse(f"{work}/silver")
    jobs.database_to_bronze(spark, _source(spark, f"{work}/db"), layout, DAY)
    with caplog.at_level(logging.WARNING, logger="tillroll.plans.jobs"):
        load = jobs.refresh_table(spark, specs.LOCATION_AREAS, layout, warehouse, DAY)
    assert load.invalid_rows == 1 and load.rows_out == 2
    assert any("location_areas" in m and "1 rows" in m for m in caplog.messages)
    assert sorted(r["area_id"] for r in warehouse.read(spark, "location_areas").collect()) == [0, 1]


def test_failed_warehouse_overwrite_keeps_previous_table(spark, work):
    warehouse = PathWarehouse(f"{work}/silver")
    warehouse.overwrite(spark, "products", spark.createDataFrame([(1, "tea")], "product_id int, name string"))
    failing = spark.createDataFrame([(2, "x"), (3, "boom")], "product_id int, name string").select(
        "product_id",
        F.when(F.col("name") == "boom", F.raise_error(F.lit("write fails partway"))).otherwise(F.col("name")).alias("name"),
    )
    with pytest.raises(Exception):
        warehouse.overwrite(spark, "products", failing.repartition(2))
    assert [tuple(r) for r in warehouse.read(spark, "products").collect()] == [(1, "tea")]
    warehouse.overwrite(spark, "products", spark.createDataFrame([(4, "jam")], "product_id int, name string"))
    assert [tuple(r) for r in warehouse.read(spark, "products").collect()] == [(4, "jam")]


@pytest.fixture()
def jdbc(monkeypatch):
    """A warehouse that notes its statements; ``columns`` are those of its made-up tables."""
    from tillroll.sinks.warehouse import JdbcWarehouse

    issued, columns = [], {}
    monkeypatch.setattr(JdbcWarehouse, "_execute", lambda self, spark_, statements: issued.append(statements))
    monkeypatch.setattr(JdbcWarehouse, "_columns", lambda self, spark_, table: columns.get(table, {}))
    return JdbcWarehouse("jdbc:postgresql://warehouse.invalid/shop", {"user": "u"}), issued, columns


def test_jdbc_publish_refills_the_same_table(spark, jdbc):
    from tillroll.sinks.warehouse import Staged

    warehouse, issued, columns = jdbc
    columns |= {"orders": {"order_id": "int4", "order_date": "date"}, "orders__staging_1a2b3c4d": {"order_date": "date", "order_id": "int4"}}
    warehouse.publish(spark, Staged("orders", "orders__staging_1a2b3c4d"))
    assert issued == [[
        "TRUNCATE TABLE orders",
        'INSERT INTO orders ("order_date", "order_id") SELECT "order_date", "order_id" FROM orders__staging_1a2b3c4d',
        "DROP TABLE orders__staging_1a2b3c4d",
    ]]


def test_jdbc_publish_of_new_tables_and_columns_renames(spark, jdbc):
    from tillroll.sinks.warehouse import Staged

    warehouse, issued, columns = jdbc
    columns["orders__staging_1a2b3c4d"] = {"order_id": "int4"}
    warehouse.publish(spark, Staged("orders", "orders__staging_1a2b3c4d"))
    columns["orders"] = {"order_id": "text"}
    warehouse.publish(spark, Staged("orders", "orders__staging_1a2b3c4d"))
    warehouse.discard(spark, Staged("orders", "orders__staging_5e6f7a8b"))
    first, swap, drop = issued
    assert first == ["ALTER TABLE orders__staging_1a2b3c4d RENAME TO orders"]
    assert swap[0].startswith("ALTER TABLE orders RENAME TO orders__replaced_")
    assert swap[1:] == first
    assert drop == ["DROP TABLE IF EXISTS orders__staging_5e6f7a8b"]
    with pytest.raises(ValueError):
        warehouse.publish(spark, Staged("orders; drop table x", "orders__staging_1"))


def test_jdbc_staging_that_fails_leaves_no_table(spark, jdbc):
    warehouse, issued, _ = jdbc
    with pytest.raises(Exception, match="(?i)driver"):  # no driver for the made-up address is installed
        warehouse.stage(spark, "orders", spark.range(3))
    assert len(issued) == 1 and issued[0][0].startswith("DROP TABLE IF EXISTS orders__staging_")


def test_key_ranges_have_about_as_many_rows(spark):
    from pyspark.sql import functions as F

    from tillroll.sources.database import range_ends_query, range_predicates

    # Keys made up for the test: dense at the low end, thin and far apart at the high end, some missing.
    keys = spark.range(20_000).select(
        F.when(F.col("id") % 500 == 0, None).otherwise(F.floor(F.pow(F.col("id") / 1000, 6))).alias("order_id"))
    keys.createOrReplaceTempView("keyed_orders")
    ends = [r[0] for r in spark.sql(range_ends_query("keyed_orders", "order_id", 16)).collect()]
    clauses = range_predicates("order_id", ends)
    sizes = [keys.where(clause).count() for clause in clauses]
    assert sum(sizes) == 20_000
    assert max(sizes) <= 2 * 20_000 / len(sizes) and len(sizes) >= 12
    names = range_predicates("name", ["it's", "a", "b"])
    assert names == ["name <= 'a' OR name IS NULL", "name > 'a' AND name <= 'b'", "name > 'b'"]
    assert range_predicates("order_id", []) == range_predicates("order_id", [7]) == ["1 = 1"]


def test_large_tables_are_written_as_several_csv_files(spark, work):
    write_csv(spark.range(2_000_001).coalesce(1), f"{work}/long.csv")
    assert sum(name.endswith(".csv") for name in FileSystem(spark).list_names(f"{work}/long.csv")) == 2
    assert read_csv(spark, f"{work}/long.csv").count() == 2_000_001


def test_raw_snapshots_are_compressed_unless_plain_text_is_asked_for(spark, work):
    df, day = spark.createDataFrame([("1", 'a "b", c\nd'), ("2", None)], "id string, name string"), dt.date(2022, 6, 1)
    for layout, ending in ((BronzeLayout(f"{work}/small", "shop"), ".csv.gz"), (BronzeLayout(f"{work}/plain", "shop", compression="none"), ".csv")):
        assert layout.land_table(spark, df, day, "orders") == 2
        parts = [name for name in FileSystem(spark).list_names(layout.table_path(day, "orders")) if name.startswith("part-")]
        assert parts and all(name.endswith(ending) for name in parts)
        assert sorted(map(tuple, layout.read_snapshot(spark, "orders", day).collect())) == sorted(map(tuple, df.collect()))
