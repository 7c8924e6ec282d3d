"""Corrected lines, repaired keys and the extract without identities, on rows made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from tillroll.operators.refine import refine
from tillroll.plans import order_lines, specs
from tillroll.sinks.warehouse import PathWarehouse

COLUMNS = "order_id product_id client_id store_id quantity order_date created_at order_note".split()
ROWS = [
    ("1", "5", "7", "1", "2", "2022-05-01", "2022-05-01 10:00:00", None),
    ("01", "5", "7", "1", "3", "2022-05-01", "2022-05-02 10:00:00", "corrected"),
    ("1", "5", "7", "1", "9", "2022-05-01", "2022-13-02 10:00:00", "no such month"),
    ("1", "5", "7", "1", "2", "2022-05-01", "2022-05-01 09:00:00", "repeated"),
    ("1", "6", None, "0", "1", "2022-05-01", None, None),
    ("1", "6", "7", "1", "1", "2022-05-01", "later", None),
    ("2", "6", "x", "2", "1", "2022-05-03", "2022-05-03 10:00:00", None),
    ("2", "7", "8", "-3", "1", "2022-05-03", "2022-05-03 10:00:00", None),
    ("2", "8", "9", "2", None, "2022-05-03", "2022-05-03 10:00:00", None),
    ("0", "5", None, "1", "1", "2022-05-04", "2022-05-04 10:00:00", None),
    ("0", "5", None, "1", "1", "2022-05-04", "2022-05-05 10:00:00", None),
    (None, "5", "7", "1", "1", "2022-05-04", "2022-05-04 10:00:00", None),
]
CLIENTS = [("7", "Ann", "3", None), ("7", "Ann", "2", None), ("7", "Ann", None, None), ("8", "Bob", None, None), (None, "Cyd", "1", None)]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_the_latest_version_of_a_line_stays(spark, work):
    warehouse = PathWarehouse(f"{work}/warehouse")
    got = order_lines.correct_lines(spark, frame(spark), warehouse)
    by_line = {(r.order_id, r.product_id): r for r in got.collect()}
    assert (by_line[1, 5].quantity, by_line[1, 5].recorded_at, by_line[1, 5].versions) == (3, "2022-05-02 10:00:00", 3)
    assert (by_line[1, 6].client_id, by_line[1, 6].recorded_at, by_line[1, 6].versions) == (7, None, 2)
    assert by_line[0, 5].recorded_at == "2022-05-05 10:00:00"
    assert sum(r.versions for r in got.collect()) == refine(specs.ORDERS, frame(spark)).count()
    assert not warehouse.exists(spark, "orders")
    with pytest.raises(Exception, match="date rule"):
        order_lines.correct_lines(spark, frame(spark, [*ROWS, ("3", "5", "7", "1", "2", "", None, None)]), warehouse)
    assert counted(warehouse.read(spark, "orders_corrected")) == counted(got)


def test_keys_come_from_the_order(spark, work, caplog):
    warehouse = PathWarehouse(f"{work}/warehouse")
    got = order_lines.repair_keys(spark, frame(spark), warehouse)
    rows = {tuple(r)[:4]: (r.client_filled, r.store_filled) for r in got.collect()}
    assert rows[1, 6, 7, 1] == (True, True)  # both lines of the product became one
    assert rows[2, 6, None, 2] == (False, False)  # the order has two clients
    assert rows[2, 7, 8, 2] == (False, True)
    assert rows[0, 5, None, 1] == (False, False) and rows[None, 5, 7, 1] == (False, False)
    again = order_lines.filled_keys(got.select(*order_lines.VALUES))
    assert counted(again.select(*order_lines.VALUES)) == counted(got.select(*order_lines.VALUES))
    assert "client_id is missing or invalid in 2 lines" in caplog.text and "store_id" not in caplog.text


def test_tokens_hide_ids_and_still_join(spark, work):
    secret = "made up for this test"
    warehouse = PathWarehouse(f"{work}/warehouse")
    clients = spark.createDataFrame(CLIENTS, "id string, fullname string, location_area_id string, email string")
    got = order_lines.extract_orders(spark, frame(spark), clients, warehouse, secret)
    lines = refine(specs.ORDERS, frame(spark))
    assert got.count() == lines.count()
    expected = lines.select("*", order_lines.tokens("client_id", secret).alias("token")).collect()
    by_id = defaultdict(set)
    for r in expected:
        by_id[r.client_id].add(r.token)
    assert by_id[None] == {None} and all(len(t) == 1 for t in by_id.values())
    assert len(set.union(*by_id.values())) == len(by_id)
    assert {(r.client_token, r.area_id) for r in got.collect()} == {
        (next(iter(by_id[i])), area) for i, area in ((7, 2), (8, None), (9, None), (None, None))}
    others = {r[0] for r in lines.select(order_lines.tokens("client_id", "another secret")).collect()}
    assert others & set.union(*by_id.values()) == {None}
    plan = order_lines.without_identities(lines, refine(specs.CLIENTS, clients), secret)._jdf.queryExecution().toString()
    assert secret not in plan
    with pytest.raises(ValueError):
        order_lines.tokens("client_id", "")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_jobs_match_reference_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/shop_orders.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_orders AS SELECT * FROM read_parquet('{path}')")
    raw = spark.read.parquet(path)
    for got, sql in ((order_lines.latest_versions(raw), order_lines.LATEST_VERSIONS_SQL),
                     (order_lines.filled_keys(refine(specs.ORDERS, raw)), order_lines.FILLED_KEYS_SQL)):
        assert counted(got) == Counter(con.execute(sql).fetchall())


def test_lines_of_a_client_lie_together_in_the_extract(spark):
    lines = spark.range(4000).selectExpr(
        "cast(id as int) order_id", "1 product_id", "cast(id % 40 as int) client_id", "1 store_id", "1 quantity", "date'2022-06-01' order_date")
    clients = spark.createDataFrame([(1, 5)], "id int, location_area_id int")
    got = [r.client_token for r in order_lines.without_identities(lines.repartition(8), clients, "made up for this test").collect()]
    assert len(got) == 4000 and sum(a != b for a, b in zip(got, got[1:])) == 39
