"""Typing, audit and deduplication of raw tables by their specs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import refine as ops
from tillroll.plans import specs
from tillroll.plans.quality import key_profile, split_quarantine

ORDER_COLUMNS = ("order_id", "product_id", "client_id", "store_id", "quantity", "order_date", "note")

# Made-up order lines exercising the audit and deduplication edges.
DIRTY_ORDERS = [
    ("1", "10", "100", "5", "2", "2021-06-01", "clean"),
    ("01", "10", "100", "5", "2", "2021-6-1", "duplicate after typing"),
    ("1", "10", "100", "5", "3", "2021-06-01", "different quantity"),
    ("0", "10", "100", "5", "1", "2021-06-01", "invalid key"),
    ("0", "10", "100", "5", "1", "2021-06-01", "invalid and duplicate"),
    ("2", "abc", "100", "5", "1", "2021-06-02", "null key is not flagged"),
    ("3", "", "-1", "0", "1", "2021-06-02", "two invalid keys count once"),
    ("4", "10", "100", "5", "-7", "2021-06-02", "quantity is not audited"),
]


@pytest.fixture()
def dirty(spark):
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
    return spark.createDataFrame(DIRTY_ORDERS, schema)


def test_dirty_orders_audit_and_dedup(dirty):
    result = ops.audit(specs.ORDERS, dirty)
    assert (result.rows_in, result.invalid_rows, result.bad_dates) == (8, 3, 0)
    out = ops.refine(specs.ORDERS, dirty)
    assert out.columns == list(specs.ORDERS.distinct_on)
    rows = set(tuple(r) for r in out.collect())
    assert len(rows) == out.count() == 6
    assert (1, 10, 100, 5, 2, dt.date(2021, 6, 1)) in rows
    assert (2, None, 100, 5, 1, dt.date(2021, 6, 2)) in rows


def test_invalid_rows_keep_repeats_and_list_once(dirty):
    typed = ops.cast_int_columns(dirty, specs.ORDERS.int_columns)
    invalid = ops.invalid_key_rows(typed, specs.ORDERS.audit_keys)
    assert sorted(r["note"] for r in invalid.collect()) == [
        "invalid and duplicate", "invalid key", "two invalid keys count once",
    ]


def test_cast_keeps_column_order_and_text_columns(dirty):
    typed = ops.cast_int_columns(dirty, specs.ORDERS.int_columns)
    assert typed.columns == list(ORDER_COLUMNS)
    assert dict(typed.dtypes)["order_date"] == "string"
    assert dict(typed.dtypes)["order_id"] == "int"


def test_strict_dates_raise_and_lenient_dates_null(spark):
    rows = [("1", "1", "1", "1", "1", "2021-02-30"), ("2", "1", "1", "1", "1", "2021-06-01")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in specs.ORDERS.distinct_on))
    assert ops.audit(specs.ORDERS, raw).bad_dates == 1
    with pytest.raises(Exception, match="order_date"):
        ops.refine(specs.ORDERS, raw).collect()
    lenient = ops.refine(specs.ORDERS, raw, date_mode="null").orderBy("order_id").collect()
    assert [r["order_date"] for r in lenient] == [None, dt.date(2021, 6, 1)]


def test_pass_through_text_reads_empty_as_null(spark):
    raw = spark.createDataFrame([("1", "", "2", "a@example.com"), ("2", " x ", "", None)],
                                "id string, fullname string, location_area_id string, email string")
    out = ops.refine(specs.CLIENTS, raw).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, None, 2, "a@example.com"), (2, " x ", None, None)]


def test_stores_dedup_merges_padded_ids(spark):
    raw = spark.createDataFrame(
        [("0012", "3", "1", "a"), ("12", "3", "1", "b"), ("12", "4", "1", "c"), ("12", "3", "1", "a")],
        "store_id string, location_area_id string, store_type_id string, address string",
    )
    out = ops.refine(specs.STORES, raw)
    assert out.columns == ["store_id", "location_area_id", "store_type_id"]
    assert sorted(tuple(r) for r in out.collect()) == [(12, 3, 1), (12, 4, 1)]


def test_quality_profile_law(spark, dirty):
    profile = key_profile(specs.ORDERS, dirty).collect()
    assert len(profile) == 4
    for r in profile:
        assert r["null_text"] + r["unparseable"] + r["below_one"] + r["valid"] == r["rows"] == 8


def test_quarantine_names_failing_columns_in_order(spark):
    rows = [
        ("x", "1", "1", "1", "1", "2021-06-01", None, None),
        ("1", "", "1", "1", "q", "2021-13-01", None, None),
        ("1", "1", "1", "1", "1", "2021-06-01", None, None),
    ]
    raw = spark.createDataFrame(
        rows, "order_id string, product_id string, client_id string, store_id string, quantity string, "
              "order_date string, created_at string, order_note string",
    )
    quarantined, clean = split_quarantine(specs.ORDERS, raw)
    assert sorted(r["reason"] for r in quarantined.collect()) == ["order_id", "quantity,order_date"]
    assert clean.count() == 1 and "reason" not in clean.columns


def test_refined_plans_have_no_python_udfs(spark, dirty):
    plan = ops.refine(specs.ORDERS, dirty)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Python" not in plan


def test_audit_is_one_aggregate(dirty):
    row = dirty.agg(*ops.audit_columns(specs.ORDERS)).first()
    assert (row["rows_in"], row["invalid_rows"]) == (8, 3)
    assert dirty.where(ops.any_below_one(specs.ORDERS.audit_keys, typed=False)).count() == 3
    assert dirty.where(F.lit(True)).count() == 8


def test_invalid_key_report_warns_per_table(spark, sf01, caplog):
    import logging

    from tillroll.plans.load import invalid_key_report

    with caplog.at_level(logging.WARNING, logger="tillroll.plans.load"):
        rows = {r["table_name"]: r["invalid_rows"] for r in invalid_key_report(spark, sf01).collect()}
    assert len(rows) == 8
    warned = {name for name, n in rows.items() if n}
    assert warned and all(any(f"table {name} " in m for m in caplog.messages) for name in warned)


def test_tasks_that_deduplicate_grow_in_number(spark):
    number = F.when(F.col("id") % 7 > 0, F.col("id") % 300 - 5).cast("int")
    lines = lambda tasks: spark.range(0, 3000, 1, tasks).select(number.alias("order_id"), (F.col("id") % 11).alias("product_id"))
    few, many = (ops.distinct_on(lines(tasks), ("order_id", "product_id")) for tasks in (3, 30))
    assert many.rdd.getNumPartitions() == 10 * few.rdd.getNumPartitions()
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect())) == sorted(map(str, lines(3).distinct().collect()))


def test_lines_are_not_held_in_memory_before_the_shuffle(dirty):
    plan = ops.refine(specs.ORDERS, dirty)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_a_task_deduplicates_a_small_part_of_what_a_task_reads(spark):
    lines = spark.range(0, 4000, 1, 2).select((F.col("id") % 1000).cast("int").alias("order_id"), F.col("id").alias("product_id"))
    tasks = ops.distinct_on(lines, ("order_id", "product_id")).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 2000 / 4
