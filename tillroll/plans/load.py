"""The warehouse load, table by table, and its building blocks.

Each ``silver_<table>`` plan returns the rows the load writes for that table:
the raw snapshot typed by the table's spec and, for orders and stores,
deduplicated. The building-block plans show one step of the load over the
order lines. The reference SQL constants state the same results in DuckDB.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.typing import parse_date, strict_date
from tillroll.operators import refine as ops
from tillroll.operators.feed import array_object_values
from tillroll.plans import specs
from tillroll.plans.sql import below_one_sql, date_sql, int_sql, text_sql
from tillroll.plans.tables import feed_replies, raw, silver
from tillroll.sources.database import ParquetExport

log = logging.getLogger(__name__)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed order lines; raises if any order date fails the rule."""
    return silver(spark, root, specs.ORDERS)


def silver_clients(spark: SparkSession, root: str) -> DataFrame:
    """Every raw client row with id and area typed; names and e-mails as text."""
    return silver(spark, root, specs.CLIENTS)


def silver_location_areas(spark: SparkSession, root: str) -> DataFrame:
    """Every raw area row with its id typed; names kept as stored."""
    return silver(spark, root, specs.LOCATION_AREAS)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Every raw product row with product, aisle and department ids typed."""
    return silver(spark, root, specs.PRODUCTS)


def silver_store_types(spark: SparkSession, root: str) -> DataFrame:
    """Every raw store type row with its id typed."""
    return silver(spark, root, specs.STORE_TYPES)


def silver_stores(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct typed (store, area, store type) key triple once; addresses dropped."""
    return silver(spark, root, specs.STORES)


def silver_departments(spark: SparkSession, root: str) -> DataFrame:
    """Every raw department row with its id typed."""
    return silver(spark, root, specs.DEPARTMENTS)


def silver_aisles(spark: SparkSession, root: str) -> DataFrame:
    """Every raw aisle row with its id typed."""
    return silver(spark, root, specs.AISLES)


def source_table_scan(spark: SparkSession, root: str, table: str = "shop_orders",
                      num_partitions: int = 4) -> DataFrame:
    """One whole source table, every row and column as text, read with a partition count."""
    return ParquetExport(root).table(spark, table, num_partitions)


def cast_int_columns(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with ids and quantity typed by the int rule, other columns as text."""
    return ops.cast_int_columns(raw(spark, root, specs.ORDERS), specs.ORDERS.int_columns)


def invalid_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines, repeats kept, with any audited key below one."""
    typed = ops.cast_int_columns(raw(spark, root, specs.ORDERS), specs.ORDERS.int_columns)
    return ops.invalid_key_rows(typed, specs.ORDERS.audit_keys)


def invalid_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, raw rows with any audited key below one."""
    parts = [ops.invalid_key_count(spec, raw(spark, root, spec)) for spec in specs.DATABASE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def invalid_key_report(spark: SparkSession, root: str) -> DataFrame:
    """``invalid_key_count`` evaluated, with a warning logged for each table that has invalid rows.

    The counts are one small row per table, so they are gathered, logged and
    returned as a frame; no row of any table is removed.
    """
    rows = invalid_key_count(spark, root).collect()
    for r in rows:
        if r["invalid_rows"]:
            log.warning("table %s has %d rows with keys below 1", r["table_name"], r["invalid_rows"])
    return spark.createDataFrame([tuple(r) for r in rows], "table_name string, invalid_rows bigint")


def distinct_on_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct typed order header (order, client, store, date)."""
    typed = ops.type_table(specs.ORDERS, raw(spark, root, specs.ORDERS))
    return ops.distinct_on(typed, ("order_id", "client_id", "store_id", "order_date"))


def parse_date_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order date text with its date; any failure raises.

    Every distinct text is returned, so evaluating the result evaluates the
    strict parse of each one and the first failure fails the job.
    """
    texts = raw(spark, root, specs.ORDERS).select(F.col("order_date").alias("order_date_text")).distinct()
    return texts.select("order_date_text", strict_date("order_date_text", "order_date").alias("order_date"))


def parse_date_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-null record date text in any feed body that is an array of objects, parsed or NULL."""
    values = array_object_values(feed_replies(spark, root), "date")
    texts = values.where(F.col("value").isNotNull()).select(F.col("value").alias("date_text")).distinct()
    return texts.select("date_text", parse_date("date_text").alias("parsed"))


_ORDERS_TYPED_SQL = f"""
SELECT {int_sql('order_id')} AS order_id, {int_sql('product_id')} AS product_id,
       {int_sql('client_id')} AS client_id, {int_sql('store_id')} AS store_id,
       {int_sql('quantity')} AS quantity, {date_sql('order_date')} AS order_date
FROM shop_orders"""

SILVER_ORDERS_SQL = f"SELECT DISTINCT * FROM ({_ORDERS_TYPED_SQL})"
SILVER_CLIENTS_SQL = (
    f"SELECT {int_sql('id')} AS id, {text_sql('fullname')} AS fullname, "
    f"{int_sql('location_area_id')} AS location_area_id, {text_sql('email')} AS email FROM shop_clients"
)
SILVER_LOCATION_AREAS_SQL = f"SELECT {int_sql('area_id')} AS area_id, {text_sql('area')} AS area FROM location_areas"
SILVER_PRODUCTS_SQL = (
    f"SELECT {int_sql('product_id')} AS product_id, {text_sql('product_name')} AS product_name, "
    f"{int_sql('aisle_id')} AS aisle_id, {int_sql('department_id')} AS department_id FROM products"
)
SILVER_STORE_TYPES_SQL = (
    f"SELECT {int_sql('store_type_id')} AS store_type_id, {text_sql('type')} AS type FROM store_types"
)
SILVER_STORES_SQL = (
    f"SELECT DISTINCT {int_sql('store_id')} AS store_id, {int_sql('location_area_id')} AS location_area_id, "
    f"{int_sql('store_type_id')} AS store_type_id FROM stores"
)
SILVER_DEPARTMENTS_SQL = (
    f"SELECT {int_sql('department_id')} AS department_id, {text_sql('department')} AS department FROM departments"
)
SILVER_AISLES_SQL = f"SELECT {int_sql('aisle_id')} AS aisle_id, {text_sql('aisle')} AS aisle FROM aisles"

_ORDERS_CAST_SQL = f"""
SELECT {int_sql('order_id')} AS order_id, {int_sql('product_id')} AS product_id,
       {int_sql('client_id')} AS client_id, {int_sql('store_id')} AS store_id,
       {int_sql('quantity')} AS quantity, order_date, created_at, order_note
FROM shop_orders"""
CAST_INT_COLUMNS_SQL = _ORDERS_CAST_SQL
INVALID_KEY_ROWS_SQL = (
    f"SELECT * FROM ({_ORDERS_CAST_SQL}) "
    f"WHERE {below_one_sql(('order_id', 'product_id', 'client_id', 'store_id'), typed=True)}"
)
INVALID_KEY_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, COUNT(*) FILTER (WHERE {below_one_sql(spec.audit_keys)}) AS invalid_rows "
    f"FROM {spec.source}"
    for spec in specs.DATABASE_TABLES
)
DISTINCT_ON_COLUMNS_SQL = (
    f"SELECT DISTINCT order_id, client_id, store_id, order_date FROM ({_ORDERS_TYPED_SQL})"
)
PARSE_DATE_STRICT_SQL = (
    f"SELECT order_date AS order_date_text, {date_sql('order_date')} AS order_date "
    f"FROM (SELECT DISTINCT order_date FROM shop_orders)"
)

SOURCE_TABLE_SCAN_SQL = "SELECT * FROM shop_orders"
