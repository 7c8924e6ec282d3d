"""Every plan with reference SQL against DuckDB over the same source tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tillroll.plans import baskets, clients, load, quality, sales

TABLES = ("shop_orders", "shop_clients", "products", "stores", "location_areas", "store_types", "departments",
          "aisles", "feed_responses")

CASES = {
    "silver_orders": (load.silver_orders, load.SILVER_ORDERS_SQL),
    "silver_clients": (load.silver_clients, load.SILVER_CLIENTS_SQL),
    "silver_location_areas": (load.silver_location_areas, load.SILVER_LOCATION_AREAS_SQL),
    "silver_products": (load.silver_products, load.SILVER_PRODUCTS_SQL),
    "silver_store_types": (load.silver_store_types, load.SILVER_STORE_TYPES_SQL),
    "silver_stores": (load.silver_stores, load.SILVER_STORES_SQL),
    "silver_departments": (load.silver_departments, load.SILVER_DEPARTMENTS_SQL),
    "silver_aisles": (load.silver_aisles, load.SILVER_AISLES_SQL),
    "cast_int_columns": (load.cast_int_columns, load.CAST_INT_COLUMNS_SQL),
    "invalid_key_rows": (load.invalid_key_rows, load.INVALID_KEY_ROWS_SQL),
    "invalid_key_count": (load.invalid_key_count, load.INVALID_KEY_COUNT_SQL),
    "distinct_on_columns": (load.distinct_on_columns, load.DISTINCT_ON_COLUMNS_SQL),
    "parse_date_strict": (load.parse_date_strict, load.PARSE_DATE_STRICT_SQL),
    "source_table_scan": (load.source_table_scan, load.SOURCE_TABLE_SCAN_SQL),
    "silver_quality_report": (quality.silver_quality_report, quality.SILVER_QUALITY_REPORT_SQL),
    "key_cast_failures": (quality.key_cast_failures, quality.KEY_CAST_FAILURES_SQL),
    "unparseable_key_quarantine": (quality.unparseable_key_quarantine, quality.UNPARSEABLE_KEY_QUARANTINE_SQL),
    "order_duplicate_profile": (quality.order_duplicate_profile, quality.ORDER_DUPLICATE_PROFILE_SQL),
    "conflicting_order_lines": (quality.conflicting_order_lines, quality.CONFLICTING_ORDER_LINES_SQL),
    "orphan_order_references": (quality.orphan_order_references, quality.ORPHAN_ORDER_REFERENCES_SQL),
    "dimension_orphans": (quality.dimension_orphans, quality.DIMENSION_ORPHANS_SQL),
    "order_facts_enriched": (sales.order_facts_enriched, sales.ORDER_FACTS_ENRICHED_SQL),
    "daily_store_volume": (sales.daily_store_volume, sales.DAILY_STORE_VOLUME_SQL),
    "department_daily_quantity": (sales.department_daily_quantity, sales.DEPARTMENT_DAILY_QUANTITY_SQL),
    "top_products_per_department": (sales.top_products_per_department, sales.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
    "client_order_summary": (sales.client_order_summary, sales.CLIENT_ORDER_SUMMARY_SQL),
    "area_store_rollup": (sales.area_store_rollup, sales.AREA_STORE_ROLLUP_SQL),
    "late_order_rows": (sales.late_order_rows, sales.LATE_ORDER_ROWS_SQL),
    "client_repeat_gaps": (sales.client_repeat_gaps, sales.CLIENT_REPEAT_GAPS_SQL),
    "late_lines_by_store": (sales.late_lines_by_store, sales.LATE_LINES_BY_STORE_SQL),
    "store_type_daily_volume": (sales.store_type_daily_volume, sales.STORE_TYPE_DAILY_VOLUME_SQL),
    "client_first_order_cohorts": (sales.client_first_order_cohorts, sales.CLIENT_FIRST_ORDER_COHORTS_SQL),
    "client_duplicate_records": (clients.client_duplicate_records, clients.CLIENT_DUPLICATE_RECORDS_SQL),
    "frequent_product_pairs": (baskets.frequent_product_pairs, baskets.FREQUENT_PRODUCT_PAIRS_SQL),
    "frequent_itemsets": (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _folders(data_dir):
    folders = [f"{data_dir}/sf0.01"]
    if os.path.isdir(f"{data_dir}/odd"):
        folders.append(f"{data_dir}/odd")
    return folders


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, duck, name):
    plan, sql = CASES[name]
    for folder, con in duck.items():
        got = Counter(tuple(_norm(x) for x in r) for r in plan(spark, folder).collect())
        want = Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
        assert got == want, f"{name} differs on {folder}"
