"""Physical-plan properties that keep the reports fast at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.plans import approx, baskets, clients, load, quality, sales, stock

PLANS = {
    "silver_orders": load.silver_orders,
    "invalid_key_count": load.invalid_key_count,
    "silver_quality_report": quality.silver_quality_report,
    "key_cast_failures": quality.key_cast_failures,
    "order_duplicate_profile": quality.order_duplicate_profile,
    "orphan_order_references": quality.orphan_order_references,
    "dimension_orphans": quality.dimension_orphans,
    "order_facts_enriched": sales.order_facts_enriched,
    "daily_store_volume": sales.daily_store_volume,
    "department_daily_quantity": sales.department_daily_quantity,
    "top_products_per_department": sales.top_products_per_department,
    "client_order_summary": sales.client_order_summary,
    "area_store_rollup": sales.area_store_rollup,
    "late_order_rows": sales.late_order_rows,
    "client_repeat_gaps": sales.client_repeat_gaps,
    "late_lines_by_store": sales.late_lines_by_store,
    "store_type_daily_volume": sales.store_type_daily_volume,
    "client_first_order_cohorts": sales.client_first_order_cohorts,
    "product_reorder_intervals": sales.product_reorder_intervals,
    "out_of_stock_lost_units": stock.out_of_stock_lost_units,
    "feed_daily_coverage": stock.feed_daily_coverage,
    "client_duplicate_records": clients.client_duplicate_records,
    "frequent_product_pairs": baskets.frequent_product_pairs,
    "approx_distinct_clients_per_store": approx.approx_distinct_clients_per_store,
    "approx_quantity_quantiles": approx.approx_quantity_quantiles,
    "api_payload_rows": stock.api_payload_rows,
    "feed_response_audit": stock.feed_response_audit,
    "out_of_stock_ordered_lines": stock.out_of_stock_ordered_lines,
    "out_of_stock_streaks": stock.out_of_stock_streaks,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cross_products(spark, sf01, name):
    plan = _plan(PLANS[name](spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _formatted(df) -> str:
    """The formatted plan text, as ``df.explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_order_scans_read_only_needed_columns(spark, sf01):
    formatted = _formatted(sales.daily_store_volume(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", formatted)
    assert schemas, formatted
    for schema in schemas:
        assert "order_note" not in schema and "created_at" not in schema


def test_date_filter_reaches_the_scan(spark, sf01):
    from pyspark.sql import functions as F

    from tillroll.plans import specs
    from tillroll.plans.tables import raw

    df = raw(spark, sf01, specs.ORDERS).where(F.col("order_date") == "2021-06-01").select("order_id")
    formatted = _formatted(df)
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date,2021-06-01)]" in formatted
