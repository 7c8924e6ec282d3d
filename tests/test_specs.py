"""The table specifications are consistent with each other."""

from __future__ import annotations

from tillroll.plans import specs


def test_audited_keys_are_typed_and_dedup_columns_are_known():
    for spec in specs.WAREHOUSE_TABLES:
        assert set(spec.audit_keys) <= set(spec.int_columns), spec.name
        if spec.distinct_on:
            assert set(spec.distinct_on) <= set(spec.int_columns) | set(spec.date_columns), spec.name


def test_table_sets():
    assert [s.name for s in specs.WAREHOUSE_TABLES] == [
        "orders", "clients", "location_areas", "products", "store_types", "stores", "departments", "aisles",
        "out_of_stock",
    ]
    assert [s.name for s in specs.WAREHOUSE_TABLES if s.optional] == ["out_of_stock"]
    assert [s.name for s in specs.WAREHOUSE_TABLES if s.distinct_on] == ["orders", "stores"]
    assert len({s.name for s in specs.WAREHOUSE_TABLES}) == len(specs.WAREHOUSE_TABLES)
    assert specs.BY_NAME["out_of_stock"].text_columns == ("product_id", "date")
