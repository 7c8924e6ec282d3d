"""Declarative specifications of the nine warehouse tables.

Each raw table is refined the same way: some columns are typed as ints,
some parsed as dates, some keys audited for values below one and, for two
tables, rows deduplicated on a set of typed columns. A ``TableSpec`` names
those choices; ``tillroll.operators.refine`` applies any spec.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes one warehouse table.

    name           warehouse table name, also the raw file name
    source         table name in the operational database
    int_columns    columns typed by the int rule
    date_columns   columns parsed by the strict date rule
    audit_keys     keys whose values below one are counted as invalid
    distinct_on    typed columns to keep distinct; other columns are dropped
    optional       a missing raw file gives an empty table instead of an error
    text_columns   columns of an empty table made for a missing optional file
    """

    name: str
    source: str
    int_columns: tuple[str, ...]
    date_columns: tuple[str, ...] = ()
    audit_keys: tuple[str, ...] = ()
    distinct_on: tuple[str, ...] | None = None
    optional: bool = False
    text_columns: tuple[str, ...] = ()


ORDERS = TableSpec(
    name="orders",
    source="shop_orders",
    int_columns=("order_id", "product_id", "client_id", "store_id", "quantity"),
    date_columns=("order_date",),
    audit_keys=("order_id", "product_id", "client_id", "store_id"),
    distinct_on=("order_id", "product_id", "client_id", "store_id", "quantity", "order_date"),
)
CLIENTS = TableSpec(
    name="clients",
    source="shop_clients",
    int_columns=("id", "location_area_id"),
    audit_keys=("id", "location_area_id"),
)
LOCATION_AREAS = TableSpec(
    name="location_areas",
    source="location_areas",
    int_columns=("area_id",),
    audit_keys=("area_id",),
)
PRODUCTS = TableSpec(
    name="products",
    source="products",
    int_columns=("product_id", "aisle_id", "department_id"),
    audit_keys=("product_id", "aisle_id", "department_id"),
)
STORE_TYPES = TableSpec(
    name="store_types",
    source="store_types",
    int_columns=("store_type_id",),
    audit_keys=("store_type_id",),
)
STORES = TableSpec(
    name="stores",
    source="stores",
    int_columns=("store_id", "location_area_id", "store_type_id"),
    audit_keys=("store_id", "location_area_id", "store_type_id"),
    distinct_on=("store_id", "location_area_id", "store_type_id"),
)
DEPARTMENTS = TableSpec(
    name="departments",
    source="departments",
    int_columns=("department_id",),
    audit_keys=("department_id",),
)
AISLES = TableSpec(
    name="aisles",
    source="aisles",
    int_columns=("aisle_id",),
    audit_keys=("aisle_id",),
)
OUT_OF_STOCK = TableSpec(
    name="out_of_stock",
    source="out_of_stock",
    int_columns=("product_id",),
    date_columns=("date",),
    optional=True,
    text_columns=("product_id", "date"),
)

# The eight tables snapshotted from the operational database, in load order.
DATABASE_TABLES: tuple[TableSpec, ...] = (
    ORDERS,
    CLIENTS,
    LOCATION_AREAS,
    PRODUCTS,
    STORE_TYPES,
    STORES,
    DEPARTMENTS,
    AISLES,
)
# All nine warehouse tables, the feed table last.
WAREHOUSE_TABLES: tuple[TableSpec, ...] = DATABASE_TABLES + (OUT_OF_STOCK,)

BY_NAME = {spec.name: spec for spec in WAREHOUSE_TABLES}
