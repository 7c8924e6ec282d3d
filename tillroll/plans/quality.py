"""Data-quality reports over the raw tables and the warehouse tables.

Each profile reads a table once: all counts of one table come from a single
aggregate, and per-value counts combine map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.typing import date_rule_ok, is_null_text, lenient_int, unparseable_int
from tillroll.operators.dimensions import orphans_by_reference
from tillroll.operators.refine import any_below_one, type_table
from tillroll.plans import specs
from tillroll.plans.sql import below_one_sql, date_sql, int_sql
from tillroll.plans.tables import raw, silver, silver_orders

_MEASURES = ("null_text", "unparseable", "below_one", "valid")


def key_profile(spec: specs.TableSpec, raw_table: DataFrame) -> DataFrame:
    """Per audited key column of one raw table: rows, null_text, unparseable, below_one, valid.

    Each key is typed once in a projection below a single aggregate that
    counts every measure of every key in one pass.
    """
    typed = raw_table.select(
        *[is_null_text(c).alias(f"n{i}") for i, c in enumerate(spec.audit_keys)],
        *[lenient_int(c).alias(f"t{i}") for i, c in enumerate(spec.audit_keys)],
    )
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, _ in enumerate(spec.audit_keys):
        n, t = F.col(f"n{i}"), F.col(f"t{i}")
        aggs += [
            F.count_if(n).alias(f"null_text_{i}"),
            F.count_if(~n & t.isNull()).alias(f"unparseable_{i}"),
            F.count_if(t < 1).alias(f"below_one_{i}"),
            F.count_if(t >= 1).alias(f"valid_{i}"),
        ]
    wide = typed.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{m}_{i}").alias(m) for m in _MEASURES],
        )
        for i, c in enumerate(spec.audit_keys)
    ]
    long = wide.select("rows", F.inline(F.array(*entries)))
    return long.select(F.lit(spec.name).alias("table_name"), "column_name", "rows", *_MEASURES)


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unparseable, below-one and valid counts per audited key column of every table."""
    parts = [key_profile(spec, raw(spark, root, spec)) for spec in specs.DATABASE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def cast_failures(spec: specs.TableSpec, raw_table: DataFrame) -> DataFrame:
    """Distinct non-empty key texts of one table that the int rule rejects, with counts."""
    long = raw_table.unpivot([], list(spec.audit_keys), "column_name", "raw_value")
    return (
        long.where(unparseable_int("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table_name"), "column_name", "raw_value", "rows")
    )


def key_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-empty key text the int rule rejects, per table and column, with its count."""
    parts = [cast_failures(spec, raw(spark, root, spec)) for spec in specs.DATABASE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def quarantine_reason(spec: specs.TableSpec) -> Column:
    """Failing column names of a raw row joined by ',' (ints in spec order, then dates); NULL if none.

    Empty or NULL int text alone does not count; a date must pass the date rule.
    """
    names = [F.when(unparseable_int(c), F.lit(c)) for c in spec.int_columns]
    names += [F.when(~date_rule_ok(c), F.lit(c)) for c in spec.date_columns]
    joined = F.concat_ws(",", *names)
    return F.when(joined != "", joined)


def split_quarantine(spec: specs.TableSpec, raw_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with a reason column, rows that go on to the typed load)."""
    tagged = raw_table.withColumn("reason", quarantine_reason(spec))
    quarantined = tagged.where(F.col("reason").isNotNull())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, clean


def unparseable_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    quarantined, _ = split_quarantine(specs.ORDERS, raw(spark, root, specs.ORDERS))
    return quarantined


def order_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """How much of the raw order table repeats exactly, after typing, or by line key.

    The table is read once: distinct raw rows, typed lines and line keys are
    each counted from the ones before, which carry their counts along.
    """
    orders_raw = raw(spark, root, specs.ORDERS)
    exact = orders_raw.groupBy(*orders_raw.columns).agg(F.count(F.lit(1)).alias("raw_rows"))
    lines = type_table(specs.ORDERS, exact).groupBy(*specs.ORDERS.distinct_on).agg(
        F.sum("raw_rows").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_raw_rows"))
    keys = lines.groupBy("order_id", "product_id").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("distinct_raw_rows").alias("distinct_raw_rows"),
        F.count(F.lit(1)).alias("distinct_typed_lines"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return keys.agg(total("raw_rows"), total("distinct_raw_rows"), total("distinct_typed_lines"),
                    F.count(F.lit(1)).alias("distinct_line_keys"))


def conflicting_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, product_id) pairs kept more than once after typing and deduplication."""
    lines = silver_orders(spark, root).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return (
        lines.groupBy("order_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
        .where(F.col("versions") > 1)
    )


def orphan_order_references(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose product, client or store is absent from its warehouse table."""
    return orphans_by_reference(silver_orders(spark, root), {
        "product": ("product_id", silver(spark, root, specs.PRODUCTS), "product_id"),
        "client": ("client_id", silver(spark, root, specs.CLIENTS), "id"),
        "store": ("store_id", silver(spark, root, specs.STORES), "store_id"),
    })


def dimension_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows pointing at areas, store types, aisles or departments that do not exist.

    Each dimension table is read once for all of its references.
    """
    areas = silver(spark, root, specs.LOCATION_AREAS)
    return reduce(DataFrame.unionByName, [
        orphans_by_reference(silver(spark, root, specs.PRODUCTS), {
            "products.aisle_id": ("aisle_id", silver(spark, root, specs.AISLES), "aisle_id"),
            "products.department_id": ("department_id", silver(spark, root, specs.DEPARTMENTS), "department_id"),
        }),
        orphans_by_reference(silver(spark, root, specs.CLIENTS), {
            "clients.location_area_id": ("location_area_id", areas, "area_id"),
        }),
        orphans_by_reference(silver(spark, root, specs.STORES), {
            "stores.location_area_id": ("location_area_id", areas, "area_id"),
            "stores.store_type_id": ("store_type_id", silver(spark, root, specs.STORE_TYPES), "store_type_id"),
        }),
    ])


SAMPLED_TABLES = (specs.ORDERS, specs.CLIENTS, specs.PRODUCTS, specs.STORES)


def sampled_invalid_rate(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Share of rows with invalid keys per table, estimated from a Bernoulli sample.

    Each row enters the sample with probability ``fraction``, by a hash of the
    seed and its place in its file, so the same seed gives the same sample
    however the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    parts = []
    for spec in SAMPLED_TABLES:
        sample = raw(spark, root, spec).where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
        parts.append(sample.agg(
            F.lit(spec.name).alias("table_name"),
            F.count(F.lit(1)).alias("sampled_rows"),
            F.count_if(any_below_one(spec.audit_keys, typed=False)).alias("invalid_sampled"),
        ))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.withColumn(
        "rate_est",
        F.when(F.col("sampled_rows") > 0, F.col("invalid_sampled") / F.col("sampled_rows")),
    )


def _profile_sql(spec: specs.TableSpec) -> str:
    parts = []
    for c in spec.audit_keys:
        t = int_sql(c)
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS null_text, "
            f"COUNT(*) FILTER (WHERE {c} <> '' AND {t} IS NULL) AS unparseable, "
            f"COUNT(*) FILTER (WHERE {t} < 1) AS below_one, "
            f"COUNT(*) FILTER (WHERE {t} >= 1) AS valid FROM {spec.source}"
        )
    return "\nUNION ALL\n".join(parts)


SILVER_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(s) for s in specs.DATABASE_TABLES)

KEY_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS rows "
    f"FROM {s.source} WHERE {c} <> '' AND {int_sql(c)} IS NULL GROUP BY {c}"
    for s in specs.DATABASE_TABLES
    for c in s.audit_keys
)

_REASONS = ", ".join(
    [f"CASE WHEN {c} <> '' AND {int_sql(c)} IS NULL THEN '{c}' END" for c in specs.ORDERS.int_columns]
    + [f"CASE WHEN {date_sql('order_date')} IS NULL THEN 'order_date' END"]
)
UNPARSEABLE_KEY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, NULLIF(concat_ws(',', {_REASONS}), '') AS reason FROM shop_orders
) WHERE reason IS NOT NULL"""

_TYPED_ORDERS_SQL = f"""(SELECT DISTINCT {int_sql('order_id')} AS order_id, {int_sql('product_id')} AS product_id,
  {int_sql('client_id')} AS client_id, {int_sql('store_id')} AS store_id, {int_sql('quantity')} AS quantity,
  {date_sql('order_date')} AS order_date FROM shop_orders)"""

ORDER_DUPLICATE_PROFILE_SQL = f"""
SELECT (SELECT COUNT(*) FROM shop_orders) AS raw_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_raw_rows,
       (SELECT COUNT(*) FROM {_TYPED_ORDERS_SQL}) AS distinct_typed_lines,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, product_id FROM {_TYPED_ORDERS_SQL})) AS distinct_line_keys"""

CONFLICTING_ORDER_LINES_SQL = f"""
SELECT order_id, product_id, COUNT(*) AS versions, MIN(quantity) AS min_quantity, MAX(quantity) AS max_quantity
FROM {_TYPED_ORDERS_SQL} WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id HAVING COUNT(*) > 1"""


def _orphan_sql(reference: str, facts: str, column: str, dim: str, key: str) -> str:
    return (
        f"SELECT '{reference}' AS reference, COUNT(*) AS orphan_rows, COUNT(DISTINCT f.{column}) AS orphan_ids "
        f"FROM {facts} f WHERE f.{column} IS NOT NULL AND f.{column} NOT IN "
        f"(SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)"
    )


def _typed(table: str, cols: tuple[str, ...]) -> str:
    return "(SELECT " + ", ".join(f"{int_sql(c)} AS {c}" for c in cols) + f" FROM {table})"


ORPHAN_ORDER_REFERENCES_SQL = "\nUNION ALL\n".join([
    _orphan_sql("product", _TYPED_ORDERS_SQL, "product_id", _typed("products", ("product_id",)), "product_id"),
    _orphan_sql("client", _TYPED_ORDERS_SQL, "client_id", _typed("shop_clients", ("id",)), "id"),
    _orphan_sql("store", _TYPED_ORDERS_SQL, "store_id", _typed("stores", ("store_id",)), "store_id"),
])

DIMENSION_ORPHANS_SQL = "\nUNION ALL\n".join([
    _orphan_sql("products.aisle_id", _typed("products", ("aisle_id",)), "aisle_id",
                _typed("aisles", ("aisle_id",)), "aisle_id"),
    _orphan_sql("products.department_id", _typed("products", ("department_id",)), "department_id",
                _typed("departments", ("department_id",)), "department_id"),
    _orphan_sql("clients.location_area_id", _typed("shop_clients", ("location_area_id",)), "location_area_id",
                _typed("location_areas", ("area_id",)), "area_id"),
    _orphan_sql("stores.location_area_id", f"(SELECT DISTINCT * FROM {_typed('stores', ('store_id', 'location_area_id', 'store_type_id'))})",
                "location_area_id", _typed("location_areas", ("area_id",)), "area_id"),
    _orphan_sql("stores.store_type_id", f"(SELECT DISTINCT * FROM {_typed('stores', ('store_id', 'location_area_id', 'store_type_id'))})",
                "store_type_id", _typed("store_types", ("store_type_id",)), "store_type_id"),
])

# The exact invalid share per table, the quantity the sample estimates.
EXACT_INVALID_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {below_one_sql(s.audit_keys)}) AS invalid "
    f"FROM {s.source}"
    for s in SAMPLED_TABLES
)
