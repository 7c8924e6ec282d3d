"""Sales reports over the warehouse order lines.

All reports start from the distinct typed order lines (the warehouse orders
table). Where a report needs a dimension attribute, lines are first reduced
to one row per dimension key and only then joined, so the join input is as
small as the key space, not the line count; the dimension itself is reduced
to one row per id (``tillroll.operators.dimensions.lookup``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.typing import date_rule_ok, lenient_int, parse_date
from tillroll.operators.dimensions import lookup
from tillroll.plans import specs
from tillroll.plans.sql import date_sql, int_sql, text_sql
from tillroll.plans.tables import raw, silver, silver_orders

# Buckets that split a department's products before the final top-k pass.
TOP_K_BUCKETS = 64


def _units(col: str = "quantity") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def product_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup(
        silver(spark, root, specs.PRODUCTS),
        "product_id",
        {"product_name": "product_name", "aisle_id": "aisle_id", "department_id": "department_id"},
    )


def store_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup(
        silver(spark, root, specs.STORES),
        "store_id",
        {"store_type_id": "store_type_id", "location_area_id": "area_id"},
    )


def order_facts_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct typed order line with its product, aisle, department, store type and area names."""
    lines = silver_orders(spark, root)
    aisles = lookup(silver(spark, root, specs.AISLES), "aisle_id", {"aisle": "aisle"})
    departments = lookup(silver(spark, root, specs.DEPARTMENTS), "department_id", {"department": "department"})
    store_types = lookup(silver(spark, root, specs.STORE_TYPES), "store_type_id", {"type": "store_type"})
    areas = lookup(silver(spark, root, specs.LOCATION_AREAS), "area_id", {"area": "area"})
    # Small dimensions attach to the product and store rows first, so the
    # line table meets exactly two joins.
    products = (
        product_lookup(spark, root)
        .join(aisles, "aisle_id", "left")
        .join(departments, "department_id", "left")
    )
    stores = store_lookup(spark, root).join(store_types, "store_type_id", "left").join(areas, "area_id", "left")
    enriched = lines.join(products, "product_id", "left").join(stores, "store_id", "left")
    return enriched.select(
        "order_id", "product_id", "client_id", "store_id", "quantity", "order_date",
        "product_name", "aisle_id", "aisle", "department_id", "department",
        "store_type_id", "store_type", "area_id", "area",
    )


def daily_store_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per store and day: lines, distinct orders and units."""
    return silver_orders(spark, root).groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _units().alias("quantity"),
    )


def department_daily_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Per product department and day: lines and units."""
    per_product = silver_orders(spark, root).groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    departments = product_lookup(spark, root).select("product_id", "department_id")
    joined = per_product.join(departments, "product_id", "left")
    return joined.groupBy("department_id", "order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), _units("units").alias("quantity")
    )


def top_products_per_department(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most units in each department (ties by product id).

    Two passes keep a hot department from landing in one task: the top ``k``
    is first taken within hash buckets of products, then among the at most
    ``k * TOP_K_BUCKETS`` survivors of each department.
    """
    units = (
        silver_orders(spark, root)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_units().alias("units"))
    )
    ranked = units.join(product_lookup(spark, root).select("product_id", "department_id"), "product_id", "left")
    order = [F.col("units").desc(), F.col("product_id").asc()]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(TOP_K_BUCKETS))
    first = ranked.withColumn("bucket", bucket).withColumn(
        "r", F.row_number().over(Window.partitionBy("department_id", "bucket").orderBy(*order))
    ).where(F.col("r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("department_id").orderBy(*order)))
    return final.where(F.col("rank") <= k).select(
        "department_id", F.col("rank").cast("int").alias("rank"), "product_id", "units"
    )


def store_type_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per store type and day: lines and units, to compare the online shop with physical stores.

    Lines are summed per (store, day) before the store lookup, so the join
    sees one row per store and day; a store without a type, or an unknown
    store, falls in the NULL type.
    """
    per_store_day = silver_orders(spark, root).groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    typed = per_store_day.join(store_lookup(spark, root).select("store_id", "store_type_id"), "store_id", "left")
    return typed.groupBy("store_type_id", "order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), _units("units").alias("units")
    )


def client_first_order_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Clients grouped by the month of their first order, and how many order again each later month.

    Returns (cohort_month, months_since_first, clients, cohort_size, share):
    of the clients whose first order fell in ``cohort_month``, ``clients``
    ordered in the month ``months_since_first`` months later (0 is the
    first month itself, so its share is 1).
    """
    months = (
        silver_orders(spark, root)
        .where(F.col("client_id").isNotNull() & F.col("order_date").isNotNull())
        .select("client_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "client_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"), "client_id"
    )
    counts = active.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("clients"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "clients", "cohort_size",
        (F.col("clients") / F.col("cohort_size")).alias("share"),
    )


# Accuracy of the reorder-gap median sketch: rank error at most n / accuracy.
GAP_MEDIAN_ACCURACY = 10_000


def product_reorder_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per product: how often clients order it again and after how many days.

    Gaps are the days between one client's consecutive order days of the
    product. Returns (product_id, clients, reordering_clients, reorders,
    median_gap_days, mean_gap_days). The median is a quantile sketch (rank
    error at most one in ``GAP_MEDIAN_ACCURACY``), so a best-selling product
    never gathers all its gaps in one task; the window runs over one
    (product, client)'s distinct days, which the calendar bounds.
    """
    days = (
        silver_orders(spark, root)
        .where(F.col("product_id").isNotNull() & F.col("client_id").isNotNull() & F.col("order_date").isNotNull())
        .select("product_id", "client_id", "order_date")
        .distinct()
    )
    previous = F.lag("order_date").over(Window.partitionBy("product_id", "client_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", previous))
    return gaps.groupBy("product_id").agg(
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct(F.when(F.col("gap").isNotNull(), F.col("client_id"))).alias("reordering_clients"),
        F.count("gap").alias("reorders"),
        F.percentile_approx("gap", 0.5, GAP_MEDIAN_ACCURACY).alias("median_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
    )


def client_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client: distinct orders, lines, units, first and last order date."""
    lines = silver_orders(spark, root).where(F.col("client_id").isNotNull())
    return lines.groupBy("client_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _units().alias("units"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def area_store_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Lines and units by area, store type and store with subtotals and a grand total.

    Lines are summed per store before the store lookup, and the rollup runs
    over one row per store.
    """
    per_store = silver_orders(spark, root).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    located = per_store.join(store_lookup(spark, root), "store_id", "left")
    rolled = located.rollup("area_id", "store_type_id", "store_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        _units("units").alias("units"),
        (F.grouping("area_id") + F.grouping("store_type_id") + F.grouping("store_id")).alias("g"),
    )
    keys = ["level", "area_id", "store_type_id", "store_id"]
    levels = rolled.select((F.lit(3) - F.col("g")).cast("int").alias("level"), *keys[1:], "lines", "units")
    # A total of nothing, which adds a grand total where there are no lines.
    nothing = spark.createDataFrame([(0, None, None, None, 0, 0)], levels.schema)
    return levels.unionByName(nothing).groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))


# A created_at text naming a real time.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def late_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of days between order date and recording, for raw lines recorded late."""
    orders = raw(spark, root, specs.ORDERS)
    created = F.when(
        F.col("created_at").rlike(_TIMESTAMP_TEXT),
        F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    lag = F.datediff(F.to_date(created), parse_date("order_date"))
    lagged = orders.where(date_rule_ok("order_date")).select(lag.cast("int").alias("lag_days"))
    return lagged.where(F.col("lag_days") >= 1).groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows"))


def late_lines_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store: raw lines with a readable order date and record time, how many came late, and how late.

    A line is late when it was recorded on a day after its order date. Late
    lines land in the raw layer after their day was loaded, so stores with a
    high share need a wider reload window. The store is the typed store id
    (NULL its own group).
    """
    orders = raw(spark, root, specs.ORDERS)
    created = F.when(
        F.col("created_at").rlike(_TIMESTAMP_TEXT),
        F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    lagged = orders.select(
        lenient_int("store_id").alias("store_id"),
        F.datediff(F.to_date(created), parse_date("order_date")).alias("lag_days"),
    ).where(F.col("lag_days").isNotNull())
    return lagged.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag_days") >= 1).alias("late_lines"),
        (F.count_if(F.col("lag_days") >= 1) / F.count(F.lit(1))).alias("late_share"),
        F.max(F.when(F.col("lag_days") >= 1, F.col("lag_days"))).cast("int").alias("max_lag_days"),
    )


def client_repeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per client: distinct order days and the mean and longest gap between neighbouring days.

    The window runs over one client's distinct days only, which the
    calendar bounds however many lines the client has.
    """
    days = (
        silver_orders(spark, root)
        .where(F.col("client_id").isNotNull() & F.col("order_date").isNotNull())
        .select("client_id", "order_date")
        .distinct()
    )
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("client_id").orderBy("order_date")))
    return days.withColumn("gap", gap).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


_LINES = f"""(SELECT DISTINCT {int_sql('order_id')} AS order_id, {int_sql('product_id')} AS product_id,
  {int_sql('client_id')} AS client_id, {int_sql('store_id')} AS store_id, {int_sql('quantity')} AS quantity,
  {date_sql('order_date')} AS order_date FROM shop_orders)"""
_PRODUCTS = f"""(SELECT product_id, MIN(product_name) AS product_name, MIN(aisle_id) AS aisle_id,
  MIN(department_id) AS department_id FROM (SELECT {int_sql('product_id')} AS product_id,
  {text_sql('product_name')} AS product_name, {int_sql('aisle_id')} AS aisle_id,
  {int_sql('department_id')} AS department_id FROM products) WHERE product_id IS NOT NULL GROUP BY product_id)"""
_STORES = f"""(SELECT store_id, MIN(store_type_id) AS store_type_id, MIN(location_area_id) AS area_id
  FROM (SELECT {int_sql('store_id')} AS store_id, {int_sql('location_area_id')} AS location_area_id,
  {int_sql('store_type_id')} AS store_type_id FROM stores) WHERE store_id IS NOT NULL GROUP BY store_id)"""


def _dim_sql(table: str, key: str, attr: str, out: str) -> str:
    return (
        f"(SELECT {int_sql(key)} AS {key}, MIN({text_sql(attr)}) AS {out} FROM {table} "
        f"WHERE {int_sql(key)} IS NOT NULL GROUP BY 1)"
    )


ORDER_FACTS_ENRICHED_SQL = f"""
SELECT l.order_id, l.product_id, l.client_id, l.store_id, l.quantity, l.order_date,
       p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
       s.store_type_id, t.store_type, s.area_id, r.area
FROM {_LINES} l
LEFT JOIN {_PRODUCTS} p ON l.product_id = p.product_id
LEFT JOIN {_dim_sql('aisles', 'aisle_id', 'aisle', 'aisle')} a ON p.aisle_id = a.aisle_id
LEFT JOIN {_dim_sql('departments', 'department_id', 'department', 'department')} d ON p.department_id = d.department_id
LEFT JOIN {_STORES} s ON l.store_id = s.store_id
LEFT JOIN {_dim_sql('store_types', 'store_type_id', 'type', 'store_type')} t ON s.store_type_id = t.store_type_id
LEFT JOIN {_dim_sql('location_areas', 'area_id', 'area', 'area')} r ON s.area_id = r.area_id"""

DAILY_STORE_VOLUME_SQL = f"""
SELECT store_id, order_date, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       COALESCE(SUM(quantity), 0) AS quantity
FROM {_LINES} GROUP BY store_id, order_date"""

DEPARTMENT_DAILY_QUANTITY_SQL = f"""
SELECT p.department_id, l.order_date, COUNT(*) AS lines, COALESCE(SUM(l.quantity), 0) AS quantity
FROM {_LINES} l LEFT JOIN {_PRODUCTS} p ON l.product_id = p.product_id
GROUP BY p.department_id, l.order_date"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
SELECT department_id, rank, product_id, units FROM (
  SELECT department_id, product_id, units,
         CAST(ROW_NUMBER() OVER (PARTITION BY department_id ORDER BY units DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT l.product_id, p.department_id, COALESCE(SUM(l.quantity), 0) AS units
        FROM {_LINES} l LEFT JOIN {_PRODUCTS} p ON l.product_id = p.product_id
        WHERE l.product_id IS NOT NULL GROUP BY l.product_id, p.department_id))
WHERE rank <= 10"""

CLIENT_ORDER_SUMMARY_SQL = f"""
SELECT client_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, COALESCE(SUM(quantity), 0) AS units,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM {_LINES} WHERE client_id IS NOT NULL GROUP BY client_id"""

AREA_STORE_ROLLUP_SQL = f"""
SELECT CAST(3 - GROUPING(s.area_id) - GROUPING(s.store_type_id) - GROUPING(l.store_id) AS INTEGER) AS level,
       s.area_id, s.store_type_id, l.store_id, COUNT(*) AS lines, COALESCE(SUM(l.quantity), 0) AS units
FROM {_LINES} l LEFT JOIN {_STORES} s ON l.store_id = s.store_id
GROUP BY ROLLUP (s.area_id, s.store_type_id, l.store_id)"""

LATE_ORDER_ROWS_SQL = f"""
SELECT lag_days, COUNT(*) AS rows FROM (
  SELECT CAST(CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) - {date_sql('order_date')} AS INTEGER) AS lag_days
  FROM shop_orders WHERE regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
WHERE lag_days >= 1 GROUP BY lag_days"""

CLIENT_REPEAT_GAPS_SQL = f"""
SELECT client_id, COUNT(*) AS order_days, AVG(gap) AS mean_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM (SELECT client_id, order_date,
             order_date - LAG(order_date) OVER (PARTITION BY client_id ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT client_id, order_date FROM {_LINES}
            WHERE client_id IS NOT NULL AND order_date IS NOT NULL))
GROUP BY client_id"""

LATE_LINES_BY_STORE_SQL = f"""
SELECT store_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lag_days >= 1) AS late_lines,
       COUNT(*) FILTER (WHERE lag_days >= 1) / COUNT(*) AS late_share,
       CAST(MAX(CASE WHEN lag_days >= 1 THEN lag_days END) AS INTEGER) AS max_lag_days
FROM (SELECT {int_sql('store_id')} AS store_id,
             CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) - {date_sql('order_date')} AS lag_days
      FROM shop_orders
      WHERE regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
WHERE lag_days IS NOT NULL GROUP BY store_id"""

STORE_TYPE_DAILY_VOLUME_SQL = f"""
SELECT s.store_type_id, l.order_date, COUNT(*) AS lines, COALESCE(SUM(l.quantity), 0) AS units
FROM {_LINES} l LEFT JOIN {_STORES} s ON l.store_id = s.store_id
GROUP BY s.store_type_id, l.order_date"""

CLIENT_FIRST_ORDER_COHORTS_SQL = f"""
WITH months AS (SELECT DISTINCT client_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM {_LINES}
                WHERE client_id IS NOT NULL AND order_date IS NOT NULL),
     firsts AS (SELECT client_id, MIN(month) AS cohort_month FROM months GROUP BY client_id),
     sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since_first,
       COUNT(*) AS clients, s.cohort_size, COUNT(*) / s.cohort_size AS share
FROM months m JOIN firsts f USING (client_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since_first, s.cohort_size"""
