"""Products bought together: frequent pairs and itemsets of up to three products.

A basket is the set of non-null product ids of one non-null order id among
the distinct typed order lines. Counting is level-wise (a-priori): only
products frequent on their own enter pair counting, and only pairs whose
three sub-pairs are frequent enter triple counting, so each level counts
candidates that can still reach the threshold. Every level is a join on the
order id followed by a grouped count with map-side combining.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sql import date_sql, int_sql
from tillroll.plans.tables import silver_orders
from tillroll.sinks.files import kept

DEFAULT_MIN_ORDERS = 20


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with both non-null."""
    return (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def frequent_singles(items: DataFrame, min_orders: int) -> DataFrame:
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )


def set_aside(items: DataFrame, min_orders: int) -> tuple[DataFrame, DataFrame]:
    """The items of all but the largest baskets, and per product the largest baskets that hold it.

    A set of products gains one order from a basket at most. With ``min_orders - 1``
    baskets set aside, every frequent set therefore stands in one of the others too:
    pairs and triples are made in those alone, and the largest baskets, however many
    products they hold, only add to the counts of sets found there.
    """
    largest = items.groupBy("order_id").count().orderBy(F.desc("count"), "order_id").limit(min_orders - 1)
    largest = largest.select("order_id")
    holders = items.join(largest, "order_id", "left_semi").groupBy("product_id").agg(
        F.collect_list("order_id").alias("baskets"))
    return items.join(largest, "order_id", "left_anti"), holders


def _pairs(items: DataFrame) -> DataFrame:
    a = items.select("order_id", F.col("product_id").alias("a"))
    b = items.select("order_id", F.col("product_id").alias("b"))
    return a.join(b, "order_id").where(F.col("a") < F.col("b"))


def _frequent(sets: DataFrame, members: list[str], holders: DataFrame, min_orders: int) -> DataFrame:
    """Sets (one row for each basket they were found in) with ``orders``, the largest baskets included."""
    counted = sets.groupBy(*members).agg(F.count(F.lit(1)).alias("orders"))
    shared = None
    for member in members:
        held = holders.select(F.col("product_id").alias(member), F.col("baskets").alias("held"))
        held_here = F.coalesce("held", F.array().cast("array<int>"))
        counted = counted.join(held, member, "left").withColumn(
            "shared", held_here if shared is None else F.array_intersect("shared", held_here)).drop("held")
        shared = "shared"
        # What the largest baskets can still add shrinks with every member.
        counted = counted.where(F.col("orders") + F.size("shared") >= min_orders)
    return counted.select(*members, (F.col("orders") + F.size("shared")).alias("orders"))


def frequent_sets(items: DataFrame, min_orders: int, max_size: int) -> list[DataFrame]:
    """Frequent products (a), pairs (a, b) and triples (a, b, c) with ``orders``, up to ``max_size``.

    The baskets' items, and each level that the next one needs, are computed once and stored.
    """
    items = kept(items)
    singles = frequent_singles(items, min_orders)
    out = [singles.withColumnRenamed("product_id", "a")]
    if max_size == 1:
        return out
    others, holders = set_aside(kept(items.join(singles, "product_id", "left_semi")), min_orders)
    basket_pairs = _pairs(others)
    out.append(_frequent(basket_pairs, ["a", "b"], holders, min_orders))
    if max_size == 2:
        return out
    out[1] = kept(out[1])
    frequent = out[1].select("a", "b")
    closed = basket_pairs.join(frequent, ["a", "b"], "left_semi")
    triples = closed.join(closed.select("order_id", "a", F.col("b").alias("c")), ["order_id", "a"]).where("b < c")
    triples = triples.join(frequent.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    return [*out, _frequent(triples, ["a", "b", "c"], holders, min_orders)]


def frequent_product_pairs(spark: SparkSession, root: str, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Pairs product_a < product_b bought together in at least ``min_orders`` orders."""
    pairs = frequent_sets(basket_items(silver_orders(spark, root)), min_orders, 2)[1]
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders")


def frequent_itemsets(spark: SparkSession, root: str, min_orders: int = DEFAULT_MIN_ORDERS,
                      max_size: int = 3) -> DataFrame:
    """Sets of 1 to ``max_size`` (at most 3) products in at least ``min_orders`` baskets.

    Pairs are counted only among frequent products, and triples only in
    baskets where all three of their pairs are frequent.
    """
    if not 1 <= max_size <= 3:
        raise ValueError("max_size must be 1, 2 or 3")
    levels = frequent_sets(basket_items(silver_orders(spark, root)), min_orders, max_size)
    return reduce(DataFrame.unionByName, [
        sets.select(F.array(*"abc"[:size]).alias("items"), F.lit(size).alias("size"), F.col("orders").cast("bigint").alias("orders"))
        for size, sets in enumerate(levels, 1)])


_ITEMS = f"""(SELECT DISTINCT order_id, product_id FROM (SELECT DISTINCT {int_sql('order_id')} AS order_id,
  {int_sql('product_id')} AS product_id, {int_sql('client_id')} AS client_id, {int_sql('store_id')} AS store_id,
  {int_sql('quantity')} AS quantity, {date_sql('order_date')} AS order_date FROM shop_orders)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
FROM {_ITEMS} a JOIN {_ITEMS} b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= {DEFAULT_MIN_ORDERS}"""

FREQUENT_ITEMSETS_SQL = f"""
SELECT [product_id] AS items, 1 AS size, COUNT(*) AS orders FROM {_ITEMS} GROUP BY product_id
HAVING COUNT(*) >= {DEFAULT_MIN_ORDERS}
UNION ALL
SELECT [a.product_id, b.product_id], 2, COUNT(*)
FROM {_ITEMS} a JOIN {_ITEMS} b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING COUNT(*) >= {DEFAULT_MIN_ORDERS}
UNION ALL
SELECT [a.product_id, b.product_id, c.product_id], 3, COUNT(*)
FROM {_ITEMS} a JOIN {_ITEMS} b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN {_ITEMS} c ON b.order_id = c.order_id AND b.product_id < c.product_id
GROUP BY a.product_id, b.product_id, c.product_id HAVING COUNT(*) >= {DEFAULT_MIN_ORDERS}"""
