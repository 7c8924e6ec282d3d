"""Approximate reports: sketches where an exact answer would need a heavy shuffle.

``approx_count_distinct`` keeps one HyperLogLog++ sketch per group instead
of shuffling every (group, value) pair; sketches merge map-side, so the shuffle
carries one small sketch per group and partition. Quantities take few values,
so their quantiles come from counts per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.typing import lenient_int
from tillroll.plans import specs
from tillroll.plans.sales import product_lookup
from tillroll.plans.tables import raw, silver_orders

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01


def approx_distinct_clients_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per store (NULL store its own group).

    Repeated lines don't change a distinct count, so the raw lines go straight into the sketches.
    """
    return raw(spark, root, specs.ORDERS).select(
        lenient_int("store_id").alias("store_id"), lenient_int("client_id").alias("client_id")).groupBy("store_id").agg(
        F.approx_count_distinct("client_id", DISTINCT_RSD).alias("clients_est")
    )


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The p50, p90 and p99 of quantity per line in each department.

    Lines are counted per product and quantity before the departments join, so
    a product sold often is no hot key. A quantile is the smallest quantity
    that its share of the lines does not exceed.
    """
    lines = silver_orders(spark, root).where(F.col("quantity").isNotNull())
    counts = lines.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("lines"))
    departments = product_lookup(spark, root).select("product_id", "department_id")
    counts = counts.join(departments, "product_id", "left").groupBy("department_id", "quantity").agg(
        F.sum("lines").alias("lines"))
    department = Window.partitionBy("department_id")
    ranked = counts.select(
        "department_id", "quantity", F.sum("lines").over(department).alias("total"),
        F.sum("lines").over(department.orderBy("quantity")).alias("up_to"))
    return ranked.groupBy("department_id").agg(*[
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("quantity"))).alias(f"p{p}") for p in (50, 90, 99)])


def approx_heavy_products(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts.

    Per-product counts combine map-side, so the shuffle carries one row per
    product and partition; the counts reported are exact, which is within
    any error bound an estimate would be held to.
    """
    per_product = silver_orders(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    per_product = per_product.persist()
    total = per_product.agg(F.sum("lines_est")).first()[0] or 0
    return per_product.where(F.col("product_id").isNotNull() & (F.col("lines_est") >= F.lit(share * total)))
