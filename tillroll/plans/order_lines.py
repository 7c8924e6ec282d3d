"""Tables derived from the raw order lines: corrected versions, repaired keys, and an extract without identities.

Each job writes a warehouse table of its own and leaves the table ``orders`` as it is.
"""

from __future__ import annotations

import hashlib
import hmac
import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.refine import refine, type_table
from tillroll.plans import specs
from tillroll.plans.sql import date_sql, int_sql

log = logging.getLogger(__name__)

VALUES = specs.ORDERS.distinct_on
_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def latest_versions(raw: DataFrame) -> DataFrame:
    """The latest recorded version of each order line, from raw orders.

    A valid order and product name a line; its version with the latest ``created_at`` stays. Text that is no real
    'YYYY-MM-DD HH:MM:SS' time counts as older than any time; ties go to the greatest date, quantity, client and store,
    NULL being the lowest. Rows that name no line stay, each combination of values once. Adds ``recorded_at``, the
    latest time recorded for the line, and ``versions``, its number of different combinations.
    """
    recorded = F.when(F.col("created_at").rlike(_TIME) & F.col("created_at").try_cast("timestamp_ntz").isNotNull(), F.col("created_at"))
    typed = type_table(specs.ORDERS, raw.select(*VALUES, recorded.alias("recorded_at")))
    # Repeated lines are combined before the second shuffle, which is by line.
    distinct = typed.groupBy(*VALUES).agg(F.max("recorded_at").alias("recorded_at"))
    ranked = F.struct("recorded_at", "order_date", "quantity", "client_id", "store_id")
    named = F.coalesce((F.col("order_id") >= 1) & (F.col("product_id") >= 1), F.lit(False))
    # Rows that name no line are told apart by their other values, which also spreads them over the tasks.
    lines = distinct.groupBy("order_id", "product_id", F.when(~named, ranked).alias("unnamed")).agg(
        F.max(ranked).alias("last"), F.count(F.lit(1)).alias("versions"))
    return lines.select(*[F.col(c) if c in ("order_id", "product_id") else F.col("last")[c].alias(c) for c in VALUES],
                        F.col("last.recorded_at").alias("recorded_at"), "versions")


def correct_lines(spark: SparkSession, raw: DataFrame, warehouse) -> DataFrame:
    """Write ``latest_versions`` as the table ``orders_corrected``; returns the table."""
    warehouse.overwrite(spark, "orders_corrected", latest_versions(raw))
    return warehouse.read(spark, "orders_corrected")


def filled_keys(lines: DataFrame) -> DataFrame:
    """Distinct typed order lines with missing or invalid client and store ids taken from their orders' other lines.

    An id is filled in only if the order's lines hold exactly one valid one. Lines that become equal are one row;
    ``client_filled`` and ``store_filled`` say whether an id was filled in for any of them.
    """
    ids = ("client", "store")
    valid = {c: F.when(F.col(f"{c}_id") >= 1, F.col(f"{c}_id")) for c in ids}
    of_order = lines.where("order_id >= 1").groupBy("order_id").agg(
        *(F.when(F.min(valid[c]) == F.max(valid[c]), F.min(valid[c])).alias(f"only_{c}") for c in ids),
        F.bool_or(valid["client"].isNull() | valid["store"].isNull()).alias("lacks"))
    # Few orders lack an id, so the join is with a small part of them.
    wanted = of_order.where("lacks and coalesce(only_client, only_store) is not null").drop("lacks")
    joined = lines.join(wanted, "order_id", "left")
    fills = {c: valid[c].isNull() & F.col(f"only_{c}").isNotNull() for c in ids}
    filled = joined.select(
        *[F.when(fills[c[:-3]], F.col(f"only_{c[:-3]}")).otherwise(F.col(c)).alias(c) if c[:-3] in ids else F.col(c) for c in VALUES],
        *(fills[c].alias(f"{c}_filled") for c in ids))
    return filled.groupBy(*VALUES).agg(*(F.bool_or(f"{c}_filled").alias(f"{c}_filled") for c in ids))


def repair_keys(spark: SparkSession, raw: DataFrame, warehouse) -> DataFrame:
    """Write raw orders with ``filled_keys`` as the table ``orders_repaired`` and warn of ids still invalid; returns the table."""
    observed = Observation("unrepaired_keys")
    left = [F.count_if(F.coalesce(F.col(c) < 1, F.lit(True))).alias(c) for c in ("client_id", "store_id")]
    warehouse.overwrite(spark, "orders_repaired", filled_keys(refine(specs.ORDERS, raw)).observe(observed, *left))
    for column, rows in observed.get.items():
        if rows:
            log.warning("table orders_repaired: %s is missing or invalid in %d lines", column, rows)
    return warehouse.read(spark, "orders_repaired")


def tokens(column: str, secret: str) -> Column:
    """A keyed hash of an id column, NULL for NULL: equal for equal ids, and not to be found by trying ids without the secret.

    The secret travels inside the function, so that neither plans nor logs show it. Columns of other names get other tokens.
    """
    if not secret:
        raise ValueError("tokens need a secret")

    def hashed(ids: pd.Series) -> pd.Series:
        known = {i: hmac.new(secret.encode(), f"{column}:{int(i)}".encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return F.pandas_udf(hashed, "string")(F.col(column).cast("long"))


def without_identities(lines: DataFrame, clients: DataFrame, secret: str) -> DataFrame:
    """Typed order lines with tokens in place of order and client ids, and the client's area.

    Of a client with several areas the smallest counts. Each line stays a row, whether its client is known or not.
    Lines of a client lie together, so that a file holds its long tokens once or twice; their order follows the tokens
    and tells nothing about ids.
    """
    areas = clients.where("id is not null").groupBy(F.col("id").alias("client_id")).agg(F.min("location_area_id").alias("area_id"))
    near = F.conv(F.substring(tokens("client_id", secret), 1, 15), 16, 10).cast("bigint")
    together = lines.join(areas, "client_id", "left").withColumn("near", near).hint("rebalance", "near").sortWithinPartitions("near")
    return together.select(
        tokens("order_id", secret).alias("order_token"), tokens("client_id", secret).alias("client_token"),
        "area_id", "product_id", "store_id", "quantity", "order_date")


def extract_orders(spark: SparkSession, raw_orders: DataFrame, raw_clients: DataFrame, warehouse, secret: str) -> DataFrame:
    """Write the order lines ``without_identities`` as the table ``orders_extract``; returns the table."""
    extract = without_identities(refine(specs.ORDERS, raw_orders), type_table(specs.CLIENTS, raw_clients), secret)
    warehouse.overwrite(spark, "orders_extract", extract)
    return warehouse.read(spark, "orders_extract")


_LINES_SQL = f"""
SELECT {', '.join(f"{int_sql(c)} AS {c}" for c in specs.ORDERS.int_columns)}, {date_sql('order_date')} AS order_date,
       max(CASE WHEN regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 AND try_cast(created_at AS TIMESTAMP) IS NOT NULL THEN created_at END) AS recorded_at
FROM shop_orders GROUP BY ALL"""

LATEST_VERSIONS_SQL = f"""
WITH lines AS ({_LINES_SQL}),
named AS (
  SELECT *, count(*) OVER line AS versions,
         row_number() OVER (line ORDER BY recorded_at DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
                            client_id DESC NULLS LAST, store_id DESC NULLS LAST) AS place
  FROM lines WHERE order_id >= 1 AND product_id >= 1 WINDOW line AS (PARTITION BY order_id, product_id))
SELECT {', '.join(VALUES)}, recorded_at, versions FROM named WHERE place = 1
UNION ALL
SELECT {', '.join(VALUES)}, recorded_at, 1 FROM lines WHERE NOT coalesce(order_id >= 1 AND product_id >= 1, false)"""

FILLED_KEYS_SQL = f"""
WITH lines AS ({_LINES_SQL}),
clients AS (SELECT order_id, min(client_id) AS one FROM lines WHERE order_id >= 1 AND client_id >= 1
            GROUP BY order_id HAVING count(DISTINCT client_id) = 1),
stores AS (SELECT order_id, min(store_id) AS one FROM lines WHERE order_id >= 1 AND store_id >= 1
           GROUP BY order_id HAVING count(DISTINCT store_id) = 1),
filled AS (
  SELECT l.order_id, product_id, CASE WHEN client_id >= 1 THEN client_id ELSE coalesce(c.one, client_id) END AS client_id,
         CASE WHEN store_id >= 1 THEN store_id ELSE coalesce(s.one, store_id) END AS store_id, quantity, order_date,
         NOT coalesce(client_id >= 1, false) AND c.one IS NOT NULL AS client_filled,
         NOT coalesce(store_id >= 1, false) AND s.one IS NOT NULL AS store_filled
  FROM lines l LEFT JOIN clients c ON l.order_id = c.order_id LEFT JOIN stores s ON l.order_id = s.order_id)
SELECT {', '.join(VALUES)}, bool_or(client_filled) AS client_filled, bool_or(store_filled) AS store_filled
FROM filled GROUP BY {', '.join(VALUES)}"""
