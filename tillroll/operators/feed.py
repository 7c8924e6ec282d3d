"""Decoding and replaying replies of the out-of-stock web service.

A reply is decided by status and body alone:

* status other than 200 or 404, a body that is not JSON, JSON ``null``, an
  array holding anything but objects with keys ``product_id`` and ``date``,
  or an object other than the two below: **error**;
* the object ``{"message": "No out_of_stock items for this date"}``, an
  empty object or an empty array: **empty**;
* a non-empty array of such objects: **records**, one per element, in body
  order, repeats kept.

Record values are kept as text: a JSON number as its digits, a string as
is, null or a missing key as NULL.

For each request date the replies are applied in ``(fetched_at,
response_id)`` order; each records reply replaces the day's raw file, the
others leave it, so the day's final file holds the records of its last
records reply. Everything here is native JSON and variant expressions, so
decoding runs in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.typing import lenient_int

# The service's message for a date with nothing out of stock.
NO_ITEMS_MESSAGE = "No out_of_stock items for this date"
# The only keys a record may carry.
RECORD_KEYS = ("product_id", "date")
RECORDS, EMPTY, ERROR = "records", "empty", "error"


def whole_json(body: Column) -> Column:
    """The body as a variant if all of it is one JSON value, else NULL.

    Spark's parser stops after the first value. As an element of a list with
    another one after it, a value with text behind it is no longer valid.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.size(items) == 2, F.try_parse_json(body))


def _decoded(body: Column) -> dict[str, Column]:
    value = whole_json(body)
    shape = F.schema_of_variant(value)
    as_list = F.from_json(body, "array<map<string,string>>")
    allowed = F.array(*[F.lit(k) for k in RECORD_KEYS])
    elements_ok = F.forall(
        as_list,
        lambda m: m.isNotNull() & F.forall(F.map_keys(m), lambda k: F.array_contains(allowed, k)),
    )
    message = F.try_variant_get(value, "$.message", "string")
    return {
        "value": value,
        "is_array": shape.startswith("ARRAY"),
        "is_object": shape.startswith("OBJECT"),
        "empty_object": shape == F.lit("OBJECT<>"),
        "no_items": F.coalesce(message == F.lit(NO_ITEMS_MESSAGE), F.lit(False)),
        "as_list": as_list,
        "elements_ok": F.coalesce(elements_ok, F.lit(False)),
    }


def with_outcome(replies: DataFrame) -> DataFrame:
    """Add ``outcome``, ``record_count`` and ``records`` to each reply.

    ``records`` is an array of (product_id, date) text structs, empty unless
    the outcome is records.
    """
    d = _decoded(F.col("body"))
    usable = F.col("status").isin(200, 404) & d["value"].isNotNull() & ~F.is_variant_null(d["value"])
    outcome = (
        F.when(~F.coalesce(usable, F.lit(False)), F.lit(ERROR))
        .when(d["is_object"] & (d["no_items"] | d["empty_object"]), F.lit(EMPTY))
        .when(d["is_array"] & (F.size(d["as_list"]) == 0), F.lit(EMPTY))
        .when(d["is_array"] & d["elements_ok"], F.lit(RECORDS))
        .otherwise(F.lit(ERROR))
    )
    records = F.transform(
        d["as_list"],
        lambda m: F.struct(m["product_id"].alias("product_id"), m["date"].alias("date")),
    )
    empty = F.array().cast("array<struct<product_id:string,date:string>>")
    return (
        replies.withColumn("outcome", outcome)
        .withColumn("records", F.when(F.col("outcome") == RECORDS, records).otherwise(empty))
        .withColumn("record_count", F.size("records").cast("int"))
    )


def reply_records(replies: DataFrame) -> DataFrame:
    """One row per record of every reply yielding records.

    Keeps the reply's columns except body, and adds ``position`` (1-based),
    ``product_id`` and ``date`` as text.
    """
    decided = with_outcome(replies).where(F.col("outcome") == RECORDS)
    keep = [c for c in replies.columns if c != "body"]
    exploded = decided.select(*keep, F.posexplode("records").alias("pos", "record"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("record.product_id").alias("product_id"),
        F.col("record.date").alias("date"),
    )


def array_object_values(replies: DataFrame, key: str) -> DataFrame:
    """The ``key`` value (as text) of every element of every body that is a JSON array of objects.

    Unlike ``reply_records`` this ignores status and extra keys: any body
    whose elements are all objects counts. Missing keys and JSON nulls give
    NULL. Returns (response_id, value).
    """
    as_list = F.from_json(F.col("body"), "array<map<string,string>>")
    all_objects = F.forall(as_list, lambda m: m.isNotNull())
    bodies = replies.where(whole_json(F.col("body")).isNotNull()).select("response_id", as_list.alias("elements")).where(
        F.col("elements").isNotNull() & F.coalesce(all_objects, F.lit(False))
    )
    return bodies.select("response_id", F.explode("elements").alias("m")).select(
        "response_id", F.col("m")[key].alias("value")
    )


def final_reply_ids(replies: DataFrame) -> DataFrame:
    """Per request date, the id of its last records reply (the one that decides its file).

    A grouped ``max_by`` keeps one small row per date after a partial
    aggregation, so hot dates with many reruns cost no more than others.
    """
    decided = with_outcome(replies.select("response_id", "request_date", "fetched_at", "status", "body"))
    return (
        decided.where(F.col("outcome") == RECORDS)
        .groupBy("request_date")
        .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    )


def final_records(replies: DataFrame) -> DataFrame:
    """Rows of each request date's final raw file: request_date, position, product_id, date."""
    finals = final_reply_ids(replies).select("response_id")
    records = reply_records(replies.join(finals, "response_id", "left_semi"))
    return records.select("request_date", "position", "product_id", "date")


def listings(replies: DataFrame) -> DataFrame:
    """Distinct (product_id, day) pairs: a typed product listed in a day's final file."""
    return (
        final_records(replies)
        .select(lenient_int("product_id").alias("product_id"), F.col("request_date").alias("day"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )


def latest_reply_outcome(replies: DataFrame) -> DataFrame:
    """Per request date, the outcome of its latest reply of any kind."""
    decided = with_outcome(replies.select("response_id", "request_date", "fetched_at", "status", "body"))
    return decided.groupBy("request_date").agg(
        F.max_by("outcome", F.struct("fetched_at", "response_id")).alias("latest_outcome")
    )
