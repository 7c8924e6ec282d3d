"""Dimension lookups and reference checks over warehouse tables.

Warehouse dimension tables may repeat an id with different attributes (the
raw tables are not deduplicated). A lookup therefore first reduces a
dimension to one row per id, taking each attribute's smallest non-null
value (numbers by value, text in code-point order, which is UTF-8 byte
order), so joining it to order lines never adds or drops a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(dim: DataFrame, key: str, attributes: dict[str, str], as_key: str | None = None) -> DataFrame:
    """One row per non-null ``key`` with each attribute's smallest non-null value.

    ``attributes`` maps a dimension column to its output name; ``as_key``
    renames the key.
    """
    out_key = as_key or key
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key))
        .agg(*[F.min(src).alias(dst) for src, dst in attributes.items()])
    )


def key_set(dim: DataFrame, key: str, as_key: str | None = None) -> DataFrame:
    """Distinct non-null values of a dimension key."""
    out_key = as_key or key
    return dim.where(F.col(key).isNotNull()).select(F.col(key).alias(out_key)).distinct()


def orphans_by_reference(facts: DataFrame, references: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """(reference, orphan_rows, orphan_ids) for several fact columns in one pass over the facts.

    ``references`` maps a reference name to (fact column, dimension, dimension
    key). The facts are unpivoted into (reference, id) and counted per id in
    one aggregate, so the fact table is read and shuffled once however many
    references are checked; the anti-join then sees one row per id.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("reference"), F.col(column).alias("id"))
        for name, (column, _, _) in references.items()
    ])
    per_id = (
        facts.select(F.inline(pairs))
        .where(F.col("id").isNotNull())
        .groupBy("reference", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = None
    for name, (_, dim, key) in references.items():
        part = key_set(dim, key, "id").select(F.lit(name).alias("reference"), "id")
        keys = part if keys is None else keys.unionByName(part)
    missing = per_id.join(keys, ["reference", "id"], "left_anti")
    spark = facts.sparkSession
    # One zero row per reference keeps references without orphans in the result.
    zeros = spark.createDataFrame(
        [(name, 0, None) for name in references], "reference string, n bigint, id int"
    )
    return (
        missing.select("reference", "n", F.col("id").cast("int").alias("id"))
        .unionByName(zeros)
        .groupBy("reference")
        .agg(F.sum("n").cast("bigint").alias("orphan_rows"), F.count("id").alias("orphan_ids"))
    )
