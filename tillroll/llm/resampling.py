"""Draws documents that resemble a target text collection.

Words are hashed into buckets. A bucket gains what it is commoner in the target
than in the documents, as a logarithm; a document's weight is the sum of its
words' gains. Noise that depends on the document's id alone is added, which
makes taking the highest scores a draw without replacement in proportion to the
weights' exponentials.

The lowest score taken is found by narrowing a range: each job counts the
documents above several values at once. Only the documents taken are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with, stored
from tillroll.llm.words import LETTERS_DIGITS, slices, split_words, with_columns

#: Buckets of words.
BUCKETS = 10_000
#: Steps of a score to one natural logarithm.
STEPS = 1000
#: Names the draw; another seed draws other documents.
SEED = 2024
#: Documents of fewer words are never taken.
LEAST_WORDS = 20
#: Share of the others that is taken, in percent.
PERCENT = 10
#: Values whose documents one job counts.
CUTS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text its first word, then the number of words; and every word's bucket."""
    words = split_words(texts, LETTERS_DIGITS, lower=True)
    _, sample, place = np.unique(words.hash, return_index=True, return_inverse=True)
    data = memoryview(_LOWER[words.data].tobytes())
    sums = [zlib.crc32(data[a:b]) % buckets for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist())]
    return words.first, np.array(sums, np.int64)[place]


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(word_buckets(batch.column("text"), buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counts.collect():  # one row for each bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of each bucket's share in the target over its share in the documents, in whole steps."""
    ratio = (target + 1.0) * (own.sum() + len(own)) / ((own + 1.0) * (target.sum() + len(own)))
    return np.floor(STEPS * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Adds ``n_features`` (words), ``weight`` and ``score`` to documents, by how they resemble the target's texts.

    A null text has no words and the weight 0; a document without an id has noise of its own kind, the same for all.
    Other columns stay; ones named like the new ones are replaced.
    """
    bound_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, bucket = word_buckets(batch.column("text"), buckets)
            sums = np.append(0, np.cumsum(gains[bucket]))
            yield with_columns(batch, {"n_features": pa.array(np.diff(first)), "weight": pa.array(sums[first[1:]] - sums[first[:-1]])})

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-STEPS * F.log(-F.log(even)))
    return docs.mapInArrow(run, schema_with(docs, "n_features long, weight long")).withColumn("score", F.col("weight") + noise)


def least_covering(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest whole number that at least ``wanted`` rows don't exceed with their value."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * k // CUTS for k in range(CUTS)})
        counts = rows.agg(*(F.count_if(value <= c).alias(f"n{k}") for k, c in enumerate(cuts))).first()
        low = max([low, *(c + 1 for c, n in zip(cuts, counts) if n < wanted)])
        high = min([high, *(c for c, n in zip(cuts, counts) if n >= wanted)])
    return low


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Adds ``rank`` to scored documents: 1, 2, 3 for the highest scores, null for those not taken.

    Documents of ``least_words`` or more take part, and ``percent`` of them, rounded down, are taken. Equal scores go to
    smaller ids, a missing id first; of rows that repeat an id and a score just enough are taken. Other columns stay.
    """
    scored = stored(scored.select([c for c in scored.columns if c != "rank"]))
    doc_id = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    taking_part = scored.where(F.col("n_features") >= least_words)
    wanted = taking_part.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score = -least_covering(taking_part, -F.col("score"), wanted)
    ties = taking_part.where(F.col("score") == score)
    last = least_covering(ties, doc_id, wanted - taking_part.where(F.col("score") > score).count())
    taken = (F.col("n_features") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (doc_id <= last)))

    order = [F.desc("row.score"), F.asc_nulls_first("row.doc_id"), F.desc("row.n_features")]
    ranges = scored.where(taken).select(F.struct("*").alias("row")).repartitionByRange(*order)
    ranges = stored(ranges.select("row", F.spark_partition_id().alias("range")))
    sizes = {r["range"]: r["count"] for r in ranges.groupBy("range").count().collect()}  # one row for each partition
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[k] for k in sorted(sizes))]).tolist()))
    starts = scored.sparkSession.createDataFrame(list(starts.items()), "start_range int, start long")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.withColumn("within", within).join(starts, F.col("range") == F.col("start_range"))
    rank = F.col("start") + F.col("within")
    return scored.where(~taken).withColumn("rank", F.lit(None).cast("long")).unionByName(
        ranked.select("row.*", F.when(rank <= wanted, rank).alias("rank")))


def resampling_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight and score by its likeness to the benchmark, and its rank if it is drawn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return draw(weigh(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("text"))
