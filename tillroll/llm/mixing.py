"""Mixes text sources to target weights.

Each source's words, document after document, are packed into blocks of a
fixed length. The mix is a sequence of slots, dealt to output shards: a
multinomial draw says how many slots of each source every shard gets. A
source's slots count through its blocks in a pseudorandom order that is new in
every pass over them, and the slots are joined with the blocks by index. No
text is moved before the blocks of the mix are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.frames import bound_batches, stored
from tillroll.llm.words import slices

BLOCK_WORDS = 1024
#: Slots of an output shard, on average.
SHARD_BLOCKS = 4096
#: A source's words are taken this many times at most.
MOST_PASSES = 3
#: Weights of the sources by name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Parts into which the documents of a source are dealt to number its words.
PARTS = 1024
#: Up to so many sources, their totals are sent to all executors; more are joined by shuffling.
BROADCAST_SOURCES = 50_000

WORD = r"[^ \t-\r]+"


def targets(sizes: np.ndarray, weights: np.ndarray, most_passes: float = MOST_PASSES) -> np.ndarray:
    """Words to take from each source: shares of all words by weight, at most ``most_passes`` times the source's own.

    What sources at their limit can't take goes to the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), sizes.sum()
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0)
        over = free & (share >= most_passes * sizes)
        if not over.any():
            return out + share
        out[over] = most_passes * sizes[over]
        left -= out[over].sum()
        free &= ~over
    return out


def deal(slots: np.ndarray, shards: int, first: int, last: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For the output shards from ``first`` to before ``last``: each source's slots in earlier shards and in this one.

    A source's slots are spread over all shards by a multinomial draw. It is made by halving the shards again and again,
    with a seed for each half, so any task gets the same draw for its own shards without seeing the others, and every
    source places exactly its slots.
    """
    todo = [(0, shards, np.zeros_like(slots), slots)]
    while todo:
        low, high, before, own = todo.pop()
        if high <= first or low >= last or not own.any():
            continue
        if high - low == 1:
            yield low, before, own
            continue
        middle = (low + high) // 2
        left = np.random.default_rng((seed, low, high)).binomial(own, (middle - low) / (high - low))
        todo += [(middle, high, before + left, own - left), (low, middle, before, left)]


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to n - 1, one for each key, sends each index.

    A four-round Feistel network permutes the next power of four; indices that leave the range are sent on until they return.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    low, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        a, b = out[todo] >> half[todo], out[todo] & low[todo]
        for k in range(4):
            h = (b + key[todo].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ ((h >> np.uint64(32)) & low[todo])
        out[todo] = (a << half[todo]) | b
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _numbered(docs: DataFrame, size: Column) -> DataFrame:
    """Documents' sizes with the number of their source's words before them, in an order that only the rows decide."""
    rows = docs.select("source", "doc_id", size.alias("size"), F.xxhash64("doc_id", "text").alias("tie"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(PARTS)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    parts = parts.select(F.col("source").alias("part_source"), F.col("part").alias("part_part"), before.alias("before"))
    own = F.sum("size").over(Window.partitionBy("source", "part").orderBy("doc_id", "tie", "size")
                             .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return rows.withColumn("own", own).join(
        parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_part"))).select(
        "source", "doc_id", "tie", "size", (F.col("own") + F.col("before")).alias("offset"))


class Mix(NamedTuple):
    """``sources``: source, source_size, target. ``documents``: source, doc_id, tie, size, offset.

    ``pieces``: shard, slot, source, doc_id, tie, offset, position, first_word, n_words. The pieces of a slot, in order
    of ``position``, make up a block. A document's ``offset`` is the number of its source's words before it; ``tie``
    tells apart texts with one id.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS, most_passes: int = MOST_PASSES, seed: int = 17) -> Mix:
    """Mixes documents (``doc_id, source, text``) by source.

    The weights go to the sources in order of their names, repeating, a null source last. Null and empty texts have no
    words and no pieces; repeated rows are documents of their own. The same rows give the same mix, whatever their
    order. Only the sources' totals are worked out on the driver; tasks deal the slots.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    documents = stored(_numbered(docs, size))
    totals = documents.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    totals["none"] = totals["source"].isna()
    totals = totals.sort_values(["none", "source"], ignore_index=True)
    sizes = totals["size"].to_numpy(np.int64)
    wanted = targets(sizes, np.resize(np.asarray(weights), len(sizes)), most_passes)
    quota = np.minimum(np.rint(wanted).astype(np.int64), most_passes * sizes)
    blocks, whole = -(-sizes // block_words), quota // np.maximum(sizes, 1)
    slots = whole * blocks + -(-(quota - whole * sizes) // block_words)
    names = [None if none else name for name, none in zip(totals["source"], totals["none"])]
    sources = spark.createDataFrame(
        [(k, name, *map(int, x), float(t)) for k, (name, *x, t) in enumerate(zip(names, sizes, blocks, quota, wanted))],
        "at long, source string, source_size long, blocks long, quota long, target double")
    if len(names) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for shard, before, own in deal(slots, shards, rows["id"].min(), rows["id"].max() + 1, seed):
                at = np.repeat(np.arange(len(own)), own)
                slot = np.arange(len(at)) + (before - (np.cumsum(own) - own))[at]
                n, turn, rank = blocks[at], slot // blocks[at], slot % blocks[at]
                # A source's last block may be short; it comes last in every pass, so all slots before it are full.
                key = turn + (seed * 1000 + at) * 1000
                index = np.where(rank < n - 1, permuted(np.minimum(rank, np.maximum(n - 2, 0)), np.maximum(n - 1, 1), key), n - 1)
                left = quota[at] - turn * sizes[at] - rank * block_words
                yield pd.DataFrame({"shard": shard, "at": at, "slot": slot, "block": index, "most": np.minimum(left, block_words)})

    shards = -(-int(slots.sum()) // shard_blocks)
    placed = spark.range(shards).mapInPandas(place, "shard long, at long, slot long, block long, most long")

    last = F.expr(f"(offset + size - 1) div {block_words}")
    pieces = documents.join(sources.select("at", F.col("source").alias("name")), F.col("source").eqNullSafe(F.col("name")))
    pieces = pieces.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"offset div {block_words}"), last)))
    start = F.greatest(F.col("offset"), F.col("block") * block_words)
    pieces = pieces.select(
        "at", "block", "source", "doc_id", "tie", "offset", (start - F.col("offset")).alias("first_word"),
        (start - F.col("block") * block_words).alias("position"),
        (F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * block_words) - start).alias("length"))
    # Spark judges the slots' size by the number of shards, so it would send all of them to every executor.
    taken = placed.hint("merge").join(pieces, ["at", "block"]).where("position < most").select(
        "shard", "slot", "source", "doc_id", "tie", "offset", "position", "first_word",
        F.least("length", F.col("most") - F.col("position")).alias("n_words"))
    return Mix(sources.select("source", "source_size", "target"), documents, taken)


def with_text(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """The pieces of a mix with their words, one space between them, as ``text``."""
    bound_batches(docs.sparkSession)
    own = [c for c in pieces.columns if c not in ("doc_id", "tie", "offset")]
    places = pieces.groupBy("doc_id", "tie").agg(F.collect_list(F.struct(*own)).alias("places"))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("text_tie"), "text").dropDuplicates(["id", "text_tie"])
    joined = places.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("text_tie")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, places, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "places", "text"))):
                words = text.encode().split()
                rows += [{**p, "doc_id": doc_id, "text": b" ".join(words[p["first_word"] : p["first_word"] + p["n_words"]]).decode()}
                         for p in places]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    schema = pieces.select("doc_id", *own).schema.add("text", "string")
    arrow = to_arrow_schema(schema)
    return joined.mapInArrow(cut, schema)


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many of its words the mix takes, repeats counted."""
    mixed = mix(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))
    taken = mixed.pieces.groupBy(F.col("source").alias("s"), F.col("offset").alias("o")).agg(F.sum("n_words").alias("taken"))
    sources = mixed.sources.withColumnRenamed("source", "name")
    return mixed.documents.join(sources, F.col("source").eqNullSafe(F.col("name"))).join(
        taken, F.col("source").eqNullSafe(F.col("s")) & (F.col("offset") == F.col("o")) & (F.col("size") > 0), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
