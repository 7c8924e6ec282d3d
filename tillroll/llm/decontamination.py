"""Benchmark passages in documents.

Every run of ten consecutive words of a benchmark item is a window; an item
of fewer words is one window. A document holds a window only if it holds each
of the window's shingles, so one shingle is enough to find candidates. The
rarest is taken, by counts over all documents. Where it occurs, the window's
place follows from the shingle's place in it; the window must fit into the
document there, and then all its words are compared.

The benchmark is worked on in blocks of a fixed number of words, so what is
sent to the executors does not grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with, stored
from tillroll.llm.words import LETTERS_DIGITS, Words, lists, mix, slices, split_words, with_columns

WINDOW = 10
#: Words of the shingles that find candidates; shorter windows are their own shingle.
SHINGLE = 3
#: Benchmark words sent to the executors at once.
BLOCK_WORDS = 2_000_000

FOUND = "n_words long, hits array<struct<first_word:int,end_word:int>>, items array<string>"
_HIT = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])


@dataclass
class Windows:
    """Distinct windows of some items; row i of ``words`` has window i's ``size[i]`` word hashes, then zeros."""

    words: np.ndarray
    size: np.ndarray
    owner: np.ndarray  # per (window, item) pair
    item: np.ndarray
    names: np.ndarray

    @staticmethod
    def of(items: pd.DataFrame, window: int) -> Windows:
        rows, owners = [], []
        for k, text_words in enumerate(items["words"]):
            h = np.frombuffer(text_words, np.uint64)
            size = min(window, len(h))
            own = np.zeros((len(h) - size + 1, window + 1), np.uint64)
            own[:, 0] = size
            own[:, 1 : size + 1] = np.lib.stride_tricks.sliding_window_view(h, size)
            rows.append(own)
            owners.append(np.full(len(own), k))
        every, of = np.concatenate(rows), np.concatenate(owners)
        distinct, inverse = np.unique(every, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([inverse.ravel(), of], axis=1), axis=0)
        return Windows(distinct[:, 1:], distinct[:, 0].astype(np.int64), pairs[:, 0], pairs[:, 1],
                       items["item_id"].to_numpy(object))


def _shingles(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` values, along the last axis."""
    n = h.shape[-1] - size + 1
    out = h[..., :n] + np.uint64(size)
    for k in range(1, size):
        out = out * np.uint64(0x9FB21C651E98DF25) + h[..., k : k + n]
    return mix(out)


class Lookup:
    """Finds which of many hashes are among a few sorted ones; a bit table first rules out most."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.maybe = keys, np.zeros(1 << 22, bool)
        self.maybe[keys >> np.uint64(42)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        found = np.minimum(np.searchsorted(self.keys, hashes[at]), max(len(self.keys) - 1, 0))
        return at[self.keys[found] == hashes[at]] if len(self.keys) else at[:0]


def shingle_counts(docs: DataFrame, shingles: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each of the sorted shingle hashes stands in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, total = Lookup(sent.value), np.zeros(len(sent.value), np.int64)
        for batch in slices(batches):
            h = split_words(batch.column("text"), LETTERS_DIGITS, lower=True).hash
            for size in sizes:
                if len(h) >= size:
                    own = _shingles(h, size)
                    total += np.bincount(np.searchsorted(lookup.keys, own[lookup.places(own)]), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    rows = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(shingles), np.int64)
    out[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    sent.unpersist()
    return out


class Prefixes:
    """Windows by their rarest shingle."""

    def __init__(self, windows: Windows, shingles: np.ndarray, counts: np.ndarray, shingle: int) -> None:
        self.windows, self.lookups = windows, {}
        for size in range(1, shingle + 1):
            own = np.flatnonzero(np.minimum(windows.size, shingle) == size)
            if len(own) == 0:
                continue
            h = _shingles(windows.words[own], size)
            frequency = counts[np.searchsorted(shingles, h).clip(max=len(shingles) - 1)]
            fits = np.arange(h.shape[1]) <= (windows.size[own] - size)[:, None]
            offset = np.where(fits, frequency, np.iinfo(np.int64).max).argmin(axis=1)
            rarest = h[np.arange(len(own)), offset]
            order = np.argsort(rarest, kind="stable")
            self.lookups[size] = (Lookup(np.unique(rarest)), rarest[order], own[order], offset[order])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all places where a window stands, and the windows."""
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        text_end = np.repeat(words.first[1:], words.counts)
        text_start = np.repeat(words.first[:-1], words.counts)
        for size, (lookup, rarest, window, offset) in self.lookups.items():
            if len(words.hash) < size:
                continue
            h = _shingles(words.hash, size)
            at = lookup.places(h)
            low, high = np.searchsorted(rarest, h[at]), np.searchsorted(rarest, h[at], side="right")
            row = np.repeat(low, high - low) + _ranks(high - low)
            place = np.repeat(at, high - low)
            start, own = place - offset[row], window[row]
            fits = (start >= text_start[place]) & (start + self.windows.size[own] <= text_end[place])
            start, own = start[fits], own[fits]
            same = np.ones(len(start), bool)
            for k in range(self.windows.words.shape[1]):
                beyond = k >= self.windows.size[own]
                same &= beyond | (words.hash[np.minimum(start + k, len(words.hash) - 1)] == self.windows.words[own, k])
            starts.append(start[same])
            found.append(own[same])
        return np.concatenate(starts), np.concatenate(found)


def _ranks(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the groups of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``n_words``, ``hits`` and ``items`` to documents.

    ``hits`` are the runs of words inside places of benchmark windows, in order and apart; ``items`` the distinct ids
    (as text) of the items that the windows belong to. Words are those of letters, digits and characters beyond
    ASCII, in lower case. Null and empty texts have no words; an item without words has no window, and one with a
    null id hits without being listed. Other columns stay; ones named like the three are replaced.
    """

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), LETTERS_DIGITS, lower=True)
            own = [words.hash[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(own, pa.binary()), pa.array(words.counts)], ["item_id", "words", "n"])

    bound_batches(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        item_words, "item_id string, words binary, n long").where("n > 0")
    total = items.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // block_words)
    out = docs.drop("n_words", "hits", "items").withColumns({
        "hits": F.lit(None).cast("array<struct<first_word:int,end_word:int>>"), "items": F.lit(None).cast("array<string>")})
    for block in range(max(1, blocks)):
        own = items.where(F.pmod(F.xxhash64("words"), F.lit(max(1, blocks))) == block).select("item_id", "words").toPandas()
        out = _find_block(stored(out) if block else out, own, window, shingle)
    return out


def _find_block(docs: DataFrame, items: pd.DataFrame, window: int, shingle: int) -> DataFrame:
    prefixes = None
    if len(items):
        windows = Windows.of(items, window)
        sizes = sorted(set(np.minimum(windows.size, shingle).tolist()))
        own = [_shingles(w[:n], int(min(n, shingle))) for w, n in zip(windows.words, windows.size)]
        shingles = np.unique(np.concatenate(own))
        prefixes = Prefixes(windows, shingles, shingle_counts(docs, shingles, sizes), shingle)
    sent = docs.sparkSession.sparkContext.broadcast(prefixes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), LETTERS_DIGITS, lower=True)
            change = np.zeros(len(words.hash) + 1, np.int64)
            names = [set(x or ()) for x in batch.column("items").to_pylist()]
            for text, hits in enumerate(batch.column("hits").to_pylist()):
                for hit in hits or ():
                    change[words.first[text] + hit["first_word"]] += 1
                    change[words.first[text] + hit["end_word"]] -= 1
            text_of = words.text_of_word()
            if index:
                start, found = index.find(words)
                np.add.at(change, start, 1)
                np.add.at(change, start + index.windows.size[found], -1)
                pairs = np.unique(np.stack([text_of[start], found], axis=1), axis=0)
                low = np.searchsorted(index.windows.owner, pairs[:, 1])
                n = np.searchsorted(index.windows.owner, pairs[:, 1], side="right") - low
                for text, item in zip(np.repeat(pairs[:, 0], n), index.windows.item[np.repeat(low, n) + _ranks(n)]):
                    names[text].add(index.windows.names[item])
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(text_of[hit]) > 0)
            last = np.append(new[1:], True)[: len(hit)]
            owner = text_of[hit[new]]
            runs = pa.StructArray.from_arrays(
                [pa.array((x[m] - words.first[owner] + more).astype(np.int32)) for x, m, more in ((hit, new, 0), (hit, last, 1))],
                fields=list(_HIT))
            yield with_columns(batch, {
                "n_words": pa.array(words.counts), "hits": lists(runs, owner, batch.num_rows),
                "items": pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string()))})

    return docs.mapInArrow(scan, schema_with(docs, FOUND))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words inside benchmark passages and a digest of the items they come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x.end_word - x.first_word)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
