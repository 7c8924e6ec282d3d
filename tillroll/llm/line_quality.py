"""Document quality from a linear-chain model over its lines.

Every line is good or bad. What speaks for either is how the line and its two
neighbours look, and what the lines beside it are. Forward and backward passes
over a document give each line's probability of being good; weighted by the
lines' lengths these make up the document's quality.

The model is fitted on the lines of a bounded sample of labelled documents,
every line with its document's label, and then applied to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with
from tillroll.llm.words import NOT_SPACE, Words, slices, split_words, with_columns

#: Labelled documents that the model is fitted on, at most, chosen by a hash of their ids.
SAMPLE = 6000
#: Documents of the sample with a word before it can speak for a label, and how much commoner it must be there.
LEXICON_DOCUMENTS = 4
LEXICON_ODDS = 12.0
#: A fitting sequence has so many lines at most; longer documents give several.
SEQUENCE = 64
#: Lines of a document that the model is fitted on, at most: sequences at even distances.
FITTED_LINES = 512

_BYTES = np.arange(256)
#: Kinds of bytes whose shares describe a line.
KINDS = [
    (_BYTES >= 0x61) & (_BYTES <= 0x7A), (_BYTES >= 0x41) & (_BYTES <= 0x5A), (_BYTES >= 0x30) & (_BYTES <= 0x39),
    _BYTES >= 0x80, np.isin(_BYTES, list(b".,;:?")), np.isin(_BYTES, list(b"!")), np.isin(_BYTES, list(b"#*$%&|<>")),
    np.isin(_BYTES, list(b"{}[]()=/\\_@+~^`\"'"))]


@dataclass
class Lines:
    """Lines with words of a slice of texts: per text the first one, their lengths and features."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray


def read_lines(texts: pa.Array, lexicon: np.ndarray) -> tuple[Lines, Words]:
    """Features of every line with words, after them those of the line before and the line after in the same text."""
    words = split_words(texts, NOT_SPACE, lower=True)
    breaks = np.flatnonzero(words.data == 0x0A)
    line = np.searchsorted(breaks, words.start)
    text = words.text_of_word()
    new = np.ones(len(line), bool)
    new[1:] = (np.diff(line) > 0) | (np.diff(text) > 0)
    at = np.flatnonzero(new)  # first word of each line
    n = np.diff(np.append(at, len(line)))
    first = np.searchsorted(at, words.first)
    if len(at) == 0:
        return Lines(first, np.zeros(0), np.zeros((0, 3 * (len(KINDS) + 7)))), words
    total = lambda x: np.add.reduceat(np.asarray(x, np.float64), at)
    size = total(words.end - words.start)
    same = np.zeros(len(line), bool)
    same[1:] |= words.hash[1:] == words.hash[:-1]
    same[2:] |= words.hash[2:] == words.hash[:-2]
    shares = []
    for kind in KINDS:
        sums = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(kind[words.data], out=sums[1:])
        shares.append((sums[words.end[at + n - 1]] - sums[words.start[at]]) / size)
    found = np.zeros(len(line), bool)
    if len(lexicon):
        found = lexicon[np.minimum(np.searchsorted(lexicon, words.hash), len(lexicon) - 1)] == words.hash
    hits = total(found)
    own = np.stack([*shares, np.log1p(n) / 5, np.log(size / n) / 2, total(same & ~new) / n, hits > 0, np.minimum(hits, 5) / 5,
                    hits / n, words.data[words.end[at + n - 1] - 1] == 0x2E], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts = first[:-1][np.diff(first) > 0]
    before[starts] = 0
    after[np.append(starts[1:], len(at)) - 1] = 0
    return Lines(first, size, np.concatenate([own, before, after], axis=1)), words


def fitted_lines(lines: np.ndarray) -> np.ndarray:
    if len(lines) <= FITTED_LINES:
        return lines
    starts = np.linspace(0, len(lines) - SEQUENCE, FITTED_LINES // SEQUENCE).astype(int)
    return np.concatenate([lines[k : k + SEQUENCE] for k in starts])


@dataclass
class Chain:
    """Weights of a two-state chain; the state good scores ``features @ weights + bias``, and staying scores ``stay``."""

    weights: np.ndarray
    bias: float
    stay: np.ndarray  # of bad next to bad, of good next to good
    lexicon: np.ndarray

    def passes(self, first: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's own log-odds of being good, and what the lines before and the lines after it add."""
        own = features @ self.weights + self.bias
        bad, good = self.stay
        spread = lambda odds: np.logaddexp(0, good + odds) - np.logaddexp(bad, odds)
        before, after = np.zeros(len(own)), np.zeros(len(own))
        n = np.diff(first)
        order = np.argsort(-n, kind="stable")
        starts, n = first[:-1][order], n[order]
        for k in range(1, int(n.max(initial=0))):
            live = np.searchsorted(-n, -k)  # texts with more than k lines
            at = starts[:live] + k
            before[at] = spread(own[at - 1] + before[at - 1])
            at = starts[:live] + n[:live] - 1 - k
            after[at] = spread(own[at + 1] + after[at + 1])
        return own, before, after

    def good(self, lines: Lines) -> np.ndarray:
        """Each line's probability of being good."""
        return _sigmoid(sum(self.passes(lines.first, lines.features)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_chain(first: np.ndarray, features: np.ndarray, good: np.ndarray, lexicon: np.ndarray, rounds: int = 300,
              rate: float = 0.1, penalty: float = 1e-4) -> Chain:
    """Climbs the likelihood of the lines' labels; ``good`` has one label a line."""
    inner = np.ones(len(good), bool)
    inner[first[:-1]] = False
    right = np.flatnonzero(inner)  # lines with one before them
    left = right - 1
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    scaled = (features - mean) / scale
    theta = np.zeros(features.shape[1] + 3)
    speed, power = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        chain = Chain(theta[:-3], theta[-3], theta[-2:], lexicon)
        own, before, after = chain.passes(first, scaled)
        off = good - _sigmoid(own + before + after)
        a, b = (own + before)[left], (own + after)[right]
        both = np.stack([np.full(len(left), theta[-2]), b, a, a + b + theta[-1]])
        both = np.exp(both - both.max(axis=0))
        both /= both.sum(axis=0)
        stay = [((1 - good[left]) * (1 - good[right]) - both[0]).sum(), (good[left] * good[right] - both[3]).sum()]
        slope = np.concatenate([off @ scaled, [off.sum()], stay]) / len(good) - penalty * theta
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        theta = theta + rate * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-6)
    weights = theta[:-3] / scale
    return Chain(weights, float(theta[-3] - mean @ weights), theta[-2:], lexicon)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain | None:
    """A chain fitted on documents whose ids ``labels`` (``doc_id, good`` of 0 and 1) has; None without lines of both labels.

    At most ``sample`` documents are used, those whose ids have the smallest hashes, and FITTED_LINES lines of each. Of
    texts that share an id the first in code-point order is used.
    """
    ids = labels.where("good in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas()
    if ids["good"].nunique() < 2:
        return None
    known = docs.sparkSession.createDataFrame(ids.to_numpy().tolist(), "id long, good int")
    known = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("id", "text", "good")
    known = known.groupBy("id").agg(F.min("text").alias("text"), F.first("good").alias("good"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE, lower=True)
            pairs = np.unique(np.stack([words.text_of_word().astype(np.uint64), words.hash], axis=1), axis=0)
            good = batch.column("good").to_numpy()[pairs[:, 0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].view(np.int64)), pa.array(good)], ["word", "good"])

    known = known.cache()
    bad, good = (ids["good"] == 0).sum(), (ids["good"] == 1).sum()
    words = known.mapInArrow(distinct, "word long, good int").groupBy("word").agg(
        F.sum(1 - F.col("good")).alias("bad"), F.sum("good").alias("good"))
    words = words.where((F.col("bad") >= LEXICON_DOCUMENTS) & (F.col("bad") / float(bad) > LEXICON_ODDS * (F.col("good") + 0.5) / float(good)))
    lexicon = np.sort(words.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines, _ = read_lines(batch.column("text"), lexicon)
            own = [fitted_lines(lines.features[a:b]).astype(np.float32).tobytes() for a, b in zip(lines.first, lines.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), pa.array(own, pa.binary())], ["id", "good", "lines"])

    rows = known.mapInArrow(describe, "id long, good int, lines binary").toPandas().sort_values("id")
    known.unpersist()
    width = 3 * (len(KINDS) + 7)
    parts, marks = [], []
    for good, lines in zip(rows["good"], rows["lines"]):
        every = np.frombuffer(lines, np.float32).reshape(-1, width)
        for k in range(0, len(every), SEQUENCE):
            parts.append(every[k : k + SEQUENCE])
            marks.append(np.full(len(parts[-1]), float(good)))
    if len({mark for part in marks for mark in part[:1]}) < 2:
        return None
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return fit_chain(first, np.concatenate(parts).astype(np.float64), np.concatenate(marks), lexicon)


def score(docs: DataFrame, **chains: Chain | None) -> DataFrame:
    """Adds a column for each chain to documents, between 0 and 1: the mean probability of good lines, weighted by length.

    A text without words scores as a line without features does, as the model's bias has it; without a model every
    score is 0.5. Other columns stay; ones named like the chains are replaced.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(chains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            yield with_columns(batch, {name: pa.array(_text_scores(texts, chain)) for name, chain in sent.value.items()})

    return docs.mapInArrow(run, schema_with(docs, ", ".join(f"{name} double" for name in chains)))


def _text_scores(texts: pa.Array, chain: Chain | None) -> np.ndarray:
    if chain is None:
        return np.full(len(texts), 0.5)
    lines, _ = read_lines(texts, chain.lexicon)
    out = np.full(len(texts), _sigmoid(np.array(chain.bias)))
    full = np.flatnonzero(np.diff(lines.first))
    if len(full):
        total = lambda x: np.add.reduceat(x, lines.first[full])
        out[full] = np.clip(total(chain.good(lines) * lines.length) / total(lines.length), 0, 1)
    return out


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its quality and the label it predicts; a third of the documents, by id, never teach the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    chain = fit(docs, labels.select("doc_id", F.col("quality").alias("good")))
    return score(docs, quality=chain).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))
