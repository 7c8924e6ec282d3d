"""Scores texts with a Kneser-Ney language model of the corpus.

The model is an interpolated bigram model with modified Kneser-Ney discounts,
mixed with the words' plain frequencies: where a text that repeats itself made
a word's followers look settled, other words still get their due.
Tasks count their own texts' words and pairs of words, sorted by hash; the
counts go to blocks by hash and are merged there. Each block ends as one file
of sorted hashes and their counts in the shared folder, for words and for pairs.
Scoring tasks map these files into memory, so what they hold does not grow with
the model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with, shared_folder, stored
from tillroll.llm.words import NOT_SPACE, Words, mix, slices, split_words, with_columns

#: Words that a task gathers before it sends their counts on.
GATHERED = 5_000_000

END, BEGIN = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)
#: Pairs are made of the highest 40 bits of each word's hash.
_CUT = np.uint64(24)

#: What the words' plain frequencies count in a probability.
PLAIN_SHARE = 0.2

#: A word's hash, its count, the distinct words before it, its own pairs by count (one, two, three or more), and the
#: count of all words that pairs can't tell from it. Those words have their pairs in common.
WORD = [(name, np.uint64) for name in ("hash", "count", "before", "once", "twice", "more", "alike")]
PAIR = [("hash", np.uint64), ("count", np.uint64)]


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, of what stands before each, and where each text begins."""
    texts = np.arange(len(words.first) - 1)
    ends = words.first[1:] + texts
    token = np.empty(len(words.hash) + len(texts), np.uint64)
    token[np.arange(len(words.hash)) + words.text_of_word()] = words.hash
    token[ends] = END
    before = np.concatenate([[BEGIN], token[:-1]])[: len(token)]
    before[words.first[:-1] + texts] = BEGIN
    return token, before, words.first[:-1] + texts


def pair_hash(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix((before >> _CUT) * np.uint64(0x9FB21C651E98DF25) + (token >> _CUT))


def block_of(h: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks are ranges of hashes."""
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def pair_block(before: np.ndarray, token: np.ndarray, blocks: int) -> np.ndarray:
    """The pairs of one first word go to several blocks, the more the more blocks there are."""
    spread = (token >> np.uint64(40)).astype(np.int64) % -(-blocks // 32)
    return (block_of(before, blocks) + 32 * spread) % blocks


def summed(key: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, ascending, and the sums of their counts."""
    if len(key) == 0:
        return key, *counts
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], *(np.add.reduceat(c[order], first) for c in counts)


def _five(h: np.ndarray) -> bytes:
    """The highest 40 bits of each hash."""
    return np.ascontiguousarray(h).view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _from_five(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


_SENT = "block int, kind string, a binary, b binary, c binary"
_ARROW = pa.schema([("block", pa.int32()), ("kind", pa.string()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary())])


def _row(block: int, kind: str, *parts: bytes) -> pa.RecordBatch:
    cells = [[int(block)], [kind], *([p] for p in parts), *[[None]] * (3 - len(parts))]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(cells, _ARROW)], schema=_ARROW)


def _send_words(kind: str, h: np.ndarray, counts: np.ndarray, blocks: int, pack: object) -> Iterator[pa.RecordBatch]:
    cuts = np.searchsorted(block_of(h, blocks), np.arange(blocks + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        yield _row(k, kind, pack(h[cuts[k] : cuts[k + 1]]), counts[cuts[k] : cuts[k + 1]].astype(np.int64).tobytes())


def _count(blocks: int):
    def send(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        token, before = (np.concatenate(x) for x in zip(*parts))
        yield from _send_words("words", *summed(token, np.ones(len(token), np.int64)), blocks, np.ndarray.tobytes)
        order = np.lexsort((token >> _CUT, before >> _CUT))
        token, before = token[order], before[order]
        new = np.ones(len(token), bool)
        new[1:] = ((token[1:] ^ token[:-1]) | (before[1:] ^ before[:-1])) >> _CUT != 0
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(token))).astype(np.uint32)
        token, before = token[first], before[first]
        block = pair_block(before, token, blocks)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            one = order[cuts[k] : cuts[k + 1]]
            head, size = np.unique(before[one] >> _CUT, return_counts=True)
            yield _row(k, "pairs", _five(head << _CUT) + size.astype(np.uint32).tobytes(), _five(token[one]), n[one].tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in slices(batches):
            token, before, _ = tokens(split_words(batch.column("text"), NOT_SPACE, lower=True))
            parts.append((token, before))
            gathered += len(token)
            if gathered >= GATHERED:
                yield from send(parts)
                parts, gathered = [], 0
        if parts:
            yield from send(parts)

    return run


def _merge_pairs(blocks: int):
    """Merges a block's words and pairs: the table of its pairs, their totals, and what each word of them adds to its own row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, words, before, token, count = 0, [], [], [], []
        for batch in batches:
            for row in range(batch.num_rows):
                block, head = batch.column("block")[row].as_py(), batch.column("a")[row].as_py()
                if batch.column("kind")[row].as_py() == "words":
                    words.append((np.frombuffer(head, np.uint64), np.frombuffer(batch.column("b")[row].as_py(), np.int64)))
                    continue
                n = len(head) // 9
                before.append(np.repeat(_from_five(head[: 5 * n]), np.frombuffer(head[5 * n :], np.uint32)))
                token.append(_from_five(batch.column("b")[row].as_py()))
                count.append(np.frombuffer(batch.column("c")[row].as_py(), np.uint32))
        if words:
            yield from _send_words("words", *summed(*(np.concatenate(x) for x in zip(*words))), blocks, np.ndarray.tobytes)
            words.clear()
        if not before:
            return
        before, token, count = np.concatenate(before), np.concatenate(token), np.concatenate(count).astype(np.int64)
        order = np.lexsort((token, before))
        before, token, count = before[order], token[order], count[order]
        first = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (before[1:] != before[:-1])]))
        before, token, count = before[first], token[first], np.add.reduceat(count, first)
        yield _row(block, "totals", np.bincount(np.minimum(count, 5), minlength=6)[1:5].tobytes(), np.array([len(count)]).tobytes())
        word, *own = summed(before, *((np.minimum(count, 3) == k).astype(np.uint32) for k in (1, 2, 3)))
        cuts = np.searchsorted(block_of(word, blocks), np.arange(blocks + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            yield _row(k, "first", _five(word[cuts[k] : cuts[k + 1]]), np.stack(own)[:, cuts[k] : cuts[k + 1]].astype(np.int64).tobytes())
        yield from _send_words("second", *summed(token, np.ones(len(token), np.int64)), blocks, _five)
        yield _row(block, "pair_table", b"".join(x.astype(kind).tobytes() for x, (_, kind) in zip(summed(pair_hash(before, token), count), PAIR)))

    return run


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The final table of a block of words, with totals."""
    block, got = 0, {"words": [], "first": [], "second": []}
    for batch in batches:
        for row in range(batch.num_rows):
            kind, block = batch.column("kind")[row].as_py(), batch.column("block")[row].as_py()
            a, b = batch.column("a")[row].as_py(), np.frombuffer(batch.column("b")[row].as_py(), np.int64)
            hashes = np.frombuffer(a, np.uint64) if kind == "words" else _from_five(a)
            got[kind].append((hashes, b.reshape(-1, len(hashes))))
    merged = {k: summed(np.concatenate([x for x, _ in v]), *np.concatenate([y for _, y in v], axis=1)) for k, v in got.items() if v}
    # The beginning of a text has pairs of its own but is no word; it takes part as a word of count 0.
    word, count = merged.get("words", (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    if "first" in merged and ((merged["first"][0] >> _CUT) == BEGIN >> _CUT).any():
        word, count = summed(np.append(word, BEGIN), np.append(count, 0))
    if len(word) == 0:
        return
    short, group = np.unique(word >> _CUT, return_inverse=True)
    columns = np.zeros((5, len(short)), np.int64)
    for kind, at in (("second", 0), ("first", 1)):
        if kind in merged:
            key, *values = merged[kind]
            columns[at : at + len(values), np.searchsorted(short, key >> _CUT)] = values
    np.add.at(columns[4], group, count)
    yield _row(block, "word_table", word.tobytes() + np.vstack([count, columns[:, group]]).astype(np.uint64).tobytes())
    yield _row(block, "word_totals", np.bincount(np.minimum(columns[0], 5), minlength=6)[1:5].tobytes(),
               np.array([count.sum(), (count > 0).sum()]).tobytes(), np.array([(columns[4] > 0).sum()]).tobytes())


def discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2, and 3 or more, from how many entries have counts 1 to 4."""
    n = np.maximum(n.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k, 0.95 * k) for k in (1, 2, 3))])


@dataclass
class Model:
    """Where the tables are, and the totals. ``files`` has the path of each block's file, by table."""

    blocks: int
    files: dict[str, dict[int, str]]
    words: int
    distinct: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float  # what the discounts take from the words' own probabilities
    opened: dict = field(default_factory=dict)

    def table(self, name: str, block: int) -> tuple[np.ndarray, ...]:
        """The columns of a block's file, mapped into memory."""
        if (name, block) not in self.opened:
            columns, out, at = WORD if name == "word_table" else PAIR, [], 0
            path = self.files[name].get(block)
            if path:
                data = np.memmap(path if os.path.isabs(path) else SparkFiles.get(path), np.uint8, "r")
                n = len(data) // sum(np.dtype(kind).itemsize for _, kind in columns)
                for _, kind in columns:
                    out.append(data[at : at + n * np.dtype(kind).itemsize].view(kind))
                    at += out[-1].nbytes
            self.opened[name, block] = tuple(out)
        return self.opened[name, block]

    def look_up(self, name: str, keys: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The other columns of each key in its block's table, zeros if it has no row."""
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        out = np.zeros((len(WORD if name == "word_table" else PAIR) - 1, len(distinct)), np.uint64)
        order = np.argsort(block[first], kind="stable")
        cuts = np.searchsorted(block[first][order], np.arange(self.blocks + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k] : cuts[k + 1]]
            wanted = distinct[own]
            if table := self.table(name, k):
                at = np.minimum(np.searchsorted(table[0], wanted), len(table[0]) - 1)
                known = np.flatnonzero(table[0][at] == wanted)
                for column, values in zip(out, table[1:]):
                    column[own[known]] = values[at[known]]
        return out[:, inverse]

    def probability(self, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in the corpus, and its probability after the one before it."""
        every = np.concatenate([token, before, [END]])
        every = self.look_up("word_table", every, block_of(every, self.blocks)).astype(np.float64)
        count, follows, *_, alike = every[:, : len(token)]
        _, _, once, twice, more, total = every[:, len(token) : -1]
        part = count / np.maximum(alike, 1)
        total = np.where(before == BEGIN, every[0, -1], total)
        pair = self.look_up("pair_table", pair_hash(before, token), pair_block(before, token, self.blocks))[0]
        own = part * np.maximum(follows - self.word_discounts[np.minimum(follows, 3).astype(int)], 0) / max(self.pairs, 1)
        own += self.spare / (self.distinct + 1)  # the one more is for words never seen
        left = self.pair_discounts[1] * once + self.pair_discounts[2] * twice + self.pair_discounts[3] * more
        kept = part * np.maximum(pair - self.pair_discounts[np.minimum(pair, 3)], 0)
        after = np.where(total > 0, (kept + left * own) / np.maximum(total, 1), own)
        return count, (1 - PLAIN_SHARE) * after + PLAIN_SHARE * self.frequency(count)

    def frequency(self, count: np.ndarray) -> np.ndarray:
        """The probability of words with these counts, whatever stands before them; a half is added to each count."""
        return (count + 0.5) / (self.words + 0.5 * (self.distinct + 1))


def train(docs: DataFrame) -> Model:
    """Counts the texts of documents and stores the model's tables in the shared folder."""
    spark = docs.sparkSession
    bound_batches(spark)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    to_block = lambda df: df.repartitionById(blocks, F.col("block"))
    counted = stored(to_block(docs.select("text").mapInArrow(_count(blocks), _SENT)).mapInArrow(_merge_pairs(blocks), _SENT))
    tables = stored(to_block(counted.where("kind not in ('totals', 'pair_table')")).mapInArrow(_merge_words, _SENT))
    totals = counted.where("kind = 'totals'").union(tables.where("kind = 'word_totals'")).select("kind", "a", "b", "c").collect()
    total = lambda kind, column, n: sum((np.frombuffer(r[column], np.int64) for r in totals if r["kind"] == kind), np.zeros(n, np.int64))
    files: dict[str, dict[int, str]] = {"word_table": {}, "pair_table": {}}
    for (name, paths), rows in zip(files.items(), (tables, counted)):
        folder = shared_folder(spark)
        # One row is one file; the text writer puts its bytes there as they are, and a line feed after them.
        rows.where(F.col("kind") == name).select("block", F.col("a").cast("string")).write.partitionBy("block").text(folder)
        for (path,) in spark.read.format("binaryFile").load(folder).where("length > 0").select("path").collect():
            paths[int(os.path.basename(os.path.dirname(path)).split("=")[1])] = _reachable(spark, path)
    (words, distinct), (groups,), (pairs,) = total("word_totals", "b", 2), total("word_totals", "c", 1), total("totals", "b", 1)
    with_count = total("word_totals", "a", 4)
    off = discounts(with_count)
    spare = off[1] * with_count[0] + off[2] * with_count[1] + off[3] * (groups - with_count[0] - with_count[1])
    return Model(blocks, files, int(words), int(distinct), int(pairs), discounts(total("totals", "a", 4)), off,
                 float(spare / pairs) if pairs else 1.0)


def _reachable(spark: SparkSession, path: str) -> str:
    """A path that executors can open in a mounted shared folder; else the name under which Spark copies the file to them."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return unquote(parts.path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Adds to documents ``n_tokens`` (words and the text's end), ``n_known`` of them, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text, ``base_score`` that of its tokens by their counts alone, with a half
    added to each. Words end at ASCII white space and count in lower case. A null or empty text has just an end. Other
    columns stay; ones named like the four are replaced.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches):
            token, before, starts = tokens(split_words(batch.column("text"), NOT_SPACE, lower=True))
            count, p = model.probability(token, before)
            base = np.log10(model.frequency(count))
            total = lambda x: pa.array(np.add.reduceat(x, starts))
            yield with_columns(batch, {
                "n_tokens": total(np.ones(len(token), np.int64)), "n_known": total((count > 0).astype(np.int64)),
                "base_score": total(base), "score": total(np.log10(p))})

    return docs.mapInArrow(run, schema_with(docs, "n_tokens long, n_known long, base_score double, score double"))


def model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its log10 probability, from a model that a fifth of the documents, by id, had no part in."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.words).cast("long").alias("train_tokens"), "base_score", "score")
