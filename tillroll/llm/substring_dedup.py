"""Removes passages that documents with smaller ids have too.

Documents are factored against all others as a relative Lempel-Ziv parser
factors a text against a reference: into the longest runs of words that stand
elsewhere. Here a run counts from a fixed number of words on, so it is the
union of windows of that many words that occur in the reference, also across
the borders of runs.

The reference is indexed in blocks, by content: every window has an anchor,
the run of five words in it with the smallest hash, and goes to the anchor's
block. Neighbouring windows mostly share their anchor and travel together, and
equal passages meet in one block whatever stands around them. Each task first
settles repeats among its own documents and sends every window once, so a
passage that a third of all documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with
from tillroll.llm.words import NOT_SPACE, Words, mix, slices, split_words, with_columns

WINDOW = 13
ANCHOR = 5
#: Windows that a task gathers before it sends them on.
GATHERED = 1_000_000

_NO_ID = np.iinfo(np.int64).max
_RUN = np.dtype([("start", np.int32), ("n", np.int32)])
#: Windows to be matched have a payload; windows already settled have the other three.
_SENT = "block int, payload binary, doc_id array<long>, tie array<int>, runs array<binary>"


def anchors(words: Words, at: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """For the windows that start at the given words, the run of ``anchor`` words in each that has the smallest hash.

    It is given by another hash, since the smallest ones would crowd into the first blocks.
    """
    n = len(words.hash) - anchor + 1
    h = words.hash[:n].copy()
    for k in range(1, anchor):
        h = h * np.uint64(0xD1342543DE82EF95) + words.hash[k : k + n]
    low, width, wanted = mix(h), 1, window - anchor + 1
    while width < wanted:
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return mix(low[at])


def runs_of(at: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where a new run begins: the place is not the next one, or one of the other arrays changes."""
    new = np.ones(len(at), bool)
    new[1:] = np.diff(at) != 1
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def earlier(key: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether each row's key also has a row with a smaller id."""
    if len(key) == 0:
        return np.zeros(0, bool)
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
    least = np.minimum.reduceat(doc_id[order], first)
    out = np.empty(len(key), bool)
    out[order] = doc_id[order] > np.repeat(least, np.diff(np.append(first, len(key))))
    return out


def _runs_by_document(doc: np.ndarray, at: np.ndarray, doc_id: np.ndarray, tie: np.ndarray, blocks: int) -> pa.RecordBatch:
    """The runs of each document's windows, in a row for each block of documents; ``doc`` numbers ``doc_id`` and ``tie``."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    begins = runs_of(at, doc)
    runs = np.empty(len(begins), _RUN)
    runs["start"], runs["n"] = at[begins], np.diff(np.append(begins, len(at)))
    own, first = np.unique(doc[begins], return_index=True)
    cuts = np.append(first, len(runs))
    block = (mix(doc_id[own].view(np.uint64)) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    own, places = own[order], [runs[cuts[k] : cuts[k + 1]].tobytes() for k in order]
    every, starts = np.unique(block[order], return_index=True)
    offsets = pa.array(np.append(starts, len(own)), pa.int32())
    columns = (pa.array(doc_id[own]), pa.array(tie[own]), pa.array(places, pa.binary()))
    return pa.RecordBatch.from_arrays(
        [pa.array(every), pa.nulls(len(every), pa.binary()), *(pa.ListArray.from_arrays(offsets, c) for c in columns)], schema=_ARROW)


_ARROW = pa.schema([("block", pa.int32()), ("payload", pa.binary()), ("doc_id", pa.list_(pa.int64())), ("tie", pa.list_(pa.int32())), ("runs", pa.list_(pa.binary()))])


def _pack(doc: np.ndarray, at: np.ndarray, anchor: np.ndarray, h: np.ndarray, doc_id: np.ndarray, tie: np.ndarray) -> bytes:
    """Windows in order as bytes: per document its id, per run of one anchor its place, per window 40 bits of its hash."""
    begins = runs_of(at, doc, anchor)
    n = np.diff(np.append(begins, len(at)))
    own, count = np.unique(doc[begins], return_counts=True)
    parts = [np.array([len(own), len(begins), len(at)]), doc_id[own], anchor[begins], tie[own], count.astype(np.int32),
             at[begins].astype(np.int32), n.astype(np.int32 if n.max() > 255 else np.uint8),
             h.view(np.uint8).reshape(-1, 8)[:, :5]]
    return bytes([int(n.max() > 255)]) + b"".join(p.tobytes() for p in parts)


def _unpack(payload: bytes) -> tuple[np.ndarray, ...]:
    """Per window its document's number in the payload, its place and its key; then the documents' ids and ties."""
    place = 1

    def take(kind: type, n: int) -> np.ndarray:
        nonlocal place
        out = np.frombuffer(payload, kind, n, place)
        place += out.nbytes
        return out

    docs, runs, windows = take(np.int64, 3)
    doc_id, anchor, tie = take(np.int64, docs), take(np.uint64, runs), take(np.int32, docs)
    count, start, n = take(np.int32, docs), take(np.int32, runs), take(np.int32 if payload[0] else np.uint8, runs).astype(np.int64)
    h = np.zeros((windows, 8), np.uint8)
    h[:, :5] = take(np.uint8, 5 * windows).reshape(-1, 5)
    at = (np.repeat(start - (np.cumsum(n) - n), n) + np.arange(windows)).astype(np.int32)
    key = mix(np.repeat(anchor, n) * np.uint64(0x9E3779B97F4A7C15) + h.view(np.uint64).ravel())
    return np.repeat(np.repeat(np.arange(docs), count), n), at, key, doc_id, tie


def shared_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, tie, runs``: for each document the windows that stand in one with a smaller id too.

    ``tie`` is a hash of the text, for documents that share an id; ``runs`` has packed (start, n) pairs.
    """
    bound_batches(docs.sparkSession)
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(parts: list[tuple[np.ndarray, ...]], doc_id: list[np.ndarray], tie: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        doc, at, own, h = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        ids, ties = np.concatenate(doc_id), np.concatenate(tie)
        known = earlier(h, ids[doc])
        if known.any():
            yield _runs_by_document(doc[known], at[known], ids, ties, blocks)
        doc, at, own, h = doc[~known], at[~known], own[~known], h[~known]
        block = ((own >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int16 if blocks < 1 << 15 else np.int32)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            one = order[cuts[k] : cuts[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([_pack(doc[one], at[one], own[one], h[one], ids, ties)], pa.binary()),
                 *(pa.nulls(1, f.type) for f in list(_ARROW)[2:])], schema=_ARROW)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, doc_id, tie, gathered, known = [], [], [], 0, 0
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE, lower=False)
            at, h = words.windows(window)
            if len(at):
                doc = words.text_of_word()[at]
                parts.append(((doc + known).astype(np.int32), (at - words.first[doc]).astype(np.int32), anchors(words, at, window, anchor), h))
                doc_id.append(pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy())
                tie.append(batch.column("tie").to_numpy())
                gathered, known = gathered + len(at), known + batch.num_rows
            if gathered >= GATHERED:
                yield from send(parts, doc_id, tie)
                parts, doc_id, tie, gathered, known = [], [], [], 0, 0
        if parts:
            yield from send(parts, doc_id, tie)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known = [], 0
        for batch in batches:
            passed = batch.filter(pc.is_valid(batch.column("runs")))
            if passed.num_rows:
                yield passed
            for payload in batch.column("payload"):
                if payload.is_valid:
                    doc, *rest, doc_id, tie = _unpack(payload.as_buffer())
                    found.append(((doc + known).astype(np.int32), *rest, doc_id, tie))
                    known += len(doc_id)
        if found:
            doc, at, key, doc_id, tie = (np.concatenate(x) for x in zip(*found))
            found.clear()
            shared = earlier(key, doc_id[doc])
            if shared.any():
                yield _runs_by_document(doc[shared], at[shared], doc_id, tie, blocks)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list[bytes]] = {}
        for batch in batches:
            for doc_id, tie, runs in zip(*(batch.column(c).flatten().to_pylist() for c in ("doc_id", "tie", "runs"))):
                found.setdefault((doc_id, tie), []).append(runs)
        ids, ties = ([key[k] for key in found] for k in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(ties, pa.int32()), pa.array([b"".join(x) for x in found.values()], pa.binary())],
            ["doc_id", "tie", "runs"])

    to_block = lambda df: df.repartitionById(blocks, F.col("block"))
    sent = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("tie")).mapInArrow(windows, _SENT)
    return to_block(to_block(sent).mapInArrow(match, _SENT)).mapInArrow(gather, "doc_id long, tie int, runs binary")


def remove_shared(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Takes out of ``text`` all words in windows that stand in a document with a smaller id; adds ``n_words`` and ``n_removed``.

    Words end at ASCII white space; what separates the words kept stays. Windows are judged on the texts as given. A
    null id counts as larger than any other; rows with one id don't count against each other. A null text stays null.
    Other columns stay; ones named like the two are replaced.
    """
    runs = shared_windows(docs, window, anchor).select(F.col("doc_id").alias("_id"), F.col("tie").alias("_tie"), F.col("runs").alias("_runs"))
    joined = docs.join(runs, (F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))) == F.col("_id")) & (F.hash("text") == F.col("_tie")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE, lower=False)
            texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
            for k, packed in enumerate(batch.column("_runs").to_pylist()):
                if not packed:
                    continue
                a, b = words.first[k], words.first[k + 1]
                runs = np.frombuffer(packed, _RUN)
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, runs["start"], 1)
                np.add.at(change, runs["start"] + runs["n"] + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed[k] = gone.sum()
                edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                begin, end = words.start[a + edge[::2]], words.end[a + edge[1::2] - 1]
                texts[k] = _joined(words.data, begin, end)
            plain = batch.select([n for n in batch.schema.names if n not in ("_id", "_tie", "_runs")])
            at = plain.schema.get_field_index("text")
            plain = plain.set_column(at, plain.schema.field(at), pa.array(texts, plain.schema.field(at).type))
            yield with_columns(plain, {"n_words": pa.array(words.counts), "n_removed": pa.array(removed)})

    return joined.mapInArrow(cut, schema_with(docs, "n_words long, n_removed long"))


def _joined(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> str:
    """Kept stretches of a text; where words went, a line break if one went with them, else a space."""
    out = []
    for k, (a, b) in enumerate(zip(begin, end)):
        out.append(data[a:b].tobytes())
        if k + 1 < len(begin):
            out.append(b"\n" if 0x0A in data[b : begin[k + 1]] else b" ")
    return b"".join(out).decode()


def dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many of them smaller ids have too, and a digest of the words kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    return remove_shared(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
