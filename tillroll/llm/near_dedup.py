"""Groups of near-duplicate documents.

Two documents are linked if their sets of five-word shingles overlap by three
quarters or more. A signature of a document has, for each of its coordinates,
the smallest value of another hash over its shingles; linked documents agree in
most coordinates. Every document is posted under each of its (coordinate,
value) pairs. Pairs that agree in enough coordinates meet under one of a
document's rarest postings, so the most frequent ones are never merged.

Under a posting, documents are first compared with one of them, its leader.
Those that agree with it are described by the few shingles in which they differ
from it, and that is enough to compare them with each other exactly: a task
takes all such documents of one leader, or two blocks of them, and returns what
hangs together, not the pairs. Only documents unlike their leader are then
compared pair by pair, on their full sets. Documents with equal sets are one
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, stored
from tillroll.llm.words import NOT_SPACE, Words, mix, slices, split_words

SHINGLE = 5
#: Coordinates of a signature and how many of them two linked documents have in common at least. At an overlap of
#: exactly 0.75 fewer than one pair in 100,000 has less; at 0.8 fewer than one in ten million.
COORDINATES = 32
MATCHES = 13
#: Least overlap of linked documents, in percent of the union.
OVERLAP = 75
#: Documents of one leader that are compared with as many others in a task.
BLOCK = 1024
#: Rows of a few numbers that may be sent to every executor; larger tables are joined by shuffling.
SENT_ROWS = 2_000_000

_ROUNDS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def shingle_sets(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Per text where its distinct shingles begin, then their number; and their hashes, ascending within a text.

    A text of fewer words than a shingle has one, of all its words.
    """
    at, h = words.windows(size)
    text = words.text_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.array([_whole(words.hash[words.first[t] : words.first[t + 1]]) for t in short], np.uint64)
        text, h = np.concatenate([text, short]), np.concatenate([h, whole])
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return np.searchsorted(text[new], np.arange(len(words.first))), h[new]


def _whole(h: np.ndarray) -> np.uint64:
    out = np.array([len(h)], np.uint64)
    for x in h:
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + x)
    return out[0]


def sketch(docs: DataFrame, size: int = SHINGLE, coordinates: int = COORDINATES) -> DataFrame:
    """``doc_id, tie, n_shingles, node, posts``: a document's set as one hash, and its signature as posting keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, h = shingle_sets(split_words(batch.column("text"), NOT_SPACE, lower=True), size)
            n = np.diff(first)
            full = np.flatnonzero(n)
            posts, node = np.zeros((len(full), coordinates), np.uint64), np.zeros(len(n), np.uint64)
            if len(full):
                starts = first[full]
                node[full] = mix(np.add.reduceat(mix(h), starts) ^ n[full].astype(np.uint64))
                for k in range(coordinates):
                    least = np.minimum.reduceat((h ^ _ROUNDS[k]) * _ROUNDS[k + 128], starts)
                    posts[:, k] = mix(least + np.uint64(k))
            offsets = np.concatenate([[0], np.cumsum((n > 0) * coordinates)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tie"), pa.array(n.astype(np.int64)), pa.array(node.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(posts.ravel().view(np.int64)))],
                ["doc_id", "tie", "n_shingles", "node", "posts"])

    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("tie"), "text").mapInArrow(
        run, "doc_id long, tie int, n_shingles long, node long, posts array<long>")


def _agreeing(pairs: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """The pairs (``a, b``) whose signatures agree in enough coordinates."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("posts").alias(f"posts_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.size(F.array_intersect("posts_a", "posts_b")) >= matches).select("a", "b")


def _sized(df: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, marked to be sent to the executors if it is small enough."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def _compared(pairs: DataFrame, sets: DataFrame, overlap: int) -> DataFrame:
    """Each pair (``a, b``) with the sizes of its full sets, the hashes that only one has, and whether it is linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, differing = [], [], []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                n_a.append(len(a))
                n_b.append(len(b))
                differing.append(np.setxor1d(a, b, assume_unique=True))
            apart, both = np.array([len(x) for x in differing], np.int64), np.array(n_a, np.int64) + np.array(n_b, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                 pa.array([x.tobytes() for x in differing], pa.binary()), pa.array(100 * (both - apart) >= overlap * (both + apart))],
                ["a", "b", "n_a", "n_b", "differing", "linked"])

    side = lambda name: sets.select(F.col("node").alias(name), F.col("set").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(
        compare, "a long, b long, n_a long, n_b long, differing binary, linked boolean")


def connected(sizes: np.ndarray, differing: list[np.ndarray], overlap: int) -> np.ndarray:
    """For sets given by how they differ from one other set, the first one that each is connected with.

    What two of them don't share is what only one of the two differences has.
    """
    m = len(sizes)
    own = np.repeat(np.arange(m), [len(x) for x in differing])
    _, column, count = np.unique(np.concatenate(differing), return_inverse=True, return_counts=True)
    common = np.zeros((m, m), np.float32)
    several = count[column] > 1
    own, column = own[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    for k in range(0, int(column.max(initial=-1)) + 1, 1024):
        a, b = np.searchsorted(column, [k, k + 1024])
        has = np.zeros((m, 1024), np.float32)
        has[own[a:b], column[a:b] - k] = 1
        common += has @ has.T
    n = np.array([len(x) for x in differing], np.float32)
    apart, both = n[:, None] + n - 2 * common, (sizes[:, None] + sizes).astype(np.float32)
    linked = 100 * (both - apart) >= overlap * (both + apart)
    label = np.arange(m)
    while True:
        new = np.minimum(label, np.where(linked, label, m).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _around_leaders(stars: DataFrame, overlap: int) -> DataFrame:
    """Links (``a, b``) that connect all documents around one leader that are connected there."""
    members = stars.select(F.col("a").alias("leader"), F.col("b").alias("node"), F.col("n_b").alias("n"), "differing")
    leaders = stars.groupBy(F.col("a").alias("leader")).agg(F.count("*").alias("m"), F.first("n_a").alias("n")).where("m > 1")
    every = members.union(leaders.select("leader", F.col("leader").alias("node"), "n", F.lit(b"").alias("differing")))
    blocks = F.ceil((F.col("m") + 1) / BLOCK).cast("int")
    every = every.join(leaders.select("leader", blocks.alias("blocks")), "leader").withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))
    every = every.withColumn("other", F.explode(other)).select(
        "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "n", "differing")

    def connect(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        differing = [np.frombuffer(x, np.uint64) for x in table.column("differing").to_pylist()]
        label = connected(table.column("n").to_numpy(), differing, overlap)
        at = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": node[label[at]], "b": node[at]})

    return every.groupBy("leader", "low", "high").applyInArrow(connect, "a long, b long").union(stars.where("linked").select("a", "b"))


def _sets(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Full sets of the nodes in the pairs, each from one document."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id", "tie"), "node")
    wanted = _sized(stored(wanted.select("node", F.col("doc_id").alias("id"), F.col("tie").alias("text_tie"))))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.hash("text") == F.col("text_tie"))).select("node", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, h = shingle_sets(split_words(batch.column("text"), NOT_SPACE, lower=True), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([h[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["node", "set"])

    return texts.mapInArrow(run, "node long, set binary")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in the links (``a, b``): the smallest node that it is connected with.

    In every round a node takes the smallest label among its neighbours' and then that label's own label, so chains
    shorten by more than half; it ends when no label changes.
    """
    edges = stored(links.union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        new = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        new = stored(new.join(jump, "label").select("node", "old", F.least("label", "next").alias("component")))
        labels = new.select("node", "component")
        if new.where("component < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, size: int = SHINGLE, coordinates: int = COORDINATES, matches: int = MATCHES,
                    overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, tie, n_shingles, component_id, component_tie`` for every document (``doc_id, text``).

    Linked documents are in one component, and ``component_id`` is its smallest id. ``tie`` is a hash of the text that
    tells apart documents with one id, which are not linked for that; ``component_tie`` is that of the smallest id. Words end at ASCII white space and count in lower case. A null or empty text
    has no shingles and is alone.
    """
    bound_batches(docs.sparkSession)
    sketches = stored(sketch(docs, size, coordinates))
    nodes = stored(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "tie")).alias("doc"), F.first("posts").alias("posts")).select("node", "doc.doc_id", "doc.tie", "posts"))

    posts = nodes.select("node", F.explode("posts").alias("key"))
    lists = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = posts.join(lists, "key").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("shared"))
    # Postings of a single document come first in order of frequency; they use up their part of the prefix.
    prefix = F.size("shared") - (matches - 1)
    company = F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x.n)
    postings = stored(shared.where(prefix > 0).select(
        "node", company.alias("company"), F.explode(F.slice("shared", F.lit(1), prefix)).alias("p")).select("node", "company", "p.key"))
    # The document that shares most with others is the least changed of its copies and the best to compare them with.
    leaders = postings.groupBy("key").agg(F.max(F.struct("company", "node")).alias("leader"))
    postings = stored(postings.join(leaders, "key").select("key", "node", F.col("leader.node").alias("leader")))

    pairs = postings.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    pairs = stored(_agreeing(pairs, nodes, matches))
    stars = stored(_compared(pairs, stored(_sets(docs, nodes, pairs, size)), overlap))
    links = stored(_around_leaders(stars, overlap))

    near = pairs.select(F.col("a").alias("leader"), F.col("b").alias("node"), F.lit(True).alias("near"))
    # Each pair is looked at under the first of the postings that both are kept under.
    described = postings.groupBy("node").agg(F.collect_list("key").alias("keys")).join(nodes.select("node", "posts"), "node")
    places = stored(postings.join(near, ["leader", "node"], "left").join(described, "node").select(
        "key", "node", "keys", "posts", F.coalesce("near", F.col("node") == F.col("leader")).alias("near")))
    far = places.where("not near").select("key", F.col("node").alias("far"), F.col("keys").alias("far_keys"), F.col("posts").alias("far_posts"))
    rest = far.join(places, "key").where(
        (F.col("far") != F.col("node")) & (F.size(F.array_intersect("posts", "far_posts")) >= matches)
        & (F.array_min(F.array_intersect("keys", "far_keys")) == F.col("key")))
    rest = stored(rest.select(F.least("far", "node").alias("a"), F.greatest("far", "node").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    more = _compared(rest, stored(_sets(docs, nodes, rest, size)), overlap).where("linked").select("a", "b")

    found = components(links.union(more))
    joined = nodes.select("node", F.struct("doc_id", "tie").alias("doc")).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("doc").alias("least"))
    member = joined.join(least, "component").select("node", F.col("least.doc_id").alias("component_id"), F.col("least.tie").alias("component_tie"))
    return sketches.join(member, "node", "left").select(
        "doc_id", "tie", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_tie", "tie").alias("component_tie"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their component, one row of each component; all columns stay.

    Documents without words are all kept, but repeated rows of one only once.
    """
    own = (F.col("doc_id").eqNullSafe(F.col("component_id"))) & (F.col("tie") == F.col("component_tie"))
    kept = near_duplicates(docs).where(own).select(F.col("doc_id").alias("_id"), F.col("tie").alias("_tie")).distinct()
    joined = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.hash("text") == F.col("_tie")))
    copy = F.row_number().over(Window.partitionBy("_id", "_tie").orderBy("_id"))
    return joined.withColumn("_copy", copy).where("_copy = 1").select(docs.columns)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the size of its set, its group's smallest id, and whether it is the one of its group to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
