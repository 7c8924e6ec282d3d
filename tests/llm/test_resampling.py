"""Importance resampling against a plain version, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import resampling

SCHEMA = "doc_id long, text string, rank string, weight string, source string"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % resampling.BUCKETS


def test_draws_the_documents_a_plain_version_draws(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices(["Éa", "The", "x1", "naïve", *(f"w{k}" for k in range(90))], k=n))
    texts = [text(rng.randint(10, 60)) for _ in range(300)] + [None, "", "...", "long " * 30_000, "x" * 50_000]
    rows = [(k, t, "clash", "clash", "s") for k, t in enumerate(texts)]
    target = [text(40).replace("w1", "w2"), None]
    own, wanted = (Counter(bucket(w) for t in x for w in split(t)) for x in (texts, target))
    gain = lambda k: math.floor(1000 * math.log(
        (wanted[k] + 1) * (own.total() + 10000) / ((own[k] + 1) * (wanted.total() + 10000))))
    expected = []
    for doc_id, t, *_ in rows:
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in split(t))
        expected.append((doc_id, len(split(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[: len(order) // 10], 1)}
    weighed = resampling.weigh(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"))
    got = resampling.draw(weighed)
    assert got.columns == ["doc_id", "text", "source", "n_features", "weight", "score", "rank"]
    assert {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == {(*r, rank.get(r[0])) for r in expected}


@pytest.mark.parametrize("scores", [[5] * 40, list(range(40)), [3] * 20 + [7] * 15 + [9] * 5, [-(10**12), 10**12] * 20])
def test_ties_go_to_smaller_ids(spark, scores):
    rows = [(k, 20, s) for k, s in enumerate(scores)] + [(99, 19, 10**15)]
    got = resampling.draw(spark.createDataFrame(rows, "doc_id long, n_features long, score long").repartition(6), percent=30)
    expected = sorted(rows[:-1], key=lambda r: (-r[2], r[0]))[:12]
    taken = sorted((r for r in got.collect() if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in taken] == list(range(1, 13)) and [r.doc_id for r in taken] == [r[0] for r in expected]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, 20, 5)] * 30 + [(None, 20, 5)] * 10
    got = resampling.draw(spark.createDataFrame(rows, "doc_id long, n_features long, score long"), percent=50).collect()
    assert len(got) == 40 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 21))
    assert all(r["rank"] and r["rank"] <= 10 for r in got if r.doc_id is None)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", None, None, None), (None, "a", None, None, None)], SCHEMA)
    assert resampling.draw(resampling.weigh(nothing, some)).count() == 0
    assert resampling.draw(resampling.weigh(some, nothing)).where(F.col("score").isNull() | F.col("rank").isNotNull()).count() == 0


def test_gains_are_rounded_down():
    assert resampling.bucket_gains(np.array([1, 0]), np.array([0, 1])).tolist() == [-694, 693]
