"""What each stage of the corpus pipeline drops and keeps, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string, n_removed string, good_score string, own_0 string"


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", f"s{(doc_id or 0) % 3}", len(text or ""), "own hits", "own count", "own score", "own"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices([f"word{k}" for k in range(400)], k=n)) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(12)
    good = {k: prose(rng, 60) for k in range(40)}
    passage = prose(rng, 30)
    near = good[3].split()
    near[20] = "changed"
    odd = {100: None, 101: "", 102: " \n "}
    return good | {50: good[2], 51: " ".join(near), 52: f"{prose(rng, 40)} {passage}", 53: f"{passage} {prose(rng, 40)}"} | odd


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = f"file:{tmp_path_factory.mktemp('corpus')}"
    junk = {200 + k: "BUY NOW!!! $$$ click $$$ !!!\n" * 4 for k in range(20)}
    rows = [row(k, text) for k, text in (texts | junk).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 200), int(k >= 200)) for k in [*range(0, 40), *range(200, 215)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(texts[7].split()[10:35])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept_by(spark, folder: str, stage, rows: list[tuple]) -> dict:
    docs = spark.createDataFrame(rows, SCHEMA)
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns and left.dtypes == docs.dtypes
    left = left.collect()
    assert all((r.hits, r.n_removed, r.good_score, r.own_0) == ("own hits", "own count", "own score", "own") for r in left)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return {r.doc_id: r.text for r in left}


def test_junk_goes(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    left = kept_by(spark, folder, corpus_pipeline.keep_good, rows)
    assert set(range(40)) <= set(left) and not any(200 <= k for k in left)


def test_one_of_each_group_stays(spark, folder, texts):
    rows = [row(k, text) for k, text in texts.items()]
    left = kept_by(spark, folder, corpus_pipeline.drop_near_copies, [*rows, rows[0]])
    assert set(left) == set(texts) - {50, 51}


def test_shared_passages_are_cut_once(spark, folder, texts):
    rows = [row(k, text) for k, text in texts.items() if k not in (50, 51)]
    left = kept_by(spark, folder, corpus_pipeline.cut_shared_passages, [*rows, row(60, texts[5])])
    assert set(left) == {r[0] for r in rows}
    assert left[52] == texts[52] and left[53] == " ".join(texts[53].split()[30:])


def test_benchmark_passages_go(spark, folder, texts):
    left = kept_by(spark, folder, corpus_pipeline.drop_benchmark_passages, [row(k, text) for k, text in texts.items()])
    assert set(left) == set(texts) - {7}


def test_all_stages(spark, folder, texts):
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(texts) - {7, 50, 51, 100, 101, 102}
    assert len({r.doc_id for r in mixed}) > 30 and all(r.text for r in mixed)
