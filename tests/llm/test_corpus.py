"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import (
    chat, decontamination, language_model, licences, line_quality, line_rules, mixing, near_dedup, substring_dedup, token_counts)

SCHEMA = "doc_id long, text string, source string, lang string, n_words string, quality string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def made_up_rows() -> list[tuple]:
    """Random words with copies, near copies, shared passages, repeats and odd rows; two columns clash with results."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)] + ["the", "Of", "é", "naïve"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(30), text(120)
    texts = [text(rng.randint(1, 80)) for _ in range(30)]
    texts += [f"{text(15)} {passage} {text(9)}" for _ in range(4)] + [base, base, base.upper()]
    for k in range(4):
        changed = base.split()
        changed[7 * k + 3] = f"other{k}"
        texts.append(" ".join(changed))
    texts += [None, "", " \n ", "a", "a b\n\ta b", "one two three", "long " * 40_000 + passage, "x\r\ny z"]
    rows = [(k, t, None if k % 7 == 3 else f"s{k % 4}", "en", "clash", "clash") for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (5, text(20), "s1", None, None, None), (None, passage, "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def test_shared_passages_are_those_of_smaller_ids(docs, nothing):
    least: dict[tuple, float] = {}
    rows = made_up_rows()
    for doc_id, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            least[key] = min(least.get(key, float("inf")), order(doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if least[tuple(w[k : k + 13])] < order(doc_id):
                gone |= set(range(k, k + 13))
        expected.append((order(doc_id), len(w), len(gone), tuple(x for k, x in enumerate(w) if k not in gone)))
    got = substring_dedup.remove_shared(docs)
    assert got.columns == ["doc_id", "text", "source", "lang", "quality", "n_words", "n_removed"]
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, tuple(words(r.text))) for r in got.collect()) == sorted(expected)
    assert substring_dedup.remove_shared(nothing).count() == 0


def brute_components(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(order(r[0]) for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((order(r[0]), len(s), least[g]) for r, s, g in zip(rows, sets, group))


def test_near_duplicates_form_connected_groups(docs, nothing, monkeypatch):
    rows = [r for r in made_up_rows() if r[0] is not None]
    own = docs.where("doc_id is not null")
    expected = brute_components(rows)
    for block in (near_dedup.BLOCK, 3):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        got = near_dedup.near_duplicates(own).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    kept = near_dedup.one_of_each(own)
    assert kept.columns == own.columns
    assert Counter(r.doc_id for r in kept.collect())[3] == 1
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in near_dedup.components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_benchmark_windows(spark, docs, nothing):
    texts = [t for _, t, *_ in made_up_rows()]
    items = [(1, texts[33]), (2, texts[2]), (3, "naïve w7"), (4, None), (5, ""), (None, texts[4]), (6, texts[33])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    expected = []
    for doc_id, text, *_ in made_up_rows():
        w, hit, found = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            size = min(10, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for at in range(len(w) - size + 1):
                    if w[at : at + size] == own[k : k + size]:
                        hit |= set(range(at, at + size))
                        found |= {str(item)} - {"None"}
        expected.append((order(doc_id), len(w), len(hit), tuple(sorted(found))))
    for block in (10**6, 40):
        got = decontamination.find_items(docs, benchmark, block_words=block).collect()
        assert sorted((order(r.doc_id), r.n_words, sum(h.end_word - h.first_word for h in r.hits), tuple(sorted(r["items"]))) for r in got) == sorted(expected)
    assert decontamination.find_items(nothing, benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_mix_meets_targets_and_limits(docs, nothing):
    mixed = mixing.mix(docs, block_words=16, shard_blocks=8)
    sizes: Counter = Counter()
    for _, text, source, *_ in made_up_rows():
        sizes[source] += len(words(text))
    taken = {r.source: r.n for r in mixed.pieces.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    for r in mixed.sources.collect():
        assert r.source_size == sizes[r.source] and abs(taken.get(r.source, 0) - r.target) <= 1
    size = {(r.source, r.offset): r["size"] for r in mixed.documents.collect() if r["size"]}
    by_document = mixed.pieces.groupBy("source", "offset").agg(F.sum("n_words").alias("n")).collect()
    assert all(r.n <= 3 * size[r.source, r.offset] for r in by_document)
    texts = {(r[0], tuple(words(r[1]))) for r in made_up_rows()}
    for r in mixing.with_text(mixed.pieces, docs).where("doc_id < 20").collect():
        assert any(i == r.doc_id and list(w[r.first_word : r.first_word + r.n_words]) == words(r.text) for i, w in texts)
    again = mixing.mix(docs.repartition(5), block_words=16, shard_blocks=8)
    assert sorted(map(str, again.pieces.collect())) == sorted(map(str, mixed.pieces.collect()))
    assert mixing.mix(nothing).pieces.count() == 0


def test_targets_share_out_what_full_sources_cannot_take():
    out = mixing.targets([10, 1000, 1000], [5, 2, 1])
    assert out[0] == 30 and np.isclose(out.sum(), 2010) and np.isclose(out[1], 2 * out[2])


def test_shards_are_dealt_alike_by_any_task():
    slots = np.array([1000, 0, 37, 5000])
    whole = list(mixing.deal(slots, 11, 0, 11, 17))
    parts = [x for first in range(0, 11, 4) for x in mixing.deal(slots, 11, first, min(first + 4, 11), 17)]
    assert str(whole) == str(parts)
    assert (sum(own for _, _, own in whole) == slots).all()
    placed = np.zeros_like(slots)
    for _, before, own in whole:
        assert (before == placed).all() and abs(own[3] - 5000 / 11) < 120
        placed += own


def test_permutation_is_one():
    for n in (1, 2, 3, 5, 64, 1000):
        index = np.arange(n)
        assert sorted(mixing.permuted(index, np.full(n, n), np.full(n, 9))) == list(index)


def test_rules_count_as_defined(docs, nothing):
    expected = []
    for doc_id, text, *_ in made_up_rows():
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(8)}
        expected.append((order(doc_id), len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again)))
    got = line_rules.clean_lines(docs)
    assert sorted((order(r.doc_id), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got.collect()) == sorted(expected)
    assert line_rules.clean_lines(nothing).count() == 0
    menu = "Home | News | About | Contact\n" * 3 + "READ MORE OF THIS NOW PLEASE EVERYONE\n" + "A calm sentence of plain words. " * 2
    row = got.sparkSession.createDataFrame([(1, menu)], "doc_id long, text string")
    assert line_rules.clean_lines(row).first().clean_text.startswith("A calm sentence")


def test_lines_end_like_sentences(spark):
    # Texts made up for the test.
    fragments = "\n".join(f"plain item{k} without end{k}" for k in range(8))
    sentences = [f"Sentence number {k} has some calm and plain words{end}" for k, end in enumerate([".", "!", "?”", ".) ", "。", "…\r"])]
    headed = "\n".join(f"Heading {k}\n{line}" for k, line in enumerate(sentences))
    rows = spark.createDataFrame([(1, fragments), (2, headed)], "doc_id long, text string")
    got = {r.doc_id: (r.kept, r.clean_text) for r in line_rules.clean_lines(rows).collect()}
    assert got == {1: (False, ""), 2: (True, "\n".join(sentences))}


def test_a_mention_is_no_boilerplate(spark):
    # Texts made up for the test.
    prose = " ".join(f"Sentence {k} has calm and plain words." for k in range(90))
    notice = "We value your privacy; read our cookie policy or accept all cookies."
    rows = [(1, f"{prose} It also mentions JavaScript once."), (2, notice + f" {'x' * 5} y" * 4 + "."), (3, f"{prose}\n{notice}")]
    got = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].clean_text == rows[0][1]
    assert not got[2].kept and got[3].clean_text == prose and got[3].kept


def test_kept_lines_and_documents_equal_plain_rules(docs):
    def passes(line: str) -> bool:
        chars = len(re.sub(r"\s+", "", line))
        furniture = len(line) - len(re.sub(line_rules.BOILERPLATE, "", line))
        return bool(re.search(line_rules.SENTENCE_END, line)) and not (
            len(re.findall(line_rules.SYMBOLS, line)) > 0.1 * chars or len(re.findall(line_rules.NAVIGATION, line)) >= 3
            or furniture > 0 and furniture >= 0.15 * len(line) or chars >= 20 and line == line.upper() != line.lower())

    rng = random.Random(9)
    pieces = ["Some calm words", "accept cookies", "READ MORE", "a | b | c | d |", "###", "javascript", "and so on"]
    texts = ["\n".join(" ".join(rng.choices(pieces, k=rng.randint(1, 6))) + rng.choice([".", "", "!"]) for _ in range(rng.randint(1, 9))) for _ in range(200)]
    got = line_rules.clean_lines(docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r.kept for r in got}) == 2
    for r in got:
        w, text = words(r.text), r.text
        clean = "\n".join(x for x in dict.fromkeys(text.split("\n")) if words(x) and passes(x))
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = len({k + j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(8)})
        failed = len(w) < 20 or 100 * again > 30 * len(w)
        assert (r.n_symbols, r.base_failed, r.clean_text) == (len(re.findall(r"[#*$%&|<>]", text)), failed, clean)
        assert r.kept == (not failed and sum(map(len, words(clean))) >= 0.5 * sum(map(len, w)))


def test_notices_are_found_with_edits(spark, nothing):
    rows = [(1, "Under the MIT License, under the MIT-license"), (2, "licensed undr the mit licence here"), (3, "apache license, version 2.0"),
            (4, "under the isc license"), (5, None), (6, ""), (7, "xcc by nc"), (8, "CC BY-NC cc by nc")]
    got = {r.doc_id: [(n.licence, n.first_word, n.edits) for n in r.notices] for r in licences.find_notices(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == [("mit", 0, 0), ("mit", 4, 0)]
    assert got[2] == [("mit", 1, 2)]
    assert got[3] == [("apache-2", 0, 0)] and got[8] == [("cc-by-nc", 0, 0), ("cc-by-nc", 3, 0)]
    assert not (got[4] or got[5] or got[6] or got[7])
    assert licences.find_notices(nothing).count() == 0
    many = " so undr the mit license, or under the mit license," * 5000
    found = licences.find_notices(spark.createDataFrame([(1, many)], "doc_id long, text string")).first().notices
    assert [(n.first_word, n.n_words, n.edits) for n in found] == [
        place for k in range(5000) for place in ((10 * k + 1, 4, 1), (10 * k + 6, 4, 0))]


def test_token_counts_equal_the_library(docs, nothing, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.Counter(path)
    rng = random.Random(3)
    signs = "abcdefghij thelyer' 's't're012ÀéÉñßΣσςİ̀ \x1c\x85中文!!?.,😀\n\t"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(2000)] + ["", "a<|endoftext|>b <|start", "ΑΣ ΌΣΟΣ."]
    expected = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [counter.tokens(t) for t in texts] == expected
    monkeypatch.setattr(token_counts, "STRETCH", 7)
    assert [counter.tokens(t) for t in texts] == expected
    got = token_counts.count_tokens(docs, path)
    assert all(r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in got.collect())
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_language_model_is_a_distribution(docs, nothing):
    model = language_model.train(docs)
    counts = Counter(w for _, t, *_ in made_up_rows() for w in [*words(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), "\n"])
    assert (model.words, model.distinct) == (sum(counts.values()), len(counts))
    known = np.concatenate([model.table("word_table", k)[0] for k in range(model.blocks) if model.table("word_table", k)])
    known = known[known != language_model.BEGIN]
    for before in (language_model.BEGIN, known[0], known[50], np.uint64(1)):
        _, p = model.probability(np.append(known, np.uint64(5)), np.full(len(known) + 1, before))
        assert abs(p.sum() - 1) < 1e-9 and (p > 0).all()
    scored = language_model.score(docs, model).agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]
    assert language_model.score(nothing, model).count() == 0
    assert language_model.score(docs, language_model.train(nothing)).where("isnan(score)").isEmpty()


def test_counts_beyond_32_bits():
    row = language_model._row(0, "words", np.array([7], np.uint64).tobytes(), np.array([3 * 10**9]).tobytes())
    table, totals = language_model._merge_words(iter([row, row]))
    data = table.column("a")[0].as_py()
    assert np.frombuffer(data, np.uint64)[:2].tolist() == [7, 6 * 10**9]
    assert np.frombuffer(totals.column("b")[0].as_py(), np.int64).tolist() == [6 * 10**9, 1]


def test_a_pair_seen_once_scores_above_one_never_seen(spark):
    # Texts made up for the test; the four second words are equally common.
    seen = ["red apple", "red pear", "green plum", "green grape"]
    model = language_model.train(spark.createDataFrame([(t,) for t in seen], "text string"))
    scored = language_model.score(spark.createDataFrame([(t,) for t in ["red apple", "red plum"]], "text string"), model)
    score = {r.text: r.score for r in scored.collect()}
    assert score["red apple"] > score["red plum"] + 0.1


def test_words_that_pairs_cannot_tell_apart_share_them():
    # Two made-up words whose hashes differ in their lowest bits alone; each is followed by something three times.
    alike, other = np.array([7 << 24, (7 << 24) + 1], np.uint64), np.array([9 << 24], np.uint64)
    sent = [language_model._row(0, "words", np.append(alike, other).tobytes(), np.array([1, 2, 4]).tobytes()),
            language_model._row(0, "first", language_model._five(alike[:1]), np.array([3, 0, 0]).tobytes()),
            language_model._row(0, "second", language_model._five(alike[:1]), np.array([2]).tobytes())]
    table, totals = language_model._merge_words(iter(sent))
    columns = np.frombuffer(table.column("a")[0].as_py(), np.uint64).reshape(-1, 3)[1:].tolist()
    assert columns == [[1, 2, 4], [2, 2, 0], [3, 3, 0], [0, 0, 0], [0, 0, 0], [3, 3, 4]]
    assert np.frombuffer(totals.column("c")[0].as_py(), np.int64).tolist() == [2]


def test_one_repetitive_text_does_not_rule_out_other_pairs(spark):
    # Texts made up for the test.
    texts = [("red apple " * 5000,), ("green pear",), ("blue plum",)]
    model = language_model.train(spark.createDataFrame(texts, "text string"))
    got = language_model.score(spark.createDataFrame([("red pear red plum red sky",)], "text string"), model).first()
    assert got.score > got.base_score - 0.7 * got.n_tokens


def test_quality_model_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held = line_quality.quality_report(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["label"]).mean() > 0.95


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    chain = line_quality.Chain(rng.standard_normal(3), 0.3, np.array([0.7, -0.4]), np.zeros(0, np.uint64))
    features = rng.standard_normal((5, 3))
    good = line_quality._sigmoid(sum(chain.passes(np.array([0, 5]), features)))
    weight = np.zeros(2)
    for k in range(5):
        weight[:] = 0
        for labels in itertools.product((0, 1), repeat=5):
            own = sum(y * (x @ chain.weights + chain.bias) for x, y in zip(features, labels))
            weight[labels[k]] += np.exp(own + sum(chain.stay[a] for a, b in zip(labels, labels[1:]) if a == b))
        assert abs(good[k] - weight[1] / weight.sum()) < 1e-12


def test_long_documents_teach_by_a_bounded_part():
    lines = np.arange(100_000).reshape(-1, 1)
    some = line_quality.fitted_lines(lines)
    assert len(some) == line_quality.FITTED_LINES and some[0] == 0 and some[-1] == 99_999
    assert line_quality.fitted_lines(lines[:500]) is not None and len(line_quality.fitted_lines(lines[:500])) == 500


def test_quality_without_labels_or_text(docs, nothing):
    labels = docs.select("doc_id", F.lit(1).alias("good"))
    assert line_quality.fit(docs, labels) is None
    assert {r.quality for r in line_quality.score(docs, quality=None).collect()} == {0.5}
    chain = line_quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("good")))
    assert line_quality.score(docs, quality=chain).where("not quality between 0 and 1").isEmpty()
    assert line_quality.score(nothing, quality=chain).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "ann", "hi <|end|>"), (1, 1, "bob", "hello"), (1, 2, "ann", None), (1, 2, "ann", None), (1, 3, None, "who?"), (2, 0, None, "alone")]
    rows += [(None, 0, "eve", f"text {k}") for k in range(200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.perspectives(turns).collect()
    one = {r.speaker: [r.text[m.start : m.end] for m in r.masks] for r in got if r.conv_id == 1}
    assert one == {"ann": ["hi < |end|>", ""], "bob": ["hello"]}
    assert not [r for r in got if r.conv_id == 2]
    lone = [r for r in got if r.conv_id is None]
    assert len(lone) > 1 and sum(r.n_turns for r in lone) == 200
    assert chat.perspectives(turns.limit(0)).count() == 0
    assert isinstance(chat.perspectives(turns).schema["masks"].dataType, T.ArrayType)


def test_long_dialogues_stay_whole(spark):
    # Chat turns made up for the test; some share a number.
    rows = [(1, k // 3, f"s{k % 3}", f"text {k:04}") for k in range(600)]
    got = chat.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7)).collect()
    assert sorted((r.speaker, r.part, r.n_turns) for r in got) == [("s0", 0, 600), ("s1", 0, 600), ("s2", 0, 600)]
    for r in got:
        assert re.findall(r"text \d+", r.text) == [text for *_, text in rows]
        assert [r.text[m.start : m.end] for m in r.masks] == [text for _, _, role, text in rows if role == r.speaker]


def test_silent_speakers_get_every_part(spark):
    # Chat turns made up for the test.
    rows = [(1, k, "cyd" if k == 66 else "ann", f"text {k}") for k in range(70)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.perspectives(turns, part_turns=64).collect()
    for speaker in ("ann", "cyd"):
        own = sorted((r for r in got if r.speaker == speaker), key=lambda r: r.part)
        assert [r.n_turns for r in own] == [64, 6]
        assert re.findall(r"text \d+", "".join(r.text for r in own)) == [text for *_, text in rows]
        assert [r.text[m.start : m.end] for r in own for m in r.masks] == [text for _, _, role, text in rows if role == speaker]
