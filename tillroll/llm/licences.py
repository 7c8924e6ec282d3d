"""Licence notices in texts, found with a bounded number of typing errors.

A notice that may differ in k characters is cut into k + 1 pieces; whatever
the k edits are, one piece stands unchanged. Exact searches for the pieces
give a few candidate places, and only there a regular expression with an edit
bound checks the whole notice.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with
from tillroll.llm.words import LETTERS_DIGITS, slices, with_columns

#: Short notices, as lower-case words with one space between them, and the licence each names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
}
#: Notices whose exact places count on their own.
BASE = ("under the mit license", "apache license version 2", "cc by nc")
#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 10

FOUND = "n_words long, notices array<struct<notice:string,licence:string,first_word:long,n_words:long,edits:long>>"
_FOUND_TYPE = pa.list_(pa.struct([
    ("notice", pa.string()), ("licence", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
    ("edits", pa.int64())]))

_LOWER_WORDS = bytes((b | 0x20 if 0x41 <= b <= 0x5A else b) if LETTERS_DIGITS[b] else 0x20 for b in range(256))


@lru_cache(maxsize=None)
def _compiled(notice: bytes, edits: int) -> tuple[list[tuple[int, bytes]], regex.Pattern]:
    cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
    pattern = rb"(?b)(?<= )(?:" + regex.escape(notice, special_only=True) + rb"){e<=%d}(?= )" % edits
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])], regex.compile(pattern)


def find_notice(words: bytes, notice: bytes, edits: int) -> list[tuple[int, int, int]]:
    """Start, end and edits of each place of the notice; ``words`` has a space before, between and after its words.

    Every exact place is reported, also where places overlap; an inexact one only where it overlaps no other.
    """
    pieces, pattern = _compiled(notice, edits)
    starts = set()
    for offset, piece in pieces:
        at = words.find(piece)
        while at >= 0:
            starts.add(at - offset)
            at = words.find(piece, at + 1)
    found = [(s, s + len(notice), 0) for s in sorted(starts) if s > 0 and words[s - 1 : s + len(notice) + 1] == b" %s " % notice]
    exact = {s for s, _, _ in found}
    for s in sorted(starts - exact) if edits else ():
        match = pattern.search(words, max(0, s - edits - 1), s + len(notice) + edits + 1)
        if match:
            place = (match.start(), match.end(), sum(match.fuzzy_counts))
            k = bisect(found, place)
            if (k == 0 or found[k - 1][1] <= place[0]) and (k == len(found) or place[1] <= found[k][0]):
                insort(found, place)
    return found


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Adds ``n_words`` and ``notices`` to documents: every notice's place, length in words and number of edits.

    Texts count as lower-case words of letters, digits and characters beyond ASCII. A null or empty text has none.
    Other columns stay; ones named like the two are replaced.
    """
    bound_batches(docs.sparkSession)
    wanted = [(n.encode(), n, licence, len(n) // chars_per_edit) for n, licence in notices.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, rows = [], []
            for text in batch.column("text").to_pylist():
                split = (text or "").encode().translate(_LOWER_WORDS).split()
                words = b" %s " % b" ".join(split)
                counts.append(len(split))
                found = [(name, licence, place) for notice, name, licence, most in wanted for place in find_notice(words, notice, most)]
                spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20) if found else None
                rows.append([
                    {"notice": name, "licence": licence, "first_word": int(first) - 1, "n_words": int(until - first) + 1, "edits": edits}
                    for name, licence, (a, b, edits) in found for first, until in [np.searchsorted(spaces, [a, b])]])
            yield with_columns(batch, {"n_words": pa.array(counts, pa.int64()), "notices": pa.array(rows, _FOUND_TYPE)})

    return docs.mapInArrow(scan, schema_with(docs, FOUND))


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: exact places of the base notices, their licences, and all licences found with or without edits.

    ``score`` is how much of the best-matching notice stands unchanged, 0 without any.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    base = F.filter("notices", lambda x: x.notice.isin(*BASE) & (x.edits == 0))
    starts = F.transform("base", lambda x: x.first_word)
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x.licence))), ",")
    return find_notices(docs).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names("base").alias("base_labels"), names("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: 1 - x.edits / F.length(x.notice))), F.lit(0.0)).alias("score"))
