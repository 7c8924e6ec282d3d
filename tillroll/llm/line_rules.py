"""Rule-based cleaning of documents, lines first, in built-in Spark expressions.

Every line is judged on its own: does it end like a sentence, is it a menu of
links, is it a known phrase of web page furniture, does it repeat. Lines that
fail are removed; a document that loses too many of its words with them is
rejected. Counts over the whole text decide first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fewest words of a document.
LEAST_WORDS = 20
#: Words of the window whose repetition counts, and the largest share of words in repeated windows, in percent.
REPEAT_WINDOW = 8
MOST_REPEATED = 30
#: Largest share of its characters that a document may lose with failed lines.
MOST_LOST = 0.5
#: Largest share of symbols among a line's characters other than white space.
MOST_SYMBOLS = 0.1
#: A line of at least so many letters in capitals only fails.
LEAST_CAPITALS = 20

WORD = r"[^ \t-\r]+"
#: The end of a sentence at a line's end, closing quotes and brackets included.
SENTENCE_END = r"[.!?…。！？｡؟۔।][\"'”’»“)\]」』）]*\s*$"
SYMBOLS = r"[#*$%&|<>]"
#: Separators that menus put between links; a line with three or more is navigation.
NAVIGATION = r"\s[|»›·•>]\s"
#: Phrases of cookie notices, link lists and page footers.
#: A line fails if they make up at least MOST_BOILERPLATE of its characters, not if it only mentions one.
MOST_BOILERPLATE = 0.15
BOILERPLATE = (
    r"(?i)\b(cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)|all rights reserved|"
    r"sign up for our newsletter|click here|read more|share on (facebook|twitter)|lorem ipsum|javascript)\b"
)


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many of the words lie in runs of ``size`` words that stand twice or more among them.

    Texts without a repeated run, most of them, need no more than one pass over the runs' hashes.
    """
    hashes = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda k: F.xxhash64(F.slice(words, k, size)))).otherwise(
        F.array().cast("array<bigint>"))

    def covered(runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours; sorted by place again, each covers what the next leaves of its words.
        placed = F.array_sort(F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        none = F.array(F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(None).cast("int").alias("k")))
        n = F.size(runs)
        flagged = F.zip_with(
            F.zip_with(placed, F.concat(none, F.slice(placed, 1, n - 1)), lambda a, b: F.struct(a.k.alias("k"), a.h.alias("h"), (a.h == b.h).alias("same"))),
            F.concat(F.slice(placed, 2, n - 1), none), lambda a, b: F.when(a.same | (a.h == b.h), a.k))
        places = F.array_sort(F.array_compact(flagged))
        return F.aggregate(
            places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("last")),
            lambda s, k: F.struct((s.n + F.least(F.lit(size), k - s["last"])).alias("n"), k.alias("last")), lambda s: s.n)

    # A one-element array binds the hashes once for the test and the count.
    return F.transform(F.array(hashes), lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(F.lit(0).cast("long")))[0]


def line_passes(line: Column) -> Column:
    """Whether a line reads as text: it ends like a sentence and is neither symbols, navigation, mostly boilerplate nor capitals throughout.

    Headings and list entries without a mark at their end fail too.
    """
    chars = F.length(F.regexp_replace(line, r"\s+", ""))
    furniture = F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))
    return line.rlike(SENTENCE_END) & ~(
        (F.regexp_count(line, F.lit(SYMBOLS)) > MOST_SYMBOLS * chars) | (F.regexp_count(line, F.lit(NAVIGATION)) >= 3)
        | ((furniture > 0) & (furniture >= MOST_BOILERPLATE * F.length(line))) | ((chars >= LEAST_CAPITALS) & (line == F.upper(line)) & (line != F.lower(line))))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Adds the counts, ``base_failed``, ``clean_text`` and ``kept`` to documents.

    ``clean_text`` has the lines that pass, each distinct line with words once. ``kept`` is false if the base counts
    fail or more than MOST_LOST of the characters of words are lost with the lines removed. A null text counts as
    empty: no words, so it is not kept. Other columns stay; ones named like the new ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({"_words": F.regexp_extract_all(text, F.lit(f"({WORD})"), 1), "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))})
    n_words = F.size("_words").cast("long")
    docs = docs.withColumns({
        "n_words": n_words, "word_chars": F.length(F.regexp_replace(text, "[ \t-\r]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"), "_distinct": F.array_distinct("_lines"),
        "n_repeat_words": repeated_words(F.col("_words"))})
    docs = docs.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size("_distinct")).cast("long"),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
        "clean_text": F.array_join(F.filter("_distinct", line_passes), "\n")})
    left = F.length(F.regexp_replace("clean_text", "[ \t-\r]+", ""))
    return docs.withColumn("kept", ~F.col("base_failed") & (left >= (1 - MOST_LOST) * F.col("word_chars"))).drop("_words", "_lines", "_distinct")


def rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the counts behind the rules, whether they alone reject it, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
