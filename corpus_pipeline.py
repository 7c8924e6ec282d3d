"""Turns raw documents into a mixed training corpus.

Each stage takes a session, the documents the stage before it kept, and the
folder of the other tables (``labels``, ``benchmark``), and returns a
DataFrame. Every stage's result is written as Parquet and read again by the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_quality, mixing, near_dedup, substring_dedup
from tillroll.llm.frames import stored

#: Columns that the operators read; a stage's own results can't take the place of any other column.
READ = ("doc_id", "text", "source")
#: Least probability of being good, and of being free of abuse, that a document is kept with.
LEAST_QUALITY = 0.5


def beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a step leaves of documents, with their own columns alone, whatever the step calls its results."""
    own = {c: f"own_{k}" for k, c in enumerate(docs.columns) if c not in READ}
    left = step(docs.withColumnsRenamed(own))
    return left.select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read as junk or as abusive, by line models fitted on the labels.

    Texts without words are kept or dropped together, as the models' bias has it; without labels of both kinds all stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    good, harmless = (
        line_quality.fit(docs, labels.select("doc_id", label.cast("int").alias("good")))
        for label in (F.col("quality"), 1 - F.col("toxic")))
    return beside(docs, lambda rows: line_quality.score(rows, good_score=good, harmless_score=harmless).where(
        f"good_score >= {LEAST_QUALITY} and harmless_score >= {LEAST_QUALITY}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, of rows that repeat an id one too.

    Documents without words are like no other and all stay.
    """
    return near_dedup.one_of_each(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that another document has too; a document of nothing else goes.

    The document with the smallest id keeps the passage. ``n_chars`` is counted anew. Null and empty texts stay.
    """
    left = beside(docs, lambda rows: substring_dedup.remove_shared(rows).where("n_removed = 0 or n_removed < n_words"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item. Null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return beside(docs, lambda rows: decontamination.find_items(rows, benchmark).where(F.size("hits") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the sources into blocks, mixed to their weights: the blocks' pieces of documents with their texts."""
    return mixing.with_text(mixing.mix(docs).pieces, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep_good", keep_good),
    ("drop_near_copies", drop_near_copies),
    ("cut_shared_passages", cut_shared_passages),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
