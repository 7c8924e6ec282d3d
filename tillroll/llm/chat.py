"""Training examples from conversations of several speakers.

A dialogue teaches every role in it. For each speaker it is written once with
that speaker as the assistant and all others as users under their names; the
masks mark the assistant's words, which alone are learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Name of speakers without one; they are never the assistant.
UNNAMED = "unnamed"


def plain(text: str | None) -> str:
    """A text without anything that reads as a mark of the format."""
    return (text or "").replace("<|", "< |")


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict[str, int]]]:
    """The dialogue from one speaker's side, and where that speaker's words stand in it, in characters."""
    out, masks, at = [], [], 0
    for turn in turns:
        own = turn["role"] == speaker
        head = "<|assistant|>\n" if own else f"<|user {plain(turn['role'] or UNNAMED)}|>\n"
        text = plain(turn["text"])
        if own:
            masks.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out.append(f"{head}{text}<|end|>\n")
        at += len(out[-1])
    return "".join(out), masks


def perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """``conv_id, part, speaker, n_turns, text, masks`` from turns (``conv_id, turn, role, text``).

    A row for each speaker with the whole dialogue, as part 0. With ``part_turns``, dialogues are written in parts of so
    many turns, for learners with a short memory; every speaker gets every part, also one in which it is silent.

    Turns come in the order of their numbers, equal ones by role and text; a repeated turn counts once. A turn without a
    conversation's id is a dialogue of its own. Null texts are empty, turns without a role have an unnamed speaker, and a
    conversation of only such turns gives no row. Other columns are dropped.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    whole = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id", F.when(F.col("conv_id").isNull(), F.col("turn")).alias("lone")).agg(
        F.array_sort(F.collect_set("turn")).alias("turns"))
    speakers = F.array_sort(F.array_compact(F.array_distinct(F.transform("turns", lambda x: x.role))))
    parts = F.array("turns")
    if part_turns:
        last = F.expr(f"(size(turns) - 1) div {int(part_turns)}")
        parts = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.slice("turns", (k * part_turns + 1).cast("int"), part_turns))
    each = whole.select("conv_id", speakers.alias("speakers"), F.posexplode(parts).alias("part", "turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                for speaker in row["speakers"]:
                    text, masks = render(row["turns"], speaker)
                    done = {"conv_id": row["conv_id"], "part": row["part"], "speaker": speaker, "n_turns": len(row["turns"]), "text": text, "masks": masks}
                    yield pa.RecordBatch.from_pylist([done], schema=arrow)

    added = T.StructType.fromDDL("part long, speaker string, n_turns long, text string, masks array<struct<start:long,end:long>>")
    schema = T.StructType([turns.schema["conv_id"], *added.fields])
    arrow = to_arrow_schema(schema)
    return each.where("size(speakers) > 0").mapInArrow(run, schema)


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as a training example for each of its speakers."""
    return perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
