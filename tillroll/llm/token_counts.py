"""Token counts of texts without building the tokens.

A byte-pair vocabulary with word ends is compiled into a deterministic
transducer. It reads a word's bytes one by one; each transition carries by how
many tokens the word read so far grows or shrinks, so a word's count is a sum
along its path. States and transitions are made when first needed and kept.

A state has what the next byte can depend on: for every suffix of the bytes
read that may still grow into a vocabulary entry, the last token of the text
before that suffix, and how many tokens that text has fewer. The next token is
the one entry that ends at the new byte and that merging leaves standing next
to the token before it.

White space ends words, so it returns the transducer to its start. A stretch
of text is thus summed up by what stands before its first and after its last
white space and by one count between. Such summaries of neighbouring
stretches join into one, in any grouping; long texts are counted that way.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import bound_batches, schema_with
from tillroll.llm.words import slices, with_columns

#: Characters of a text that are split into words at once.
STRETCH = 1 << 20
#: Words whose counts a Python worker keeps.
KEPT_WORDS = 500_000
#: Transitions that a Python worker keeps.
KEPT_TRANSITIONS = 1_000_000
#: A token limit that documents are compared with.
LIMIT = 2048

_WORD_END = 0x1000  # added to a word's last symbol
_SPACE = regex.compile(r"\p{White_Space}+")
_ODD_SPACE = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in vocabularies: itself if printable, else the next from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class Transducer:
    """Counts a word's tokens for one list of merges."""

    def __init__(self, merges: list[tuple[str, str]], suffix: str) -> None:
        def symbols(token: str) -> str:
            return token[: -len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + _WORD_END) if token.endswith(suffix) else token

        pairs = [(symbols(a), symbols(b)) for a, b in merges]
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.tokens = {a + b for a, b in pairs}
        self.prefixes = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.clear()

    def clear(self) -> None:
        self.stands: dict[tuple[str, str], bool] = {}
        #: A state has a row for each suffix, the empty one first: the suffix, the token before it, tokens fewer before it.
        self.states: list[tuple[tuple[str, str, int], ...]] = [(("", "", 0),)]
        self.ids = {self.states[0]: 0}
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: the merge of lowest rank first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            rank, k = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def adjacent(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens standing side by side; no token before is an empty one."""
        if (known := self.stands.get((before, token))) is None:
            known = self.stands[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def step(self, state: int, symbol: str) -> tuple[int, int]:
        """The next state and by how many tokens the count changes."""
        rows = self.states[state]
        for suffix, before, fewer in reversed(rows):
            token = suffix + symbol
            if (not suffix or token in self.tokens) and self.adjacent(before, token):
                change = 1 - fewer
                break
        else:
            raise ValueError(f"no token ends at {symbol!r}")
        grown = [(s + symbol, b, n + change) for s, b, n in rows if s + symbol in self.prefixes]
        new = (("", token, 0), *grown)
        if (known := self.ids.get(new)) is None:
            known = self.ids[new] = len(self.states)
            self.states.append(new)
        self.steps[state, symbol] = known, change
        return known, change

    def count(self, word: str) -> int:
        """Tokens of a word, given as byte symbols."""
        if len(self.steps) > KEPT_TRANSITIONS:
            self.clear()
        state = total = 0
        steps = self.steps
        for symbol in word[:-1] + chr(ord(word[-1]) + _WORD_END):
            state, change = steps.get((state, symbol)) or self.step(state, symbol)
            total += change
        return total


@dataclass(frozen=True)
class Stretch:
    """A piece of text: what precedes its first white space, the tokens after that, what follows the last one.

    Without any white space all of it is ``head``, and ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class Counter(dict):
    """Token counts by piece of text without white space, worked out on demand."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, normalizer = spec["model"], json.dumps(spec["normalizer"])
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or "Lowercase" not in normalizer or "NFC" not in normalizer:
            raise ValueError(f"{path}: not a lower-case byte-pair vocabulary with word ends")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer(merges, model["end_of_word_suffix"])
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.symbols = byte_symbols()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        # A capital sigma becomes the same letter wherever it stands; Python's own rule looks at its neighbours.
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        words = self.pattern.findall(text)
        n = sum(self.transducer.count("".join([self.symbols[b] for b in w.encode()])) for w in words)
        self[piece] = n
        return n

    def stretch(self, text: str) -> Stretch:
        pieces = _SPACE.split(text) if _ODD_SPACE.search(text) else None
        if pieces is None:
            pieces = text.split()
            if text[:1].isspace():
                pieces.insert(0, "")
            if text[-1:].isspace():
                pieces.append("")
        if len(pieces) < 2:
            return Stretch(text, 0, None)
        return Stretch(pieces[0], sum(map(self.__getitem__, pieces[1:-1])), pieces[-1])

    def join(self, a: Stretch, b: Stretch) -> Stretch:
        """The summary of two neighbouring pieces of text."""
        if a.tail is None:
            return Stretch(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return Stretch(a.head, a.tokens, a.tail + b.head)
        return Stretch(a.head, a.tokens + self[a.tail + b.head] + b.tokens, b.tail)

    def plain(self, text: str) -> int:
        parts = [self.stretch(text[k : k + STRETCH]) for k in range(0, len(text), STRETCH)] or [Stretch("", 0, None)]
        while len(parts) > 1:
            parts = [self.join(*pair) if len(pair) == 2 else pair[0] for pair in (parts[k : k + 2] for k in range(0, len(parts), 2))]
        return self[parts[0].head] + parts[0].tokens + self[parts[0].tail or ""]

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; each special token's string in it is one."""
        if self.special is None or "<" not in text or not (found := self.special.findall(text)):
            return self.plain(text)
        return len(found) + sum(map(self.plain, self.special.split(text)))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` to documents, for a tokenizer's JSON file at a path.

    No text, or an empty one, has no tokens. Other columns stay; ones named like the two are replaced.
    """
    bound_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(SparkFiles.get(name))
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield with_columns(batch, {
                "n_bytes": pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array([counter.tokens(t or "") for t in texts], pa.int64())})

    return docs.mapInArrow(count, schema_with(docs, "n_bytes long, n_tokens long"))


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens of the lower-case word vocabulary, and whether they exceed the limit."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
