"""Words of many texts at once: boundaries and 64-bit hashes as NumPy arrays.

Tasks that compare passages (deduplication, decontamination, language
modelling) read Arrow batches of texts, hash every word here and work on the
arrays, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many UTF-8 bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
LETTERS_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)

_ODD = np.uint64(0xD6E8FEB86659FD95)
_ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD95, -1, 1 << 64))
_STEP = np.uint64(0xA0761D6478BD642D)
_powers = {_ODD: np.ones(1, np.uint64), _ODD_INVERSE: np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, 2 * len(_powers[base])), base)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of a slice of texts; word i of text t is at ``first[t] + i``."""

    first: np.ndarray  # per text its first word, then the number of words
    start: np.ndarray  # byte offsets of each word within ``data``
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within one text, and the runs' hashes."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        left = np.repeat(self.first[1:], self.counts)[:n] - np.arange(n)
        h = self.hash[:n].copy()
        for k in range(1, size):
            h *= _STEP
            h += self.hash[k : k + n]
        at = np.flatnonzero(left >= size)
        return at, mix(h[at])


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool) -> Words:
    """The words (longest runs of ``word_bytes``) of each text; a null text has none.

    ``lower`` makes the hashes those of words with A-Z in lower case.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(1, np.int64), none, none, np.zeros(0, np.uint64), np.zeros(0, np.uint8))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1]] = inside[offsets[:-1]]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[offsets[1:]] |= np.concatenate([[False], inside[:-1]])[offsets[1:]]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(np.searchsorted(start, offsets), start, end, _hash(data, start, end, lower), data)


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """A polynomial in each word's bytes, read off running sums over stretches of the data."""
    codes, out, a = _LOWER_CODES if lower else _CODES, np.empty(len(start), np.uint64), 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(start, start[a] + SLICE_BYTES)))
        low, high = start[a], end[b - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * _power(_ODD, high - low), out=sums[1:])
        at = start[a:b] - low
        out[a:b] = (sums[end[a:b] - low] - sums[at]) * _power(_ODD_INVERSE, high - low)[at]
        a = b
    return mix(out ^ (end - start).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(size, dtype=np.int64), 0
        while at < len(size):
            done = total[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(total, done + SLICE_BYTES, side="right")))
            yield batch.slice(at, until - at)
            at = until


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added at its end, in place of any of the same names."""
    kept = [i for i, name in enumerate(batch.schema.names) if name not in columns]
    names = [batch.schema.names[i] for i in kept]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *columns.values()], [*names, *columns])


def lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    """One list for each of n owners; ``owner`` (ascending) tells whose each value is."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)
