"""Words of many texts as NumPy arrays: boundaries, 64-bit hashes and runs of words.

Texts arrive as Arrow batches inside tasks.  They are handled in slices of bounded size, so a
task's memory depends on the slice (or on one text, if that is longer) and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20220101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_LOWER_ASCII = np.arange(256, dtype=np.uint8)
_LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes between words, for words that are runs without blanks or line breaks.
BLANKS = _separators((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words, for words of ASCII letters, digits and any character beyond ASCII.
NOT_ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass(frozen=True)
class Words:
    """Words of several texts in order; those of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or a single row."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = pa.compute.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def find_words(column: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """Find and hash all words of a text column; equal words have equal hashes anywhere."""
    data, offsets = text_bytes(column)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    power, inverse = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER_ASCII[data] if lower else data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of k consecutive words (runs over a text's end must be left out)."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``starts[i] .. starts[i] + lengths[i] - 1``."""
    total = int(lengths.sum())
    shifts = starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else starts
    return np.arange(total) + np.repeat(shifts, lengths)


#: Last bytes of blanks beyond ASCII, and the bytes that may stand before them.
_WIDE_BLANK_ENDS = _separators((0x80, 0x8A), (0x9F, 0xA0), (0xA8, 0xA9), (0xAF, 0xAF))
_BEFORE_WIDE_ENDS = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
_BLANK_OR_CONTROL = _separators((0x00, 0x20))


#: ASCII letters, digits and punctuation other than the apostrophe, which may start a suffix.
_KINDS = np.zeros(256, np.uint8)
for _code in range(0x21, 0x7F):
    _KINDS[_code] = 1 if chr(_code).isalpha() else 2 if chr(_code).isdigit() else 0 if chr(_code) == "'" else 3


class SpanNumbers:
    """Numbers the different words of many texts, each with the blanks before it.

    ``lower_parts`` suits tokenizers that ignore case and never join letters, digits and punctuation: it
    makes ASCII letters small and also cuts between such characters, which leaves fewer different spans.

    A text is cut before each blank that follows another character, so tokenizers that never join
    a character with a later blank can encode the spans one by one.  Spans are told apart by
    64-bit hashes; among a million of them, a new one is mistaken with a chance of 1 in 10^13.
    """

    def __init__(self, lower_parts: bool = False):
        self._lower_parts = lower_parts
        self._keys, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._keys)

    def number(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Span numbers of all texts one after another, where each text's begin, and new spans."""
        data, offsets = text_bytes(column)
        n = len(data)
        data = _LOWER_ASCII[data] if self._lower_parts else data
        cut = BLANKS[data]
        cut[1:] &= ~_BLANK_OR_CONTROL[data[:-1]]
        cut[2:] &= ~(_WIDE_BLANK_ENDS[data[1:-1]] & _BEFORE_WIDE_ENDS[data[:-2]])
        if self._lower_parts:
            kinds = _KINDS[data]
            cut[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
        cut[offsets[:-1][offsets[:-1] < n]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], n)
        power, inverse = _powers_to(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * power[:n], out=sums[1:])
        hashes, firsts, places = np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == hashes[inside]
        numbers = np.empty(len(hashes), np.int32)
        numbers[known] = self._numbers[at[known]]
        numbers[~known] = len(self._keys) + np.arange(len(hashes) - int(known.sum()))
        self._keys = np.insert(self._keys, at[~known], hashes[~known])
        self._numbers = np.insert(self._numbers, at[~known], numbers[~known])
        text, fresh = data.tobytes(), firsts[~known]
        new = [text[low:high] for low, high in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)]
        return numbers[places], np.searchsorted(starts, offsets), new


class TokenStore:
    """Rows of token ids under consecutive numbers."""

    def __init__(self):
        self._ids, self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._starts)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
        self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
        self._lengths = np.append(self._lengths, lengths.astype(np.int32))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given rows one after another, and how many each has."""
        lengths = self._lengths[numbers].astype(np.int64)
        return self._ids[ragged_positions(self._starts[numbers], lengths)], lengths

    def take_texts(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts made of spans ``numbers[first[i]:first[i + 1]]``, and where each begins."""
        ids, lengths = self.take(numbers)
        return ids, np.concatenate(([0], np.cumsum(lengths)))[first]
