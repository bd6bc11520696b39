"""Byte-level BPE encoding and decoding by replaying merges over a whole batch of words.

Texts repeat their words, so a task first collects the different words of many texts and encodes
those together: an index from merge rank to the places where that pair of tokens stands is worked
off in rank order.  Each merge is applied at all its places at once and only the pairs next to
them are looked up anew.  The texts' token ids are then put together from their words' ids.

Encoding keeps every row.  A null text encodes as an empty one; token ids of a null are read as
none.  An input column that has an output column's name is replaced.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripwright.llm.textarrays import SLICE_BYTES, SpanNumbers, TokenStore, ragged_positions, slices

#: Split of a text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose words are encoded together, and the most words a task remembers.
GROUP_BYTES = 8 << 20
REMEMBERED_WORDS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def tokens_by_rank(path: str) -> list[bytes]:
    """All that decoding needs of a rank file."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class Vocabulary:
    """Ranks of tokens, and for each pair of tokens the token that it merges into."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.end = max(self.ranks.values()) + 1
        self._keys = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[key] for key in self._keys.tolist()], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # A token may take part in a pair of lower rank; that pair then comes before other places.
        early = np.zeros(self.end, bool)
        for side in (self._keys >> 32, self._keys & 0xFFFFFFFF):
            early[side[self._merged < side]] = True
        self._early = early

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._merged[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after another, and the number of ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths + 1) - lengths
        token = np.full(int((lengths + 1).sum()) + 1, self.end, np.int64)
        token[ragged_positions(starts, lengths)] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        for i, piece in enumerate(pieces):  # a piece that is itself a token needs no merges
            if (whole := self.ranks.get(piece)) is not None:
                token[starts[i] : starts[i] + lengths[i]] = self.end
                token[starts[i]] = whole
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token) - 1)
        pair = np.append(self._merge_ranks(token[:-1], token[1:]), -1)

        # The index: places known from the start as one array per rank, later ones as lists.
        found = np.flatnonzero(pair >= 0)
        found = found[np.argsort(pair[found], kind="stable")]
        ranks, cuts = np.unique(pair[found], return_index=True)
        known = dict(zip(ranks.tolist(), np.split(found, cuts[1:]), strict=False))
        places: dict[int, list[int]] = {rank: [] for rank in known}
        queue = list(places)

        def add(positions: np.ndarray, ranks: np.ndarray) -> None:
            mergeable = ranks >= 0
            for position, rank in zip(positions[mergeable].tolist(), ranks[mergeable].tolist(), strict=True):
                if rank in places:
                    places[rank].append(position)
                else:
                    places[rank] = [position]
                    heapq.heappush(queue, rank)

        while queue:
            rank = heapq.heappop(queue)
            at = np.array(places.pop(rank), np.int64)
            if rank in known:
                at = np.concatenate((known.pop(rank), at))
            at = at[pair[at] == rank]
            if len(at) > 1:
                at.sort()
                at = at[np.append(True, at[1:] != at[:-1])]
            if len(at) > 1:
                if self._early[rank]:
                    _, firsts = np.unique(np.searchsorted(starts, at, "right"), return_index=True)
                    if len(firsts) < len(at):
                        later = np.delete(at, firsts)
                        add(later, np.full(len(later), rank))
                        at = at[firsts]
                else:
                    at = _without_overlaps(at, after)
            right = after[at]
            beyond = after[right]
            token[at], token[right], pair[right] = rank, self.end, -1
            after[at], before[beyond] = beyond, at
            left = before[at]
            pair[at] = self._merge_ranks(token[at], token[beyond])
            pair[left] = self._merge_ranks(token[left], token[at])
            add(at, pair[at])
            add(left, pair[left])
        kept = np.flatnonzero(token != self.end)
        counts = np.diff(np.append(np.searchsorted(kept, starts), len(kept)))
        return token[kept].astype(np.int32), counts


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places that share a token (as in "aaa"), every second one from the left."""
    joined = np.concatenate(([False], at[1:] == after[at[:-1]]))
    if not joined.any():
        return at
    order = np.arange(len(at))
    return at[(order - np.maximum.accumulate(np.where(joined, 0, order))) % 2 == 0]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class _Encoder:
    """Encodes texts group by group and remembers words between groups and between tasks."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self.split = regex.compile(PIECES)
        self.forget()

    def forget(self) -> None:
        self.spans, self.span_ids, self.new_spans = SpanNumbers(), TokenStore(), []
        self.pieces, self.piece_ids = _Numbers(), TokenStore()

    def number_spans(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        numbers, first, new = self.spans.number(column)
        self.new_spans += new
        return numbers, first

    def learn(self) -> None:
        """Encode the spans seen since the last call, each different piece once."""
        numbers, counts = [], []
        for span in self.new_spans:
            split = self.split.findall(span.decode())
            counts.append(len(split))
            numbers += map(self.pieces.__getitem__, split)
        self.new_spans = []
        if pieces := list(islice(self.pieces, len(self.piece_ids), None)):
            self.piece_ids.add(*self.vocabulary.encode_pieces([piece.encode() for piece in pieces]))
        if counts:
            ids, ends = self.piece_ids.take_texts(np.array(numbers, np.int64), np.cumsum([0, *counts]))
            self.span_ids.add(ids, np.diff(ends))


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _encode_batches(batches: Iterator[pa.RecordBatch], column: str, keep: list[str], path: str, ids_column: str):
    encoder, waiting, size = _encoder(path), [], 0

    def encoded():
        encoder.learn()
        for part, numbers, first in waiting:
            ids, ends = encoder.span_ids.take_texts(numbers, first)
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in keep), lists], [*keep, ids_column])
        waiting.clear()
        if len(encoder.spans) > REMEMBERED_WORDS:
            encoder.forget()

    for batch in batches:
        for part in slices(batch, column, SLICE_BYTES // 2):
            waiting.append((part.select(keep), *encoder.number_spans(part.column(column))))
            size += part.column(column).nbytes
            if size >= GROUP_BYTES:
                yield from encoded()
                size = 0
    if waiting:
        yield from encoded()


def encode(df: DataFrame, path: str, column: str = "text", ids_column: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of each text under the rank file at ``path`` (readable by every executor).

    ``keep`` names the columns to return beside the ids; all of them unless given.
    """
    keep = [name for name in (df.columns if keep is None else keep) if name != ids_column]
    schema = T.StructType([*(df.schema[name] for name in keep), T.StructField(ids_column, T.ArrayType(T.IntegerType(), False))])
    used = df.select(*dict.fromkeys([*keep, column]))
    return used.mapInArrow(lambda batches: _encode_batches(batches, column, keep, path, ids_column), schema)


def decode(df: DataFrame, path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for."""
    keep = [name for name in df.columns if name != bytes_column]
    schema = T.StructType([*(df.schema[name] for name in keep), T.StructField(bytes_column, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]):
        tokens = tokens_by_rank(path)
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500)):
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(texts, pa.binary())], [*keep, bytes_column])

    return df.mapInArrow(run, schema)
