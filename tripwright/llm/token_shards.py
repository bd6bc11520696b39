"""Token shards: documents' token ids as wavelet matrices, one compressed file per shard.

A wavelet matrix keeps one bit-plane per bit of the ids.  The first plane holds every token's top
bit; tokens with a 0 then move before those with a 1, the next plane holds their next bit in that
order, and so on.  With the number of ones before each block of a plane, the file answers which
token stands at a place, how often a token occurs before a place, and where its n-th occurrence
is, by reading one block per plane.  Blocks are compressed one by one.

File layout: the compressed blocks, the compressed tables (a NumPy archive), their size, ``TSWM``.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.llm.files import open_folder, read_part
from tripwright.llm.textarrays import SpanNumbers, TokenStore, slices
from tripwright.storage import Workspace

MAGIC = b"TSWM"
BLOCK_BYTES = 32 << 10
SHARD_TOKENS = 4_000_000
REMEMBERED_WORDS = 1_000_000


def _narrow(depth: int) -> type:
    return np.uint16 if depth <= 16 else np.uint32


def pack(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The file of a shard that holds documents of the given lengths one after another."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    blocks, starts, ones, zeros, order = [], [0], [], [], ids.astype(_narrow(depth))
    for level in range(depth - 1, -1, -1):
        bits = order & order.dtype.type(1 << level) > 0
        packed = np.packbits(bits)
        counts = np.add.reduceat(bits, np.arange(0, len(bits), 8 * BLOCK_BYTES), dtype=np.int64) if len(bits) else np.zeros(0, np.int64)
        ones.append(np.cumsum(counts) - counts)
        for at in range(0, len(packed), BLOCK_BYTES):
            blocks.append(squeeze(packed[at : at + BLOCK_BYTES].tobytes()))
            starts.append(starts[-1] + len(blocks[-1]))
        order = np.concatenate((order[~bits], order[bits]))
        zeros.append(len(bits) - int(counts.sum()))
    tables = io.BytesIO()
    np.savez(tables, size=len(ids), starts=np.array(starts), ones=np.array(ones), zeros=np.array(zeros), doc_ids=doc_ids, lengths=lengths)
    tail = squeeze(tables.getvalue())
    return b"".join([*blocks, tail, len(tail).to_bytes(8, "little"), MAGIC])


class TokenShard:
    """Reads a shard's file; ``file`` needs ``seek``, ``read`` and ``size``."""

    def __init__(self, file):
        self.file, size = file, file.size()
        tail = read_part(file, size - 12, 12)
        if tail[8:] != MAGIC:
            raise ValueError("not a token shard")
        length = int.from_bytes(tail[:8], "little")
        tables = np.load(io.BytesIO(zstandard.decompress(read_part(file, size - 12 - length, length))))
        self.doc_ids, self.lengths = tables["doc_ids"], tables["lengths"]
        self.size, self._starts, self._ones, self._zeros = int(tables["size"]), tables["starts"], tables["ones"], tables["zeros"].tolist()
        self.depth = len(self._zeros)
        self._block = lru_cache(64)(self._read_block)

    def _read_block(self, plane: int, block: int) -> np.ndarray:
        at = plane * self._ones.shape[1] + block
        packed = read_part(self.file, int(self._starts[at]), int(self._starts[at + 1] - self._starts[at]))
        return np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8))

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before a place."""
        if place == 0 or not self.size:
            return 0
        block = min(place // (8 * BLOCK_BYTES), self._ones.shape[1] - 1)
        return int(self._ones[plane, block]) + int(self._block(plane, block)[: place - block * 8 * BLOCK_BYTES].sum())

    def access(self, place: int) -> int:
        """The token at a place."""
        token = 0
        for plane, zeros in enumerate(self._zeros):
            bit = int(self._block(plane, place // (8 * BLOCK_BYTES))[place % (8 * BLOCK_BYTES)])
            ones = self._rank(plane, place)
            token, place = token << 1 | bit, zeros + ones if bit else place - ones
        return token

    def _range(self, token: int, place: int) -> tuple[int, int]:
        """Where the token's occurrences before a place lie after the last plane."""
        if token >> self.depth:
            return 0, 0
        low, high = 0, place
        for plane, zeros in enumerate(self._zeros):
            ones = self._rank(plane, low), self._rank(plane, high)
            one = token >> (self.depth - 1 - plane) & 1
            low, high = (zeros + ones[0], zeros + ones[1]) if one else (low - ones[0], high - ones[1])
        return low, high

    def count(self, token: int, place: int | None = None) -> int:
        """How often a token occurs, before a place if one is given."""
        low, high = self._range(token, self.size if place is None else place)
        return high - low

    def find(self, token: int, n: int) -> int | None:
        """The place of a token's occurrence number n, counted from 0."""
        if not 0 <= n < self.count(token):
            return None
        low, high = 0, self.size  # the first place before which n + 1 of them stand
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > n else (middle + 1, high)
        return low - 1

    def tokens(self) -> np.ndarray:
        """All tokens: the planes are undone from the last to the first."""
        order = np.zeros(self.size, _narrow(self.depth))
        for plane in range(self.depth - 1, -1, -1):
            blocks = [self._read_block(plane, block) for block in range(self._ones.shape[1])]
            bits = np.concatenate(blocks)[: self.size].astype(bool) if blocks else np.zeros(0, bool)
            before = np.empty_like(order)
            before[~bits] = order[: self._zeros[plane]]
            before[bits] = order[self._zeros[plane] :] | order.dtype.type(1 << (self.depth - 1 - plane))
            order = before
        return order


class _WordEncoder:
    """Encodes texts with a tokenizer that never joins words, each different word once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.spans, self.ids = SpanNumbers(lower_parts=True), TokenStore()

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each followed by ``end_id``, and their numbers."""
        if len(self.spans) > REMEMBERED_WORDS:
            self.forget()
        numbers, first, new = self.spans.number(column)
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)]
        self.ids.add(np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)))
        ids, ends = self.ids.take_texts(numbers, first)
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


@lru_cache(maxsize=1)
def _encoder(path: str) -> _WordEncoder:
    return _WordEncoder(path)


def write_token_shards(df: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts in ascending order of their ids into shard files under ``folder``.

    Returns the list of files in order, ``(part, number, file, n_tokens, start)``; ``start`` counts
    the tokens of all files before.  Only files in the list count: those of a task that ran twice
    have names of their own.  A null text is empty, and a null id comes first and is stored as -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (system, path), part = _encoder(tokenizer), open_folder(folder), TaskContext.get().partitionId()
        waiting, number = [], 0

        def written() -> pa.RecordBatch:
            ids, lengths, names = (np.concatenate(x) for x in zip(*waiting, strict=True))
            name = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(pack(ids, names, lengths))
            waiting.clear()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": name, "n_tokens": len(ids)}])

        for batch in batches:
            for rows in slices(batch, "text"):
                ids, lengths = encoder.encode(rows.column("text"), end_id)
                waiting.append((ids, lengths, np.array([-1 if i is None else i for i in rows.column("id").to_pylist()], np.int64)))
                if sum(len(x[0]) for x in waiting) >= SHARD_TOKENS:
                    yield written()
                    number += 1
        if waiting:
            yield written()

    ordered = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    work = Workspace(df.sparkSession, "token-shards")
    files = work.store(ordered.mapInArrow(run, "part long, number long, file string, n_tokens long"), "files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return work.store(files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), "ordered-files")


def read_token_shards(files: DataFrame, folder: str) -> DataFrame:
    """Read the files back: ``(id, start, n_tokens, ids_crc32)`` for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as file:
                    shard = TokenShard(file)
                    tokens = shard.tokens().astype("<u4")
                ends = np.cumsum(shard.lengths)
                starts = ends - shard.lengths
                sums = [zlib.crc32(tokens[low:high]) for low, high in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids), pa.array(starts + row["start"]), pa.array(shard.lengths), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"]
                )

    spread = files.repartition(max(1, files.count()), "file") if not files.isEmpty() else files
    return spread.select("file", "start").mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")
