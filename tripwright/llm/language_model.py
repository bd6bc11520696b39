"""An n-gram language model in a trie of compact levels, counted and queried by Spark tasks.

The first level holds the words by their 64-bit hashes, with exact counts.  Each further level holds,
for every n-gram of the level before (a context), the words that follow it.  Elias-Fano pointers,
a non-decreasing sequence in a few bits each, say where a context's words begin.  They lie in
order, so a word is found by successor search among those of its context; the n-gram at every 32nd
place is also kept in full, which leaves a few steps of that search.  One byte holds the logarithm of
a word's smoothed probability and one byte a context's weight for shorter contexts.

Smoothing is interpolated absolute discounting: ``p(w | context) = max(count - D, 0) / total + weight *
p(w | shorter context)``, down to equal chances for all words and one unknown one.

A level is cut into files of consecutive contexts, of a few million n-grams each at most however large
the corpus; tasks map them into memory.  A task looks up the different n-grams of many texts together
and in order, so it visits each file once for all of them and reads neighbours one after another.
A context's followers are summed up before they are sent and number no more than there are words.
"""

from __future__ import annotations

import mmap
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.files import open_folder
from tripwright.llm.textarrays import BLANKS, find_words, slices
from tripwright.storage import join, shared_folder

DISCOUNT = 0.75
#: N-grams that a file holds about, before equal ones are summed up; a level of more than ``SMALL_FILES``
#: such files gets larger ones, up to ``MOST_IN_FILE``, since each look-up visits nearly all files.
NGRAMS_IN_FILE = 1_000_000
MOST_IN_FILE = 4_000_000
SMALL_FILES = 64
#: N-grams that a task sums up at once, and the bytes of text that it splits into words and looks up at once.
SUMMED_AT_ONCE = 2_000_000
SPLIT_AT_ONCE = 1 << 20
TEXT_AT_ONCE = 8 << 20
#: Stands for the end of a text; a hash of a word equals it by a chance of 1 in 10^18.
END = 0x5DEECE66D1234567
_HASHES = 2**63 - 1
_MARKED = 32  # places from one n-gram kept in full to the next
_STEPS = 32  # per power of ten in a quantised logarithm
_VALUES = np.append(10.0 ** (-np.arange(255) / _STEPS), 0.0)


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as steps of their logarithm, 255 for none."""
    with np.errstate(divide="ignore"):
        steps = np.rint(-_STEPS * np.log10(p))
    return np.where(p > 0, np.clip(steps, 0, 254), 255).astype(np.uint8)


class EliasFano:
    """A non-decreasing sequence: low bytes as they are, the rest as gaps in a row of bits."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, ones: np.ndarray, words: np.ndarray):
        """``ones`` counts those before each word of bits; ``words`` has the word of every 64th one."""
        self.low, self.bits, self.ones, self.words = low, bits, ones, words

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        width = 0 if not len(values) or int(values[-1]) < 8 * len(values) else 8
        while len(values) and int(values[-1]) >> width > 64 * len(values):
            width += 8
        low = np.stack([values >> at & 255 for at in range(0, width, 8)]).astype(np.uint8) if width else np.zeros((0, len(values)), np.uint8)
        places = (values >> width) + np.arange(len(values))
        row = np.zeros((int(places[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
        row[places] = 1
        bits = np.packbits(row, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(low, bits, np.cumsum(counts) - counts, (places[::64] // 64).astype(np.int64))

    def _value(self, places: np.ndarray, bit: np.ndarray) -> np.ndarray:
        values = bit - places
        for row in self.low[::-1]:
            values = values << 8 | row[places]
        return values

    def pairs(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at the given places and those that follow them, which must exist."""
        word = self.words[places >> 6]
        last = len(self.ones) - 1
        behind = np.flatnonzero(self.ones[np.minimum(word + 1, last)] <= places)
        word[behind] = np.searchsorted(self.ones, places[behind], "right") - 1
        whole = self.bits[word]
        left, rest, bit = whole, (places - self.ones[word]).astype(np.uint8), np.zeros(len(places), np.uint8)
        for half in (32, 16, 8, 4, 2, 1):  # halve the word that holds the one looked for
            lower = left & np.uint64((1 << half) - 1)
            ones = np.bitwise_count(lower)
            above = rest >= ones
            left = np.where(above, left >> np.uint64(half), lower)
            rest -= ones * above
            bit += np.uint8(half) * above
        first = 64 * word + bit
        later = whole >> bit.astype(np.uint64) >> np.uint64(1)
        following = first + 1 + np.bitwise_count((later & (~later + np.uint64(1))) - np.uint64(1))
        beyond = np.flatnonzero(later == 0)
        if len(beyond):  # the next one is the first of a later word
            word = np.searchsorted(self.ones, places[beyond] + 1, "right") - 1
            whole = self.bits[word]
            following[beyond] = 64 * word + np.bitwise_count((whole & (~whole + np.uint64(1))) - np.uint64(1))
        return self._value(places, first), self._value(places + 1, following)


def _write(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """One Arrow file whose buffers can be mapped; returns its name."""
    system, path = open_folder(folder)
    name = f"{uuid.uuid4().hex}.level"
    columns = [pa.array([pa.py_buffer(np.ascontiguousarray(a)).to_pybytes()], pa.large_binary()) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, [f"{key}:{a.dtype.str}" for key, a in arrays.items()])
    with system.open_output_stream(f"{path}/{name}", compression=None) as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    return name


def _mapped(system: fs.FileSystem, path: str) -> pa.Buffer:
    """A file's bytes, mapped into memory; those of a remote store from a nameless copy on the task's own disk."""
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return source.read_buffer()
    with tempfile.TemporaryFile() as copy:
        with system.open_input_stream(path, compression=None) as source:
            shutil.copyfileobj(source, copy, 1 << 20)
        copy.flush()
        return pa.py_buffer(mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False))


@lru_cache(maxsize=8192)
def _read(address: str) -> dict[str, np.ndarray]:
    """The arrays of a file.  It stays mapped, but not open, so a model of many files isn't mapped again and again."""
    batch = pa.ipc.open_file(_mapped(*fs.FileSystem.from_uri(address))).get_batch(0)
    out = {}
    for name, column in zip(batch.schema.names, batch.columns, strict=True):
        key, dtype = name.split(":")
        _, offsets, data = column.buffers()  # taking the value itself would copy it out of the map
        size = int(np.frombuffer(offsets, np.int64)[1])
        out[key] = np.frombuffer(data[:size], dtype) if size else np.zeros(0, dtype)
    return out


def _pointers(file: dict[str, np.ndarray]) -> EliasFano:
    n = int(file["size"][0])
    return EliasFano(file["low"].reshape(-1, n), file["bits"], file["ones"], file["places"])


@dataclass(frozen=True)
class Level:
    """The files of a level: file i holds the contexts from ``i * width``, its n-grams count from ``starts[i]``."""

    folder: str
    width: int
    files: dict[int, tuple[str, int]]
    size: int

    def each(self, contexts: np.ndarray) -> Iterator[tuple[slice, dict[str, np.ndarray], int, int]]:
        """The part of the ordered contexts that lies in each file, its arrays, its first context and its first number."""
        numbers = contexts // self.width
        edges = np.flatnonzero(np.diff(numbers, prepend=-2, append=-2)) if len(numbers) else []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if found := self.files.get(int(numbers[low])):
                yield slice(low, high), _read(join(self.folder, found[0])), int(numbers[low]) * self.width, found[1]


@dataclass(frozen=True)
class LanguageModel:
    """Words (a level without contexts, by hash), further levels, and the counts of the training texts."""

    words: Level
    levels: tuple[Level, ...]
    tokens: int
    distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words (-1 if unknown) and their counts."""
        hashes, places = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for part, file, _, start in self.words.each(hashes):
            wanted, known_words = hashes[part], file["words"]
            # Hashes are spread evenly, so a word is near the start of its part of their range.
            at = file["parts"][(wanted % self.words.width) // int(file["step"][0])].astype(np.int64)
            behind = np.arange(len(at))
            while len(behind := behind[known_words[at[behind]] < wanted[behind]]):
                at[behind] += 1
            known = known_words[at] == wanted
            numbers[part] = np.where(known, start + at, -1)
            counts[part] = np.where(known, file["counts"][at], 0)
        return numbers[places], counts[places]

    def walk(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level: the number of the n-gram that ends at every token (-1: none), its probability
        and the weight of its context.

        ``first`` says where texts begin: the first token follows the context ``distinct``.
        """
        before, step = words, self.distinct + 1
        for depth, level in enumerate(self.levels):
            contexts = _shifted(before, first, self.distinct if depth == 0 else -1)
            ngrams, places = np.unique(np.where(contexts < 0, -1, contexts * step + words + 1), return_inverse=True)
            contexts = ngrams // step
            wanted = ngrams - contexts * step - 1
            numbers, chances, weights = np.full(len(ngrams), -1), np.full(len(ngrams), 255, np.uint8), np.zeros(len(ngrams), np.uint8)
            for part, file, origin, start in level.each(contexts):
                at, chances[part], weights[part] = _find_followers(file, contexts[part] - origin, wanted[part], self.distinct)
                numbers[part] = np.where(at < 0, -1, start + at)
            before = numbers[places]
            yield before, _VALUES[chances][places], _VALUES[weights][places]


def _find_followers(file: dict[str, np.ndarray], contexts: np.ndarray, wanted: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words follow their contexts in a file (-1: nowhere), their chances and the contexts' weights, quantised.

    The contexts count from the file's first one and are in order.
    """
    begins = np.flatnonzero(np.diff(contexts, prepend=-1))
    different, times = contexts[begins], np.diff(begins, append=len(contexts))
    low, end = _pointers(file).pairs(different)
    weights = np.repeat(np.where(low < end, file["weights"][different], 0).astype(np.uint8), times)
    marks = np.searchsorted(file["marks"], contexts * distinct + wanted, "right") * _MARKED
    low, end = np.maximum(np.repeat(low, times), marks - _MARKED), np.minimum(np.repeat(end, times), marks)
    followers, half = file["words"], _MARKED // 2
    while half:  # pass over the smaller ones; where all are, the last stays and isn't the one wanted
        after = low + half
        low = np.where((after <= end) & (followers.take(after - 1, mode="clip") < wanted), after, low)
        half //= 2
    found = (low < end) & (followers.take(low, mode="clip") == wanted)
    return np.where(found, low, -1), np.where(found, file["chances"].take(low, mode="clip"), 255).astype(np.uint8), weights


def _shifted(values: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    out = np.empty(len(values), np.int64)
    out[1:] = values[:-1]
    out[first] = at_start
    return out


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where texts begin; the last one is the end of all."""
    hashes, first, size = [], [np.zeros(1, np.int64)], 0
    for part in slices(batch, "text", SPLIT_AT_ONCE):
        words = find_words(part.column("text"), BLANKS)
        hashes.append(np.insert((words.hashes >> np.uint64(1)).astype(np.int64), words.first[1:], END))
        first.append(size + words.first[1:] + np.arange(1, len(words.first)))
        size += len(hashes[-1])
    return np.concatenate(hashes), np.concatenate(first)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``TEXT_AT_ONCE`` bytes of text at most, or a single row."""
    waiting, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", TEXT_AT_ONCE):
            more = pa.compute.sum(pa.compute.binary_length(part.column("text"))).as_py() or 0
            if waiting and size + more > TEXT_AT_ONCE:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
            waiting.append(part)
            size += more
    if waiting:
        yield pa.concat_batches(waiting)


def _count(df: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], step: int) -> DataFrame:
    """How often keys occur, summed up within tasks: ``(number, size, keys, counts)``.

    Each row packs the ordered keys from ``number * step`` on, as the gaps before them; other rows may
    hold the same ones.
    """

    def packed(values: np.ndarray) -> bytes:
        return values.astype(np.min_scalar_type(values.max())).tobytes()

    def summed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        edges = np.flatnonzero(np.diff(found // step, prepend=-1, append=-1))
        numbers, parts = found[edges[:-1]] // step, list(zip(edges[:-1], edges[1:], strict=True))
        keys_of = [packed(np.diff(found[low:high], prepend=number * step)) for number, (low, high) in zip(numbers, parts, strict=True)]
        counts_of = [packed(counts[low:high]) for low, high in parts]
        columns = [pa.array(numbers), pa.array(np.diff(edges)), pa.array(keys_of, pa.binary()), pa.array(counts_of, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["number", "size", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for block in _blocks(batches):
            waiting.append(keys(block))
            if sum(map(len, waiting)) >= SUMMED_AT_ONCE:
                yield summed(waiting)
        if sum(map(len, waiting)):
            yield summed(waiting)

    return df.mapInArrow(run, "number long, size long, keys binary, counts binary")


def _unpacked(first: int, size: int, keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, numbers = (np.frombuffer(values, f"u{len(values) // size}") for values in (keys, counts))
    return first + np.cumsum(gaps, dtype=np.int64), numbers.astype(np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of several parts in order, each once, with its summed count."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begins], np.add.reduceat(counts[order], begins)


def _write_level(counted: DataFrame, step: int, number_of_files: int, folder: str, width: int, build: Callable[[int, np.ndarray, np.ndarray], dict]) -> tuple[Level, int]:
    """Write one file for each number in ``counted``; returns the level and the sum of all counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, waiting = None, [], 0

        def written() -> pa.RecordBatch:
            found, sums = _merged(parts)
            parts.clear()
            return pa.RecordBatch.from_pylist([{"number": number, "file": _write(folder, build(number * width, found, sums)), "size": len(found), "total": int(sums.sum())}])

        for batch in batches:
            for row in range(batch.num_rows):
                following = batch.column("number")[row].as_py()
                if parts and following != number:
                    yield written()
                    waiting = 0
                number = following
                parts.append(_unpacked(number * step, *(batch.column(name)[row].as_py() for name in ("size", "keys", "counts"))))
                waiting += len(parts[-1][0])
                if waiting > NGRAMS_IN_FILE:  # a frequent context's followers come from many tasks
                    parts, waiting = [_merged(parts)], 0
        if parts:
            yield written()

    ordered = counted.repartition(number_of_files, "number").sortWithinPartitions("number")
    files, size, total = {}, 0, 0
    for row in sorted(ordered.mapInArrow(run, "number long, file string, size long, total long").collect()):  # one row for a million n-grams
        files[row.number] = (row.file, size)
        size, total = size + row.size, total + row.total
    return Level(folder, width, files, size), total


def _number_of_files(ngrams: int) -> int:
    return max(min(ngrams // NGRAMS_IN_FILE, SMALL_FILES), ngrams // MOST_IN_FILE) + 1


def train_language_model(df: DataFrame, order: int = 3, text_column: str = "text") -> LanguageModel:
    """Count all n-grams of the texts up to ``order`` and write the model to the session's shared folder.

    A null text is empty; an empty one still has its end.  Without any text, all chances are 1.
    """
    texts = df.select(F.col(text_column).alias("text"))
    folder = join(shared_folder(df.sparkSession), f"language-model-{uuid.uuid4().hex[:12]}")
    characters = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    number_of_files = _number_of_files(characters // 8)
    width = _HASHES // number_of_files

    def of_words(origin: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        step = width // len(keys) + 1
        parts = np.minimum(np.searchsorted(keys - origin, np.arange(len(keys)) * step), len(keys) - 1)
        # The last word is followed by one that no hash exceeds.
        return {"words": np.append(keys, _HASHES), "counts": np.append(counts, 0), "parts": parts.astype(np.uint32), "step": np.array([step])}

    words, tokens = _write_level(_count(texts, lambda block: _tokens(block)[0], width), width, number_of_files, join(folder, "level-1"), width, of_words)
    distinct, number_of_files = words.size, _number_of_files(tokens)
    model = LanguageModel(words, (), tokens, distinct)
    for depth in range(2, order + 1 if tokens else 2):
        contexts = distinct + 1 if depth == 2 else model.levels[-1].size
        if contexts * (distinct + 1) >= _HASHES:
            raise OverflowError("more pairs of a context and a word than 64 bits can number")
        width = -(-contexts // number_of_files)
        counted = _count(texts, lambda block, model=model: _followers(model, block), width * distinct)
        level, _ = _write_level(counted, width * distinct, number_of_files, join(folder, f"level-{depth}"), width, _of_followers(width, distinct, np.min_scalar_type(distinct)))
        model = LanguageModel(words, (*model.levels, level), tokens, distinct)
    return model


def _followers(model: LanguageModel, block: pa.RecordBatch) -> np.ndarray:
    """Pairs of each token's longest known context and the token, as one number."""
    hashes, first = _tokens(block)
    words, _ = model.look_up(hashes)
    ngrams, at_start = words, model.distinct
    for ngrams, _, _ in model.walk(words, first[:-1]):
        at_start = -1
    contexts = _shifted(ngrams, first[:-1], at_start)
    return (contexts * model.distinct + words)[contexts >= 0]


def _of_followers(width: int, distinct: int, dtype: np.dtype) -> Callable[[int, np.ndarray, np.ndarray], dict]:
    def build(origin: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        contexts = keys // distinct - origin
        starts = np.searchsorted(contexts, np.arange(width + 1))
        totals = np.diff(np.append(0, np.cumsum(counts))[starts])
        pointers = EliasFano.of(starts)
        with np.errstate(invalid="ignore"):
            weights = quantise(np.where(totals > 0, DISCOUNT * np.diff(starts) / np.maximum(totals, 1), 1.0))
        return {
            "size": np.array([len(starts)]), "low": pointers.low.ravel(), "bits": pointers.bits, "ones": pointers.ones, "places": pointers.words,
            "words": (keys % distinct).astype(dtype), "chances": quantise((counts - DISCOUNT) / totals[contexts]), "weights": weights,
            "marks": keys[::_MARKED] - origin * distinct,
        }

    return build


def score_texts(df: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text: ``(id, n_tokens, n_known, base_score, score)``.

    Tokens are the words and one end.  ``base_score`` takes each word alone, with one added to all
    counts; ``score`` is the model's.  A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            hashes, first = _tokens(block)
            words, counts = model.look_up(hashes)
            base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
            weight = DISCOUNT * model.distinct / model.tokens if model.tokens else 1.0
            p = np.maximum(counts - DISCOUNT, 0) / max(1, model.tokens) + weight / (model.distinct + 1)
            for _, chance, weights in model.walk(words, first[:-1]):
                p = chance + weights * p
            sums = [np.add.reduceat(values, first[:-1]) for values in ((counts > 0).astype(np.int64), base, np.log10(p))]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(first)), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    schema = [T.StructField("id", df.schema[id_column].dataType), *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")), *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))]
    return df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, T.StructType(schema))
