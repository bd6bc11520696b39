"""Find benchmark passages in documents by winnowing.

Both sides are cut into runs of five words.  Of every six neighbouring runs, the one with the
smallest hash is kept as a fingerprint, so any ten words in a row leave the same fingerprint in a
document and in a benchmark item.  Fingerprints that meet are extended word by word, each carrying
the words around it, and count when at least ten words in a row agree.  An item of fewer words is
looked up as a whole.

A null text has no words.  Items with equal ids count as one, those without an id under "".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.columns import content_key, free_name
from tripwright.llm.textarrays import NOT_ALPHANUMERIC, find_words, mix, run_hashes, slices
from tripwright.storage import Workspace

SPAN = 10
GRAM = 5
#: Words kept on either side of a fingerprint: a span of ten around it reaches no further.
_REACH = SPAN - GRAM

#: Bits of the filter that spares the join document fingerprints no item has: 2 MB at any size.
FILTER_BITS = 1 << 24

_MARK = "struct<at: long, length: int, print: long, around: array<long>>"


def winnow(words_hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the fingerprints of all texts, and the hash of every run of five words."""
    grams = run_hashes(words_hashes, GRAM)
    window = SPAN - GRAM + 1
    n = max(0, len(grams) - window + 1)
    best, place = grams[:n].copy(), np.arange(n)
    for j in range(1, window):
        lower = grams[j : j + n] <= best
        best = np.where(lower, grams[j : j + n], best)
        place[lower] = np.flatnonzero(lower) + j
    inside = np.zeros(len(words_hashes) + 1, np.int64)  # windows that run over the end of a text don't count
    counts = np.diff(first)
    np.add.at(inside, first[:-1][counts >= SPAN], 1)
    np.add.at(inside, first[1:][counts >= SPAN] - SPAN + 1, -1)
    return np.unique(place[np.cumsum(inside)[:n] > 0]), grams


def _mark_batches(batches: Iterator[pa.RecordBatch], lengths: list[int] | None, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text; with ``known``, only those that its bits may hold.

    ``lengths`` are the short lengths to look up; None marks short texts themselves as a whole.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(part.column("text"), NOT_ALPHANUMERIC)
            counts = np.diff(words.first)
            places, grams = winnow(words.hashes, words.first)
            found = [(places, np.full(len(places), GRAM), grams[places])]
            for length in range(1, SPAN) if lengths is None else lengths:
                if lengths is None:
                    at = words.first[:-1][counts == length]
                else:
                    at = np.arange(max(0, len(words.hashes) - length + 1))
                    text = np.searchsorted(words.first, at, "right") - 1
                    at = at[at + length <= words.first[text + 1]]
                whole = run_hashes(words.hashes, length)[at]
                found.append((at, np.full(len(at), -length), mix(whole + np.uint64(length))))
            at, length, prints = (np.concatenate(x) for x in zip(*found, strict=True))
            if known is not None:
                bit = (prints % np.uint64(FILTER_BITS)).astype(np.int64)
                hit = (known[bit >> 6] >> (bit & 63)) & 1 > 0
                at, length, prints = at[hit], length[hit], prints[hit]
            order = np.argsort(at, kind="stable")
            at, length, prints = at[order], length[order], prints[order]
            text = np.searchsorted(words.first, at, "right") - 1
            near = at[:, None] + np.arange(-_REACH, GRAM + _REACH)
            outside = (near < words.first[text][:, None]) | (near >= words.first[text + 1][:, None])
            around = np.where(outside, np.uint64(0), words.hashes[np.clip(near, 0, max(0, len(words.hashes) - 1))] if len(at) else np.uint64(0))
            marks = pa.StructArray.from_arrays(
                [
                    pa.array(at - words.first[text]),
                    pa.array(length.astype(np.int32)),
                    pa.array(prints.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * near.shape[1], around.astype(np.uint64).view(np.int64).ravel()),
                ],
                ["at", "length", "print", "around"],
            )
            ends = np.searchsorted(at, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts), pa.ListArray.from_arrays(ends, marks)], ["id", "n_words", "marks"])


def _marks(texts: DataFrame, lengths: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(lambda batches: _mark_batches(batches, lengths, known), f"id {kind}, n_words long, marks array<{_MARK}>")


def _filter(items: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for each fingerprint of the items, and the lengths of short items."""
    bit = F.pmod(F.col("print"), F.lit(FILTER_BITS))
    cells = items.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(print, {FILTER_BITS}) & 63 as int))")).alias("bits"))
    known = np.zeros(FILTER_BITS // 64, np.int64)
    for cell, bits in cells.collect():
        known[cell] = bits
    return known, sorted(-row.length for row in items.where("length < 0").select("length").distinct().collect())


def _equal_words(places: range) -> Column:
    """How many words agree one after another, over the given places around two fingerprints."""
    same = F.when(F.lit(False), 0)
    for count, i in enumerate(places):
        same = same.when((F.col("around")[i] != F.col("item_around")[i]) | (F.col("around")[i] == 0), count)
    return same.otherwise(len(places))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """One row per document: ``(id, n_words, n_hit, items, spans)``.

    ``items`` are the sorted ids, as text, of the items of which a passage occurs; ``spans`` are
    the separate runs of words inside such passages, and ``n_hit`` is the number of their words.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    items = _marks(benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("id"), F.col(text_column).alias("text")))
    items = work.store(items.select(F.col("id").alias("item"), F.inline("marks")).drop("at").distinct(), "items")
    known, lengths = _filter(items)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = work.store(_marks(texts, lengths, known).withColumn("row", F.monotonically_increasing_id()), "documents")

    met = marked.select("row", F.inline("marks")).join(items.withColumnRenamed("around", "item_around"), ["print", "length"])
    before = _equal_words(range(_REACH - 1, -1, -1))
    after = _equal_words(range(_REACH + GRAM, 2 * _REACH + GRAM))
    whole = F.col("length") < 0
    spans = met.select(
        "row",
        "item",
        F.when(whole, F.col("at")).otherwise(F.col("at") - before).alias("start"),
        F.when(whole, F.col("at") - F.col("length")).otherwise(F.col("at") + GRAM + after).alias("end"),
        whole.alias("whole"),
    ).where(f"whole or end - start >= {SPAN}")
    spans = work.store(spans.distinct(), "spans")

    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.select("row", "start", "end").distinct().withColumn("reached", F.coalesce(reached, F.lit(-1)))
    runs = runs.withColumn("run", F.sum((F.col("start") > F.col("reached")).cast("int")).over(in_order))
    runs = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    named = spans.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return marked.drop("marks").join(runs, "row", "left").join(named, "row", "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without the documents that hold a benchmark passage.

    That is ``SPAN`` words in a row of an item, or the whole of an item that is shorter.  Leave items of
    a word or two out of ``benchmark`` if documents with those words are to stay.
    """
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, content_key(F.col(text_column), F.col(id_column)))
    found = find_benchmark_passages(keyed, benchmark, key, text_column).where("n_hit > 0").select(F.col("id").alias(key))
    return keyed.join(found, key, "left_anti").select(*docs.columns)
