"""Hard negatives: for an anchor and a row of its label, rows of other labels that score almost as high.

Vectors become integers, and a score is the exact inner product of two of them.  Scores come from
Kronecker-packed products: the components of several rows, shifted to be positive, lie in separate
fields of one wide integer.  One multiplication by an anchor's component serves all of them, and the
fields of the sum are the rows' scores.  The wide integers have at most 53 bits, so doubles hold them
exactly and matrix products can be used.  Rare vectors that are too long for one field are multiplied
as integers of any size.

Anchors are taken in groups of bounded size, each of which is sent to all tasks; rows stay where they
are.  Each task keeps the best rows of an anchor that it has seen, so its memory and what it returns
depend on the group of anchors only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.storage import Workspace

#: Components of all anchors that are sent to the tasks at a time, and scores computed at once.
COMPONENTS_AT_ONCE = 4_000_000
SCORES_AT_ONCE = 1_000_000
_EXACT = 2.0**53
_LEAST, _MOST = -(2**63), 2**63 - 1


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray | None:
    """Inner products of whole-number vectors, several rows at once; None if a field can't hold them."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low, other = anchors.min(), rows.min()
    left, right = anchors - low, rows - other
    largest = max(1.0, left.max()) * max(1.0, right.max()) * anchors.shape[1]
    if not largest < _EXACT / 2:
        return None
    bits = int(largest).bit_length()
    fields = 53 // bits
    groups = -(-len(rows) // fields)
    packed = np.zeros((groups, rows.shape[1]))
    for field in range(fields):
        part = right[field * groups : (field + 1) * groups]
        packed[: len(part)] += part * 2.0 ** (bits * field)
    sums = (left @ packed.T).astype(np.int64)
    scores = np.concatenate([sums >> (bits * field) & ((1 << bits) - 1) for field in range(fields)], axis=1)[:, : len(rows)]
    # What the shifts added: low * sum(right) + other * sum(left) + n * low * other.
    of_rows = int(low) * right.sum(1).astype(np.int64) + anchors.shape[1] * int(low) * int(other)
    return scores + of_rows[None, :] + (int(other) * left.sum(1).astype(np.int64))[:, None]


def _any_size(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    whole = [[[int(x) for x in vector] for vector in vectors] for vectors in (anchors, rows)]
    return np.array([[max(_LEAST, min(_MOST, sum(map(int.__mul__, a, r)))) for r in whole[1]] for a in whole[0]], np.int64).reshape(len(anchors), len(rows))


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact scores of all anchors with all rows; beyond 64 bits they stop at the last value."""
    limit = math.sqrt(_EXACT / 4 / max(1, anchors.shape[1])) / 4
    short = [np.abs(vectors).max(axis=1, initial=0) < limit for vectors in (anchors, rows)]
    scores = packed_products(anchors, rows) if short[0].all() and short[1].all() else None
    if scores is None:
        scores = np.empty((len(anchors), len(rows)), np.int64)
        scores[np.ix_(*short)] = packed_products(anchors[short[0]], rows[short[1]])
        scores[~short[0]] = _any_size(anchors[~short[0]], rows)
        scores[np.ix_(short[0], ~short[1])] = _any_size(anchors[short[0]], rows[~short[1]])
    return scores


class _Best:
    """The best rows of each of several groups: highest scores first, then smallest ids."""

    def __init__(self, groups: int, most: int):
        self.most, self.floor = most, np.full(groups, _LEAST)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        if not len(group):
            return
        group, score, id = np.append(self.group, group), np.append(self.score, score), np.append(self.id, id)
        order = np.lexsort((id, -1 - score, group))  # -1 - x turns the order round and never overflows
        group, score, id = group[order], score[order], id[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank < self.most
        self.group, self.score, self.id = group[kept], score[kept], id[kept]
        full = rank == self.most - 1
        self.floor[group[full]] = score[full]


@dataclass(frozen=True)
class _Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _whole(vectors: pa.Array | list, size: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``, cut or filled with zeros to a length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == size).all():
        return values.reshape(len(lengths), size)
    out = np.zeros((len(lengths), size))
    inside = np.arange(size)[None, :] < lengths[:, None]
    out[inside] = values[(np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)) < size]
    return out


def _scored(batches: Iterator[pa.RecordBatch], anchors: _Anchors, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all anchors with a few rows at a time, whether labels agree, and the rows' ids."""
    step = max(64, SCORES_AT_ONCE // max(1, len(anchors.ids)))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            rows = batch.slice(start, step)
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            yield inner_products(anchors.vectors, _whole(rows.column("vector"), anchors.vectors.shape[1], scale)), anchors.labels[:, None] == labels[None, :], ids


def _ranked(best: DataFrame, most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of its label, the best ``negatives``.

    A negative has another label and a score within ``percent`` of the positive's.  Equal scores go by
    the smaller id.  Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``, ranks from 1.

    Rows without an id or label, or whose vector is null or has a null or endless component, take no
    part.  A shorter vector's missing components are 0.  Rows that repeat an id are rows of their own,
    but never their own anchor's; of anchors that share an id, the one with the smallest label and
    vector counts.
    """
    spark, work = df.sparkSession, Workspace(df.sparkSession, "hard-negatives")
    vector = F.col("vector")
    endless = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = df.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    rows = given.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), F.col(vector_column).alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(vector.isNotNull() & ~endless)
    picked = work.store(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    size = picked.agg(F.max(F.size("vector"))).first()[0] or 1
    group_size, last, parts = max(1, COMPONENTS_AT_ONCE // size), None, []
    rows = rows.select("id", "label", "vector")
    while True:
        table = (picked if last is None else picked.where(F.col("id") > last)).orderBy("id").limit(group_size).toArrow()
        if not table.num_rows:
            break
        batch = table.combine_chunks().to_batches()[0]
        last = batch.column("id")[-1].as_py()
        anchors = _Anchors(batch.column("id").to_numpy(), batch.column("label").to_numpy(), _whole(batch.column("vector"), size, scale))
        parts.append(work.store(_mine(rows, spark.sparkContext.broadcast(anchors), scale, positives, negatives, percent), f"part-{len(parts)}"))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, parts)


def _mine(rows: DataFrame, sent, scale: int, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """The hard negatives of one group of anchors."""
    spark = rows.sparkSession
    schema = "group long, score long, id long"

    def as_batch(best: _Best) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(best.group), pa.array(best.score), pa.array(best.id)], ["group", "score", "id"])

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = _Best(len(anchors.ids), positives)
        for scores, same, ids in _scored(batches, anchors, scale):
            group, row = np.nonzero(same & (scores >= best.floor[:, None]) & (anchors.ids[:, None] != ids[None, :]))
            best.add(group, scores[group, row], ids[row])
        yield as_batch(best)

    found = _ranked(rows.mapInArrow(find_positives, schema), positives).orderBy("group", "rank").toArrow()
    anchor, score, positive = (found.column(c).to_numpy() for c in ("group", "score", "id"))
    # Pairs of an anchor and a positive, in layers that hold each anchor once at most.
    layer = found.column("rank").to_numpy()
    low = np.array([-(-percent[0] * int(s) // 100) for s in score], np.int64)
    high = np.array([percent[1] * int(s) // 100 for s in score], np.int64)
    pairs = spark.sparkContext.broadcast((anchor, layer, low, high))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, (anchor, layer, low, high) = sent.value, pairs.value
        best = _Best(len(anchor), negatives)
        layers = [np.flatnonzero(layer == n) for n in range(1, positives + 1)]
        for scores, same, ids in _scored(batches, anchors, scale):
            for members in layers:
                some = scores[anchor[members]]
                fits = (some >= np.maximum(low[members], best.floor[members])[:, None]) & (some <= high[members][:, None]) & ~same[anchor[members]]
                group, row = np.nonzero(fits)
                best.add(members[group], some[group, row], ids[row])
        yield as_batch(best)

    ids = sent.value.ids
    names = pa.table({"group": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
    # At most ``positives`` rows for each anchor of the group.
    listed = F.broadcast(spark.createDataFrame(names))
    return _ranked(rows.mapInArrow(find_negatives, schema), negatives).join(listed, "group").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
