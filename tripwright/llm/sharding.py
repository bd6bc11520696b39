"""Contiguous shards of nearly equal size in bytes.

Rows keep the order in which they are stored.  Each partition's total size is summed first; a
running sum over these few totals, plus a running sum inside each partition, gives every row its
place among all bytes, and cutting at equal targets gives its shard.  No step sorts or numbers all
rows in one place.

A null text counts as empty.  Each row takes its text's bytes plus one.  Rows that repeat are
placed one by one, so no rule ties equal texts to one shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.storage import Workspace


def balanced_shards(df: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``(id, size, text_crc32, shard, slot)``.

    ``slot`` numbers a shard's rows from 0 without gaps.  The first byte of a row decides its
    shard, so sizes differ from an equal share by at most one row's.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = df.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("place"),
    )
    work = Workspace(df.sparkSession, "shards")
    rows = work.store(rows, "rows")  # the numbers of a partition's rows must not change from here on

    # One row per partition from here, so this one window stays small.
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("place")
    placed = rows.join(work.store(offsets, "offsets"), "part").select(
        "id",
        "size",
        "text_crc32",
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("row"),
        F.expr(f"(bytes_before + sum(size) over (partition by part order by place) - size) * {shards} div all_bytes").cast("int").alias("shard"),
    )
    placed = work.store(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
