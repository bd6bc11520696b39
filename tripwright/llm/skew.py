"""Joins whose rows may mostly share a few keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.columns import free_name
from tripwright.storage import Workspace

#: A key is frequent if it has more than this part of all rows, so there are fewer frequent keys than this.
PARTS = 2_000


def frequent_keys(counts: DataFrame, work: Workspace, rows: DataFrame | None = None) -> DataFrame:
    """The frequent keys of a table of keys and their ``size``, and into how many ``parts`` to split each.

    ``rows`` may name the stored rows that were counted, so that the counts are computed only once.
    """
    total = (counts.agg(F.sum("size")).first()[0] or 0) if rows is None else rows.count()
    share = F.lit(max(total / PARTS, 1.0))
    frequent = counts.where(F.col("size") > share).withColumn("parts", F.ceil(F.col("size") / share)).drop("size")
    return work.store(frequent, f"frequent-{uuid.uuid4().hex[:12]}")


def join_spread(rows: DataFrame, table: DataFrame, frequent: DataFrame, by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table`` on the keys of ``frequent``, which says how to split those of many rows.

    The rows of a frequent key are dealt out by their column ``by``, and each part gets a copy of the
    key's row in ``table``.  Rows without a key match nothing and are dealt out as well.
    """
    on = [c for c in frequent.columns if c != "parts"]
    part = free_name(rows.join(table, on), "part")
    split = F.broadcast(frequent.withColumnRenamed("parts", f"{part}s"))
    parts = F.coalesce(f"{part}s", F.lit(1))
    missing = F.greatest(*(F.col(c).isNull() for c in on), F.lit(False))
    dealt = rows.join(split, on, "left").withColumn(part, F.pmod(F.xxhash64(by), F.when(missing, PARTS).otherwise(parts)))
    copies = table.join(split, on, "left").withColumn(part, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop(f"{part}s")
    return dealt.drop(f"{part}s").join(copies, [*on, part], how).drop(part)
