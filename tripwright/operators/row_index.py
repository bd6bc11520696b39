"""File-order row numbers without funnelling a file through one task.

Each input split is read in file order, so a row's position is the number of rows in the
earlier splits of its file plus its position inside its own split.  The per-split counts are
a small aggregate (one row per split) joined back to the rows, broadcast when the number of
splits is known to be small.  Either the aggregate is part of the job that consumes the rows
(``with_file_row_index``), or it runs first and comes back as a literal table together with
any other per-split aggregates the caller needs (``split_summary``).  Re-running a task
re-reads the same split in the same order, so the numbering survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

FILE_PATH = "__file_path"
SPLIT_START = "__split_start"
ROW_ID = "__row_id"
_FIRST = "__split_first_row"
_OFFSET = "__split_offset"

# Beyond this many splits the split table is joined with a shuffle instead of broadcast.
MAX_BROADCAST_SPLITS = 200_000


def tag_splits(df: DataFrame) -> DataFrame:
    """Add the file path and split start of each row of a file-source DataFrame (batch or
    stream).  Must be applied directly on the scan, before any shuffle."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.file_block_start").alias(SPLIT_START),
    )


def add_row_ids(df: DataFrame) -> DataFrame:
    """Add an id that increases with the row's position inside its partition."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def tag_rows(df: DataFrame) -> DataFrame:
    """Add the file path, split start and an increasing row id to a file-source DataFrame."""
    return add_row_ids(tag_splits(df))


def number_tagged_rows(
    tagged: DataFrame, index_col: str = "index", split_bound: int | None = None
) -> DataFrame:
    """Turn the tags of ``tag_rows`` into a 0-based position within each file.

    The result keeps ``FILE_PATH`` (callers may keep or drop it) and drops the other tags.
    """
    splits = tagged.groupBy(FILE_PATH, SPLIT_START).agg(
        F.min(ROW_ID).alias(_FIRST), F.count(F.lit(1)).alias("__rows")
    )
    earlier = Window.partitionBy(FILE_PATH).orderBy(SPLIT_START).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        FILE_PATH,
        SPLIT_START,
        _FIRST,
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias(_OFFSET),
    )
    if split_bound is not None and split_bound <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    joined = tagged.join(splits, [FILE_PATH, SPLIT_START])
    data_cols = [c for c in tagged.columns if c not in (SPLIT_START, ROW_ID)]
    index = (F.col(_OFFSET) + F.col(ROW_ID) - F.col(_FIRST)).alias(index_col)
    return joined.select(index, *[F.col(c) for c in data_cols])


def split_bound(df: DataFrame) -> int:
    """An upper bound on the splits a file scan reads: one per partition plus one per file."""
    return df.rdd.getNumPartitions() + len(df.inputFiles())


def with_file_row_index(df: DataFrame, index_col: str = "index") -> DataFrame:
    """``df`` (a file scan) with a leading 0-based position of each row within its file."""
    numbered = number_tagged_rows(tag_rows(df), index_col, split_bound(df))
    return numbered.drop(FILE_PATH)


def split_summary(
    spark: SparkSession, tagged: DataFrame, extra: Sequence[Column] = ()
) -> tuple[DataFrame, list[Row]]:
    """One pass over ``tagged`` giving each split's row count (plus any ``extra`` per-split
    aggregates), and the split offsets as a small literal table ready to broadcast.

    The summary has one row per input split, so it is small whatever the data size; callers
    check ``split_bound`` before choosing this path.
    """
    summary = (
        tagged.groupBy(FILE_PATH, SPLIT_START)
        .agg(F.min(ROW_ID).alias(_FIRST), F.count(F.lit(1)).alias("__rows"), *extra)
        .collect()
    )
    offsets = []
    by_file: dict[str, list[Row]] = {}
    for row in summary:
        by_file.setdefault(row[FILE_PATH], []).append(row)
    for path, splits in by_file.items():
        offset = 0
        for row in sorted(splits, key=lambda r: r[SPLIT_START]):
            offsets.append((path, row[SPLIT_START], row[_FIRST], offset))
            offset += row["__rows"]
    table = spark.createDataFrame(
        offsets, f"{FILE_PATH} string, {SPLIT_START} bigint, {_FIRST} bigint, {_OFFSET} bigint"
    )
    return table, summary


def number_with_offsets(tagged: DataFrame, offsets: DataFrame, index_col: str = "index") -> DataFrame:
    """Apply split offsets from ``split_summary`` to the rows of the same tagged scan."""
    joined = tagged.join(F.broadcast(offsets), [FILE_PATH, SPLIT_START])
    data_cols = [c for c in tagged.columns if c not in (FILE_PATH, SPLIT_START, ROW_ID)]
    index = (F.col(_OFFSET) + F.col(ROW_ID) - F.col(_FIRST)).alias(index_col)
    return joined.select(index, *[F.col(c) for c in data_cols])
