"""Tables in a relational database reached over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000
) -> None:
    """Create ``table`` if absent and append ``df``.

    Each partition writes in its own transaction, so a failed job can leave some partitions
    written; a successful one adds every row once.
    """
    (
        df.write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate ``table`` with ``df``'s schema (no truncate, so the schema changes)."""
    df.write.mode("overwrite").option("truncate", False).jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    *,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table; zoneless timestamps come back as ``timestamp_ntz``.

    With ``column`` and its bounds the read is split into ``num_partitions`` range queries
    that run in parallel; without them one task reads the whole table.
    """
    reader = spark.read.option("preferTimestampNTZ", True)
    if column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return reader.jdbc(
            url,
            table,
            column=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return reader.jdbc(url, table, properties=properties or {})
