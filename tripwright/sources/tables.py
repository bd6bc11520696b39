"""Tables by name: a catalog table, or a ``<name>.parquet`` file in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
