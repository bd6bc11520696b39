"""Catalog tables: append, replace, create empty, and the DDL a frame would get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.values import checked_bigint


class TableMismatchError(ValueError):
    """Rows cannot be added to a table without losing a column or changing its values."""


def fit_to_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """``df`` with a table's columns and types, losing nothing.

    Absent columns are NULL.  Whole numbers fit a double column and whole doubles a bigint one; a
    fraction for a bigint column fails the job before any row is committed.  A column that the
    table lacks, or any other difference of types, fails at once.
    """
    given = {f.name: f.dataType for f in df.schema.fields}
    if extra := [name for name in given if name not in schema.fieldNames()]:
        raise TableMismatchError(f"{table} has no column {', '.join(extra)}")
    columns = []
    for field in schema.fields:
        value, kind = F.col(f"`{field.name}`"), given.get(field.name)
        if kind is None:
            value = F.lit(None).cast(field.dataType)
        elif isinstance(kind, T.DoubleType) and isinstance(field.dataType, T.LongType):
            value = checked_bigint(value.cast("string"), field.name)
        elif isinstance(kind, T.LongType) and isinstance(field.dataType, T.DoubleType):
            value = value.cast("double")
        elif kind != field.dataType:
            raise TableMismatchError(f"{table}: column {field.name} is {field.dataType.simpleString()}, not {kind.simpleString()}")
        columns.append(value.alias(field.name))
    return df.select(*columns)


def append_table(df: DataFrame, table: str) -> DataFrame:
    """Create ``table`` if absent, then append; returns the rows added, read from the files they are in.

    Running twice adds the rows twice.  Rows that do not fit the table, or a row that fails, leave it as
    it was.  If two loads add to one table at the same time, either may also return the other's rows.
    """
    spark, before = df.sparkSession, set()
    if spark.catalog.tableExists(table):
        df = fit_to_schema(df, spark.table(table).schema, table)
        before = set(spark.table(table).inputFiles())
    df.write.mode("append").format("parquet").saveAsTable(table)
    stored = spark.table(table)
    added = sorted(set(stored.inputFiles()) - before)
    return spark.read.schema(stored.schema).parquet(*added) if added else stored.limit(0)


def replace_table(df: DataFrame, table: str) -> None:
    """Drop and recreate ``table`` from ``df``: afterwards it holds exactly these rows and
    this schema, whatever it held before."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def create_empty_table(df: DataFrame, table: str) -> None:
    """Replace ``table`` with an empty table of ``df``'s schema; no rows are read."""
    replace_table(df.limit(0), table)


def ddl_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    """``(position, column_name, data_type)`` per column, positions from 1."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]


def ddl_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The table definition of ``schema`` as rows, one per column."""
    return spark.createDataFrame(
        ddl_rows(schema), "position int, column_name string, data_type string"
    ).orderBy(F.col("position"))


def create_table_statement(table: str, schema: T.StructType) -> str:
    """``CREATE TABLE`` text for ``schema``, with column names quoted as written."""
    cols = ",\n  ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return f"CREATE TABLE {table} (\n  {cols}\n) USING parquet"
