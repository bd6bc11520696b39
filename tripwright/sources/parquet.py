"""Parquet files and sets of monthly Parquet files.

A monthly set is an explicit list built from (dataset, year, months) - never a glob, so a
missing month is an error instead of a silently smaller result.  Each row is tagged with
the month of the file it came from (``source_month``), taken from the file name and not
from any timestamp, so late rows stay in the month that published them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.datasets import MONTH_COLUMN, DatasetSpec


class MissingMonthError(FileNotFoundError):
    """A monthly file the job needs does not exist."""


class SchemaDriftError(ValueError):
    """A monthly file's schema differs from the first month's where drift is not allowed."""


def month_label(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def monthly_paths(
    spec: DatasetSpec, folder: str, year: int, months: Iterable[int] = range(1, 13)
) -> dict[str, str]:
    """``{"YYYY-MM": path}`` for the dataset's monthly files under ``folder``."""
    base = folder.rstrip("/")
    return {month_label(year, m): f"{base}/{spec.month_file(year, m)}" for m in months}


def month_from_path(spec: DatasetSpec, path: Column) -> Column:
    """The ``YYYY-MM`` a monthly file name carries, extracted from a file path column.

    A file whose name carries no month fails the job instead of loading untagged.
    """
    prefix, rest = spec.file_template.split("{year}", 1)
    suffix = rest.split("{month:02d}", 1)[1]
    pattern = re.escape(prefix) + r"([0-9]{4}-[0-9]{2})" + re.escape(suffix) + r"(/|$)"
    month = F.regexp_extract(path, pattern, 1)
    failed = F.raise_error(F.concat(F.lit("not a monthly file name: "), path)).cast("string")
    return F.when(month == F.lit(""), failed).otherwise(month)


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema from the file footer; a missing path raises before anything is read."""
    try:
        return spark.read.parquet(path).schema
    except Exception as exc:  # the reader reports a missing path as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingMonthError(f"monthly file not found: {path}") from exc
        raise


def read_month_schemas(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, T.StructType]:
    """Schema of every month, checking first that every file exists."""
    return {month: read_schema(spark, path) for month, path in paths.items()}


def _signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_months_strict(
    spark: SparkSession, spec: DatasetSpec, paths: Mapping[str, str]
) -> DataFrame:
    """Union of monthly files that must all share the first month's schema exactly.

    Every file is checked (existence, then column names, types and order) before any row
    is read; the read itself is one scan over all files, tagged with each file's month.
    """
    schemas = read_month_schemas(spark, paths)
    months = list(paths)
    first = _signature(schemas[months[0]])
    for month in months[1:]:
        if _signature(schemas[month]) != first:
            raise SchemaDriftError(
                f"{spec.name} {month}: schema {_signature(schemas[month])} differs from "
                f"{months[0]}: {first}"
            )
    df = spark.read.parquet(*paths.values())
    return df.withColumn(MONTH_COLUMN, month_from_path(spec, F.col("_metadata.file_path")))


def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """A type that holds the values of both: numbers widen, anything else that differs becomes text."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, (T.FloatType, T.DoubleType)) or isinstance(b, (T.FloatType, T.DoubleType)):
            return T.DoubleType()
        return T.LongType()
    return T.StringType()


def merged_schema(spec: DatasetSpec, schemas: Iterable[T.StructType]) -> T.StructType:
    """Columns aligned by name: known columns in the dataset's order, then new ones in order of
    first appearance.  Known columns take the published type, so it is the same whichever months
    are read together; new ones take the widest type any month gives them."""
    types: dict[str, T.DataType] = {}
    order: list[str] = []
    for schema in schemas:
        for f in schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = wider(types[f.name], f.dataType)
    known = [c for c in spec.column_names if c in types]
    extra = [c for c in order if not spec.is_known(c)]
    fields = []
    published = {f.name: f.dataType for f in spec.lake_schema().fields}
    for name in known + extra:
        dtype = published.get(name, types[name])
        if isinstance(dtype, T.NullType):
            dtype = T.DoubleType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def read_months_aligned(
    spark: SparkSession,
    spec: DatasetSpec,
    paths: Mapping[str, str],
    *,
    file_column: str | None = None,
) -> DataFrame:
    """Union of monthly files whose schemas may drift.

    Months are grouped by identical schema and each group is read with one scan; the groups
    are then aligned by name to the merged schema, with absent columns as NULL.  Nothing is
    dropped and duplicates are kept.  With ``file_column`` each row also carries the name of
    its file.
    """
    schemas = read_month_schemas(spark, paths)
    target = merged_schema(spec, schemas.values())
    groups: dict[tuple, list[str]] = {}
    for month, schema in schemas.items():
        groups.setdefault(tuple(_signature(schema)), []).append(paths[month])
    parts = []
    for signature, group_paths in groups.items():
        present = {name for name, _ in signature}
        df = spark.read.parquet(*group_paths)
        cols = [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
        cols.append(month_from_path(spec, F.col("_metadata.file_path")).alias(MONTH_COLUMN))
        if file_column:
            cols.append(F.col("_metadata.file_name").alias(file_column))
        parts.append(df.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def schema_differences(
    schemas: Mapping[str, T.StructType],
) -> list[tuple[str, str, str | None, str | None]]:
    """``(month, column, first_type, month_type)`` for every column whose presence or type
    differs from the first month's; columns compare by exact name."""
    months = list(schemas)
    first = {f.name: f.dataType.simpleString() for f in schemas[months[0]].fields}
    rows = []
    for month in months[1:]:
        current = {f.name: f.dataType.simpleString() for f in schemas[month].fields}
        names = list(first) + [c for c in current if c not in first]
        for name in names:
            a, b = first.get(name), current.get(name)
            if a != b:
                rows.append((month, name, a, b))
    return rows
