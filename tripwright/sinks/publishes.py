"""Numbered publishes of a month-partitioned data set.

Each publish writes the months that it replaces to a folder of its own and then adds a record::

    <data set>/publish-000002-1f0c/source_month=2022-03/part-...   the months written by publish 2
    <data set>/_publishes/000002.json                              what the data set held after it

A record names the schema and every month's folder, so a publish becomes visible in one step, a
failed one leaves no trace that readers see and takes no number, and earlier ones stay readable.

The schema is carried on from publish to publish: new columns are added, and a column whose type
changes is widened.  Months that stay are written again only if their own values have to be widened.
Files that lack a column read as NULL there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.datasets import MONTH_COLUMN
from tripwright.sources.parquet import SchemaDriftError, wider
from tripwright.storage import child_names, join, read_text, write_new_text

RECORDS = "_publishes"


class UnknownPublishError(LookupError):
    """A data set has no publish of the number asked for."""


@dataclass(frozen=True)
class Publish:
    """A data set after one publish: its columns without the month, and each month's folder in it."""

    number: int
    schema: T.StructType
    months: dict[str, str]

    def full_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(MONTH_COLUMN, T.StringType())])


def publish_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all publishes, in order."""
    names = child_names(spark, join(folder, RECORDS))
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def find_publish(spark: SparkSession, folder: str, number: int | None = None) -> Publish | None:
    """A publish by its number, or the latest one: None if there is none yet.

    Month folders that lie directly in ``folder``, written without a record, count as publish 0.
    """
    numbers = publish_numbers(spark, folder)
    if number is None and not numbers:
        prefix = f"{MONTH_COLUMN}="
        months = {name.removeprefix(prefix): name for name in child_names(spark, folder) if name.startswith(prefix)}
        if not months:
            return None
        fields = [f for f in spark.read.parquet(folder).schema.fields if f.name != MONTH_COLUMN]
        return Publish(0, T.StructType(fields), months)
    number = numbers[-1] if number is None else number
    if number not in numbers:
        raise UnknownPublishError(f"{folder} has no publish {number}, only {numbers}")
    record = json.loads(read_text(spark, join(folder, RECORDS, f"{number:06d}.json")))
    return Publish(number, T.StructType.fromJson(record["schema"]), record["months"])


def read_publish(spark: SparkSession, folder: str, publish: Publish, months: Iterable[str] | None = None) -> DataFrame:
    """The rows that the data set held after a publish; only the chosen months' files are read."""
    chosen = [m for m in publish.months if months is None or m in set(months)]
    by_writer: dict[str, list[str]] = {}
    for month in chosen:
        path = publish.months[month]
        by_writer.setdefault(path.rpartition("/")[0], []).append(join(folder, path))
    schema = publish.full_schema()
    parts = [spark.read.schema(schema).option("basePath", join(folder, writer) if writer else folder).parquet(*paths) for writer, paths in by_writer.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _carried_on(stored: T.StructType, given: T.StructType) -> T.StructType:
    types = {f.name: f.dataType for f in stored.fields}
    for f in given.fields:
        types[f.name] = wider(types[f.name], f.dataType) if f.name in types else f.dataType
    return T.StructType([T.StructField(name, kind, True) for name, kind in types.items()])


def _described(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def publish_months(rows: DataFrame, folder: str, months: Iterable[str], *, same_schema: bool) -> Publish:
    """Replace ``months`` by ``rows``; one of them without rows is empty afterwards.

    With ``same_schema``, columns that differ from the published ones fail before anything is
    written, unless no published month stays.
    """
    spark, replaced = rows.sparkSession, set(months)
    given = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields if f.name != MONTH_COLUMN])
    last = find_publish(spark, folder)
    kept = {m: path for m, path in last.months.items() if m not in replaced} if last else {}
    schema = given if not last or (same_schema and not kept) else _carried_on(last.schema, given)
    if kept and same_schema and _described(given) != _described(last.schema):
        raise SchemaDriftError(f"the published months have the columns {_described(last.schema)}, the new ones {_described(given)}")
    if kept and any(schema[f.name].dataType != f.dataType for f in last.schema.fields):
        rows = _as(rows, schema).unionByName(_as(read_publish(spark, folder, last, kept), schema))
        kept = {}
    number = last.number + 1 if last else 1
    written = f"publish-{number:06d}-{uuid.uuid4().hex[:8]}"
    _as(rows, schema).write.partitionBy(MONTH_COLUMN).parquet(join(folder, written))
    prefix = f"{MONTH_COLUMN}="
    found = {name.removeprefix(prefix): f"{written}/{name}" for name in child_names(spark, join(folder, written)) if name.startswith(prefix)}
    publish = Publish(number, schema, dict(sorted((kept | found).items())))
    record = json.dumps({"schema": schema.jsonValue(), "months": publish.months}, indent=1)
    write_new_text(spark, join(folder, RECORDS, f"{number:06d}.json"), record)
    return publish


def _as(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows with the columns of ``schema`` and the month; absent columns are NULL."""
    present = set(rows.columns)
    columns = [(F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select(*columns, MONTH_COLUMN)
