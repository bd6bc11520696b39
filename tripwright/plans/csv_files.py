"""Many CSV files into one table, each read by its own header.

Files come by URL (``http(s)://`` or ``file://``, fetched by the executors) or by path.  Those with
equal headers are read together, fields bind by name in any order, and a column that a file lacks is
NULL in its rows.  A column that the data set doesn't have fails the load.  All rows are added by one
write, so either every file is loaded or none.

``load_csv_urls`` refuses bad lines; ``load_good_lines`` sets them aside with the columns at fault.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.datasets import MONTH_COLUMN, DatasetSpec
from tripwright.functions.values import cast_or_null, null_tokens_to_null
from tripwright.operators.row_index import with_file_row_index
from tripwright.sinks.tables import TableMismatchError, append_table
from tripwright.sources.csv import QUOTE
from tripwright.sources.urls import read_lines_by_url
from tripwright.storage import Workspace

SOURCE_FILE = "source_file"
INDEX = "index"
_BROKEN = "__broken"


def file_name(location: str) -> str:
    return location.rstrip("/").rsplit("/", 1)[-1]


def _lines(spark: SparkSession, location: list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` of files that are all named by URL or all by path."""
    if "://" in location[0] and location[0].startswith(("http", "file://")):
        return read_lines_by_url(spark, location)
    files = [with_file_row_index(spark.read.text(path).withColumnRenamed("value", "line"), "line_no").withColumn("file_name", F.lit(file_name(path))) for path in location]
    return reduce(DataFrame.unionByName, files)


def _first_lines(spark: SparkSession, locations: list[str]) -> dict[str, str]:
    """Each file's header; only the start of a file is read."""
    urls = [x for x in locations if x.startswith(("http://", "https://", "file://"))]
    found = {row.file_name: row.line for row in read_lines_by_url(spark, urls, lines=1).collect()} if urls else {}
    for path in set(locations) - set(urls):
        first = spark.read.text(path).first()
        if first:
            found[file_name(path)] = first.value
    if missing := [x for x in locations if file_name(x) not in found]:
        raise ValueError(f"no header line in {', '.join(missing)}")
    return found


def check_lines(spark: SparkSession, spec: DatasetSpec, locations: Iterable[str]) -> DataFrame:
    """Every data line of the files, typed, with what is wrong with it.

    Columns: ``source_file``, ``source_month`` (from the file's name), ``index``, the data set's
    columns, ``line``, ``is_bad`` and ``bad_columns``: the columns whose values don't fit, in the
    file's order, NULL if the number of fields is wrong.  A bad value is NULL in its column.
    """
    locations = sorted(set(locations))
    names = [file_name(x) for x in locations]
    if not names or len(set(names)) < len(names):
        raise ValueError("files need names of their own, and at least one must be given")
    by_header: dict[tuple[bool, str], list[str]] = {}
    for location, header in _first_lines(spark, locations).items():
        address = locations[names.index(location)]
        by_header.setdefault(("://" in address, header), []).append(address)
    types = {f.name: f.dataType for f in spec.lake_schema().fields if f.name != MONTH_COLUMN}
    parts = []
    for (_, header), members in by_header.items():
        columns = next(csv.reader([header]))
        if extra := [c for c in columns if c not in types]:
            raise TableMismatchError(f"{', '.join(map(file_name, members))}: {spec.name} trips have no column {', '.join(extra)}")
        parts.append(_checked(_lines(spark, members), columns, types))
    return reduce(DataFrame.unionByName, parts)


def _checked(lines: DataFrame, columns: list[str], types: dict) -> DataFrame:
    schema = ", ".join(f"`{c}` STRING" for c in [*columns, _BROKEN])
    fields = F.from_csv("line", schema, {"mode": "PERMISSIVE", "escape": QUOTE, "columnNameOfCorruptRecord": _BROKEN})
    parsed = lines.where("line_no > 0").select("file_name", "line_no", "line", fields.alias("field"))
    wrong_count = F.col(f"field.{_BROKEN}").isNotNull() | (F.trim("line") == "")
    texts = F.struct(*(null_tokens_to_null(F.col(f"field.`{c}`")).alias(c) for c in columns))
    parsed = parsed.select("file_name", "line_no", "line", wrong_count.alias("wrong_count"), texts.alias("text"))
    values = F.struct(*(cast_or_null(F.col(f"text.`{c}`"), types[c]).alias(c) for c in columns))
    parsed = parsed.select("*", values.alias("value"))
    at_fault = F.concat_ws(",", *(F.when(F.col(f"text.`{c}`").isNotNull() & F.col(f"value.`{c}`").isNull(), c) for c in columns))
    return parsed.select("*", at_fault.alias("at_fault")).select(
        F.col("file_name").alias(SOURCE_FILE),
        F.regexp_extract("file_name", r"[0-9]{4}-[0-9]{2}", 0).alias(MONTH_COLUMN),
        (F.col("line_no") - 1).alias(INDEX),
        *((F.col(f"value.`{c}`") if c in columns else F.lit(None).cast(kind)).alias(c) for c, kind in types.items()),
        "line",
        (F.col("wrong_count") | (F.col("at_fault") != "")).alias("is_bad"),
        F.when(~F.col("wrong_count"), F.col("at_fault")).alias("bad_columns"),
    )


def _refused() -> Column:
    message = F.concat(F.lit("bad line "), F.col(INDEX).cast("string"), F.lit(" of "), SOURCE_FILE, F.lit(": "), F.coalesce("bad_columns", F.lit("wrong number of fields")))
    return F.when(F.col("is_bad"), F.raise_error(message).cast("string")).otherwise(F.col(SOURCE_FILE))


def load_csv_urls(spark: SparkSession, spec: DatasetSpec, urls: Iterable[str], table: str) -> DataFrame:
    """Append every row of the files to ``table``, created if absent; returns the rows added.

    A URL that can't be read whole, or a value that doesn't fit its column, fails the load, and
    nothing is added.
    """
    checked = check_lines(spark, spec, urls)
    rows = checked.withColumn(SOURCE_FILE, _refused()).drop("line", "is_bad", "bad_columns")
    return append_table(rows, table)


def load_good_lines(spark: SparkSession, spec: DatasetSpec, locations: Iterable[str], table: str, quarantine: str) -> DataFrame:
    """Append good lines to ``table`` and bad ones to ``quarantine``; returns the bad ones.

    The result has ``source_file``, ``index``, ``line`` as it stands in the file, and ``bad_columns``.
    Bad lines never stop the load, and each line goes to one of the tables.
    """
    work = Workspace(spark, "csv-lines")
    try:
        checked = work.store(check_lines(spark, spec, locations), "checked")  # the files are read once
        append_table(checked.where("not is_bad").drop("line", "is_bad", "bad_columns"), table)
        return append_table(checked.where("is_bad").select(SOURCE_FILE, INDEX, "line", "bad_columns"), quarantine)
    finally:
        work.drop("checked")
