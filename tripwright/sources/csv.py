"""Headed CSV files, plain or gzip, read as text columns bound by header name.

Every column is read as a string so the loaders can apply their own null tokens and checked
casts.  The codec follows the file suffix (``.csv.gz`` is gzip).  A gzip file cannot be
split, so a large one arrives as a single partition; callers that need parallelism after
the read repartition.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.sources.urls import is_web_url, read_lines_by_url

# A null marker that cannot occur in text, so the reader keeps every quoted value as written.
NO_NULL_MARKER = "\u0000"
# Inside a quoted value, a quote is written twice; a backslash is an ordinary character.
QUOTE = '"'


def read_csv_text(
    spark: SparkSession,
    paths: str | list[str],
    *,
    keep_text: bool = False,
) -> DataFrame:
    """Read headed CSV as string columns named by the header.

    Rows with the wrong number of fields, or an unclosed quote, fail the read.  With
    ``keep_text`` a quoted empty field stays the empty string instead of becoming NULL.
    An ``http(s)://`` location is fetched by the executors and parsed line by line.
    """
    if isinstance(paths, str) and is_web_url(paths):
        return parse_lines(read_lines_by_url(spark, [paths]), keep_text=keep_text)
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", QUOTE)
        .option("multiLine", False)
    )
    if keep_text:
        reader = reader.option("nullValue", NO_NULL_MARKER)
    return reader.csv(paths)


def parse_lines(
    lines: DataFrame, *, keep_text: bool = False, with_line_no: bool = False
) -> DataFrame:
    """Parse numbered lines ``(file_name, line_no, line)`` of one CSV file, line 0 being the
    header, into string columns named by the header; optionally keep ``line_no``.

    Only the header line reaches the driver.  A line with the wrong number of fields fails.
    """
    header = lines.where(F.col("line_no") == F.lit(0)).select("line").first()
    if header is None:
        raise ValueError("the file has no header line")
    columns = next(csv.reader([header[0]]))
    ddl = ", ".join(f"`{c}` STRING" for c in columns)
    options = {"mode": "FAILFAST", "escape": QUOTE}
    if keep_text:
        options["nullValue"] = NO_NULL_MARKER
    fields = F.from_csv(F.col("line"), ddl, options).alias("__fields")
    data = lines.where((F.col("line_no") > F.lit(0)) & (F.trim("line") != "")).select("line_no", fields)
    kept = ["line_no"] if with_line_no else []
    return data.select(*kept, *[F.col("__fields").getField(c).alias(c) for c in columns])
