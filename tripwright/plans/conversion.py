"""CSV to Parquet conversion with types inferred per file.

Only files named ``.csv`` are accepted; anything else is rejected with an error rather than
logged and skipped.  Each file gets its own types: bigint for whole numbers without a
decimal point, double for other numbers or an empty column, timestamp_ntz when every value
reads ``yyyy-MM-dd HH:mm:ss``, else string.  Text columns keep every value as written;
in typed columns the usual null tokens become NULL.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.timestamps import TRIP_TIMESTAMP_SHAPE, parse_wall_clock
from tripwright.functions.values import (
    cast_checked,
    infer_type,
    null_tokens_to_null,
    type_evidence,
)
from tripwright.sources.csv import read_csv_text


FILES_AT_ONCE = 8


class NotACsvFileError(ValueError):
    """The conversion was given a file whose name does not end in ``.csv``."""


def _timestamp_evidence(text: Column, column: str) -> Column:
    present = text.isNotNull()
    return F.max(F.when(present & ~text.rlike(TRIP_TIMESTAMP_SHAPE), True).otherwise(False)).alias(
        f"{column}|not_timestamp"
    )


def infer_file_types(raw: DataFrame) -> dict[str, T.DataType]:
    """Per-column types of one file, from one aggregate over all its rows."""
    texts = raw.select(*[null_tokens_to_null(raw[c]).alias(c) for c in raw.columns])
    aggs = []
    for c in raw.columns:
        aggs.extend(type_evidence(texts[c], c))
        aggs.append(_timestamp_evidence(texts[c], c))
    found = texts.agg(*aggs).first().asDict()
    types = {}
    for c in raw.columns:
        guessed = infer_type(found, c)
        if isinstance(guessed, T.StringType) and not found[f"{c}|not_timestamp"]:
            guessed = T.TimestampNTZType()
        types[c] = guessed
    return types


def csv_to_parquet(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Convert one ``.csv`` file to Parquet at ``target`` and return the converted rows."""
    if not path.endswith(".csv"):
        raise NotACsvFileError(f"only .csv files are converted: {path}")
    raw = read_csv_text(spark, path, keep_text=True)
    types = infer_file_types(raw)
    cols = []
    for c, dtype in types.items():
        text = null_tokens_to_null(raw[c])
        if isinstance(dtype, T.StringType):
            cols.append(F.coalesce(raw[c], F.lit("")).alias(c))
        elif isinstance(dtype, T.TimestampNTZType):
            cols.append(parse_wall_clock(text, c).alias(c))
        else:
            cols.append(cast_checked(text, c, dtype).alias(c))
    raw.select(*cols).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def convert_files(spark: SparkSession, paths: dict[str, str], target_folder: str) -> DataFrame:
    """Convert all files, several at the same time; report ``(file_name, status, row_count,
    column_types)`` per file, with ``rejected`` for names not ending in ``.csv``."""

    def convert(name: str) -> tuple[str, str, int | None, str | None]:
        try:
            converted = csv_to_parquet(spark, paths[name], f"{target_folder.rstrip('/')}/{name[:-4]}.parquet")
        except NotACsvFileError:
            return name, "rejected", None, None
        return name, "converted", converted.count(), ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in converted.schema.fields)

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:  # threads only submit jobs; the cluster does the work
        report = list(pool.map(convert, sorted(paths)))
    return spark.createDataFrame(report, "file_name string, status string, row_count bigint, column_types string")
