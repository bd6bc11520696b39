"""CSV loaders: trip and zone files into catalog tables.

A load reads a headed CSV file (plain or gzip) as text bound by header name, turns pandas'
default null tokens into NULL, gives each column its type, numbers the rows in file order
(``index``, 0-based) and writes the result to a table.

Types come from the data set spec: declared columns get checked casts (a whole value
written as ``1.0`` is accepted for an integer column, a fraction fails the load) and
timestamp columns must read ``yyyy-MM-dd HH:mm:ss``.  Columns the spec does not declare
take a type from the file itself - bigint when every value is a whole number without a
decimal point, double for other numbers or a column with no value at all, else string -
decided by one aggregate over the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.datasets import DatasetSpec, dataset
from tripwright.functions.timestamps import parse_wall_clock
from tripwright.functions.values import cast_checked, infer_type, null_tokens_to_null, type_evidence
from tripwright.operators.row_index import (
    MAX_BROADCAST_SPLITS,
    SPLIT_START,
    number_with_offsets,
    split_bound,
    split_summary,
    tag_rows,
    tag_splits,
    with_file_row_index,
)
from tripwright.sinks.tables import append_table, create_empty_table, ddl_frame, replace_table
from tripwright.sources.csv import parse_lines, read_csv_text
from tripwright.sources.urls import is_web_url, read_lines_by_url
from tripwright.storage import Workspace

INDEX = "index"
SAMPLE_ROWS = 100
PREVIEW_ROWS = 5


def qualified(table: str, database: str | None) -> str:
    return f"{database}.{table}" if database else table


def _texts(df: DataFrame, columns: list[str]) -> list[Column]:
    return [null_tokens_to_null(df[c]).alias(c) for c in columns]


def column_types(
    texts: DataFrame,
    spec: DatasetSpec,
    columns: list[str],
    *,
    parse_timestamps: bool = True,
    infer_all: bool = False,
    evidence: dict | None = None,
) -> dict[str, T.DataType]:
    """Type of each column: declared by the spec, or inferred from ``evidence`` - when not
    given, from ``texts`` (null tokens already removed) with one aggregate whose single
    result row reaches the driver."""
    undeclared = _undeclared(spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all)
    types: dict[str, T.DataType] = {}
    for c in columns:
        if c in undeclared:
            continue
        if parse_timestamps and c in spec.timestamp_columns:
            types[c] = T.TimestampNTZType()
        else:
            types[c] = spec.declared_type(c)
    if undeclared:
        if evidence is None:
            aggs = [e for c in undeclared for e in type_evidence(texts[c], c)]
            evidence = texts.agg(*aggs).first().asDict()
        for c in undeclared:
            types[c] = infer_type(evidence, c)
    return {c: types[c] for c in columns}


def _undeclared(
    spec: DatasetSpec, columns: list[str], *, parse_timestamps: bool, infer_all: bool
) -> list[str]:
    """Columns whose type comes from the file rather than the spec."""
    if infer_all:
        return list(columns)
    out = []
    for c in columns:
        if parse_timestamps and c in spec.timestamp_columns:
            continue
        if spec.declared_type(c) is not None and c not in spec.timestamp_columns:
            continue
        out.append(c)
    return out


def _typed(df: DataFrame, types: dict[str, T.DataType]) -> list[Column]:
    out = []
    for c, dtype in types.items():
        if isinstance(dtype, T.TimestampNTZType):
            out.append(parse_wall_clock(df[c], c).alias(c))
        else:
            out.append(cast_checked(df[c], c, dtype).alias(c))
    return out


def load_csv(
    spark: SparkSession,
    spec: DatasetSpec,
    path: str,
    *,
    sample_rows: int | None = None,
    parse_timestamps: bool = True,
    infer_all: bool = False,
    work: Workspace | None = None,
) -> DataFrame:
    """One CSV file as typed rows with a leading file-order ``index``.

    With ``sample_rows`` only the first that many data lines are kept, and inferred types
    come from those lines alone.  ``work`` may keep the numbered lines of a compressed file, so that it
    is decompressed only once; the rows are then read from there.
    """
    if is_web_url(path):
        return load_csv_lines(
            spark,
            spec,
            read_lines_by_url(spark, [path]),
            sample_rows=sample_rows,
            parse_timestamps=parse_timestamps,
            infer_all=infer_all,
        )
    raw = read_csv_text(spark, path)
    columns = list(raw.columns)
    if sample_rows is not None:
        numbered = first_lines(spark, raw, columns, sample_rows)
        if numbered is None:
            numbered = with_file_row_index(raw, INDEX).where(F.col(INDEX) < F.lit(sample_rows))
        return typed_rows(numbered, spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all)
    if path.endswith(".gz") and len(raw.inputFiles()) == 1:
        # One task has to decompress the file.  It numbers the lines; typing and writing are shared out.
        position = F.nullif(F.monotonically_increasing_id(), F.lit(-1))  # nullable, as in every other load
        numbered = raw.select(position.alias(INDEX), *columns).repartition(INDEX)
        if work:
            numbered = work.store(numbered, "lines")
        return typed_rows(numbered, spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all)
    undeclared = _undeclared(spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all)
    if not undeclared or split_bound(raw) > MAX_BROADCAST_SPLITS:
        # Every type is known (or the split table is too big to collect): the split counts
        # are computed inside the job that consumes the rows.
        return typed_rows(
            with_file_row_index(raw, INDEX),
            spec,
            columns,
            evidence=raw,
            parse_timestamps=parse_timestamps,
            infer_all=infer_all,
        )
    # One pass counts the rows of every split and gathers the type evidence per split; the
    # second pass numbers, types and returns the rows.
    tagged = tag_rows(raw)
    texts = {c: null_tokens_to_null(tagged[c]) for c in undeclared}
    evidence = [e for c in undeclared for e in type_evidence(texts[c], c)]
    offsets, summary = split_summary(spark, tagged, evidence)
    found = {
        e: any(row[e] for row in summary)
        for c in undeclared
        for e in (f"{c}|any", f"{c}|fraction", f"{c}|text")
    }
    types = column_types(
        tagged, spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all, evidence=found
    )
    numbered = number_with_offsets(tagged, offsets, INDEX)
    texts_df = numbered.select(INDEX, *_texts(numbered, columns))
    return texts_df.select(texts_df[INDEX], *_typed(texts_df, types))


def first_lines(
    spark: SparkSession, raw: DataFrame, columns: list[str], rows: int
) -> DataFrame | None:
    """The first ``rows`` data lines of a one-file CSV scan with their ``index``, read from
    the start of the file only - or None when that cannot be shown to be exact.

    A limited collect runs the scan's first partition first, which for one file is the
    split starting at byte 0; if every row it returns comes from that split, the rows are
    the file's first lines in order.  At most ``rows`` rows reach the driver.
    """
    if len(raw.inputFiles()) != 1:
        return None
    got = tag_splits(raw).limit(rows).collect()
    if any(r[SPLIT_START] != 0 for r in got):
        return None
    schema = T.StructType(
        [T.StructField(INDEX, T.LongType(), False)]
        + [T.StructField(c, T.StringType(), True) for c in columns]
    )
    return spark.createDataFrame([(i, *[r[c] for c in columns]) for i, r in enumerate(got)], schema)


def load_csv_lines(
    spark: SparkSession,
    spec: DatasetSpec,
    lines: DataFrame,
    *,
    sample_rows: int | None = None,
    parse_timestamps: bool = True,
    infer_all: bool = False,
) -> DataFrame:
    """Typed rows from one CSV file given as numbered lines ``(file_name, line_no, line)``
    with line 0 the header - as the URL source delivers a file fetched over HTTP.

    Lines are parsed with Spark's ``from_csv`` (a wrong field count fails), ``index`` is
    ``line_no - 1``, and the loader's null-token and type rules apply unchanged.
    """
    if sample_rows is not None:
        lines = lines.where(F.col("line_no") <= F.lit(sample_rows))
    parsed = parse_lines(lines, with_line_no=True)
    columns = [c for c in parsed.columns if c != "line_no"]
    numbered = parsed.select(
        (F.col("line_no") - F.lit(1)).alias(INDEX), *[parsed[c] for c in columns]
    )
    return typed_rows(
        numbered, spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all
    )


def typed_rows(
    numbered: DataFrame,
    spec: DatasetSpec,
    columns: list[str],
    *,
    keep: tuple[str, ...] = (INDEX,),
    evidence: DataFrame | None = None,
    parse_timestamps: bool = True,
    infer_all: bool = False,
) -> DataFrame:
    """Apply null tokens and types to the text ``columns`` of ``numbered``, keeping the
    ``keep`` columns in front.  Inferred types come from ``evidence`` (default: the rows)."""
    texts = numbered.select(*keep, *_texts(numbered, columns))
    source = texts if evidence is None else evidence.select(*_texts(evidence, columns))
    types = column_types(
        source, spec, columns, parse_timestamps=parse_timestamps, infer_all=infer_all
    )
    return texts.select(*[texts[k] for k in keep], *_typed(texts, types))


def ingest_csv(
    spark: SparkSession, spec: DatasetSpec, path: str, table: str | None = None
) -> DataFrame:
    """Append one file to the data set's table (created if absent); returns the rows added.

    A bad value fails the load and adds nothing.  Rerunning appends the same rows again, ``index``
    values included.
    """
    work = Workspace(spark, "csv-load")
    try:
        return append_table(load_csv(spark, spec, path, work=work), table or spec.load_table)
    finally:
        work.drop("lines")


def ingest_dataset(
    spark: SparkSession, name: str, path: str, database: str | None = None
) -> DataFrame:
    """The CSV loader's entry point: ``yellow``, ``green`` or ``zone`` picks the rules and
    the table; any other name fails before anything is read or written."""
    spec = dataset(name)
    if not path:
        raise ValueError("a source file path is required")
    return ingest_csv(spark, spec, path, qualified(spec.load_table, database))


def refresh_table(
    spark: SparkSession, spec: DatasetSpec, path: str, table: str | None = None
) -> DataFrame:
    """Replace the table with exactly this file's rows and schema; returns the table."""
    target, work = table or spec.reload_table, Workspace(spark, "csv-load")
    try:
        # A bad value fails here, before the table is touched.
        replace_table(work.store(load_csv(spark, spec, path, work=work), "rows"), target)
    finally:
        work.drop("lines", "rows")
    return spark.table(target)


def load_sample(
    spark: SparkSession,
    spec: DatasetSpec,
    path: str,
    rows: int = SAMPLE_ROWS,
    table: str | None = None,
) -> DataFrame:
    """Replace the table with the file's first ``rows`` data lines, typed from them alone."""
    target = table or spec.reload_table
    replace_table(load_csv(spark, spec, path, sample_rows=rows), target)
    return spark.table(target)


def schema_ddl(
    spark: SparkSession, spec: DatasetSpec, path: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The table definition a file's first ``rows`` lines would get, before timestamp
    parsing: ``(position, column_name, data_type)`` in header order, no index."""
    sample = load_csv(spark, spec, path, sample_rows=rows, parse_timestamps=False, infer_all=True)
    schema = T.StructType([f for f in sample.schema.fields if f.name != INDEX])
    return ddl_frame(spark, schema)


def create_empty(
    spark: SparkSession, spec: DatasetSpec, path: str, table: str | None = None
) -> DataFrame:
    """Replace the table with an empty one typed as a load of this file would be."""
    target = table or spec.reload_table
    create_empty_table(load_csv(spark, spec, path), target)
    return spark.table(target)


def head_preview(spark: SparkSession, table: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` rows of a loaded table in load order (``index`` below ``rows``)."""
    return spark.table(table).where(F.col(INDEX) < F.lit(rows)).orderBy(INDEX)
