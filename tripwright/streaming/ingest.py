"""Keep a trips table current as monthly Parquet files or CSV files arrive."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.datasets import MONTH_COLUMN, DatasetSpec
from tripwright.plans.csv_loads import INDEX, load_csv
from tripwright.sinks.tables import fit_to_schema
from tripwright.sources.parquet import SchemaDriftError, month_from_path, read_months_aligned, read_schema
from tripwright.storage import child_names, exists, join

SOURCE_FILE = "source_file"
# Files whose modification time is older than the newest file by more than this are still
# loaded; late monthly files are normal.
MAX_FILE_AGE = "36500d"
# The fixed schema of Spark's binaryFile source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_schema(spec: DatasetSpec) -> T.StructType:
    """Columns of a monthly file: the published schema without the month."""
    return T.StructType([f for f in spec.lake_schema().fields if f.name != MONTH_COLUMN])


def monthly_file_stream(
    spark: SparkSession,
    spec: DatasetSpec,
    folder: str,
    *,
    schema: T.StructType | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Rows of monthly Parquet files arriving in ``folder``, tagged with each file's month."""
    reader = spark.readStream.schema(schema or file_schema(spec)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    stream = reader.parquet(folder)
    return stream.withColumn(MONTH_COLUMN, month_from_path(spec, F.col("_metadata.file_path")))


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query; a failed batch raises here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def load_new_files(
    spark: SparkSession,
    watch: str,
    pattern: str,
    checkpoint: str,
    load: Callable[[list[str]], None],
    max_files_per_batch: int = 1,
) -> None:
    """Call ``load`` with the paths of each batch of new files in ``watch``.

    The stream lists files only (a ``binaryFile`` source reading paths, not contents), so each
    file can be read by its own schema or header.  A batch may come again after a failure.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", int(max_files_per_batch))
        .load(watch)
        .select("path")
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if paths := sorted(r.path for r in batch.collect()):
            load(paths)

    query = (
        listing.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def _has_rows(spark: SparkSession, target: str) -> bool:
    return any(not name.startswith("_") for name in child_names(spark, target))


def refuse_undeclared_columns(spark: SparkSession, spec: DatasetSpec, paths: Iterable[str]) -> None:
    """Fail if a Parquet file has a column that a read with the declared schema would drop."""
    declared = set(file_schema(spec).fieldNames())
    for path in paths:
        if extra := set(read_schema(spark, path).fieldNames()) - declared:
            raise SchemaDriftError(f"{path}: {spec.name} trips have no column {', '.join(sorted(extra))}")


def read_month_partitioned(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(target)
    return df.select(*[F.col(c).cast("string").alias(c) if c == MONTH_COLUMN else F.col(c) for c in columns])


def incremental_ingest(
    spark: SparkSession,
    spec: DatasetSpec,
    watch: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_batch: int = 1,
) -> DataFrame:
    """Append every monthly file not loaded before to the Parquet table at ``target``.

    At most ``max_files_per_batch`` files per batch.  A batch opens only its own files and checks
    their columns before it loads them; it overwrites exactly their months, so one that is repeated
    after a failure gives the same table.  The checkpoint records which files are done: a rerun adds
    nothing, a file changed in place is not loaded again.  Files are read with the data set's declared
    schema, and one with further columns fails the run; months whose schemas drift belong to
    ``incremental_ingest_aligned``.
    """
    if exists(spark, join(target, "_spark_metadata")):
        raise ValueError(f"{target} was written by a file sink, whose log hides other files from readers")
    published = spec.lake_schema()

    def load(paths: list[str]) -> None:
        refuse_undeclared_columns(spark, spec, paths)
        rows = spark.read.schema(file_schema(spec)).parquet(*paths)
        tagged = rows.withColumn(MONTH_COLUMN, month_from_path(spec, F.col("_metadata.file_path")))
        tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(target)

    load_new_files(spark, watch, "*.parquet", checkpoint, load, max_files_per_batch)
    if not _has_rows(spark, target):
        return spark.createDataFrame([], published)  # no file has arrived yet
    return read_month_partitioned(spark, target, published.fieldNames())


def incremental_ingest_aligned(
    spark: SparkSession,
    spec: DatasetSpec,
    watch: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_batch: int = 1,
) -> DataFrame:
    """``incremental_ingest`` for monthly files whose schemas drift.

    Each batch reads its files with the drift-tolerant monthly reader, aligns them to the
    published schema (absent columns NULL, integer codes widened to double) and overwrites
    exactly its own files' partitions, so a replayed batch gives the same table.
    """
    published = spec.lake_schema()

    def load(paths: list[str]) -> None:
        rows = read_months_aligned(spark, spec, {p: p for p in paths}, file_column=SOURCE_FILE)
        present = set(rows.columns)
        if extra := present - {*published.fieldNames(), SOURCE_FILE}:
            raise SchemaDriftError(f"{paths}: the published data set has no column {sorted(extra)}")
        aligned = rows.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in published.fields
            ],
            SOURCE_FILE,
        )
        (
            aligned.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_FILE)
            .parquet(target)
        )

    load_new_files(spark, watch, "*.parquet", checkpoint, load, max_files_per_batch)
    if not _has_rows(spark, target):
        return spark.createDataFrame([], published)
    return spark.read.parquet(target).select(*published.fieldNames())


def incremental_csv_ingest(
    spark: SparkSession,
    spec: DatasetSpec,
    watch: str,
    target: str,
    checkpoint: str,
    *,
    columns: list[str] | None = None,
    max_files_per_batch: int = 1,
) -> DataFrame:
    """Load CSV files as they arrive, with the CSV loader's row rules and types, plus the
    file's name (``source_file``) and each row's 0-based position in its file (``index``).

    Each file is read by its own header, so the order of its columns doesn't matter.  The table
    has ``columns`` with their published types: a column that a file lacks is NULL there, and a
    file with any other column fails its batch.  So does a file with an unparseable timestamp:
    none of the batch's rows are committed and the run stops with the error.  Each batch
    overwrites exactly the ``source_file`` partitions it loads, so a replay gives the same table.
    """
    columns = list(columns or spec.csv_columns)
    published = {f.name: f for f in spec.lake_schema().fields}
    stored = T.StructType([T.StructField(INDEX, T.LongType()), *(published[c] for c in columns)])

    def load(paths: list[str]) -> None:
        files = [
            fit_to_schema(load_csv(spark, spec, path), stored, path).withColumn(SOURCE_FILE, F.lit(path.rsplit("/", 1)[-1]))
            for path in paths
        ]
        (
            reduce(DataFrame.unionByName, files)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_FILE)
            .parquet(target)
        )

    load_new_files(spark, watch, "*.csv*", checkpoint, load, max_files_per_batch)
    if not _has_rows(spark, target):
        empty = T.StructType([T.StructField(SOURCE_FILE, T.StringType()), *stored.fields])
        return spark.createDataFrame([], empty)
    return read_csv_ingest_target(spark, target, columns)


def read_csv_ingest_target(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The table written by ``incremental_csv_ingest``: ``source_file``, ``index``, columns."""
    df = spark.read.parquet(target)
    return df.select(F.col(SOURCE_FILE).cast("string").alias(SOURCE_FILE), INDEX, *columns)
