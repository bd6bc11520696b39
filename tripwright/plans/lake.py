"""Monthly files to a published, month-partitioned data set and a queryable table.

``year_to_lake`` is the core job: check that every monthly file of the year exists (and,
for yellow trips, that every month has exactly the first month's schema) before anything is
written; read all months with one scan per schema; write them under
``<root>/raw/<dataset>`` partitioned by the month of the file each row came from, as the data
set's next numbered publish; and register an external table over it.  The whole job is scan -> union -> write with no
shuffle, so it scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.datasets import GREEN, MONTH_COLUMN, YELLOW, ZONES, DatasetSpec
from tripwright.functions.values import checked_bigint
from tripwright.sinks.lake import new_version_name, publish_new_folder, register_external_table
from tripwright.sinks.publishes import find_publish, publish_months, read_publish
from tripwright.sources.csv import read_csv_text
from tripwright.sources.parquet import (
    MissingMonthError,
    month_label,
    monthly_paths,
    read_month_schemas,
    read_months_aligned,
    read_months_strict,
    schema_differences,
)
from tripwright.sources.urls import read_monthly_urls

YEAR = 2022
MONTHS = tuple(range(1, 13))


def lake_folder(root: str, spec: DatasetSpec) -> str:
    return f"{root.rstrip('/')}/raw/{spec.lake_folder}"


def read_months(
    spark: SparkSession, spec: DatasetSpec, paths: Mapping[str, str], strict: bool
) -> DataFrame:
    """Strict: every month must match the first month's schema.  Otherwise columns align by
    name, absent ones become NULL and integer columns widen to double where months differ."""
    if strict:
        return read_months_strict(spark, spec, paths)
    return read_months_aligned(spark, spec, paths)


def year_to_lake(
    spark: SparkSession,
    spec: DatasetSpec,
    source: str | Mapping[str, str],
    root: str,
    *,
    year: int = YEAR,
    months: Iterable[int] = MONTHS,
    strict: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Publish a year of monthly files and return the rows read back through the table.

    ``source`` is the folder holding the monthly files or an explicit ``{month: path}``; either
    way a missing month fails before anything is written, and months not asked for stay as they are.
    """
    wanted = [month_label(year, month) for month in months]
    paths = monthly_paths(spec, source, year, months) if isinstance(source, str) else dict(source)
    if missing := [month for month in wanted if month not in paths]:
        raise MissingMonthError(f"{spec.name}: no file for {', '.join(missing)}")
    return _publish(spark, spec, {month: paths[month] for month in wanted}, root, table, strict)


def _publish(spark: SparkSession, spec: DatasetSpec, paths: Mapping[str, str], root: str, table: str | None, strict: bool) -> DataFrame:
    """Publish the months of ``paths`` and return the data set read through its table."""
    rows, folder = read_months(spark, spec, paths, strict), lake_folder(root, spec)
    if not strict:  # a known column that these months lack belongs to the data set all the same
        absent = [f for f in spec.lake_schema().fields if f.name not in rows.columns]
        rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
        rows = rows.select(*spec.lake_schema().fieldNames()[:-1], *[c for c in rows.columns if not spec.is_known(c)])
    publish_months(rows, folder, paths, same_schema=strict)
    return register_external_table(spark, table or spec.external_table, folder)


def yellow_year_to_lake(
    spark: SparkSession, source, root: str, table: str | None = None, **kw
) -> DataFrame:
    """Yellow trips: twelve same-schema months; any schema difference fails before writing."""
    return year_to_lake(spark, YELLOW, source, root, strict=True, table=table, **kw)


def green_year_to_lake(
    spark: SparkSession, source, root: str, table: str | None = None, **kw
) -> DataFrame:
    """Green trips: months whose schemas drift are aligned by name and widened."""
    return year_to_lake(spark, GREEN, source, root, strict=False, table=table, **kw)


def read_zone_csv_as_written(spark: SparkSession, path: str) -> DataFrame:
    """The zone CSV with text kept as written: ``N/A`` and ``NA`` stay text and an empty
    field is the empty string.  ``LocationID`` is bigint (an empty id is NULL).  A file with
    a wrong field count or an unclosed quote fails."""
    raw = read_csv_text(spark, path, keep_text=True)
    cols = []
    for name in raw.columns:
        dtype = ZONES.declared_type(name)
        if isinstance(dtype, T.LongType):
            text = F.when(raw[name] != F.lit(""), raw[name])
            cols.append(checked_bigint(text, name).alias(name))
        else:
            cols.append(F.coalesce(raw[name], F.lit("")).alias(name))
    return raw.select(*cols)


def zones_to_lake(
    spark: SparkSession, csv_path: str, root: str, table: str | None = None
) -> DataFrame:
    """Convert the zone CSV to Parquet under ``<root>/raw/taxi_zone_lookup`` and register it.

    Each run writes a new version folder and only then points the table at it, so a
    malformed file publishes nothing and readers keep the previous version.
    """
    folder = f"{lake_folder(root, ZONES)}/{new_version_name()}"
    publish_new_folder(read_zone_csv_as_written(spark, csv_path), folder)
    return register_external_table(spark, table or ZONES.external_table, folder, partitioned=False)


def register_lake_tables(
    spark: SparkSession, locations: Mapping[str, tuple[str, bool]]
) -> DataFrame:
    """Register one external table per data set and count the rows read through each.

    ``locations`` maps a table name to ``(folder, partitioned)``.  Result:
    ``(table_name, row_count)``; the counts run as one job over the three tables.
    """
    counts = []
    for name, (folder, partitioned) in locations.items():
        table = register_external_table(spark, name, folder, partitioned=partitioned)
        counts.append(table.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count")))
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def reregister_external_table(
    spark: SparkSession, table: str, location: str, partitioned: bool = True
) -> DataFrame:
    """Point ``table`` at ``location``; the old location's files are left untouched."""
    return register_external_table(spark, table, location, partitioned=partitioned)


def republish_months(
    spark: SparkSession,
    spec: DatasetSpec,
    reissued: Mapping[str, str],
    root: str,
    table: str | None = None,
    *,
    strict: bool = True,
) -> DataFrame:
    """Replace only the re-issued months of a published data set, as its next publish.

    The re-issued files must have the published schema, or, unless ``strict``, columns that align
    by name; new ones are added and types widened where they differ.  A file without rows leaves its
    month empty.  Other months are not touched, a rerun gives the same rows, and a failed run leaves
    the previous rows readable.
    """
    if find_publish(spark, lake_folder(root, spec)) is None:
        raise FileNotFoundError(f"{spec.name} has no published months under {root}")
    return _publish(spark, spec, reissued, root, table, strict)


def read_lake_as_of(spark: SparkSession, spec: DatasetSpec, root: str, number: int, months: Iterable[str] | None = None) -> DataFrame:
    """The rows that a data set held right after publish ``number``, whatever was published since.

    A number that doesn't exist fails.  The current table stays as it is.
    """
    folder = lake_folder(root, spec)
    return read_publish(spark, folder, find_publish(spark, folder, number), months)


def read_lake_months(spark: SparkSession, table: str, months: Iterable[str]) -> DataFrame:
    """Rows published in the chosen file months; only those partitions are read."""
    chosen = sorted(set(months))
    if not chosen:
        return spark.table(table).where(F.lit(False))
    return spark.table(table).where(F.col(MONTH_COLUMN).isin(chosen))


def monthly_row_counts(
    spark: SparkSession,
    inputs: Mapping[str, tuple[DatasetSpec, Mapping[str, str], bool]],
    tables: Mapping[str, str],
) -> DataFrame:
    """Per data set and input month: rows in the month's file and rows published for it.

    ``inputs`` maps a data set name to ``(spec, {month: path}, strict)``; ``tables`` maps it
    to the published table.  Counting reads no column data, only Parquet row counts.
    """
    frames = []
    for name, (spec, paths, strict) in inputs.items():
        given = read_months(spark, spec, paths, strict).groupBy(MONTH_COLUMN).agg(
            F.count(F.lit(1)).alias("input_rows")
        )
        published = spark.table(tables[name]).groupBy(MONTH_COLUMN).agg(
            F.count(F.lit(1)).alias("lake_rows")
        )
        frames.append(
            given.join(published, MONTH_COLUMN, "left").select(
                F.lit(name).alias("dataset"),
                F.col(MONTH_COLUMN),
                F.col("input_rows"),
                F.coalesce(F.col("lake_rows"), F.lit(0)).cast("bigint").alias("lake_rows"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def monthly_schema_check(
    spark: SparkSession, spec: DatasetSpec, source: str | Mapping[str, str], *, year: int = YEAR,
    months: Iterable[int] = MONTHS,
) -> DataFrame:
    """How each month's file schema differs from the first month's, read from the footers:
    ``(source_month, column_name, first_type, month_type)``, NULL where a column is absent."""
    paths = monthly_paths(spec, source, year, months) if isinstance(source, str) else dict(source)
    rows = schema_differences(read_month_schemas(spark, paths))
    return spark.createDataFrame(
        rows, "source_month string, column_name string, first_type string, month_type string"
    )


def fetch_monthly_files(
    spark: SparkSession, spec: DatasetSpec, urls: Mapping[str, str], schema: T.StructType | None = None
) -> DataFrame:
    """Every row of every monthly file listed by URL, fetched by the executors."""
    for month, url in urls.items():
        if spec.month_file(*map(int, month.split("-"))) not in url:
            raise ValueError(f"{url} is not the {spec.name} file of {month}")
    return read_monthly_urls(spark, dict(urls), schema or spec.lake_schema())
