"""Names for published data: external tables behind views that move to new data in one step."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwright.datasets import MONTH_COLUMN
from tripwright.sinks.publishes import find_publish
from tripwright.storage import join

_VERSION = r"_v[0-9]{8}t[0-9]{6}_[0-9a-f]{8}"


def new_version_name() -> str:
    """A name that sorts by time, such as ``v20220301t120000_1f0c2a9b``."""
    return f"v{time.strftime('%Y%m%dt%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"


def publish_new_folder(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a folder that must not exist yet (a new version of a data set)."""
    df.write.mode("errorifexists").format("parquet").save(folder)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    *,
    partitioned: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Make ``table`` read the Parquet data at ``location``, copying and deleting no file.

    A new external table is defined over the files, for a data set of months over those of its latest
    publish.  ``table`` is a view of it and is replaced in one step, so readers find either the old
    data or the new and never a missing name.  The definition before stays for readers that have just
    looked it up; older ones are dropped.  A managed table of that name is refused, since dropping it
    would delete its data.
    """
    kind = (spark.catalog.getTable(table).tableType or "").upper() if spark.catalog.tableExists(table) else ""
    if kind == "MANAGED":
        raise ValueError(f"{table} is a managed table; dropping it would delete its data")
    version = f"{table}_{new_version_name()}"
    if partitioned:
        publish = find_publish(spark, location)
        if publish is None:
            raise FileNotFoundError(f"{location} holds no published months")
        spark.sql(f"CREATE TABLE {version} ({_ddl(schema or publish.full_schema())}) USING parquet PARTITIONED BY (`{MONTH_COLUMN}`) LOCATION {_quoted(location)}")
        if publish.months:
            months = " ".join(f"PARTITION (`{MONTH_COLUMN}` = {_quoted(month)}) LOCATION {_quoted(join(location, path))}" for month, path in publish.months.items())
            spark.sql(f"ALTER TABLE {version} ADD {months}")
    else:
        spark.sql(f"CREATE TABLE {version} ({_ddl(schema or spark.read.parquet(location).schema)}) USING parquet LOCATION {_quoted(location)}")
    if kind and kind != "VIEW":
        spark.sql(f"DROP TABLE {table}")  # an external table from before names were views
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {version}")
    _drop_old_versions(spark, table)
    return spark.table(table)


def _drop_old_versions(spark: SparkSession, table: str, keep: int = 2) -> None:
    """Drop all but the newest definitions behind a name; their files stay."""
    database, _, name = table.replace("`", "").rpartition(".")
    listed = spark.sql(f"SHOW TABLES {f'IN {database} ' if database else ''}LIKE '{name}_v*'").collect()
    versions = sorted(row.tableName for row in listed if re.fullmatch(re.escape(name.lower()) + _VERSION, row.tableName.lower()))
    for old in versions[:-keep]:
        spark.sql(f"DROP TABLE IF EXISTS {f'{database}.' if database else ''}{old}")
