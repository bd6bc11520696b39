"""Descriptions of the three data sets: yellow trips, green trips and the zone lookup.

A spec says which columns have a fixed type, which hold wall-clock timestamps, how the
monthly files are named and which tables the loaders write.  Columns a spec does not list
pass through a load with a type inferred from the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampNTZType()

MONTH_COLUMN = "source_month"


@dataclass(frozen=True)
class DatasetSpec:
    """Everything a job needs to know about one data set."""

    name: str
    # Declared column types in canonical order; ``None`` means "infer from the file".
    columns: tuple[tuple[str, T.DataType | None], ...]
    timestamp_columns: tuple[str, ...] = ()
    # Target of the CSV loader (append) and of the notebook-style full reload (replace).
    load_table: str = ""
    reload_table: str = ""
    # Monthly file name template and the folder / external table it is published as.
    file_template: str = ""
    lake_folder: str = ""
    external_table: str = ""
    # Types of the published monthly data where the loaders leave a column undeclared.
    lake_types: tuple[tuple[str, T.DataType], ...] = ()
    # Header of the dataset's CSV files, for readers that need it before a file arrives.
    csv_columns: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def declared_type(self, column: str) -> T.DataType | None:
        for name, dtype in self.columns:
            if name == column:
                return dtype
        return None

    def is_known(self, column: str) -> bool:
        return any(name == column for name, _ in self.columns)

    def month_file(self, year: int, month: int) -> str:
        return self.file_template.format(year=year, month=month)

    def lake_schema(self) -> T.StructType:
        """Schema of the published data set: declared columns plus the file month."""
        published = dict(self.lake_types)
        fields = [
            T.StructField(n, t or published.get(n, DOUBLE), True) for n, t in self.columns
        ]
        fields.append(T.StructField(MONTH_COLUMN, STRING, True))
        return T.StructType(fields)


YELLOW = DatasetSpec(
    name="yellow",
    columns=(
        ("VendorID", BIGINT),
        ("tpep_pickup_datetime", TIMESTAMP),
        ("tpep_dropoff_datetime", TIMESTAMP),
        ("passenger_count", BIGINT),
        ("trip_distance", DOUBLE),
        ("RatecodeID", BIGINT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", BIGINT),
        ("DOLocationID", BIGINT),
        ("payment_type", BIGINT),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("congestion_surcharge", DOUBLE),
        ("airport_fee", DOUBLE),
    ),
    timestamp_columns=("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    load_table="yellow_taxi_trips",
    reload_table="yellow_taxi_data",
    file_template="yellow_tripdata_{year}-{month:02d}.parquet",
    lake_folder="yellow_tripdata",
    external_table="yellow_tripdata_ext",
    csv_columns=(
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "store_and_fwd_flag",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)

# Green trips: only the two timestamps have a fixed type; every other column takes the
# type its file gives it.  The order is the canonical column order of the published data.
GREEN = DatasetSpec(
    name="green",
    columns=(
        ("VendorID", None),
        ("lpep_pickup_datetime", TIMESTAMP),
        ("lpep_dropoff_datetime", TIMESTAMP),
        ("store_and_fwd_flag", None),
        ("RatecodeID", None),
        ("PULocationID", None),
        ("DOLocationID", None),
        ("passenger_count", None),
        ("trip_distance", None),
        ("fare_amount", None),
        ("extra", None),
        ("mta_tax", None),
        ("tip_amount", None),
        ("tolls_amount", None),
        ("ehail_fee", None),
        ("improvement_surcharge", None),
        ("total_amount", None),
        ("payment_type", None),
        ("trip_type", None),
        ("congestion_surcharge", None),
    ),
    timestamp_columns=("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    load_table="green_taxi_trips",
    reload_table="green_taxi_data",
    file_template="green_tripdata_{year}-{month:02d}.parquet",
    lake_folder="green_tripdata",
    external_table="green_tripdata_ext",
    # Published green monthly files; columns not listed are double.
    lake_types=(
        ("VendorID", BIGINT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", BIGINT),
        ("DOLocationID", BIGINT),
    ),
)

ZONES = DatasetSpec(
    name="zone",
    columns=(
        ("LocationID", BIGINT),
        ("Borough", STRING),
        ("Zone", STRING),
        ("service_zone", STRING),
    ),
    load_table="taxi_zones",
    reload_table="taxi_zone_lookup",
    file_template="taxi_zone_lookup.csv",
    lake_folder="taxi_zone_lookup",
    external_table="taxi_zone_lookup_ext",
)

BY_NAME = {spec.name: spec for spec in (YELLOW, GREEN, ZONES)}


def dataset(name: str) -> DatasetSpec:
    """Look a data set up by its exact, lower-case name; anything else is an error."""
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(BY_NAME)}") from None
