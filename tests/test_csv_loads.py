"""CSV loaders on small files written by the tests, checked against pandas' own reader."""

import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripwright.datasets import GREEN, YELLOW
from tripwright.plans import csv_loads

YELLOW_HEADER = ",".join(YELLOW.csv_columns)
# Made-up trips in the shape of the yellow files: .20-style distances, 1.0-style integers,
# blanks and null tokens, rows out of pickup order and one repeated line.
YELLOW_LINES = [
    "1,2021-01-17 13:02:41,2021-01-17 13:27:05,3,4.75,1,N,88,211,1,19,1,0.5,4.6,0,0.3,25.4,2.5",
    "2,2021-01-09 22:45:12,2021-01-09 22:49:58,2.0,.85,1.0,N,50,48,2,5.5,0.5,0.5,0,0,0.3,9.3,0",
    "2,2021-01-23 06:11:30,2021-01-23 06:12:02,,.00,5,Y,7,264,3,0,0,0,0,0,0,0,0",
    "1,2021-01-30 17:20:09,2021-01-30 18:04:44,N/A,14.3,2,NA,NULL,nan,1,46,0,0.5,9.15,6.55,0.3,65,2.5",
    "2,2021-01-23 06:11:30,2021-01-23 06:12:02,,.00,5,Y,7,264,3,0,0,0,0,0,0,0,0",
]
# Made-up broken trips: a pickup that is no time, and half a passenger.
NO_TIME_LINE = "1,junk,2021-01-12 09:15:00,1,3.3,1,N,12,87,1,13,0,0.5,2,0,0.3,15.8,0"
HALF_PASSENGER_LINE = "1,2021-01-12 09:01:00,2021-01-12 09:15:00,1.5,3.3,1,N,12,87,1,13,0,0.5,2,0,0.3,15.8,0"


def write_csv(folder, name, header, lines):
    path = os.path.join(folder, name)
    data = ("\r\n".join([header, *lines]) + "\r\n").encode()
    if name.endswith(".gz"):
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


def pandas_yellow(path):
    frame = pd.read_csv(path)
    for c in YELLOW.timestamp_columns:
        frame[c] = pd.to_datetime(frame[c])
    return frame


def as_python(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def test_yellow_load_matches_pandas_and_numbers_lines(spark, scratch, database):
    path = write_csv(scratch, "yellow.csv", YELLOW_HEADER, YELLOW_LINES)
    got = csv_loads.ingest_csv(spark, YELLOW, path, f"{database}.yellow_taxi_trips")
    assert [f.simpleString() for f in got.schema.fields][:5] == [
        "index:bigint", "VendorID:bigint", "tpep_pickup_datetime:timestamp_ntz",
        "tpep_dropoff_datetime:timestamp_ntz", "passenger_count:bigint",
    ]
    frame = pandas_yellow(path)
    expected = {
        i: tuple(as_python(v) for v in row) for i, row in enumerate(frame.itertuples(index=False))
    }
    actual = {r["index"]: tuple(r)[1:] for r in got.collect()}
    assert actual == expected
    assert spark.table(f"{database}.yellow_taxi_trips").count() == len(YELLOW_LINES)


def test_gzip_equals_plain_and_append_doubles(spark, scratch, database):
    plain = write_csv(scratch, "y.csv", YELLOW_HEADER, YELLOW_LINES)
    packed = write_csv(scratch, "y.csv.gz", YELLOW_HEADER, YELLOW_LINES)
    table = f"{database}.yellow_taxi_trips"
    a = csv_loads.ingest_csv(spark, YELLOW, plain, table)
    b = csv_loads.ingest_csv(spark, YELLOW, packed, table)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert spark.table(table).count() == 2 * len(YELLOW_LINES)
    assert spark.table(table).where(F.col("index") == 0).count() == 2


def test_bad_values_fail_the_load(spark, scratch, database):
    junk = YELLOW_LINES[:1] + [NO_TIME_LINE]
    with pytest.raises(Exception, match="not a timestamp"):
        csv_loads.ingest_csv(spark, YELLOW, write_csv(scratch, "j.csv", YELLOW_HEADER, junk), f"{database}.a").collect()
    fraction = [HALF_PASSENGER_LINE]
    with pytest.raises(Exception, match="not a whole number"):
        csv_loads.ingest_csv(spark, YELLOW, write_csv(scratch, "f.csv", YELLOW_HEADER, fraction), f"{database}.b").collect()


def test_wall_clock_survives_any_session_zone(spark, scratch, database):
    line = "1,2021-03-14 02:30:00,2021-03-14 03:10:00,1,1,1,N,1,2,1,1,0,0,0,0,0,1,0"
    path = write_csv(scratch, "dst.csv", YELLOW_HEADER, [line])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = csv_loads.load_csv(spark, YELLOW, path).select(F.col("tpep_pickup_datetime").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2021-03-14 02:30:00"


def test_index_follows_file_order_across_splits(spark, scratch):
    n = 20_000
    lines = [f"1,2021-01-01 00:00:00,2021-01-01 00:01:00,1,{i},1,N,1,2,1,1,0,0,0,0,0,1,0" for i in range(n)]
    path = write_csv(scratch, "big.csv", YELLOW_HEADER, lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        df = csv_loads.load_csv(spark, YELLOW, path)
        assert df.rdd.getNumPartitions() > 1
        pairs = df.select("index", "trip_distance").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r[0], r[1]) for r in pairs) == [(i, float(i)) for i in range(n)]


GREEN_HEADER = ",".join(name for name, _ in GREEN.columns)
# Made-up green trips: integer codes written as 1.0, ehail_fee always blank, one extra column.
GREEN_LINES = [
    "2,2019-09-01 00:10:53,2019-09-01 00:23:46,N,1.0,193,193,1.0,0.00,2.5,0.5,0.5,0,0,,0.3,3.8,2.0,1,0",
    "2,2019-09-01 00:31:22,2019-09-01 00:44:37,N,1.0,74,75,,2.10,10.0,0.5,0.5,2.26,0,,0.3,13.56,1.0,1,0",
    "1,2019-09-01 00:00:00,2019-09-01 00:05:00,Y,5.0,74,264,1.0,.50,8,0,0.5,N/A,0,,0.3,8.8,1.0,2,0",
]


def test_green_types_follow_the_file(spark, scratch, database):
    path = write_csv(scratch, "g.csv.gz", GREEN_HEADER + ",extra_note", [l + ",x" for l in GREEN_LINES])
    got = csv_loads.ingest_csv(spark, GREEN, path, f"{database}.green_taxi_trips")
    types = {f.name: f.dataType.simpleString() for f in got.schema.fields}
    assert types["VendorID"] == "bigint" and types["RatecodeID"] == "double"
    assert types["ehail_fee"] == "double" and types["trip_type"] == "bigint"
    assert types["store_and_fwd_flag"] == "string" and types["extra_note"] == "string"
    assert types["lpep_pickup_datetime"] == "timestamp_ntz"
    assert got.where(F.col("tip_amount").isNull()).count() == 1


def test_refresh_replaces_rows_and_schema(spark, scratch, database):
    table = f"{database}.green_taxi_data"
    spark.createDataFrame([(1, "x")], "a bigint, b string").write.saveAsTable(table)
    path = write_csv(scratch, "g.csv", GREEN_HEADER, GREEN_LINES)
    first = csv_loads.refresh_table(spark, GREEN, path, table).collect()
    second = csv_loads.refresh_table(spark, GREEN, path, table)
    assert second.columns[0] == "index" and "a" not in second.columns
    assert sorted(r["index"] for r in second.collect()) == list(range(len(GREEN_LINES)))
    assert sorted(map(tuple, first)) == sorted(map(tuple, second.collect()))


def test_sample_schema_ddl_and_preview(spark, scratch, database):
    lines = GREEN_LINES * 40
    path = write_csv(scratch, "g.csv", GREEN_HEADER, lines)
    sample = csv_loads.load_sample(spark, GREEN, path, rows=100, table=f"{database}.green_taxi_data")
    assert sorted(r["index"] for r in sample.collect()) == list(range(100))
    ddl = {r.column_name: (r.position, r.data_type) for r in csv_loads.schema_ddl(spark, GREEN, path).collect()}
    assert ddl["lpep_pickup_datetime"] == (2, "string") and ddl["VendorID"] == (1, "bigint")
    table = f"{database}.yellow_taxi_trips"
    csv_loads.ingest_csv(spark, YELLOW, write_csv(scratch, "y.csv", YELLOW_HEADER, YELLOW_LINES), table)
    assert [r["index"] for r in csv_loads.head_preview(spark, table, 3).collect()] == [0, 1, 2]
    empty = csv_loads.create_empty(spark, YELLOW, os.path.join(scratch, "y.csv"), f"{database}.yellow_taxi_data")
    assert empty.count() == 0 and empty.columns == ["index", *YELLOW.csv_columns]


ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'
# Made-up zone rows: quoted commas, N/A and NA tokens, an empty quoted field, a trailing blank.
ZONE_LINES = ['1,"Queens","Astoria","Boro Zone"', '2,"NA","Pier 7, Pier 8","N/A"', '3,"Unknown","","Zone "']


def test_zone_load_nulls_tokens_and_dataset_dispatch(spark, scratch, database):
    path = write_csv(scratch, "taxi_zone_lookup.csv", ZONE_HEADER, ZONE_LINES)
    got = sorted(tuple(r) for r in csv_loads.ingest_dataset(spark, "zone", path, database).collect())
    assert got == [(0, 1, "Queens", "Astoria", "Boro Zone"), (1, 2, None, "Pier 7, Pier 8", None), (2, 3, "Unknown", None, "Zone ")]
    with pytest.raises(ValueError, match="unknown dataset"):
        csv_loads.ingest_dataset(spark, "Yellow", path, database)
    assert not spark.catalog.tableExists(f"{database}.yellow_taxi_trips")
    with pytest.raises(Exception):
        csv_loads.ingest_dataset(spark, "yellow", os.path.join(scratch, "missing.csv"), database)


def test_conversion_infers_per_file_and_rejects_other_names(spark, scratch):
    from tripwright.plans import conversion

    plain = write_csv(scratch, "y.csv", YELLOW_HEADER, YELLOW_LINES)
    packed = write_csv(scratch, "y.csv.gz", YELLOW_HEADER, YELLOW_LINES)
    with pytest.raises(conversion.NotACsvFileError):
        conversion.csv_to_parquet(spark, packed, f"{scratch}/gz.parquet")
    out = conversion.csv_to_parquet(spark, plain, f"{scratch}/y.parquet")
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "double"
    assert types["store_and_fwd_flag"] == "string" and types["PULocationID"] == "bigint"
    assert out.count() == len(YELLOW_LINES)
    assert out.where(F.col("store_and_fwd_flag") == "NA").count() == 1
    report = conversion.convert_files(spark, {"y.csv": plain, "y.csv.gz": packed}, f"{scratch}/many")
    assert {(r.file_name, r.status, r.row_count) for r in report.collect()} == {
        ("y.csv", "converted", len(YELLOW_LINES)), ("y.csv.gz", "rejected", None)
    }


def test_lines_by_url_load_like_files(spark, scratch, database):
    from tripwright.sources.urls import read_lines_by_url

    plain = write_csv(scratch, "y.csv", YELLOW_HEADER, YELLOW_LINES)
    packed = write_csv(scratch, "g.csv.gz", GREEN_HEADER, GREEN_LINES)
    for path, spec in ((plain, YELLOW), (packed, GREEN)):
        by_url = csv_loads.load_csv_lines(spark, spec, read_lines_by_url(spark, ["file://" + path]))
        by_path = csv_loads.load_csv(spark, spec, path)
        assert by_url.schema == by_path.schema
        assert sorted(map(str, by_url.collect())) == sorted(map(str, by_path.collect()))
    sample = csv_loads.load_csv_lines(spark, GREEN, read_lines_by_url(spark, ["file://" + packed]), sample_rows=2)
    assert sorted(r["index"] for r in sample.collect()) == [0, 1]


def test_line_table_loads_like_the_file_written_from_it(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "trip_csv_lines.parquet"))
    name = sorted(r[0] for r in lines.select("file_name").distinct().collect() if r[0].startswith("yellow_tripdata_2021-02"))[0]
    one = lines.where(F.col("file_name") == name).dropDuplicates(["file_name", "line_no"])
    text = [r.line for r in one.orderBy("line_no").collect()]
    path = write_csv(scratch, name, text[0], text[1:])
    from_lines = csv_loads.load_csv_lines(spark, YELLOW, one)
    from_file = csv_loads.load_csv(spark, YELLOW, path)
    assert sorted(map(str, from_lines.collect())) == sorted(map(str, from_file.collect()))


def test_truncated_gzip_by_url_fails(spark, scratch):
    from tripwright.sources.urls import read_lines_by_url

    packed = write_csv(scratch, "g.csv.gz", GREEN_HEADER, GREEN_LINES * 50)
    data = open(packed, "rb").read()
    cut = os.path.join(scratch, "cut.csv.gz")
    with open(cut, "wb") as f:
        f.write(data[: len(data) // 2])
    assert read_lines_by_url(spark, ["file://" + packed]).count() == 1 + len(GREEN_LINES) * 50
    with pytest.raises(Exception):
        read_lines_by_url(spark, ["file://" + cut]).collect()


def test_first_lines_read_only_the_start_and_match_the_full_index(spark, scratch):
    lines = [f"1,2021-01-01 00:00:00,2021-01-01 00:01:00,1,{i},1,N,1,2,1,1,0,0,0,0,0,1,0" for i in range(30_000)]
    path = write_csv(scratch, "big.csv", YELLOW_HEADER, lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
        raw = csv_loads.read_csv_text(spark, path)
        assert raw.rdd.getNumPartitions() > 1
        fast = csv_loads.first_lines(spark, raw, list(raw.columns), 100)
        assert fast is not None
        slow = csv_loads.with_file_row_index(raw, "index").where(F.col("index") < 100)
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))
        # Splits too small to hold the sample fall back to the full index.
        assert csv_loads.first_lines(spark, raw, list(raw.columns), 20_000) is None
        sample = csv_loads.load_csv(spark, YELLOW, path, sample_rows=20_000)
        assert sorted(r["index"] for r in sample.collect()) == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_create_table_statement_round_trips_the_schema(spark, scratch, database):
    from tripwright.sinks.tables import create_table_statement

    path = write_csv(scratch, "g.csv", GREEN_HEADER, GREEN_LINES)
    schema = csv_loads.load_csv(spark, GREEN, path).schema
    statement = create_table_statement(f"{database}.from_ddl", schema)
    assert statement.startswith(f"CREATE TABLE {database}.from_ddl (") and "`lpep_pickup_datetime` timestamp_ntz" in statement
    spark.sql(statement)
    assert spark.table(f"{database}.from_ddl").schema == schema


def test_appends_keep_values_or_fail(spark, scratch, database):
    """Made-up amounts: a first file of whole tolls makes a bigint column."""
    table = f"{database}.tolls"
    whole = write_csv(scratch, "whole.csv", "tolls_amount", ["0", "3"])
    csv_loads.ingest_csv(spark, GREEN, whole, table)
    got = csv_loads.ingest_csv(spark, GREEN, write_csv(scratch, "dots.csv", "tolls_amount", ["2.0", "5.0", "NA"]), table)
    assert sorted(r.tolls_amount or 0 for r in got.collect()) == [0, 2, 5]
    with pytest.raises(Exception, match="not a whole number"):
        csv_loads.ingest_csv(spark, GREEN, write_csv(scratch, "cents.csv", "tolls_amount", ["6.12"]), table)
    with pytest.raises(ValueError, match="no column"):
        csv_loads.ingest_csv(spark, GREEN, write_csv(scratch, "more.csv", "tolls_amount,note", ["1,x"]), table)
    assert spark.table(table).count() == 5


def test_quotes_and_number_texts_load_as_pandas_reads_them(spark, scratch, database):
    """Made-up values: doubled quotes, backslashes, and texts that a cast would take for numbers."""
    lines = ['"A ""B"" C",4D,.20', '"ends\\",NAN,1e3', '"",7F,-5', "plain,x,+1."]
    path = write_csv(scratch, "odd.csv", "note,code,amount", lines)
    got = csv_loads.ingest_csv(spark, GREEN, path, f"{database}.odd").orderBy("index").collect()
    expected = [tuple(as_python(v) for v in row) for row in pd.read_csv(path).itertuples(index=False)]
    assert [tuple(r)[1:] for r in got] == expected
