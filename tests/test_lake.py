"""Monthly merges, publishing, external tables and URL fetches on small test-made files."""

import os

import pytest
from pyspark.sql import functions as F

from tripwright.datasets import GREEN, YELLOW
from tripwright.plans import lake
from tripwright.sinks.lake import register_external_table
from tripwright.sinks.publishes import UnknownPublishError
from tripwright.sources.parquet import MissingMonthError, SchemaDriftError, monthly_paths


def yellow_rows(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_trips.parquet"))


def write_months(spark, trips, spec, folder, months=range(1, 13), year=2022):
    """Each month's rows as ``<folder>/<monthly file name>`` without the month column."""
    paths = monthly_paths(spec, folder, year, months)
    for label, path in paths.items():
        trips.where(F.col("source_month") == label).drop("source_month").coalesce(1).write.parquet(path)
    return paths


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_yellow_year_round_trip_and_month_pruning(spark, data_dir, scratch, database):
    trips = yellow_rows(spark, data_dir)
    paths = write_months(spark, trips, YELLOW, f"{scratch}/in")
    table = f"{database}.yellow_tripdata_ext"
    published = lake.yellow_year_to_lake(spark, f"{scratch}/in", f"{scratch}/lake", table=table)
    assert published.columns == trips.columns
    assert multiset(published) == multiset(trips)
    chosen = lake.read_lake_months(spark, table, ["2022-06", "2022-07"])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "source_month=2022-06" in plan
    assert multiset(chosen) == multiset(trips.where(F.col("source_month").isin("2022-06", "2022-07")))
    assert lake.read_lake_months(spark, table, []).count() == 0
    assert len(paths) == 12


def test_yellow_drift_or_missing_month_fails_and_keeps_old_output(spark, data_dir, scratch, database):
    trips = yellow_rows(spark, data_dir)
    table = f"{database}.yellow_tripdata_ext"
    write_months(spark, trips, YELLOW, f"{scratch}/in")
    lake.yellow_year_to_lake(spark, f"{scratch}/in", f"{scratch}/lake", table=table)
    before = spark.table(table).count()
    drifted = write_months(spark, trips, YELLOW, f"{scratch}/drift", months=range(1, 12))
    trips.where(F.col("source_month") == "2022-12").drop("source_month").withColumn(
        "passenger_count", F.col("passenger_count").cast("double")
    ).write.parquet(f"{scratch}/drift/{YELLOW.month_file(2022, 12)}")
    with pytest.raises(SchemaDriftError):
        lake.yellow_year_to_lake(spark, f"{scratch}/drift", f"{scratch}/lake", table=table)
    write_months(spark, trips, YELLOW, f"{scratch}/gap", months=[m for m in range(1, 13) if m != 5])
    with pytest.raises(MissingMonthError):
        lake.yellow_year_to_lake(spark, f"{scratch}/gap", f"{scratch}/lake", table=table)
    assert spark.table(table).count() == before
    assert len(drifted) == 11


def test_green_drift_aligns_by_name_and_widens(spark, data_dir, scratch, database):
    green = spark.read.parquet(os.path.join(data_dir, "odd", "green_trips.parquet"))
    early = green.where(F.col("source_month") <= "2022-06").drop("ehail_fee")
    for c in ("passenger_count", "RatecodeID", "payment_type", "trip_type"):
        early = early.withColumn(c, F.col(c).cast("bigint"))
    write_months(spark, early, GREEN, f"{scratch}/in", months=range(1, 7))
    write_months(spark, green.where(F.col("source_month") > "2022-06"), GREEN, f"{scratch}/in", months=range(7, 13))
    diffs = lake.monthly_schema_check(spark, GREEN, f"{scratch}/in")
    assert diffs.count() == 30
    assert diffs.where((F.col("column_name") == "ehail_fee") & F.col("first_type").isNull()).count() == 6
    published = lake.green_year_to_lake(spark, f"{scratch}/in", f"{scratch}/lake", table=f"{database}.g")
    assert published.schema == green.schema
    assert multiset(published) == multiset(green)


ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'


def write_text(path, lines):
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    return path


def test_zones_keep_text_and_a_bad_file_publishes_nothing(spark, scratch, database):
    # Made-up zone rows.
    good = write_text(f"{scratch}/zones.csv", [ZONE_HEADER, '1,"NA","Pier 7, Pier 8","N/A"', '2,"Queens","",""'])
    table = f"{database}.taxi_zone_lookup_ext"
    first = multiset(lake.zones_to_lake(spark, good, f"{scratch}/lake", table=table))
    assert sorted(first) == [(1, "NA", "Pier 7, Pier 8", "N/A"), (2, "Queens", "", "")]
    bad = write_text(f"{scratch}/bad.csv", [ZONE_HEADER, '1,"Queens","Astoria"', '2,"Queens,"x","y"'])
    with pytest.raises(Exception):
        lake.zones_to_lake(spark, bad, f"{scratch}/lake", table=table)
    assert multiset(spark.table(table)) == first


def test_register_reregister_republish_and_counts(spark, data_dir, scratch, database):
    trips = yellow_rows(spark, data_dir)
    reissues = spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_month_reissues.parquet"))
    paths = write_months(spark, trips, YELLOW, f"{scratch}/in")
    table = f"{database}.yellow_tripdata_ext"
    lake.yellow_year_to_lake(spark, paths, f"{scratch}/lake", table=table)
    months = sorted(r[0] for r in reissues.select("source_month").distinct().collect())
    reissued = write_months(spark, reissues, YELLOW, f"{scratch}/re", months=[int(m[5:]) for m in months])
    counts = lake.monthly_row_counts(spark, {"yellow": (YELLOW, paths, True)}, {"yellow": table})
    assert all(r.input_rows == r.lake_rows for r in counts.collect())
    lake.republish_months(spark, YELLOW, reissued, f"{scratch}/lake", table)
    again = lake.republish_months(spark, YELLOW, reissued, f"{scratch}/lake", table)
    expected = trips.where(~F.col("source_month").isin(months)).unionByName(reissues)
    assert multiset(again) == multiset(expected)
    lake.yellow_year_to_lake(spark, reissued, f"{scratch}/lake-b", table=f"{database}.other", months=(3, 11))
    moved = lake.reregister_external_table(spark, table, lake.lake_folder(f"{scratch}/lake-b", YELLOW))
    assert multiset(moved) == multiset(reissues)
    assert multiset(lake.read_lake_as_of(spark, YELLOW, f"{scratch}/lake", 3)) == multiset(expected)
    listed = lake.register_lake_tables(
        spark,
        {f"{database}.y1": (lake.lake_folder(f"{scratch}/lake", YELLOW), True),
         f"{database}.y2": (lake.lake_folder(f"{scratch}/lake-b", YELLOW), True)},
    )
    assert {r.table_name: r.row_count for r in listed.collect()} == {
        f"{database}.y1": expected.count(), f"{database}.y2": reissues.count()
    }


def test_url_fetch_reads_every_file_and_fails_on_missing_or_truncated(spark, data_dir, scratch):
    trips = yellow_rows(spark, data_dir)
    paths = write_months(spark, trips.coalesce(1), YELLOW, f"{scratch}/in")
    files = {}
    for month, folder in paths.items():
        part = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
        files[month] = "file://" + os.path.join(folder, part)
    fetched = lake.fetch_monthly_files(spark, YELLOW, files)
    assert multiset(fetched) == multiset(trips)
    missing = dict(files, **{"2022-03": "file://" + f"{scratch}/nowhere.parquet"})
    with pytest.raises(Exception):
        lake.fetch_monthly_files(spark, YELLOW, missing).collect()
    data = open(files["2022-04"][7:], "rb").read()
    cut = f"{scratch}/cut.parquet"
    with open(cut, "wb") as f:
        f.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        lake.fetch_monthly_files(spark, YELLOW, dict(files, **{"2022-04": "file://" + cut})).collect()


def test_ranges_of_a_url_are_read_as_one_file(monkeypatch, scratch):
    import urllib.request

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripwright.sources.urls import open_url

    path, fetched = f"{scratch}/groups.parquet", []
    pq.write_table(pa.table({"n": range(50_000), "t": ["x" * 50 + str(i) for i in range(50_000)]}), path, row_group_size=10_000)
    data = open(path, "rb").read()

    class Answer:
        """A made-up server's answer to a range request."""

        def __init__(self, request, timeout):
            first, last = map(int, request.headers["Range"].removeprefix("bytes=").split("-"))
            self.status, self.body = 206, data[first : last + 1]
            self.headers = {"Content-Range": f"bytes {first}-{last}/{len(data)}"}
            fetched.append(len(self.body))

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return None

        def read(self):
            return self.body

    monkeypatch.setattr(urllib.request, "urlopen", Answer)
    with open_url("http://files.example/groups.parquet", 5) as file:
        table = pq.ParquetFile(file).read_row_group(3, columns=["n"])
    assert table.column("n").to_pylist() == list(range(30_000, 40_000))
    whole, data = data, data[: len(data) // 2]
    with pytest.raises(Exception):
        pq.ParquetFile(open_url("http://files.example/groups.parquet", 5))
    assert max(fetched) <= 1 << 20 < 2 * len(whole)


def test_zone_lines_fetched_by_url_parse_like_the_file(spark, scratch):
    from tripwright.sources.csv import parse_lines, read_csv_text
    from tripwright.sources.urls import read_lines_by_url

    # Made-up zone rows.
    path = write_text(f"{scratch}/zones.csv", [ZONE_HEADER, '1,"NA","Pier 7, Pier 8","N/A"', '2,"Queens","",""'])
    by_url = parse_lines(read_lines_by_url(spark, ["file://" + path]), keep_text=True)
    by_path = read_csv_text(spark, path, keep_text=True)
    assert by_url.columns == by_path.columns
    assert multiset(by_url) == multiset(by_path)
    bad = write_text(f"{scratch}/bad.csv", [ZONE_HEADER, '1,"Queens","Astoria"'])
    with pytest.raises(Exception):
        parse_lines(read_lines_by_url(spark, ["file://" + bad]), keep_text=True).collect()


def test_registration_never_drops_a_managed_table(spark, scratch, database):
    table = f"{database}.kept"
    spark.range(3).write.saveAsTable(table)
    spark.range(2).write.parquet(f"{scratch}/other")
    with pytest.raises(ValueError, match="managed"):
        register_external_table(spark, table, f"{scratch}/other", partitioned=False)
    assert spark.table(table).count() == 3


def test_row_counts_show_months_missing_from_the_lake(spark, data_dir, scratch, database):
    trips = yellow_rows(spark, data_dir)
    paths = write_months(spark, trips, YELLOW, f"{scratch}/in")
    published = {m: p for m, p in paths.items() if m != "2022-04"}
    table = f"{database}.y"
    lake.year_to_lake(spark, YELLOW, published, f"{scratch}/lake", table=table, months=[int(m[5:]) for m in published])
    counts = {r.source_month: (r.input_rows, r.lake_rows) for r in lake.monthly_row_counts(
        spark, {"yellow": (YELLOW, paths, True)}, {"yellow": table}
    ).collect()}
    april = trips.where(F.col("source_month") == "2022-04").count()
    assert counts["2022-04"] == (april, 0)
    assert all(i == l for m, (i, l) in counts.items() if m != "2022-04")


def test_missing_months_and_emptied_reissues(spark, data_dir, scratch, database):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "green_trips.parquet"))
    paths = {}
    for month in (1, 2):
        paths[f"2022-0{month}"] = f"{scratch}/{GREEN.month_file(2022, month)}"
        trips.where(F.col("source_month") == f"2022-0{month}").drop("source_month").write.parquet(paths[f"2022-0{month}"])
    table = f"{database}.g"
    with pytest.raises(FileNotFoundError, match="2022-03"):
        lake.green_year_to_lake(spark, paths, f"{scratch}/lake", table=table)
    lake.green_year_to_lake(spark, paths, f"{scratch}/lake", table=table, months=(1, 2))
    empty = f"{scratch}/again/{GREEN.month_file(2022, 2)}"
    trips.drop("source_month", "ehail_fee").withColumn("trip_type", F.col("trip_type").cast("bigint")).limit(0).write.parquet(empty)
    left = lake.republish_months(spark, GREEN, {"2022-02": empty}, f"{scratch}/lake", table, strict=False)
    assert {r.source_month for r in left.select("source_month").distinct().collect()} == {"2022-01"}
    assert left.count() == trips.where("source_month = '2022-01'").count()


def test_later_publishes_keep_every_column_and_month(spark, data_dir, scratch, database):
    green = spark.read.parquet(os.path.join(data_dir, "sf0.001", "green_trips.parquet"))
    table, root = f"{database}.g", f"{scratch}/lake"
    january, july = (green.where(F.col("source_month") == m).drop("source_month") for m in ("2022-01", "2022-07"))
    files = {"2022-01": f"{scratch}/{GREEN.month_file(2022, 1)}", "2022-07": f"{scratch}/{GREEN.month_file(2022, 7)}"}
    january.drop("ehail_fee").withColumn("tunnel_fee", F.lit(2).cast("bigint")).write.parquet(files["2022-01"])
    july.withColumn("tunnel_fee", F.lit(0.5)).withColumn("note", F.lit("x")).write.parquet(files["2022-07"])
    for order in ((1, 7), (7, 1)):
        root = f"{scratch}/lake-{order[0]}"
        for month in order:
            published = lake.green_year_to_lake(spark, files, root, table=table, months=(month,))
        assert {"ehail_fee", "tunnel_fee", "note"} < set(published.columns)
        assert dict(published.dtypes)["tunnel_fee"] == "double"
        got = {tuple(r) for r in published.select("source_month", "tunnel_fee", "note").distinct().collect()}
        assert got == {("2022-01", 2.0, None), ("2022-07", 0.5, "x")}
        assert published.count() == january.count() + july.count()
        first = lake.read_lake_as_of(spark, GREEN, root, 1)
        assert {r[0] for r in first.select("source_month").distinct().collect()} == {f"2022-{order[0]:02d}"}


def test_a_differing_strict_month_fails_and_keeps_the_table(spark, data_dir, scratch, database):
    trips, table = yellow_rows(spark, data_dir), f"{database}.y"
    paths = write_months(spark, trips, YELLOW, f"{scratch}/in", months=(1, 2))
    before = multiset(lake.yellow_year_to_lake(spark, paths, f"{scratch}/lake", table=table, months=(1,)))
    other = f"{scratch}/other/{YELLOW.month_file(2022, 2)}"
    spark.read.parquet(paths["2022-02"]).withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(other)
    with pytest.raises(SchemaDriftError):
        lake.yellow_year_to_lake(spark, {"2022-02": other}, f"{scratch}/lake", table=table, months=(2,))
    assert multiset(spark.table(table)) == before
    # The failed publish took no number, and a month that wasn't asked for isn't published.
    lake.yellow_year_to_lake(spark, paths, f"{scratch}/lake", table=table, months=(1,))
    assert multiset(lake.read_lake_as_of(spark, YELLOW, f"{scratch}/lake", 2)) == before
    with pytest.raises(UnknownPublishError):
        lake.read_lake_as_of(spark, YELLOW, f"{scratch}/lake", 3)


def test_a_name_moves_in_one_step_and_old_definitions_go(spark, scratch, database):
    table = f"{database}.moving"
    for n in range(1, 5):
        spark.range(n).write.parquet(f"{scratch}/v{n}")
        assert register_external_table(spark, table, f"{scratch}/v{n}", partitioned=False).count() == n
    names = {t.name for t in spark.catalog.listTables(database)}
    assert len(names) == 3 and "moving" in names
    assert spark.read.parquet(f"{scratch}/v1").count() == 1


def test_month_folders_without_a_record_are_taken_over(spark, data_dir, scratch, database):
    trips = yellow_rows(spark, data_dir)
    folder = lake.lake_folder(f"{scratch}/lake", YELLOW)
    trips.where("source_month < '2022-03'").write.partitionBy("source_month").parquet(folder)
    paths = write_months(spark, trips, YELLOW, f"{scratch}/in", months=(3,))
    published = lake.republish_months(spark, YELLOW, paths, f"{scratch}/lake", f"{database}.y")
    assert multiset(published) == multiset(trips.where("source_month < '2022-04'"))
