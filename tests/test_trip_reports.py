"""Reports over both services and re-issues, against the same reports in SQL."""

import os

import pytest
from tests.helpers import duck_rows, rounded, rows

from tripwright.plans import trip_reports

TABLES = ("yellow_trips", "green_trips", "yellow_month_reissues", "green_month_reissues", "taxi_zones")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report", ["reissue_changes", "route_trip_times", "daily_zone_pickups"])
def test_report_equals_its_statement(spark, data_dir, report, scale):
    folder = os.path.join(data_dir, scale)
    got = getattr(trip_reports, f"run_{report}")(spark, folder)
    expected = duck_rows(getattr(trip_reports, f"{report.upper()}_SQL"), {name: f"{folder}/{name}.parquet" for name in TABLES})
    assert rounded(rows(got)) == rounded(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_combined_table_holds_each_month_in_its_latest_issue(spark, data_dir, database, scale):
    folder = os.path.join(data_dir, scale)
    given = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("yellow_trips", "yellow_month_reissues", "green_trips", "green_month_reissues")]
    expected = duck_rows(trip_reports.COMBINED_TRIPS_SQL, {name: f"{folder}/{name}.parquet" for name in TABLES})
    for _ in range(2):  # a rerun replaces the table
        got = trip_reports.combine_current_trips(spark, *given, f"{database}.current_trips")
        assert rounded(rows(got)) == rounded(expected)


def test_trip_times_do_not_depend_on_the_session_time_zone(spark):
    schema = "PULocationID bigint, DOLocationID bigint, {0}_pickup_datetime timestamp_ntz, {0}_dropoff_datetime timestamp_ntz"
    # Clocks in New York skip from 2 to 3 a.m. in this night; wall-clock times don't.
    times = "cast(1 as bigint), cast(2 as bigint), timestamp_ntz'2022-03-13 01:30:00', timestamp_ntz'2022-03-13 03:30:00.9'"
    yellow = spark.sql(f"SELECT {times}").toDF("PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    green = spark.createDataFrame([], schema.format("lpep"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(row) for row in trip_reports.route_trip_times(yellow, green).collect()] == [(1, 2, 1, 7200, 7200)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
