"""Planning and quality reports, against SQL, a plain forecast and made-up trips."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tests.helpers import duck_rows, rounded, rows

from tripwright.plans import trip_planning

TABLES = ("yellow_trips", "green_trips")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hours_and_profiles_equal_their_statements(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    paths = {name: f"{folder}/{name}.parquet" for name in TABLES}
    under_way = trip_planning.run_trips_under_way(spark, folder)
    assert under_way.count() == 8760 and under_way.where("average_trips > peak_trips + 1e-9").count() == 0
    assert rounded(rows(under_way)) == rounded(duck_rows(trip_planning.TRIPS_UNDER_WAY_SQL, paths))
    columns = {}
    for name in TABLES:
        fields = [f for f in spark.read.parquet(paths[name]).schema.fields if f.name != "source_month"]
        columns[name[:-6]] = {f.name: "number" if isinstance(f.dataType, T.NumericType) else "text" if isinstance(f.dataType, T.StringType) else "time" for f in fields}
    assert rounded(rows(trip_planning.run_profile_trip_months(spark, folder))) == rounded(duck_rows(trip_planning.profile_sql(columns), paths))


def test_forecast_is_no_worse_than_the_mean_and_ignores_the_month_itself(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    yellow, green, zones = trip_planning._tables(spark, folder, "taxi_zones")
    expected = trip_planning.forecast_zone_pickups(yellow, green, zones)
    assert expected.count() == 31 * zones.count() and expected.where("not expected_pickups >= 0").count() == 0
    days = [t.select(F.col("PULocationID").alias("LocationID"), F.col(f"{p}_pickup_datetime").cast("date").alias("pickup_date"), "source_month") for t, p in ((yellow, "tpep"), (green, "lpep"))]
    days = days[0].unionByName(days[1])
    actual = days.groupBy("LocationID", "pickup_date").agg(F.count("*").alias("actual"))
    plain = days.where("source_month < '2022-12' and pickup_date between '2022-11-03' and '2022-11-30'").groupBy("LocationID").agg((F.count("*") / 28).alias("plain"))
    joined = expected.join(actual, ["LocationID", "pickup_date"], "left").join(plain, "LocationID", "left").na.fill(0)
    error = joined.agg(F.sum(F.pow(F.col("expected_pickups") - F.col("actual"), 2)), F.sum(F.pow(F.col("plain") - F.col("actual"), 2))).first()
    assert error[0] <= 1.02 * error[1]
    without = trip_planning.forecast_zone_pickups(yellow.where("source_month < '2022-12'"), green.where("source_month < '2022-12'"), zones)
    assert rounded(rows(without)) == rounded(rows(expected))


def test_reasons_of_implausible_trips(spark):
    """Made-up trips, the first and the refund plausible."""
    schema = "{0}_pickup_datetime string, {0}_dropoff_datetime string, PULocationID long, DOLocationID long, trip_distance double, fare_amount double, tip_amount double, total_amount double, source_month string"
    trips = [
        ("2022-03-01 10:00:00", "2022-03-01 10:20:00", 1, 2, 4.0, 15.0, 2.0, 18.0, "2022-03"),
        ("2022-03-01 10:00:00", "2022-03-01 10:20:00", 1, 2, 4.0, -15.0, 0.0, -15.0, "2022-03"),
        ("2022-03-01 10:00:00", "2022-03-01 09:00:00", 1, 2, -4.0, 15.0, 2.0, 18.0, "2022-03"),
        ("2022-04-01 00:00:00", "2022-04-01 00:01:00", 1, 2, 40.0, 15.0, 2.0, -18.0, "2022-03"),
    ]
    frames = []
    for prefix in ("tpep", "lpep"):
        df = spark.createDataFrame(trips if prefix == "tpep" else [], schema.format(prefix))
        frames.append(df.withColumns({f"{prefix}_{c}_datetime": F.col(f"{prefix}_{c}_datetime").cast("timestamp_ntz") for c in ("pickup", "dropoff")}))
    found = [row.reasons for row in trip_planning.implausible_trips(*frames).orderBy("pickup").collect()]
    assert found == [
        ["ends before it begins", "negative distance"],
        ["begins after the month of its file", "faster than 100 miles an hour", "fare and total differ in sign"],
    ]
