"""Zone labels and highest-tip reports on a small hand-made fixture and on the sample tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, labelled_rows, rounded, rows
from tripwright.operators.zones import AmbiguousZoneError, label_trips
from tripwright.plans import zone_reports as zr

ZONES = [(1, "Queens", "Astoria"), (2, "Manhattan", "Midtown"), (3, "Unknown", None), (4, None, None)]
# trip, PULocationID, DOLocationID, tip_amount
TRIPS = [
    ("a", 1, 2, 9.0),
    ("b", 1, 3, 9.0),
    ("c", 1, 2, 1.0),
    ("d", 2, 1, 9.0),
    ("e", 2, 4, 20.0),
    ("f", 1, 99, 5.0),
    ("g", None, 2, 9.0),
    ("h", 1, 2, None),
]


def frames(spark, trips=TRIPS, zones=ZONES):
    z = spark.createDataFrame(zones, "LocationID bigint, Borough string, Zone string")
    t = spark.createDataFrame(
        [(name, pu, do, tip, 10.0) for name, pu, do, tip in trips],
        "trip string, PULocationID bigint, DOLocationID bigint, tip_amount double, total_amount double",
    )
    return t, z


def test_labels_keep_slash_and_drop_unmatched(spark):
    t, z = frames(spark)
    got = {r.trip: (r.pickup_loc, r.dropoff_loc) for r in zr.labelled_trips(t, z, ["trip", "pickup_loc", "dropoff_loc"]).collect()}
    assert got == {
        "a": ("Queens/Astoria", "Manhattan/Midtown"),
        "b": ("Queens/Astoria", "Unknown/"),
        "c": ("Queens/Astoria", "Manhattan/Midtown"),
        "d": ("Manhattan/Midtown", "Queens/Astoria"),
        "e": ("Manhattan/Midtown", "/"),
        "h": ("Queens/Astoria", "Manhattan/Midtown"),
    }


def _trip_keys(df, t):
    return sorted(
        ((r.PULocationID, r.DOLocationID, r.tip_amount, r.Zone) for r in df.collect()),
        key=lambda k: tuple((v is None, v) for v in k),
    )


def test_zone_max_tip_everywhere_and_from_zone(spark):
    t, z = frames(spark)
    everywhere = _trip_keys(zr.trips_matching_zone_max_tip(t, z, "Astoria"), t)
    assert sorted(map(str, everywhere)) == sorted(
        map(str, [(1, 2, 9.0, "Midtown"), (1, 3, 9.0, None), (2, 1, 9.0, "Astoria"), (None, 2, 9.0, "Midtown")])
    )
    from_zone = _trip_keys(zr.top_tip_trips_from_zone(t, z, "Astoria"), t)
    assert sorted(map(str, from_zone)) == sorted(map(str, [(1, 2, 9.0, "Midtown"), (1, 3, 9.0, None)]))


def test_max_is_taken_before_the_dropoff_join(spark):
    trips = [(n, pu, do, 50.0 if n == "f" else tip) for n, pu, do, tip in TRIPS]
    t, z = frames(spark, trips)
    assert zr.trips_matching_zone_max_tip(t, z, "Astoria").count() == 0
    assert zr.top_tip_trips_from_zone(t, z, "Astoria").count() == 0


def test_unknown_zone_gives_nothing_and_repeated_name_fails(spark):
    t, z = frames(spark)
    assert zr.trips_matching_zone_max_tip(t, z, "Nowhere").count() == 0
    assert zr.top_tip_trips_from_zone(t, z, "astoria").count() == 0
    assert zr.trips_with_zone_max_tip(t, z, "Nowhere").count() == 0
    t2, z2 = frames(spark, zones=ZONES + [(5, "Queens", "Astoria")])
    with pytest.raises(AmbiguousZoneError):
        zr.trips_matching_zone_max_tip(t2, z2, "Astoria")
    with pytest.raises(AmbiguousZoneError):
        zr.top_tip_trips_from_zone(t2, z2, "Astoria")


def test_max_tip_attached_to_every_row_of_the_zone(spark):
    t, z = frames(spark)
    got = sorted(str((r.DOLocationID, r.tip_amount, r.max_tip)) for r in zr.trips_with_zone_max_tip(t, z, "Astoria").collect())
    assert got == sorted(map(str, [(2, 9.0, 9.0), (3, 9.0, 9.0), (2, 1.0, 9.0), (99, 5.0, 9.0), (2, None, 9.0)]))


def test_per_pickup_zone_matches_brute_force(spark):
    t, z = frames(spark)
    got = sorted(tuple(r) for r in zr.top_tip_trips_per_pickup_zone(t, z).collect())
    names = {i: zone for i, _, zone in ZONES}
    best = {}
    for _, pu, _, tip in TRIPS:
        if pu in names and tip is not None:
            best[pu] = max(best.get(pu, tip), tip)
    expected = sorted(
        (pu, names[pu], tip, do, names[do])
        for _, pu, do, tip in TRIPS
        if pu in best and tip == best[pu] and do in names
    )
    assert got == expected


def _tables(spark, folder):
    return spark.read.parquet(f"{folder}/yellow_trips.parquet"), spark.read.parquet(f"{folder}/taxi_zones.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_hundred_labelled_trips(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    yellow, zones = _tables(spark, folder)
    every = rows(zr.labelled_trips(yellow, zones, zr.LABELLED_YELLOW_COLUMNS))
    got = rows(zr.run_trips_with_zones(spark, folder))
    assert sum(got.values()) == min(100, sum(every.values()))
    assert all(every[k] >= n for k, n in got.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_labels_equal_a_dictionary_of_zones(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert rows(zr.run_green_trips_with_zones(spark, folder)) == labelled_rows(folder, "green")
    first = zr.trips_with_zones(*_tables(spark, folder), ordered=True)
    assert rows(first) == Counter(sorted(labelled_rows(folder).elements())[:100])


def test_short_tables_give_every_labelled_trip(spark):
    t, z = frames(spark)
    t = t.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz")).withColumn(
        "tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz")
    )
    assert zr.trips_with_zones(t, z).count() == 6


def test_labels_broadcast_the_zone_table(spark, data_dir):
    df = zr.run_trips_with_zones(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "run, sql",
    [
        (zr.run_trips_matching_zone_max_tip, zr.TRIPS_MATCHING_ZONE_MAX_TIP_SQL),
        (zr.run_top_tip_trips_from_zone, zr.TOP_TIP_TRIPS_FROM_ZONE_SQL),
        (zr.run_top_tip_trips_per_pickup_zone, zr.TOP_TIP_TRIPS_PER_PICKUP_ZONE_SQL),
        (zr.run_trips_with_zone_max_tip, zr.TRIPS_WITH_ZONE_MAX_TIP_SQL),
        (zr.run_monthly_borough_totals, zr.MONTHLY_BOROUGH_TOTALS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_equal_their_sql(spark, data_dir, run, sql, scale):
    folder = os.path.join(data_dir, scale)
    tables = {n: f"{folder}/{n}.parquet" for n in ("yellow_trips", "green_trips", "taxi_zones")}
    assert rounded(rows(run(spark, folder))) == rounded(duck_rows(sql, tables))


def test_zone_join_falls_back_to_a_shuffle_join_beyond_the_bound(spark):
    t, z = frames(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bounded = label_trips(t, z, max_broadcast_rows=1)
        plan = bounded._jdf.queryExecution().executedPlan().toString()
        unbounded = label_trips(t, z)
        assert "BroadcastHashJoin" not in plan.replace("AdaptiveSparkPlan", "")
        assert "BroadcastHashJoin" in unbounded._jdf.queryExecution().executedPlan().toString()
        assert rows(bounded) == rows(unbounded)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_borough_totals_keep_every_trip(spark):
    from decimal import Decimal

    t, z = frames(spark)
    t = t.withColumn("source_month", F.lit("2022-01")).withColumn("fare_amount", F.lit(1.1))
    got = {r.pickup_borough: (r.trips, r.fare_amount, r.total_amount) for r in zr.monthly_borough_totals(t, z).collect()}
    assert got == {
        "Queens": (5, Decimal("5.50"), Decimal("50.00")),
        "Manhattan": (2, Decimal("2.20"), Decimal("20.00")),
        None: (1, Decimal("1.10"), Decimal("10.00")),
    }
