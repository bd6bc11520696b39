"""Incremental jobs: files arrive over several runs; results equal the batch jobs."""

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_csv_loads import NO_TIME_LINE, YELLOW_HEADER, YELLOW_LINES, write_csv
from tripwright.datasets import GREEN, YELLOW
from tripwright.plans import zone_reports
from tripwright.streaming import ingest, zone_streams


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def month_files(spark, trips, spec, folder, months):
    out = []
    for m in months:
        label = f"2022-{m:02d}"
        path = f"{folder}/{spec.month_file(2022, m)}"
        trips.where(F.col("source_month") == label).drop("source_month").coalesce(1).write.parquet(path)
        part = [n for n in os.listdir(path) if n.endswith(".parquet")][0]
        out.append(f"{path}/{part}")
    return out


def arrive(files, watch, names):
    os.makedirs(watch, exist_ok=True)
    for src, name in zip(files, names):
        shutil.move(src, os.path.join(watch, name))


def test_incremental_ingest_loads_each_file_once(spark, data_dir, scratch):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_trips.parquet"))
    files = month_files(spark, trips, YELLOW, f"{scratch}/stage", range(1, 5))
    names = [YELLOW.month_file(2022, m) for m in range(1, 5)]
    watch, target, ckpt = f"{scratch}/watch", f"{scratch}/target", f"{scratch}/ckpt"

    def run():
        return ingest.incremental_ingest(spark, YELLOW, watch, target, ckpt, max_files_per_batch=1)

    arrive(files[:2], watch, names[:2])
    first = run().count()
    assert run().count() == first
    # A loaded file rewritten in place is not loaded again.
    os.utime(os.path.join(watch, names[0]))
    arrive(files[2:], watch, names[2:])
    result = run()
    expected = trips.where(F.col("source_month") <= "2022-04")
    assert multiset(result) == multiset(expected)


def test_csv_stream_stops_on_a_bad_file_and_keeps_earlier_rows(spark, scratch):
    watch, target, ckpt = f"{scratch}/watch", f"{scratch}/target", f"{scratch}/ckpt"
    os.makedirs(watch)
    write_csv(watch, "a.csv", YELLOW_HEADER, YELLOW_LINES)
    got = ingest.incremental_csv_ingest(spark, YELLOW, watch, target, ckpt)
    assert sorted(r["index"] for r in got.collect()) == list(range(len(YELLOW_LINES)))
    junk = YELLOW_LINES[:2] + [NO_TIME_LINE]
    write_csv(watch, "b.csv", YELLOW_HEADER, junk)
    with pytest.raises(Exception):
        ingest.incremental_csv_ingest(spark, YELLOW, watch, target, ckpt)
    kept = ingest.read_csv_ingest_target(spark, target, list(YELLOW.csv_columns))
    assert {r.source_file for r in kept.collect()} == {"a.csv"}
    assert kept.count() == len(YELLOW_LINES)


def test_labelled_stream_equals_batch_labels(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    trips = spark.read.parquet(f"{folder}/yellow_trips.parquet")
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    files = month_files(spark, trips, YELLOW, f"{scratch}/stage", range(1, 13))
    names = [YELLOW.month_file(2022, m) for m in range(1, 13)]
    watch, target, ckpt = f"{scratch}/watch", f"{scratch}/target", f"{scratch}/ckpt"
    arrive(files[:6], watch, names[:6])
    zone_streams.streaming_trips_with_zones(spark, YELLOW, watch, zones, target, ckpt, max_files_per_batch=4)
    arrive(files[6:], watch, names[6:])
    got = zone_streams.streaming_trips_with_zones(spark, YELLOW, watch, zones, target, ckpt)
    expected = zone_reports.labelled_trips(
        trips, zones, zone_reports.LABELLED_YELLOW_COLUMNS + ["source_month"]
    )
    assert multiset(got) == multiset(expected)


def test_zone_max_tip_stream_follows_a_rising_maximum(spark, scratch, database):
    zones = spark.createDataFrame(
        [(1, "Queens", "Astoria"), (2, "Manhattan", "Midtown")], "LocationID bigint, Borough string, Zone string"
    )
    schema = "PULocationID bigint, DOLocationID bigint, tip_amount double, source_month string"
    # Month 1: the zone's best tip is 5; a trip elsewhere already has 9.
    # Month 2: the zone reaches 9, so the month-1 trip elsewhere now matches too.
    trips = spark.createDataFrame(
        [(1, 2, 5.0, "2022-01"), (2, 1, 9.0, "2022-01"), (2, 2, 1.0, "2022-01"),
         (1, 1, 9.0, "2022-02"), (1, 2, None, "2022-02"), (2, 99, 9.0, "2022-02"), (1, 2, 9.0, "2022-02")],
        schema,
    )
    files = month_files(spark, trips, GREEN, f"{scratch}/stage", [1, 2])
    names = [GREEN.month_file(2022, m) for m in (1, 2)]
    watch, state, ckpt = f"{scratch}/watch", f"{scratch}/state", f"{scratch}/ckpt"
    table = f"{database}.zone_max_tip_trips"

    def run():
        return zone_streams.streaming_zone_max_tip_trips(spark, watch, zones, "Astoria", state, ckpt, table)

    arrive(files[:1], watch, names[:1])
    assert sorted(tuple(r) for r in run().collect()) == [(5.0, "Midtown", 1, 2)]
    arrive(files[1:], watch, names[1:])
    got = multiset(run())
    batch = zone_reports.trips_matching_zone_max_tip(trips, zones, "Astoria")
    assert got == multiset(batch)
    assert got == Counter({(9.0, "Astoria", 2, 1): 1, (9.0, "Astoria", 1, 1): 1, (9.0, "Midtown", 1, 2): 1})


def test_incremental_ingest_resumes_after_a_stop(spark, data_dir, scratch):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_trips.parquet"))
    files = month_files(spark, trips, YELLOW, f"{scratch}/stage", range(1, 7))
    names = [YELLOW.month_file(2022, m) for m in range(1, 7)]
    watch, target, ckpt = f"{scratch}/watch", f"{scratch}/target", f"{scratch}/ckpt"
    arrive(files, watch, names)
    # The third file has a column too many at first, so the run stops there.
    third = os.path.join(watch, names[2])
    good = f"{scratch}/good.parquet"
    shutil.move(third, good)
    surprising = month_files(spark, trips.withColumn("surprise", F.lit(1)), YELLOW, f"{scratch}/surprising", [3])
    arrive(surprising, watch, names[2:3])
    with pytest.raises(Exception, match="no column surprise"):
        ingest.incremental_ingest(spark, YELLOW, watch, target, ckpt, max_files_per_batch=1)
    partial = spark.read.parquet(target).count() if os.path.exists(target) else 0
    assert partial < trips.where(F.col("source_month") <= "2022-06").count()
    shutil.move(good, third)
    result = ingest.incremental_ingest(spark, YELLOW, watch, target, ckpt, max_files_per_batch=2)
    assert multiset(result) == multiset(trips.where(F.col("source_month") <= "2022-06"))


def _forget_last_commit(checkpoint):
    """Make the next run replay the last batch, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_replayed_batches_change_nothing(spark, scratch, database):
    zones = spark.createDataFrame(
        [(1, "Queens", "Astoria"), (2, "Manhattan", "Midtown")], "LocationID bigint, Borough string, Zone string"
    )
    trips = spark.createDataFrame(
        [(1, 2, 5.0, "2022-01"), (2, 1, 9.0, "2022-01"), (1, 1, 9.0, "2022-02"), (1, 2, 9.0, "2022-02")],
        "PULocationID bigint, DOLocationID bigint, tip_amount double, source_month string",
    )
    files = month_files(spark, trips, GREEN, f"{scratch}/stage", [1, 2])
    watch, state, ckpt = f"{scratch}/watch", f"{scratch}/state", f"{scratch}/ckpt"
    arrive(files, watch, [GREEN.month_file(2022, m) for m in (1, 2)])
    table = f"{database}.zone_max_tip_trips"

    def run():
        return zone_streams.streaming_zone_max_tip_trips(
            spark, watch, zones, "Astoria", state, ckpt, table, max_files_per_batch=1
        )

    first = multiset(run())
    assert _forget_last_commit(ckpt) == 1
    assert multiset(run()) == first == multiset(zone_reports.trips_matching_zone_max_tip(trips, zones, "Astoria"))

    csv_watch, target, csv_ckpt = f"{scratch}/csv", f"{scratch}/target", f"{scratch}/csv-ckpt"
    os.makedirs(csv_watch)
    write_csv(csv_watch, "a.csv", YELLOW_HEADER, YELLOW_LINES)
    write_csv(csv_watch, "b.csv", YELLOW_HEADER, YELLOW_LINES[:2])
    loaded = multiset(ingest.incremental_csv_ingest(spark, YELLOW, csv_watch, target, csv_ckpt))
    _forget_last_commit(csv_ckpt)
    assert multiset(ingest.incremental_csv_ingest(spark, YELLOW, csv_watch, target, csv_ckpt)) == loaded
    assert sum(loaded.values()) == len(YELLOW_LINES) + 2


def test_a_late_first_tip_finds_earlier_trips(spark, scratch, database, monkeypatch):
    monkeypatch.setattr(zone_streams, "PARTS_BEFORE_COMPACTION", 3)
    zones = spark.createDataFrame([(1, "Queens", "Astoria"), (2, "Manhattan", "Midtown")], "LocationID bigint, Borough string, Zone string")
    # The zone has no tip before its fifth month, and its highest one comes in the seventh.
    tips = [(2, 2, 4.0, 1), (2, 1, 6.0, 2), (1, 1, None, 3), (2, 2, 3.0, 4), (1, 2, 4.0, 5), (2, 2, 4.0, 6), (1, 1, 6.0, 7), (2, 2, 6.0, 8), (1, 2, 5.0, 9)]
    trips = spark.createDataFrame([(*row[:3], f"2022-{row[3]:02d}") for row in tips], "PULocationID bigint, DOLocationID bigint, tip_amount double, source_month string")
    watch, table = f"{scratch}/watch", f"{database}.late_tips"
    for months in ([1, 2, 3, 4], [5, 6], [7], [8, 9]):
        arrive(month_files(spark, trips, GREEN, f"{scratch}/stage", months), watch, [GREEN.month_file(2022, m) for m in months])
        got = zone_streams.streaming_zone_max_tip_trips(spark, watch, zones, "Astoria", f"{scratch}/state", f"{scratch}/ckpt", table, max_files_per_batch=1)
        seen = trips.where(F.col("source_month") <= f"2022-{months[-1]:02d}")
        assert multiset(got) == multiset(zone_reports.trips_matching_zone_max_tip(seen, zones, "Astoria"))


def test_a_file_without_a_month_in_its_name_fails_the_run(spark, data_dir, scratch):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_trips.parquet"))
    files = month_files(spark, trips, YELLOW, f"{scratch}/stage", [1])
    arrive(files, f"{scratch}/watch", ["yellow_tripdata_latest.parquet"])
    with pytest.raises(Exception, match="not a monthly file name"):
        ingest.incremental_ingest(spark, YELLOW, f"{scratch}/watch", f"{scratch}/t", f"{scratch}/c")


def test_drifting_months_load_incrementally_aligned_and_widened(spark, data_dir, scratch):
    green = spark.read.parquet(os.path.join(data_dir, "odd", "green_trips.parquet"))
    early = green.where(F.col("source_month") <= "2022-06").drop("ehail_fee")
    for c in ("passenger_count", "RatecodeID", "payment_type", "trip_type"):
        early = early.withColumn(c, F.col(c).cast("bigint"))
    files = month_files(spark, early, GREEN, f"{scratch}/early", range(1, 7))
    files += month_files(spark, green, GREEN, f"{scratch}/late", range(7, 13))
    names = [GREEN.month_file(2022, m) for m in range(1, 13)]
    watch, target, ckpt = f"{scratch}/watch", f"{scratch}/target", f"{scratch}/ckpt"

    def run():
        return ingest.incremental_ingest_aligned(spark, GREEN, watch, target, ckpt, max_files_per_batch=4)

    arrive(files[:5], watch, names[:5])
    run()
    arrive(files[5:], watch, names[5:])
    result = run()
    assert result.schema == green.schema
    assert multiset(result) == multiset(green)
    _forget_last_commit(ckpt)
    assert multiset(run()) == multiset(green)


def test_csv_files_load_by_their_own_headers(spark, scratch):
    watch, target, ckpt = f"{scratch}/watch", f"{scratch}/target", f"{scratch}/ckpt"
    os.makedirs(watch)
    assert ingest.incremental_csv_ingest(spark, YELLOW, watch, target, ckpt).count() == 0
    write_csv(watch, "a.csv", YELLOW_HEADER, YELLOW_LINES)
    turned = [",".join(reversed(line.split(","))) for line in (YELLOW_HEADER, *YELLOW_LINES)]
    write_csv(watch, "b.csv", turned[0], turned[1:])
    got = ingest.incremental_csv_ingest(spark, YELLOW, watch, target, ckpt)
    of_file = {name: multiset(got.where(F.col("source_file") == name).drop("source_file")) for name in ("a.csv", "b.csv")}
    assert of_file["a.csv"] == of_file["b.csv"] and sum(of_file["a.csv"].values()) == len(YELLOW_LINES)
    write_csv(watch, "c.csv", f"{YELLOW_HEADER},surprise", [f"{YELLOW_LINES[0]},1"])
    with pytest.raises(Exception, match="no column surprise"):
        ingest.incremental_csv_ingest(spark, YELLOW, watch, target, ckpt)


def test_a_monthly_file_with_an_undeclared_column_fails_before_it_is_loaded(spark, data_dir, scratch):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_trips.parquet"))
    files = month_files(spark, trips.withColumn("surprise", F.lit(1)), YELLOW, f"{scratch}/stage", [1])
    arrive(files, f"{scratch}/watch", [YELLOW.month_file(2022, 1)])
    with pytest.raises(Exception, match="no column surprise"):
        ingest.incremental_ingest(spark, YELLOW, f"{scratch}/watch", f"{scratch}/t", f"{scratch}/c")
    assert not os.path.exists(f"{scratch}/t")
