"""The physical plans behind the scale claims: what shuffles, what is broadcast, what is pushed."""

import os

from pyspark.sql import functions as F

from tripwright.datasets import GREEN, YELLOW
from tripwright.plans import zone_reports as zr
from tripwright.sources.parquet import monthly_paths, read_months_aligned, read_months_strict


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def skewed_trips(spark, n=30_000):
    """A third of the trips share one pickup zone."""
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(142)).otherwise(F.col("id") % 265 + 1).alias("PULocationID"),
        (F.col("id") % 263 + 1).alias("DOLocationID"),
        (F.col("id") % 97 / 4).cast("double").alias("tip_amount"),
    )


def zones(spark):
    return spark.range(1, 266).select(
        F.col("id").alias("LocationID"), F.lit("B").alias("Borough"), F.concat(F.lit("Z"), F.col("id")).alias("Zone")
    )


def test_per_zone_maxima_shuffle_partial_results_only(spark):
    df = zr.top_tip_trips_per_pickup_zone(skewed_trips(spark), zones(spark))
    plan = plan_of(df)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "PULocationID" in exchanges[0]
    assert "partial_max" in plan and "SortMergeJoin" not in plan
    assert df.where(F.col("PULocationID") == 142).count() > 0


def test_labels_never_shuffle_the_trips(spark):
    trips = skewed_trips(spark).withColumn("total_amount", F.lit(1.0))
    trips = trips.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    trips = trips.withColumn("tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))
    plan = plan_of(zr.labelled_trips(trips, zones(spark), zr.LABELLED_YELLOW_COLUMNS))
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2


def test_monthly_merges_do_not_shuffle(spark, data_dir, scratch):
    yellow = spark.read.parquet(os.path.join(data_dir, "sf0.001", "yellow_trips.parquet"))
    paths = monthly_paths(YELLOW, scratch, 2022, range(1, 4))
    for label, path in paths.items():
        yellow.where(F.col("source_month") == label).drop("source_month").write.parquet(path)
    strict = read_months_strict(spark, YELLOW, paths)
    assert "Exchange" not in plan_of(strict)
    green = spark.read.parquet(os.path.join(data_dir, "sf0.001", "green_trips.parquet"))
    gpaths = monthly_paths(GREEN, scratch, 2022, range(1, 3))
    green.where(F.col("source_month") == "2022-01").drop("source_month", "ehail_fee").write.parquet(gpaths["2022-01"])
    green.where(F.col("source_month") == "2022-02").drop("source_month").write.parquet(gpaths["2022-02"])
    aligned = read_months_aligned(spark, GREEN, gpaths)
    assert "Exchange" not in plan_of(aligned)
    assert aligned.count() == green.where(F.col("source_month") <= "2022-02").count()


def test_single_zone_filters_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_of(zr.run_top_tip_trips_from_zone(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "green_trips" in line][0]
    assert "EqualTo(PULocationID" in scan and "EqualTo(tip_amount" in scan
