"""Reports over both cab services and over re-issued months.

Trip tables are only ever reduced, never paired with each other: each report first counts its
trips by a key of bounded size (a zone's day, a route's duration), so a busy zone or route adds a
few rows per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.datasets import MONTH_COLUMN
from tripwright.sources.tables import read_folder_table

COMBINED_COLUMNS = [
    "service", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "ehail_fee", "trip_type", MONTH_COLUMN,
]
_AS_DOUBLE = ("passenger_count", "RatecodeID", "payment_type", "airport_fee", "ehail_fee", "trip_type")


def months_of(trips: DataFrame) -> list[str]:
    """The file months that a table holds."""
    return sorted(row[0] for row in trips.select(MONTH_COLUMN).where(F.col(MONTH_COLUMN).isNotNull()).distinct().collect())


def latest_issue(published: DataFrame, reissued: DataFrame) -> DataFrame:
    """Each month's rows from ``reissued`` if it holds the month, else from ``published``."""
    replaced = F.coalesce(F.col(MONTH_COLUMN).isin(months_of(reissued)), F.lit(False))
    return published.where(~replaced).unionByName(reissued)


def _of_service(trips: DataFrame, service: str, prefix: str) -> DataFrame:
    present = set(trips.columns)

    def value(name: str) -> Column:
        if name == "service":
            return F.lit(service)
        if name in ("pickup_datetime", "dropoff_datetime"):
            return F.col(f"{prefix}_{name}")
        column = F.col(name) if name in present else F.lit(None)
        return column.cast("double") if name in _AS_DOUBLE else column

    return trips.select(*(value(name).alias(name) for name in COMBINED_COLUMNS))


def combine_current_trips(
    spark: SparkSession,
    yellow: DataFrame,
    yellow_reissues: DataFrame,
    green: DataFrame,
    green_reissues: DataFrame,
    table: str,
) -> DataFrame:
    """All trips of both services, each month in its latest issue, as a table by month.

    Replaces ``table`` and returns its rows.  Columns that a service lacks are NULL there.
    """
    yellow = _of_service(latest_issue(yellow, yellow_reissues), "yellow", "tpep")
    green = _of_service(latest_issue(green, green_reissues), "green", "lpep")
    yellow.unionByName(green).write.mode("overwrite").format("parquet").partitionBy(MONTH_COLUMN).saveAsTable(table)
    return spark.table(table).select(*COMBINED_COLUMNS)


def reissue_changes(published: DataFrame, reissued: DataFrame) -> DataFrame:
    """Records that occur more or less often in a month's re-issue than in the published month.

    A record is a row with all its columns.  A corrected trip gives its old and its new record.
    """
    columns = reissued.columns
    before = published.select(*columns).where(F.col(MONTH_COLUMN).isin(months_of(reissued)))
    both = before.withColumn("in_reissue", F.lit(False)).unionByName(reissued.withColumn("in_reissue", F.lit(True)))
    counts = both.groupBy(*columns).agg(
        F.count_if(~F.col("in_reissue")).alias("published_count"), F.count_if("in_reissue").alias("reissued_count")
    )
    return counts.where("published_count <> reissued_count")


def _whole_seconds(start: str, end: str) -> Column:
    """Seconds between two wall-clock times, in any session time zone."""
    return F.expr(f"cast(cast({end} - {start} as interval second) as bigint)")


def route_trip_times(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips, median and 95th percentile of their duration for each pair of zones.

    Both are durations that occur: the smallest that half, or 95 %, of the trips don't exceed.
    Trips that don't end after they begin are left out.
    """
    route = ["PULocationID", "DOLocationID"]

    def durations(trips: DataFrame, prefix: str) -> DataFrame:
        start, end = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
        return trips.where(F.col(end) > F.col(start)).select(*route, _whole_seconds(start, end).alias("seconds"))

    counted = durations(yellow, "tpep").unionByName(durations(green, "lpep")).groupBy(*route, "seconds").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy(*route).orderBy("seconds")
    counted = counted.select(
        *route,
        "seconds",
        F.sum("n").over(upwards).alias("reached"),
        F.sum("n").over(upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("trips"),
    )
    return counted.groupBy(*route).agg(
        F.max("trips").alias("trips"),
        F.min(F.when(F.col("reached") * 100 >= F.col("trips") * 50, F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("reached") * 100 >= F.col("trips") * 95, F.col("seconds"))).alias("p95_seconds"),
    )


def daily_zone_pickups(yellow: DataFrame, green: DataFrame, zones: DataFrame, year: int = 2022) -> DataFrame:
    """Pickups of both services for every zone and day of a year, with a running week's total.

    Zones and days without trips have zeros; days before the year add nothing to the total.
    """
    first, after = F.lit(f"{year}-01-01"), F.lit(f"{year + 1}-01-01")

    def days(trips: DataFrame, prefix: str, service: str) -> DataFrame:
        pickup = F.col(f"{prefix}_pickup_datetime")
        inside = trips.where((pickup >= first.cast("timestamp_ntz")) & (pickup < after.cast("timestamp_ntz")))
        return inside.select(F.col("PULocationID").alias("LocationID"), pickup.cast("date").alias("pickup_date"), F.lit(service).alias("service"))

    counts = days(yellow, "tpep", "yellow").unionByName(days(green, "lpep", "green")).groupBy("LocationID", "pickup_date").agg(
        F.count_if(F.col("service") == "yellow").alias("yellow"), F.count_if(F.col("service") == "green").alias("green")
    )
    every_day = F.explode(F.sequence(first.cast("date"), F.date_sub(after.cast("date"), 1))).alias("pickup_date")
    week = Window.partitionBy("LocationID").orderBy("pickup_date").rowsBetween(-6, 0)
    pickups = [F.coalesce(service, F.lit(0)).alias(f"{service}_pickups") for service in ("yellow", "green")]
    series = zones.select("LocationID", every_day).join(counts, ["LocationID", "pickup_date"], "left").select("LocationID", "pickup_date", *pickups)
    return series.withColumn("pickups_7_days", F.sum(F.col("yellow_pickups") + F.col("green_pickups")).over(week))


def run_reissue_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What the re-issued yellow months change."""
    return reissue_changes(read_folder_table(spark, tables, "yellow_trips"), read_folder_table(spark, tables, "yellow_month_reissues"))


def run_route_trip_times(spark: SparkSession, tables: str) -> DataFrame:
    """Trip times between zones over both services."""
    return route_trip_times(read_folder_table(spark, tables, "yellow_trips"), read_folder_table(spark, tables, "green_trips"))


def run_daily_zone_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Daily pickups of 2022 per zone."""
    return daily_zone_pickups(*(read_folder_table(spark, tables, name) for name in ("yellow_trips", "green_trips", "taxi_zones")))


# The same reports in SQL, over tables registered under their own names.

REISSUE_CHANGES_SQL = """
WITH issues AS (
    SELECT *, 1 AS old, 0 AS new FROM yellow_trips WHERE source_month IN (SELECT source_month FROM yellow_month_reissues)
    UNION ALL BY NAME
    SELECT *, 0 AS old, 1 AS new FROM yellow_month_reissues
)
SELECT * EXCLUDE (old, new), sum(old)::BIGINT AS published_count, sum(new)::BIGINT AS reissued_count
FROM issues GROUP BY ALL HAVING sum(old) <> sum(new)
"""

ROUTE_TRIP_TIMES_SQL = """
WITH times AS (
    SELECT PULocationID, DOLocationID, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM yellow_trips
    UNION ALL
    SELECT PULocationID, DOLocationID, epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) FROM green_trips
), ranked AS (
    SELECT PULocationID, DOLocationID, us // 1000000 AS seconds,
           row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY us) AS place,
           count(*) OVER (PARTITION BY PULocationID, DOLocationID) AS trips
    FROM times WHERE us > 0
)
SELECT PULocationID, DOLocationID, any_value(trips) AS trips,
       min(seconds) FILTER (2 * place >= trips) AS median_seconds,
       min(seconds) FILTER (20 * place >= 19 * trips) AS p95_seconds
FROM ranked GROUP BY PULocationID, DOLocationID
"""

DAILY_ZONE_PICKUPS_SQL = """
WITH days AS (
    SELECT LocationID, day::DATE AS pickup_date
    FROM taxi_zones, generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY) AS calendar(day)
), yellow AS (
    SELECT PULocationID, tpep_pickup_datetime::DATE AS day, count(*) AS n FROM yellow_trips GROUP BY ALL
), green AS (
    SELECT PULocationID, lpep_pickup_datetime::DATE AS day, count(*) AS n FROM green_trips GROUP BY ALL
), series AS (
    SELECT LocationID, pickup_date, coalesce(yellow.n, 0) AS yellow_pickups, coalesce(green.n, 0) AS green_pickups
    FROM days
    LEFT JOIN yellow ON yellow.PULocationID = LocationID AND yellow.day = pickup_date
    LEFT JOIN green ON green.PULocationID = LocationID AND green.day = pickup_date
)
SELECT *, sum(yellow_pickups + green_pickups) OVER (
    PARTITION BY LocationID ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)::BIGINT AS pickups_7_days
FROM series
"""

COMBINED_TRIPS_SQL = """
WITH yellow AS (
    SELECT * FROM yellow_trips WHERE source_month NOT IN (SELECT source_month FROM yellow_month_reissues)
    UNION ALL BY NAME SELECT * FROM yellow_month_reissues
), green AS (
    SELECT * FROM green_trips WHERE source_month NOT IN (SELECT source_month FROM green_month_reissues)
    UNION ALL BY NAME SELECT * FROM green_month_reissues
), combined AS (
    SELECT 'yellow' AS service, * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime) FROM yellow
    UNION ALL BY NAME
    SELECT 'green' AS service, * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime) FROM green
)
SELECT service, VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, ehail_fee, trip_type, source_month
FROM combined
"""
