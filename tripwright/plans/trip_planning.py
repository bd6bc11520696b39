"""Reports for planning and data quality over both cab services.

Like the trip reports, they first reduce trips to counts by a bounded key: the moments of a year, the
different values of a column, a zone's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.datasets import MONTH_COLUMN
from tripwright.sources.tables import read_folder_table

SERVICES = {"yellow": "tpep", "green": "lpep"}
_HOUR = 3_600_000_000  # microseconds

TRIPS_UNDER_WAY_SQL = """
WITH trips AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips
  UNION ALL SELECT lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2022-12-31 23:00', INTERVAL 1 HOUR)) AS h),
inside AS (SELECT h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b FROM hours JOIN trips ON a < h + INTERVAL 1 HOUR AND b > h AND b > a),
steps AS (
  SELECT h, sum(n) OVER (PARTITION BY h ORDER BY moment) AS level
  FROM (SELECT h, a AS moment, 1 AS n FROM inside UNION ALL SELECT h, b, -1 FROM inside)
)
SELECT h AS hour_start,
       CAST(coalesce((SELECT max(level) FROM steps s WHERE s.h = hours.h), 0) AS BIGINT) AS peak_trips,
       coalesce((SELECT sum(epoch_us(b) - epoch_us(a)) FROM inside i WHERE i.h = hours.h), 0) / 3600000000.0 AS average_trips
FROM hours
"""


def _both(tables: dict[str, DataFrame], columns) -> DataFrame:
    frames = [columns(tables[service], service, prefix) for service, prefix in SERVICES.items()]
    return frames[0].unionByName(frames[1])


def trips_under_way(yellow: DataFrame, green: DataFrame, year: int = 2022) -> DataFrame:
    """For every hour of a year, the most trips under way at one moment and their average number.

    A trip counts from its pickup until just before its drop-off, whenever it began; trips that don't
    end after they begin are left out.  Returns ``(hour_start, peak_trips, average_trips)``.
    """
    spark = yellow.sparkSession
    hours = spark.sql(f"SELECT datediff(date'{year + 1}-01-01', date'{year}-01-01') * 24").first()[0]
    origin = F.lit(f"{year}-01-01").cast("timestamp_ntz")

    def changes(trips: DataFrame, _: str, prefix: str) -> DataFrame:
        start, end = F.col(f"{prefix}_pickup_datetime"), F.col(f"{prefix}_dropoff_datetime")
        inside = trips.where((end > start) & (end > origin)).select(F.greatest(start, origin).alias("start"), end.alias("end"), origin.alias("origin"))
        # Differences of wall-clock times are the same in any session time zone.
        at = [F.expr(f"cast(cast(cast({c} - origin as interval second) as decimal(20, 6)) * 1000000 as bigint)") for c in ("start", "end")]
        return inside.select(F.inline(F.array(F.struct(at[0].alias("at"), F.lit(1).alias("n")), F.struct(at[1].alias("at"), F.lit(-1).alias("n")))))

    every_hour = spark.range(hours).select((F.col("id") * _HOUR).alias("at"), F.lit(0).alias("n"))
    moments = _both({"yellow": yellow, "green": green}, changes).where(F.col("at") < hours * _HOUR).unionByName(every_hour)
    moments = moments.groupBy("at").agg(F.sum("n").alias("n")).withColumn("hour", F.expr(f"at div {_HOUR}"))
    within = Window.partitionBy("hour").orderBy("at")
    lasting = F.coalesce(F.lead("at").over(within), (F.col("hour") + 1) * _HOUR) - F.col("at")
    levels = moments.select("hour", "n", F.sum("n").over(within).alias("level"), lasting.alias("lasting"))
    by_hour = levels.groupBy("hour").agg(F.sum("n").alias("n"), F.max("level").alias("peak"), F.sum(F.col("level") * F.col("lasting")).alias("time"))
    # One row per hour of the year, so a single ordered window is small whatever the number of trips.
    before = F.coalesce(F.sum("n").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hour_start = F.expr(f"timestamp_ntz'{year}-01-01 00:00:00' + make_dt_interval(0, cast(hour as int), 0, 0)")
    return by_hour.withColumn("before", before).select(
        hour_start.alias("hour_start"), (F.col("before") + F.col("peak")).alias("peak_trips"), (F.col("before") + F.col("time") / _HOUR).alias("average_trips")
    )


def profile_trip_months(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Rows, missing and different values and range of every column in each file month.

    NaN counts as missing, and -0.0 equals 0.0.  ``min_number`` and ``max_number`` are filled for
    numeric columns, ``min_time`` and ``max_time`` for timestamps.  Equal values are counted within
    tasks first, so a common one costs a row per task.
    """

    def cells(trips: DataFrame, service: str, _: str) -> DataFrame:
        values = []
        for field in trips.schema.fields:
            if field.name == MONTH_COLUMN:
                continue
            value = F.col(f"`{field.name}`")
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                value = F.when(~F.isnan(value), value + F.lit(0.0))
            number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
            time = value if isinstance(field.dataType, T.TimestampNTZType) else F.lit(None).cast("timestamp_ntz")
            values.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"), number.alias("number"), time.alias("time")))
        return trips.select(F.lit(service).alias("dataset"), MONTH_COLUMN, F.inline(F.array(*values)))

    column = ["dataset", MONTH_COLUMN, "column_name"]
    counted = _both({"yellow": yellow, "green": green}, cells).groupBy(*column, "value", "number", "time").agg(F.count("*").alias("n"))
    return counted.groupBy(*column).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
    )


def profile_sql(columns: dict[str, dict[str, str]]) -> str:
    """The same profile as one statement, for tables ``yellow_trips`` and ``green_trips`` whose columns
    are given as ``number``, ``time`` or ``text``."""
    parts = []
    for service, kinds in columns.items():
        for name, kind in kinds.items():
            value = f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name} + 0 END" if kind == "number" else name
            number = "min(v)::DOUBLE, max(v)::DOUBLE" if kind == "number" else "NULL::DOUBLE, NULL::DOUBLE"
            time = "min(v), max(v)" if kind == "time" else "NULL::TIMESTAMP, NULL::TIMESTAMP"
            parts.append(f"SELECT '{service}', source_month, '{name}', count(*), count(*) - count(v), count(DISTINCT v), {number}, {time} FROM (SELECT source_month, {value} AS v FROM {service}_trips) GROUP BY source_month")
    return "\nUNION ALL\n".join(parts)


#: Reasons why a trip can't have happened as recorded.  Ordinary refunds and free trips are no reason.
IMPLAUSIBLE = {
    "ends before it begins": "dropoff < pickup",
    "takes no time but covers a distance": "dropoff = pickup AND trip_distance > 0",
    "takes longer than a day": "dropoff > pickup + interval 1 day",
    "begins after the month of its file": "pickup >= add_months(to_date(source_month, 'yyyy-MM'), 1)",
    "begins over two months before the month of its file": "pickup < add_months(to_date(source_month, 'yyyy-MM'), -2)",
    "negative distance": "trip_distance < 0",
    "over 300 miles": "trip_distance > 300",
    "faster than 100 miles an hour": "trip_distance > 1 AND dropoff > pickup AND trip_distance * 36 > cast(cast(dropoff - pickup as interval second) as bigint)",
    "fare and total differ in sign": "fare_amount * total_amount < 0",
    "tip of over 1000 dollars": "abs(tip_amount) > 1000",
    "fare of over 5000 dollars": "abs(fare_amount) > 5000",
}


def implausible_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips that can't be right, with their ``reasons``: the keys of ``IMPLAUSIBLE`` that hold."""

    def facts(trips: DataFrame, service: str, prefix: str) -> DataFrame:
        times = [F.col(f"{prefix}_{name}_datetime").alias(name) for name in ("pickup", "dropoff")]
        return trips.select(F.lit(service).alias("dataset"), MONTH_COLUMN, *times, "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tip_amount", "total_amount")

    reasons = F.array_compact(F.array(*(F.when(F.expr(rule), reason) for reason, rule in IMPLAUSIBLE.items())))
    return _both({"yellow": yellow, "green": green}, facts).withColumn("reasons", reasons).where(F.size("reasons") > 0)


def forecast_zone_pickups(yellow: DataFrame, green: DataFrame, zones: DataFrame, month: str = "2022-12") -> DataFrame:
    """Expected pickups of both services for every zone and day of a month, from earlier files alone.

    A zone's mean of the last four weeks is carried on, moved halfway towards the week's rhythm of all
    zones together: single zones have too few trips to show their own.  Trips published in ``month`` or
    later aren't used.  Returns ``(LocationID, pickup_date, expected_pickups)``.
    """
    first = F.to_date(F.lit(f"{month}-01"))

    def pickups(trips: DataFrame, _: str, prefix: str) -> DataFrame:
        return trips.where(F.col(MONTH_COLUMN) < month).select(F.col("PULocationID").alias("LocationID"), F.col(f"{prefix}_pickup_datetime").cast("date").alias("day"))

    recent = _both({"yellow": yellow, "green": green}, pickups).where((F.col("day") < first) & (F.col("day") >= F.date_sub(first, 28)))
    counts = recent.groupBy("LocationID", "day").agg(F.count("*").alias("n"))
    means = counts.groupBy("LocationID").agg((F.sum("n") / 28).alias("mean"))
    weekdays = counts.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n"))  # seven rows
    rhythm = weekdays.select("weekday", (0.5 + 0.5 * 7 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("factor"))
    days = zones.select("LocationID", F.explode(F.sequence(first, F.last_day(first))).alias("pickup_date"))
    known = days.join(means, "LocationID", "left").withColumn("weekday", F.weekday("pickup_date")).join(F.broadcast(rhythm), "weekday", "left")
    expected = F.coalesce(F.col("mean"), F.lit(0.0)) * F.coalesce(F.col("factor"), F.lit(1.0))
    return known.select("LocationID", "pickup_date", expected.alias("expected_pickups"))


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_folder_table(spark, folder, name) for name in ("yellow_trips", "green_trips", *names)]


def run_trips_under_way(spark: SparkSession, tables: str) -> DataFrame:
    """Cabs with passengers in every hour of 2022."""
    return trips_under_way(*_tables(spark, tables))


def run_profile_trip_months(spark: SparkSession, tables: str) -> DataFrame:
    """Every column of every monthly file."""
    return profile_trip_months(*_tables(spark, tables))


def run_implausible_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips of both services that can't be right."""
    return implausible_trips(*_tables(spark, tables))


def run_forecast_zone_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Daily pickups expected in December 2022."""
    return forecast_zone_pickups(*_tables(spark, tables, "taxi_zones"))
