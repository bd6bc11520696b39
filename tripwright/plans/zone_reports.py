"""Zone-level questions about trips: where trips began and ended, and which earned the
highest tips.

Every job takes trip and zone DataFrames, so the same logic serves loaded tables, published
lake tables and folders of Parquet files.  The zone table is small and fixed in size; it is
broadcast once its size is checked, so the trip table is scanned without a shuffle.  Scalar
inputs (a zone's id, its highest tip) are resolved first with tiny aggregates and then used
as literals, which lets Parquet skip row groups whose statistics rule them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.datasets import MONTH_COLUMN
from tripwright.operators.broadcast import fits
from tripwright.operators.tips import max_tip_from_zone, max_tip_per_pickup_zone
from tripwright.operators.zones import label_trips, with_dropoff_zone, zone_id_for_name
from tripwright.sinks.tables import replace_table
from tripwright.sources.tables import read_folder_table

# Zone used by the single-zone reports when no other is given.
DEFAULT_ZONE = "Birch Point"
TRIP_SAMPLE_ROWS = 100

LABELLED_YELLOW_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "total_amount",
    "pickup_loc",
    "dropoff_loc",
]
LABELLED_GREEN_COLUMNS = [
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "total_amount",
    "pickup_loc",
    "dropoff_loc",
]
ZONE_TIP_COLUMNS = ["tip_amount", "Zone", "PULocationID", "DOLocationID"]


def labelled_trips(trips: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    """Every trip whose pickup and drop-off ids both match a zone, with both zone labels."""
    return label_trips(trips, zones).select(*columns)


def trips_with_zones(
    yellow: DataFrame, zones: DataFrame, rows: int = TRIP_SAMPLE_ROWS, *, ordered: bool = False
) -> DataFrame:
    """``rows`` labelled yellow trips (all of them when there are fewer).

    Any labelled trips will do, so by default Spark stops reading as soon as it has
    ``rows`` of them: collecting the result scans splits a few at a time instead of the
    whole table.  With ``ordered`` the trips are the first ``rows`` in the order of all
    output columns - repeatable, computed as a per-task top-k over a full scan.
    """
    labelled = labelled_trips(yellow, zones, LABELLED_YELLOW_COLUMNS)
    if ordered:
        labelled = labelled.orderBy(*LABELLED_YELLOW_COLUMNS)
    return labelled.limit(rows)


def green_trips_with_zones(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Every labelled green trip."""
    return labelled_trips(green, zones, LABELLED_GREEN_COLUMNS)


def label_all_trips_with_zones(
    spark: SparkSession, yellow: DataFrame, zones: DataFrame, table: str
) -> DataFrame:
    """Label every yellow trip and write the result as table ``table`` (replacing it)."""
    replace_table(labelled_trips(yellow, zones, LABELLED_YELLOW_COLUMNS), table)
    return spark.table(table)


def trips_with_zones_from_lake(
    spark: SparkSession, yellow_table: str, zones_table: str
) -> DataFrame:
    """Every labelled yellow trip read through the published tables, with its file month."""
    return labelled_trips(
        spark.table(yellow_table),
        spark.table(zones_table),
        LABELLED_YELLOW_COLUMNS + [MONTH_COLUMN],
    )


def _trips_with_tip(green: DataFrame, zones: DataFrame, tip: float | None) -> DataFrame:
    if tip is None:
        return with_dropoff_zone(green.where(F.lit(False)), zones).select(*ZONE_TIP_COLUMNS)
    return with_dropoff_zone(green.where(F.col("tip_amount") == F.lit(tip)), zones).select(
        *ZONE_TIP_COLUMNS
    )


def trips_matching_zone_max_tip(
    green: DataFrame, zones: DataFrame, zone_name: str = DEFAULT_ZONE
) -> DataFrame:
    """The highest tip among one pickup zone's trips, then every trip anywhere with that tip.

    The maximum is taken over all of the zone's pickups before the drop-off join, so a
    trip with an unknown drop-off still counts for it.  Ties and duplicates are kept.
    """
    zone_id = zone_id_for_name(zones, zone_name)
    return _trips_with_tip(green, zones, max_tip_from_zone(green, zone_id))


def top_tip_trips_from_zone(
    green: DataFrame, zones: DataFrame, zone_name: str = DEFAULT_ZONE
) -> DataFrame:
    """The zone's own trips that carry the zone's highest tip, with their drop-off zone."""
    zone_id = zone_id_for_name(zones, zone_name)
    tip = max_tip_from_zone(green, zone_id)
    if zone_id is None:
        return _trips_with_tip(green, zones, None)
    return _trips_with_tip(green.where(F.col("PULocationID") == F.lit(zone_id)), zones, tip)


def top_tip_trips_per_pickup_zone(green: DataFrame, zones: DataFrame) -> DataFrame:
    """For every zone, its trips that carry its highest tip, with both zone names.

    Two passes over the trips, neither of which shuffles them: a partial-then-final
    maximum per pickup id, and a scan that keeps trips equal to their zone's maximum via a
    broadcast of at most one row per zone.
    """
    maxima = max_tip_per_pickup_zone(green, zones).select(
        F.col("PULocationID").alias("__pu"), "pickup_zone", F.col("max_tip").alias("__max")
    )
    if fits(zones):
        maxima = F.broadcast(maxima)
    top = green.join(
        maxima, (F.col("PULocationID") == F.col("__pu")) & (F.col("tip_amount") == F.col("__max"))
    )
    return with_dropoff_zone(top, zones, zone_col="dropoff_zone").select(
        "PULocationID", "pickup_zone", "tip_amount", "DOLocationID", "dropoff_zone"
    )


def trips_with_zone_max_tip(
    green: DataFrame, zones: DataFrame, zone_name: str = DEFAULT_ZONE
) -> DataFrame:
    """Every trip from one pickup zone, with the zone's highest tip attached to each row."""
    zone_id = zone_id_for_name(zones, zone_name)
    tip = max_tip_from_zone(green, zone_id)
    from_zone = green.where(
        F.col("PULocationID") == F.lit(zone_id) if zone_id is not None else F.lit(False)
    )
    return from_zone.select(
        "PULocationID", "DOLocationID", "tip_amount", F.lit(tip).cast("double").alias("max_tip")
    )


MONEY = "decimal(38,2)"


def _cents(amount: str) -> Column:
    """An amount in whole cents, rounded half away from zero, in plain double arithmetic
    (Spark's ``round`` on doubles goes through BigDecimal for every row)."""
    scaled = F.col(amount) * F.lit(100.0)
    return (F.signum(scaled) * F.floor(F.abs(scaled) + F.lit(0.5))).cast("bigint")


def _dollars(cents: Column) -> Column:
    """Summed cents back to an exact two-decimal amount."""
    return (cents.cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")).cast(MONEY)


def monthly_borough_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and money per file month and pickup borough, to reconcile loads by value.

    Every trip counts: a pickup id missing from the zone table lands under a NULL borough.
    Amounts are summed as integer cents, so totals are exact whatever the order of addition
    and the sums stay on Spark's fast integer path; only the final sums become decimals.
    The zone table is broadcast and the grouping is aggregated map-side first, so a hot
    pickup zone adds one row per task to the shuffle.
    """
    boroughs = zones.select(F.col("LocationID").alias("__pu_id"), F.col("Borough").alias("pickup_borough"))
    if fits(zones):
        boroughs = F.broadcast(boroughs)
    labelled = trips.join(boroughs, F.col("PULocationID") == F.col("__pu_id"), "left")
    amounts = ("fare_amount", "tip_amount", "total_amount")
    sums = labelled.groupBy(MONTH_COLUMN, "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(_cents(a)).alias(a) for a in amounts]
    )
    return sums.select(MONTH_COLUMN, "pickup_borough", "trips", *[_dollars(F.col(a)).alias(a) for a in amounts])


# --- the same reports over a folder of Parquet tables --------------------------------------


def run_trips_with_zones(spark: SparkSession, tables: str) -> DataFrame:
    return trips_with_zones(
        read_folder_table(spark, tables, "yellow_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


def run_green_trips_with_zones(spark: SparkSession, tables: str) -> DataFrame:
    return green_trips_with_zones(
        read_folder_table(spark, tables, "green_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


def run_trips_matching_zone_max_tip(spark: SparkSession, tables: str) -> DataFrame:
    return trips_matching_zone_max_tip(
        read_folder_table(spark, tables, "green_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


def run_top_tip_trips_from_zone(spark: SparkSession, tables: str) -> DataFrame:
    return top_tip_trips_from_zone(
        read_folder_table(spark, tables, "green_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


def run_top_tip_trips_per_pickup_zone(spark: SparkSession, tables: str) -> DataFrame:
    return top_tip_trips_per_pickup_zone(
        read_folder_table(spark, tables, "green_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


def run_monthly_borough_totals(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_borough_totals(
        read_folder_table(spark, tables, "yellow_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


def run_trips_with_zone_max_tip(spark: SparkSession, tables: str) -> DataFrame:
    return trips_with_zone_max_tip(
        read_folder_table(spark, tables, "green_trips"), read_folder_table(spark, tables, "taxi_zones")
    )


# --- the same reports stated in SQL, over tables registered under their own names ----------

# No trip of the zone has a higher tip than the one that counts.
TRIPS_MATCHING_ZONE_MAX_TIP_SQL = f"""
SELECT trip.tip_amount, dropoff."Zone", trip.PULocationID, trip.DOLocationID
FROM green_trips AS trip, taxi_zones AS dropoff
WHERE dropoff.LocationID = trip.DOLocationID
  AND trip.tip_amount IN (
    SELECT tip_amount
    FROM (
      SELECT own.tip_amount, rank() OVER (ORDER BY own.tip_amount DESC) AS place
      FROM green_trips AS own
      SEMI JOIN (FROM taxi_zones WHERE "Zone" = '{DEFAULT_ZONE}') AS pickup ON pickup.LocationID = own.PULocationID
      WHERE own.tip_amount IS NOT NULL
    )
    WHERE place = 1
  )
"""

TOP_TIP_TRIPS_FROM_ZONE_SQL = f"""
SELECT trip.tip_amount, dropoff."Zone", trip.PULocationID, trip.DOLocationID
FROM (
  SELECT green_trips.*
  FROM green_trips
  JOIN taxi_zones AS pickup ON pickup.LocationID = PULocationID AND pickup."Zone" = '{DEFAULT_ZONE}'
  WHERE tip_amount IS NOT NULL
  QUALIFY rank() OVER (ORDER BY tip_amount DESC) = 1
) AS trip
JOIN taxi_zones AS dropoff ON dropoff.LocationID = trip.DOLocationID
"""

TOP_TIP_TRIPS_PER_PICKUP_ZONE_SQL = """
WITH maxima AS (
  SELECT PULocationID AS pu, MAX(tip_amount) AS max_tip FROM green_trips GROUP BY PULocationID
)
SELECT g.PULocationID, zp."Zone" AS pickup_zone, g.tip_amount, g.DOLocationID,
       zd."Zone" AS dropoff_zone
FROM green_trips g
JOIN maxima m ON g.PULocationID = m.pu AND g.tip_amount = m.max_tip
JOIN taxi_zones zp ON zp.LocationID = g.PULocationID
JOIN taxi_zones zd ON zd.LocationID = g.DOLocationID
"""

TRIPS_WITH_ZONE_MAX_TIP_SQL = f"""
WITH zone AS (SELECT LocationID AS zone_id FROM taxi_zones WHERE "Zone" = '{DEFAULT_ZONE}')
SELECT g.PULocationID, g.DOLocationID, g.tip_amount,
       MAX(g.tip_amount) OVER () AS max_tip
FROM green_trips g
WHERE g.PULocationID = (SELECT zone_id FROM zone)
"""

MONTHLY_BOROUGH_TOTALS_SQL = """
SELECT t.source_month, z.Borough AS pickup_borough, count(*) AS trips,
       CAST(sum(CAST(t.fare_amount AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS fare_amount,
       CAST(sum(CAST(t.tip_amount AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS tip_amount,
       CAST(sum(CAST(t.total_amount AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS total_amount
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY t.source_month, z.Borough
"""
