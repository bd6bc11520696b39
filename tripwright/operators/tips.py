"""Highest tips: for one pickup zone, or for every pickup zone at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.broadcast import DIMENSION_BROADCAST_ROWS, fits


def max_tip_from_zone(
    trips: DataFrame, zone_id: int | None, *, pickup_id: str = "PULocationID", tip: str = "tip_amount"
) -> float | None:
    """Largest non-null tip among trips picked up in ``zone_id`` (None if there are none).

    A global aggregate: every task reduces its rows to one partial maximum, so one value
    reaches the driver whatever the data size.
    """
    if zone_id is None:
        return None
    return trips.where(F.col(pickup_id) == F.lit(zone_id)).agg(F.max(tip)).first()[0]


def max_tip_per_pickup_zone(
    trips: DataFrame,
    zones: DataFrame,
    *,
    pickup_id: str = "PULocationID",
    tip: str = "tip_amount",
    max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
) -> DataFrame:
    """``(PULocationID, pickup_zone, max_tip)`` for every zone with at least one non-null tip.

    The grouped maximum is computed map-side first (partial aggregation), so a pickup zone
    holding a large share of the trips adds one row per task to the shuffle, not its rows.
    The result is restricted to known zones, so it has at most one row per zone-table row
    and may be broadcast whenever the zone table may.
    """
    maxima = (
        trips.where(F.col(tip).isNotNull())
        .groupBy(F.col(pickup_id).alias("__pu_id"))
        .agg(F.max(tip).alias("__max_tip"))
    )
    known = zones.select(F.col("LocationID").alias("__zone_id"), F.col("Zone").alias("pickup_zone"))
    if fits(zones, max_broadcast_rows):
        known = F.broadcast(known)
    return maxima.join(known, F.col("__pu_id") == F.col("__zone_id")).select(
        F.col("__zone_id").alias(pickup_id), "pickup_zone", F.col("__max_tip").alias("max_tip")
    )
