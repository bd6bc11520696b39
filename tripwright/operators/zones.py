"""Zone lookups: resolving a zone by name and labelling trips with their zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.labels import zone_label
from tripwright.operators.broadcast import DIMENSION_BROADCAST_ROWS, broadcast_if_small


class AmbiguousZoneError(ValueError):
    """More than one zone carries the requested name."""


def zone_id_for_name(zones: DataFrame, zone_name: str) -> int | None:
    """The LocationID of the zone named exactly ``zone_name``, or None when there is none.

    Matching is exact (case, blanks and accents count) and a NULL name never matches.  Two
    or more zones with the name are an error, as a scalar subquery returning several rows
    would be.  At most two rows reach the driver.
    """
    rows = zones.where(F.col("Zone") == F.lit(zone_name)).select("LocationID").limit(2).collect()
    if len(rows) > 1:
        raise AmbiguousZoneError(f"more than one zone is named {zone_name!r}")
    return rows[0][0] if rows else None


def zone_labels(zones: DataFrame) -> DataFrame:
    """``(LocationID, label)`` with label ``Borough/Zone``."""
    return zones.select(
        F.col("LocationID").alias("__zone_id"), zone_label("Borough", "Zone").alias("__label")
    )


def label_trips(
    trips: DataFrame,
    zones: DataFrame,
    *,
    pickup_id: str = "PULocationID",
    dropoff_id: str = "DOLocationID",
    max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join trips to the zone table twice, adding ``pickup_loc`` and ``dropoff_loc``.

    A trip whose pickup or drop-off id is NULL or unknown is dropped; a LocationID listed
    twice gives one row per match.  The zone table is broadcast once its size is checked,
    so the trips are never shuffled and a hot pickup zone costs nothing extra.
    """
    labels = broadcast_if_small(zone_labels(zones), max_broadcast_rows)
    pickup = labels.select(F.col("__zone_id").alias("__pu_id"), F.col("__label").alias("pickup_loc"))
    dropoff = labels.select(
        F.col("__zone_id").alias("__do_id"), F.col("__label").alias("dropoff_loc")
    )
    return (
        trips.join(pickup, F.col(pickup_id) == F.col("__pu_id"))
        .join(dropoff, F.col(dropoff_id) == F.col("__do_id"))
        .drop("__pu_id", "__do_id")
    )


def with_dropoff_zone(
    trips: DataFrame,
    zones: DataFrame,
    *,
    dropoff_id: str = "DOLocationID",
    zone_col: str = "Zone",
    max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join trips to the zone table on the drop-off id, adding the zone's name."""
    names = broadcast_if_small(
        zones.select(F.col("LocationID").alias("__do_id"), F.col("Zone").alias(zone_col)),
        max_broadcast_rows,
    )
    return trips.join(names, F.col(dropoff_id) == F.col("__do_id")).drop("__do_id")
