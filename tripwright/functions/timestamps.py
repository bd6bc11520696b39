"""Parsing of zoneless trip timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIP_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The text shape of TRIP_TIMESTAMP_FORMAT.
TRIP_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_wall_clock(text: Column, column: str, fmt: str = TRIP_TIMESTAMP_FORMAT) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; NULL stays NULL, anything else fails.

    The text is parsed straight to ``timestamp_ntz``, never through the session time zone,
    so a wall-clock time inside a daylight-saving gap keeps its value.  The failure is
    raised on the executor that meets the bad value, so the whole job fails rather than
    loading a NULL.
    """
    failure = F.raise_error(
        F.concat(F.lit(f"column {column}: not a timestamp ({fmt}): "), text)
    ).cast("timestamp_ntz")
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    checks = F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
    if fmt == TRIP_TIMESTAMP_FORMAT:
        checks = checks.when(~text.rlike(TRIP_TIMESTAMP_SHAPE), failure)
    return checks.otherwise(F.coalesce(parsed, failure))


def wall_clock_or_null(text: Column) -> Column:
    """The time that a text ``yyyy-MM-dd HH:mm:ss`` writes; NULL for another form or no real time."""
    return F.when(text.rlike(TRIP_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))
