"""Broadcast a side of a join only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows (about 50 MB of zone labels) is shipped to every task
# instead of shuffling the facts.
DIMENSION_BROADCAST_ROWS = 1_000_000


def fits(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the join falls back to
    a shuffle join, where adaptive execution still splits skewed keys.
    """
    return F.broadcast(df) if fits(df, max_rows) else df
