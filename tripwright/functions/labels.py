"""Zone labels of the form ``Borough/Zone``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zone_label(borough: Column | str, zone: Column | str) -> Column:
    """``Borough/Zone`` with a missing part read as the empty string.

    The slash is always kept: (NULL, 'x') gives '/x' and (NULL, NULL) gives '/'.
    Plain ``concat`` would give NULL and ``concat_ws('/')`` would drop the slash.
    """
    b = F.col(borough) if isinstance(borough, str) else borough
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.concat(F.coalesce(b, F.lit("")), F.lit("/"), F.coalesce(z, F.lit("")))
