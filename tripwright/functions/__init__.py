"""Column expressions used by the loaders and reports."""

from tripwright.functions.labels import zone_label
from tripwright.functions.timestamps import parse_wall_clock
from tripwright.functions.values import (
    PANDAS_NULL_TOKENS,
    checked_bigint,
    checked_double,
    null_tokens_to_null,
)

__all__ = [
    "PANDAS_NULL_TOKENS",
    "checked_bigint",
    "checked_double",
    "null_tokens_to_null",
    "parse_wall_clock",
    "zone_label",
]
