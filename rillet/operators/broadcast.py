"""Broadcast only behind a size check.

Dimension tables are expected to be small, but none of them is trusted to
stay so: the check adds up the bytes of all values, each partition its own,
and broadcasts only when the table fits. Otherwise the join stays a shuffle
join, which AQE may still turn into a broadcast at run time.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast, far below executor memory.
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20
# What a field takes in a row in memory beside its text.
FIELD_BYTES = 16


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes``."""
    fields = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + FIELD_BYTES for c in df.columns]
    return (df.agg(F.sum(reduce(add, fields))).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Return ``(df with a broadcast hint, True)`` when it is small enough, else ``(df, False)``."""
    if fits_broadcast(df, max_bytes):
        return F.broadcast(df), True
    return df, False


def broadcast_when(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast ``df`` when its size is already known to be bounded.

    Used for results derived from a checked dimension, such as an aggregate
    grouped by a key of that dimension, which cannot have more rows than it.
    """
    return F.broadcast(df) if bounded else df
