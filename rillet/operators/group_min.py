"""Rows at their group's minimum, ties kept.

Computed as a partial (map-side) ``min`` per group followed by a join back on
``(group, value)``. When the number of groups is bounded by a checked
dimension, the minima are broadcast and the large input is never shuffled;
a window ``rank`` would instead shuffle every row by group and put a hot
group into one task. ``min_by`` is not used because it loses ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.broadcast import broadcast_when


def rows_at_group_min(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    groups_bounded: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``value_col`` equals the least value of their group.

    Rows with a NULL value never qualify. NULL group values form a group of
    their own. ``groups_bounded`` states that the group count is known to be
    small, which lets the minima be broadcast.
    """
    present = df.filter(F.col(value_col).isNotNull())
    mins = present.groupBy(*group_cols).agg(F.min(value_col).alias("__min"))
    renamed = mins.select(
        *[F.col(c).alias(f"__g_{c}") for c in group_cols], F.col("__min")
    )
    renamed = broadcast_when(renamed, groups_bounded)
    cond = [present[c].eqNullSafe(renamed[f"__g_{c}"]) for c in group_cols]
    cond.append(present[value_col] == renamed["__min"])
    return present.join(renamed, cond, "inner").select(*df.columns)
