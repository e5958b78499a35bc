"""Coverage gaps: dimension members that a fact table lacks.

The question "left join every dimension row to the facts and count joined
rows whose attribute is NULL" is answered without shuffling the fact table:

* facts are semi-filtered against the (broadcast) dimension keys and reduced
  by a partial aggregate to one row per matched key: how many rows matched
  and how many of them have a NULL attribute;
* the dimension is left joined to that small aggregate. An unmatched member
  counts once (the outer join's NULL row), a matched one counts its NULL rows.

This gives exactly the left-join-and-count result while the only exchange
carries one row per key per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.broadcast import broadcast_if_small, broadcast_when


def match_counts(
    facts: DataFrame,
    dim_keys: DataFrame,
    key: str,
    measures: dict[str, Column],
) -> tuple[DataFrame, bool]:
    """Aggregate ``measures`` per ``key`` over facts whose key is in ``dim_keys``.

    Returns the aggregate and whether it is bounded (the dimension was small
    enough to broadcast, so the aggregate has at most that many rows).
    """
    dim_b, small = broadcast_if_small(dim_keys.select(key).distinct())
    matched = facts.join(dim_b, key, "left_semi")
    agg = matched.groupBy(key).agg(*[expr.alias(name) for name, expr in measures.items()])
    return agg, small


def gap_counts(
    dimension: DataFrame,
    facts: DataFrame,
    key: str,
    group_col: str,
    attribute: str,
    out_col: str,
) -> DataFrame:
    """Per ``group_col`` of the dimension, the number of left-joined rows with a NULL ``attribute``.

    Groups with no gap are left out; a NULL group is a group of its own.
    """
    agg, bounded = match_counts(
        facts,
        dimension,
        key,
        {"__nulls": F.count_if(F.col(attribute).isNull())},
    )
    joined = dimension.join(broadcast_when(agg, bounded), key, "left")
    per_member = F.coalesce(F.col("__nulls"), F.lit(1)).cast("bigint")
    return (
        joined.groupBy(group_col)
        .agg(F.sum(per_member).alias(out_col))
        .filter(F.col(out_col) > 0)
    )


def gap_comparison(
    dimension: DataFrame,
    sources: Sequence[tuple[str, DataFrame]],
    key: str,
    group_col: str,
    attribute: str,
    variants: dict[str, Sequence[str]],
) -> DataFrame:
    """Gap counts per group for several source combinations in one pass.

    ``sources`` are ``(tag, facts)`` pairs; ``variants`` maps an output column
    to the tags whose bag union it uses. Rows with every count zero are left out.
    """
    tagged = None
    for tag, facts in sources:
        part = facts.select(F.col(key), F.col(attribute), F.lit(tag).alias("__src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    measures: dict[str, Column] = {}
    for name, tags in variants.items():
        in_variant = F.col("__src").isin(*tags)
        measures[f"__rows_{name}"] = F.count_if(in_variant)
        measures[f"__nulls_{name}"] = F.count_if(in_variant & F.col(attribute).isNull())
    agg, bounded = match_counts(tagged, dimension, key, measures)
    joined = dimension.join(broadcast_when(agg, bounded), key, "left")
    outs = []
    for name in variants:
        rows = F.coalesce(F.col(f"__rows_{name}"), F.lit(0))
        nulls = F.coalesce(F.col(f"__nulls_{name}"), F.lit(0))
        per_member = F.when(rows > 0, nulls).otherwise(F.lit(1)).cast("bigint")
        outs.append(F.sum(per_member).alias(name))
    result = joined.groupBy(group_col).agg(*outs)
    keep = None
    for name in variants:
        cond = F.col(name) > 0
        keep = cond if keep is None else keep | cond
    return result.filter(keep)
