"""Deterministic deduplication: keep the first row of each key.

``keep_first`` is ``row_number() == 1`` over a window partitioned by the key.
Spark plans that filter as a ``WindowGroupLimit`` on both sides of the
shuffle, so every map task forwards at most one row per key: a key held by a
third of all rows costs one row per task in the exchange, not a hot partition.
``dropDuplicates`` is not used because it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _key_columns(keys: Sequence[Column]) -> tuple[list[str], list[Column]]:
    names = [f"__k{i}" for i in range(len(keys))]
    return names, [key.alias(name) for key, name in zip(keys, names)]


def keep_first(df: DataFrame, keys: Sequence[Column], order: Sequence[Column]) -> DataFrame:
    """Keep, for each distinct value of ``keys``, the row that sorts first by ``order``.

    NULL keys group together. ``order`` must make the choice unique (end it
    with the row's unique id) for the result to be deterministic.
    """
    names, aliased = _key_columns(keys)
    window = Window.partitionBy(*names).orderBy(*order)
    return (
        df.select("*", *aliased)
        .withColumn(_RN, F.row_number().over(window))
        .filter(F.col(_RN) == 1)
        .drop(_RN, *names)
    )


def survivor_map(
    df: DataFrame,
    keys: Sequence[Column],
    order: Sequence[Column],
    id_col: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """For every row that ``keep_first`` removes, its id and its survivor's id.

    Columns: ``removed_id``, ``kept_id`` and, for each name in ``extra``,
    ``removed_<name>`` and ``kept_<name>``. The survivors are found with the
    same group limit as ``keep_first``; the join back on the key is an equi-join
    whose hot keys AQE splits (skew join), since the survivor side holds one
    row per key.
    """
    names, aliased = _key_columns(keys)
    keyed = df.select(F.col(id_col), *[F.col(c) for c in extra], *aliased)
    window = Window.partitionBy(*names).orderBy(*order)
    survivors = (
        df.select("*", *aliased)
        .withColumn(_RN, F.row_number().over(window))
        .filter(F.col(_RN) == 1)
        .select(
            *[F.col(n) for n in names],
            F.col(id_col).alias("kept_id"),
            *[F.col(c).alias(f"kept_{c}") for c in extra],
        )
    )
    cond = [keyed[n].eqNullSafe(survivors[n]) for n in names]
    return (
        keyed.join(survivors, cond, "inner")
        .filter(F.col(id_col) != F.col("kept_id"))
        .select(
            F.col(id_col).alias("removed_id"),
            F.col("kept_id"),
            *[
                col
                for c in extra
                for col in (F.col(c).alias(f"removed_{c}"), F.col(f"kept_{c}"))
            ],
        )
    )
