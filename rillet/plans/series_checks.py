"""Checks of the refreshed series before they reach a dashboard: implausible values and breaks in growth.

Both look at relative changes, so that series of any unit and size compare. A series meets
in one task; its rows are bounded by its calendar, not by how often it was fetched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.series import refresh_store
from rillet.sources.sinks import read_current, scratch_root, write_version
from rillet.sources.tables import read_table

#: Usual changes by which a value may stand out from its neighbours and season.
LARGEST_EXCESS = 4


def relative_change(old: Column, new: Column) -> Column:
    """``new`` minus ``old``, as a share of the greater of both in size; 0 between zeros."""
    size = F.greatest(F.abs(old), F.abs(new))
    return F.when(size == 0, 0.0).otherwise((new - old) / size)


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def implausible(store: DataFrame) -> DataFrame:
    """Values far out of line with their neighbours and with the same month of other years.

    A value's jump is its change from the median of itself and both neighbours (at either end
    of the series from its only neighbour). What exceeds the median jump of its calendar month
    is compared with the series' usual change, the median of all changes that are not 0.
    ``score`` is their ratio; series whose value never changes have none.
    """
    series = Window.partitionBy("series_id")
    in_order, value = series.orderBy("obs_date"), F.col("value")
    before, after = F.lag("value").over(in_order), F.lead("value").over(in_order)
    change = relative_change(F.col("before"), value)
    at_an_end = F.col("before").isNull() | F.col("after").isNull()
    reference = F.when(at_an_end, F.coalesce("before", "after")).otherwise(_median_of_three(F.col("before"), value, F.col("after")))
    jumps = store.select("series_id", "obs_date", "value", before.alias("before"), after.alias("after")).select(
        "series_id", "obs_date", "value", F.nullif(F.abs(change), F.lit(0.0)).alias("change"), relative_change(reference, value).alias("jump")
    )
    usual = F.median("change").over(series)
    seasonal = F.median("jump").over(Window.partitionBy("series_id", F.month("obs_date")))
    scored = jumps.withColumns({"usual": usual, "seasonal": seasonal}).withColumn("score", (F.col("jump") - F.col("seasonal")) / F.col("usual"))
    return scored.where(F.abs("score") > LARGEST_EXCESS).select("series_id", "obs_date", "value", "score")


def best_segments(changes: np.ndarray) -> list[int]:
    """Where segments of constant mean begin, at the least sum of squared residuals and penalties.

    Each further segment costs twice the noise times ln(n), the noise being half the mean
    squared difference of neighbours. Of equal totals the one with the fewest segments wins,
    then that with the earliest breaks. Starts that can't win any more are dropped on the way,
    so steady series take little more than linear time.
    """
    n = len(changes)
    noise = np.mean(np.diff(changes) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return [0]
    x, penalty = changes - changes.mean(), 2 * noise * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x**2))
    # Totals that differ by less are equal up to rounding.
    equal = 1e-12 * (squares[-1] + penalty)
    least, number, previous = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    least[0] = -penalty

    def breaks(end: int) -> list[int]:
        found = []
        while end:
            end = int(previous[end])
            found.append(end)
        return found[::-1]

    starts = np.zeros(1, int)
    for end in range(1, n + 1):
        fits = least[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        best = fits.min()
        tied = starts[fits <= best + equal]
        tied = tied[number[tied] == number[tied].min()]
        start = tied[0] if len(tied) == 1 else min(tied, key=lambda s: [*breaks(s), s])
        least[end], number[end], previous[end] = best + penalty, number[start] + 1, start
        starts = np.append(starts[fits <= least[end] + equal], end)
    return breaks(n)


def breaks(store: DataFrame) -> DataFrame:
    """Segments in which each series grew alike, with their mean change from value to value."""
    series = Window.partitionBy("series_id").orderBy("obs_date")
    change = relative_change(F.lag("value").over(series), F.col("value"))
    changes = store.select("series_id", "obs_date", F.when(F.lag("value").over(series).isNotNull(), change).alias("change")).where("change is not null")

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("obs_date")
        dates, values = rows["obs_date"].to_numpy(), rows["change"].to_numpy()
        starts = best_segments(values)
        ends = [*starts[1:], len(values)]
        return pd.DataFrame({
            "series_id": rows["series_id"].iloc[0],
            "segment_start": [dates[a] for a in starts],
            "segment_end": [dates[b - 1] for b in ends],
            "changes": [b - a for a, b in zip(starts, ends)],
            "mean_change": [values[a:b].mean() for a, b in zip(starts, ends)],
        })

    return changes.groupBy("series_id").applyInPandas(split, "series_id string, segment_start date, segment_end date, changes long, mean_change double")


def _refreshed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_store(*[read_table(spark, tables_dir, name) for name in ("series_values", "payloads", "series_catalog")])


def implausible_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write implausible values of the refreshed series to a table for review; the store stays as it is."""
    review = f"{scratch_root(spark, 'implausible-observations')}/review"
    write_version(implausible(_refreshed(spark, tables_dir)), review)
    return read_current(spark, review)


def series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of lasting growth of the refreshed series."""
    return breaks(_refreshed(spark, tables_dir))
