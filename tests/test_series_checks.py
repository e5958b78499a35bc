"""Implausible values and breaks of series against plain versions and hand-made series."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from rillet.plans.series import series_refresh_result
from rillet.plans.series_checks import best_segments, breaks, implausible, implausible_observations
from tests.oracle import normalized


def _change(old, new):
    return (new - old) / max(abs(old), abs(new)) if old or new else 0.0


def plain_implausible(store):
    series, out = {}, []
    for r in sorted(store, key=lambda r: (r[0], r[1])):
        series.setdefault(r[0], []).append(r)
    for name, rows in series.items():
        values, months = [r[2] for r in rows], {}
        usual = [abs(c) for c in map(_change, values, values[1:]) if c]
        if not usual:
            continue
        jumps = [_change(median([*values[max(0, i - 1) : i + 2]]) if 0 < i < len(values) - 1 else values[1] if i == 0 else values[i - 1], v) for i, v in enumerate(values)]
        for r, jump in zip(rows, jumps):
            months.setdefault(r[1].month, []).append(jump)
        scores = [(j - median(months[r[1].month])) / median(usual) for r, j in zip(rows, jumps)]
        out += [(name, r[1], r[2], s) for r, s in zip(rows, scores) if abs(s) > 4]
    return out


def test_spikes_but_no_seasonal_peaks(spark):
    """Every December peaks; one June value has lost its decimal point."""
    rows = [("A", dt.date(y, m, 1), 100.0 + (y + m) % 3 + 80 * (m == 12) + 900 * ((y, m) == (2012, 6))) for y in range(2008, 2018) for m in range(1, 13)]
    rows += [("flat", dt.date(2020, m, 1), 5.0) for m in range(1, 5)] + [("one", dt.date(2020, 1, 1), 5.0), ("zero", dt.date(2020, 1, 1), 0.0), ("zero", dt.date(2020, 1, 2), 0.0)]
    got = implausible(spark.createDataFrame(rows, "series_id string, obs_date date, value double")).collect()
    assert [(r.series_id, r.obs_date) for r in got] == [("A", dt.date(2012, 6, 1))]
    assert normalized(got) == normalized(plain_implausible(rows))


def test_implausible_observations_of_the_tables(spark, sf001):
    store = [tuple(r) for r in series_refresh_result(spark, sf001).select("series_id", "obs_date", "value").collect()]
    assert normalized(implausible_observations(spark, sf001).collect()) == normalized(plain_implausible(store))


def searched_segments(x):
    """The best of all ways to cut ``x``."""
    n, noise = len(x), np.mean(np.diff(x) ** 2) / 2 if len(x) > 1 else 0
    ways = [[0, *cut] for k in range(n) for cut in combinations(range(1, n), k)]
    total = lambda way: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(way, [*way[1:], n])) + 2 * noise * math.log(n) * (len(way) - 1)
    return min(ways, key=lambda way: (round(total(way), 9), len(way), way))


@pytest.mark.parametrize("seed", range(40))
def test_best_segments_equal_a_search(seed):
    rng = random.Random(seed)
    x = np.array([rng.choice([0, 1, 5, 9]) if seed % 2 else rng.gauss(3 * (i > 6), 1) for i in range(rng.randrange(1, 12))], float)
    assert best_segments(x) == searched_segments(x)


def test_breaks_of_series(spark):
    growth = [0.01 + 0.001 * (i % 2) for i in range(40)] + [-0.02 + 0.001 * (i % 2) for i in range(30)]
    values = [100.0]
    for g in growth:
        values.append(values[-1] / (1 - g) if g > 0 else values[-1] * (1 + g))
    first = dt.date(2020, 1, 1)
    rows = [("A", first + dt.timedelta(i), v) for i, v in enumerate(values)] + [("one", first, 1.0), ("two", first, 1.0), ("two", dt.date(2021, 1, 1), 2.0)]
    got = breaks(spark.createDataFrame(rows, "series_id string, obs_date date, value double")).collect()
    day = lambda i: first + dt.timedelta(i)
    expected = [("A", day(1), day(40), 40, np.mean(growth[:40])), ("A", day(41), day(70), 30, np.mean(growth[40:])), ("two", dt.date(2021, 1, 1), dt.date(2021, 1, 1), 1, 0.5)]
    assert normalized(got) == normalized([(*e[:4], float(e[4])) for e in expected])
