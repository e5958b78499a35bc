"""Silences of series whose payloads land in any order and any number of batches. All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from rillet.sources.sinks import read_current
from rillet.sources.tables import SCHEMAS
from rillet.streaming.silence_stream import silent_series, start_silence_watch
from tests.oracle import normalized

GOOD, BAD = (json.dumps({"observations": [{"date": "2024-01-01", "value": v}]}) for v in ("1", "."))
CATALOG = [("A", "D"), ("B", "W"), ("C", "M"), ("E", "X"), ("F", "D")]
DAYS = {"A": [1, 2, 5, 9, 9, 20], "B": [3, 10], "E": [1, 29], "?": [28]}
PAYLOADS = [(s, day, 200, GOOD) for s, days in DAYS.items() for day in days] + [("A", 7, 200, BAD), ("F", 3, 500, GOOD), ("?", 30, 404, None)]
EXPECTED = [("A", 5, 9, 4), ("A", 9, 20, 11), ("A", 20, None, 10), ("B", 10, None, 20), ("C", None, None, None), ("F", None, None, None)]


def _january(day):
    return None if day is None else dt.date(2024, 1, day)


@pytest.mark.parametrize("files,seed", [(1, 0), (4, 1)])
def test_silences(spark, scratch, files, seed):
    rows = [(i, s, dt.datetime(2024, 1, day, 23), status, body) for i, (s, day, status, body) in enumerate(PAYLOADS)]
    random.Random(seed).shuffle(rows)
    for i in range(files):
        spark.createDataFrame(rows[i::files] + rows[i::files][:1], SCHEMAS["payloads"]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    catalog = spark.createDataFrame(CATALOG, "series_id string, frequency string")
    for _ in range(2):
        start_silence_watch(spark, f"{scratch}/landing", catalog, f"{scratch}/watch", max_files_per_trigger=1).awaitTermination()
    expected = [(s, _january(last), _january(following), days) for s, last, following, days in EXPECTED]
    assert normalized(read_current(spark, f"{scratch}/watch/silences").collect()) == normalized(expected)


def test_silences_of_the_tables(spark, sf0001):
    """The same from all deliveries at once."""
    from rillet.plans.series import clean_observations

    payloads, catalog = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("payloads", "series_catalog"))
    end = max(r.fetched_at for r in payloads.select("fetched_at").collect()).date()
    days = {}
    for r in clean_observations(spark, sf0001).select("series_id", "fetched_at").distinct().collect():
        days.setdefault(r.series_id, set()).add(r.fetched_at.date())
    expected = []
    for r in catalog.collect():
        allowed = {"D": 3, "W": 7, "M": 31, "Q": 92, "A": 366}[r.frequency]
        dates = sorted(days.get(r.series_id, ()))
        expected += [(r.series_id, a, b, (b - a).days) for a, b in zip(dates, dates[1:]) if (b - a).days > allowed]
        if not dates:
            expected.append((r.series_id, None, None, None))
        elif (end - dates[-1]).days > allowed:
            expected.append((r.series_id, dates[-1], None, (end - dates[-1]).days))
    assert normalized(silent_series(spark, sf0001).collect()) == normalized(expected)


def test_payloads_kept_as_a_folder(spark, sf0001, scratch):
    for name in ("payloads", "series_catalog"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    assert normalized(silent_series(spark, scratch).collect()) == normalized(silent_series(spark, sf0001).collect())
