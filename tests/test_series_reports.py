"""Series reports on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from rillet.plans import series_reports as R
from rillet.plans.series import refresh_store, revisions
from rillet.sources.tables import SCHEMAS


def _day(text):
    return dt.date.fromisoformat(text)


def _time(day):
    return dt.datetime(2026, 1, day)


def _store(spark, *rows):
    return spark.createDataFrame([(s, _day(d), float(v), _time(t), 0) for s, d, v, t in rows], SCHEMAS["series_values"])


def _payloads(spark, *rows):
    made = [(i, s, _time(t), 200, f'{{"observations": [{{"date": "{d}", "value": "{v}"}}]}}') for i, s, d, v, t in rows]
    return spark.createDataFrame(made, SCHEMAS["payloads"])


def _catalog(spark, **frequencies):
    return spark.createDataFrame([(s, s.lower(), f) for s, f in frequencies.items()], "series_id string, subject string, frequency string")


def test_value_changes(spark):
    store = _store(spark, ("A", "2025-01-01", 5, 1), ("A", "2025-01-02", 5, 1), ("A", "2025-02-01", 5, 1), ("A", "2025-03-01", 5, 9))
    payloads = _payloads(
        spark, (1, "A", "2025-01-01", 7, 2), (2, "A", "2025-01-02", 1, 2), (3, "A", "2025-02-01", 5, 2),
        (4, "A", "2025-03-01", 8, 2), (5, "A", "2025-01-09", 8, 2), (6, "X", "2025-01-01", 8, 2),
    )
    got = R.value_changes(revisions(store, payloads, _catalog(spark, A="D"))).collect()
    assert [tuple(r) for r in got] == [("A", 2025, 1, 2, 3.0, -4.0, 2.0)]


def test_vintages(spark):
    store = _store(spark, ("A", "2025-01-01", 5, 3))
    payloads = _payloads(
        spark, (1, "A", "2025-01-01", 4, 1), (2, "A", "2025-01-01", 5, 4), (3, "A", "2025-01-01", "n/a", 5),
        (4, "A", "2025-01-01", 6, 6), (5, "A", "2025-01-01", 7, 6), (5, "A", "2025-01-01", 7, 6), (6, "A", "2025-01-01", 5, 7),
    )
    catalog = _catalog(spark, A="D")
    got = R.vintage_history(store, payloads, catalog).orderBy("known_from").collect()
    assert [(r.value, r.known_from, r.known_until) for r in got] == [
        (4, _time(1), _time(3)), (5, _time(3), _time(6)), (7, _time(6), _time(7)), (5, _time(7), None),
    ]
    assert refresh_store(store, payloads, catalog).first().value == got[-1].value


def test_monthly_grid(spark):
    store = _store(
        spark, ("D", "2024-01-05", 1, 1), ("D", "2025-01-05", 2, 1), ("D", "2025-01-06", 4, 1), ("D", "2025-03-01", 9, 1),
        ("Q", "2025-05-15", 6, 1), ("Y", "2025-07-01", 8, 1), ("X", "2025-01-01", 1, 1),
    )
    got = {(r.series_id, r.YearNumber, r.MonthNumber): (r.value, r.year_before_value) for r in R.monthly_indicators(store, _catalog(spark, D="D", Q="Q", Y="A")).collect()}
    want = {("D", 2024, 1): (1, None), ("D", 2025, 1): (3, 1), ("D", 2025, 3): (9, None)}
    want |= {("Q", 2025, m): (6, None) for m in (4, 5, 6)} | {("Y", 2025, m): (8, None) for m in range(1, 13)}
    assert got == want


@pytest.mark.parametrize(
    "frequency,dates,want",
    [
        # 2025-01-03 is a Friday.
        ("D", ["2025-01-03", "2025-01-06"], []),
        ("D", ["2025-01-02", "2025-01-04", "2025-01-07"], [("2025-01-03", "2025-01-06", 2)]),
        ("D", ["2025-01-04", "2025-01-08", "2025-01-12"], [("2025-01-06", "2025-01-07", 2), ("2025-01-09", "2025-01-10", 2)]),
        ("D", ["2025-01-04", "2025-01-05"], []),
        ("D", ["2025-01-04"], []),
        ("D", ["1965-03-01", "1965-03-09"], [("1965-03-02", "1965-03-08", 5)]),
        ("W", ["2025-01-03", "2025-01-04", "2025-01-20"], [("2025-01-06", "2025-01-19", 2)]),
        ("M", ["2024-11-30", "2025-02-01"], [("2024-12-01", "2025-01-31", 2)]),
        ("Q", ["1968-02-01", "1968-12-01"], [("1968-04-01", "1968-09-30", 2)]),
        ("A", ["2020-12-31", "2022-01-01", "2023-05-05"], [("2021-01-01", "2021-12-31", 1)]),
        ("X", ["2020-12-31", "2022-01-01"], []),
    ],
)
def test_gaps(spark, frequency, dates, want):
    got = R.gaps(_store(spark, *[("A", d, 1, 1) for d in dates]), _catalog(spark, A=frequency)).orderBy("gap_start").collect()
    assert [(str(r.gap_start), str(r.gap_end), r.missing_periods) for r in got] == want
