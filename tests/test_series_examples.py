"""Series jobs on a few made-up payloads, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from rillet.plans import series as S
from rillet.sources.tables import SCHEMAS, table_path


def _at(month, day):
    return dt.datetime(2024, month, day)


def _jan(day):
    return dt.date(2024, 1, day)


def _payload(fetch_id, series_id, fetched_at, status, *observations):
    body = json.dumps({"observations": [{"date": f"2024-{d}", "value": v} for d, v in observations]})
    return (fetch_id, series_id, fetched_at, status, body)


TIED = _payload(2, "A", _at(3, 1), None, ("01-01", "15"))
TABLES = {
    "series_catalog": [
        ("A", "prices", "view_a", "rate", "int", "D", "06:00"),
        ("B", None, "view_b", "level", "FLOAT", "M", None),
    ],
    "series_values": [
        ("A", _jan(1), 10.0, _at(2, 1), 0),
        ("A", _jan(2), 11.0, _at(5, 1), 1),
        ("B", _jan(1), 1.5, _at(2, 1), 0),
    ],
    "payloads": [
        _payload(1, "A", _at(3, 1), 200, ("01-01", "12"), ("01-02", "13"), ("01-03", "3000000000"), ("01-03", "14.5")),
        TIED,
        TIED,  # landed twice
        _payload(3, "A", _at(1, 15), 200, ("01-01", "99"), ("01-04", "7")),  # arrives late
        _payload(4, "B", _at(2, 1), 200, ("01-01", "1.5"), ("01-01", "n/a"), ("02-30", "3")),
        _payload(5, "b", _at(3, 2), 500, ("01-01", "5")),
        _payload(6, "b", _at(3, 3), 200, ("01-01", "6")),
        _payload(7, "B", _at(6, 1), 404, ("01-01", "8")),
    ],
}

REFRESHED = {
    ("A", _jan(1), 15.0, _at(3, 1), 0),
    ("A", _jan(2), 11.0, _at(5, 1), 1),
    ("A", _jan(3), 14.5, _at(3, 1), 3),
    ("A", _jan(4), 7.0, _at(1, 15), 1),
    ("B", _jan(1), 1.5, _at(2, 1), 0),
}

CASES = [
    (S.latest_observations, {
        (2, "A", _jan(1), 15.0, _at(3, 1), 0),
        (1, "A", _jan(2), 13.0, _at(3, 1), 1),
        (1, "A", _jan(3), 14.5, _at(3, 1), 3),
        (3, "A", _jan(4), 7.0, _at(1, 15), 1),
        (4, "B", _jan(1), 1.5, _at(2, 1), 0),
        (6, "b", _jan(1), 6.0, _at(3, 3), 0),
    }),
    (S.series_refresh_result, REFRESHED),
    # The stored value of 2 January is newer, but gives way all the same.
    (S.series_merge_source_wins, {r for r in REFRESHED if r[1] != _jan(2)} | {("A", _jan(2), 13.0, _at(3, 1), 1)}),
    (S.revised_observations, {("A", _jan(1), 10.0, 15.0, _at(2, 1), _at(3, 1), 2)}),
    (S.series_latest_value, {("A", _jan(4), 7.0, 4), ("B", _jan(1), 1.5, 1)}),
    (S.late_payloads, {
        (1, "A", _at(3, 1), _at(5, 1)), (2, "A", _at(3, 1), _at(5, 1)), (3, "A", _at(1, 15), _at(5, 1)),
    }),
    (S.int_series_truncation, {(1, 2, "A", _jan(3), 3e9, None), (1, 3, "A", _jan(3), 14.5, 14)}),
    (S.payload_repeated_dates, {
        (1, "A", "2024-01-03", 2, "14.5", 2), (4, "B", "2024-01-01", 2, "n/a", 2),
    }),
    (S.uncataloged_series, {("b", 2, _at(3, 2), _at(3, 3))}),
    (S.series_views, {
        ("A", "view_a", "rate", _jan(1), None, 10),
        ("A", "view_a", "rate", _jan(2), None, 11),
        ("B", "view_b", "level", _jan(1), 1.5, None),
    }),
]


@pytest.fixture(scope="module")
def tables_dir(spark):
    folder = tempfile.mkdtemp(prefix="rillet-series-", dir="/tmp")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("job,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_job(spark, tables_dir, job, expected):
    rows = [tuple(r) for r in job(spark, tables_dir).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
