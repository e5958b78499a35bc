"""The streaming series source: restarts, failures and requests without an answer. All responses are made up."""

from __future__ import annotations

import datetime as dt
import json
import threading
import time

from rillet.sources.series_feed import TASK_BYTES, Requests, SeriesFeedReader, answers, recorded_requests, write_recording
from rillet.sources.tables import SCHEMAS
from rillet.streaming.fetch_stream import fetched_responses, series_fetch_incremental, start_fetch_stream
from tests.oracle import normalized


def _response(fetch_id, series_id, day, status, body="{}"):
    return (fetch_id, series_id, dt.datetime(2024, 1, day), status, body)


EARLY = [_response(5, "A", 1, 500), _response(9, "A", 2, None, None), _response(9, "A", 2, None, None), _response(1, "B", 1, 503), _response(2, "x/%", 1, 200)]
LATE = [_response(3, "A", 3, 404), _response(4, "A", 3, 301), _response(6, "A", 4, 201, "é"), _response(7, "B", 2, 500), _response(8, "b", 1, 200)]
EXPECTED = [("A", *EARLY[1][:1], *EARLY[1][2:], 2), ("A", 6, *LATE[2][2:], 3), ("x/%", 2, *EARLY[4][2:], 1)]


def test_restart_fetches_nothing_twice(spark, scratch):
    catalog = spark.createDataFrame([("A",), ("B",), ("x/%",), ("none",)], "series_id string")
    counts = []
    for name, rows in (("early", EARLY), ("all", EARLY + LATE), ("again", EARLY + LATE)):
        write_recording(spark.createDataFrame(rows, SCHEMAS["payloads"]), f"{scratch}/{name}")
        start_fetch_stream(spark, catalog, f"{scratch}/requests", f"{scratch}/checkpoint", recording=f"{scratch}/{name}", pause="0").awaitTermination()
        counts.append(spark.read.parquet(f"{scratch}/requests").count())
    assert counts == [4, 8, 8]
    assert normalized(fetched_responses(spark.read.parquet(f"{scratch}/requests")).collect()) == normalized(EXPECTED)


def test_pauses_grow_and_requests_are_given_up(monkeypatch):
    pauses, wait = [], time.sleep
    here = threading.get_ident()
    # Threads of the Spark session sleep too; their pauses stay real and are not counted.
    monkeypatch.setattr("rillet.sources.series_feed.time.sleep", lambda s: pauses.append(s) if threading.get_ident() == here else wait(s))

    def ask(number):
        if number == 3:
            wait(1)
        return (number, "A", None, {0: 500, 1: 404, 4: 500}.get(number, 200), "")

    rows = list(answers(ask, Requests("A", 0, 7), timeout=0.2, pause=2.0))
    assert [r[0] for r in rows] == list(range(7))
    assert [r[4] for r in rows] == [500, 404, 200, 408, 500, 200, 200]
    assert pauses == [2.0, 4.0, 2.0, 4.0]


def test_many_series_share_a_task(spark, scratch):
    """Neither a file nor a list of all series is read once for each series, and a pause holds up no other series."""
    rows = [_response(i, f"S{i % 300:03}", 1 + i // 300, 500 if i == 0 else 200) for i in range(600)]
    write_recording(spark.createDataFrame(rows, SCHEMAS["payloads"]).coalesce(1), f"{scratch}/recording")
    reader = SeriesFeedReader({"series": json.dumps([f"S{i:03}" for i in range(300)]), "recording": f"{scratch}/recording", "pause": "0.5"})
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(tasks) == len({t.file for t in tasks}) < 20
    got = [list(reader.read(t)) for t in tasks]
    assert sorted((r[2], r[0], r[1]) for task in got for r in task) == sorted((r[1], i // 300, r[0]) for i, r in enumerate(rows))
    assert [task[-1][:3] for task in got if any(r[4] == 500 for r in task)] == [(1, 300, "S000")]


def test_long_series_are_split_over_tasks():
    index = [{"series_id": s, "file": "f", "first": 2, "end": end, "bytes": size} for s, end, size in (("A", 10, 4 * TASK_BYTES), ("B", 3, 9), ("C", 4, 0))]
    tasks = recorded_requests(index, {"A": 3, "C": 4}, {"A": 10, "B": 3, "C": 4})
    assert [[(r.series_id, r.first, r.end) for r in t.requests] for t in tasks] == [[("A", 3, 5)], [("A", 5, 7)], [("A", 7, 9)], [("A", 9, 10), ("B", 2, 3)]]


def test_live_requests_once_an_interval(spark, scratch):
    for name in ("A", "B"):
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write(name)
    catalog = spark.createDataFrame([("A",), ("B",), ("none",)], "series_id string")
    for _ in range(2):
        start_fetch_stream(spark, catalog, f"{scratch}/requests", f"{scratch}/checkpoint", url=f"file://{scratch}/{{series_id}}.json", interval="1000000000").awaitTermination()
    got = spark.read.parquet(f"{scratch}/requests").select("series_id", "http_status", "body").collect()
    assert normalized(got) == normalized([("A", None, "A"), ("B", None, "B"), ("none", 408, None)])


def test_recorded_payloads(spark, sf0001):
    """Every response that did not fail comes back as it was landed, with the failures before it counted."""
    payloads, catalog = (spark.read.parquet(f"{sf0001}/{t}.parquet").collect() for t in ("payloads", "series_catalog"))
    known, failures, expected = {r.series_id for r in catalog}, {}, []
    for r in sorted(set(payloads), key=lambda r: (r.fetched_at, r.fetch_id)):
        if r.series_id in known:
            failures[r.series_id] = failures.get(r.series_id, 0) + 1
            if r.http_status is None or 200 <= r.http_status < 300:
                expected.append((r.series_id, r.fetch_id, r.fetched_at, r.http_status, r.body, failures.pop(r.series_id)))
    assert normalized(series_fetch_incremental(spark, sf0001).collect()) == normalized(expected)
