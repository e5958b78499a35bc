"""A streaming source of API responses with progress of its own for each series.

A response either comes from the observations API (option ``url``, see
:mod:`rillet.sources.series_api`) or from a recording of it (option ``recording``), in
which the n-th response of a series answers the n-th request for it. The offset of the
stream names each series' next request, so a restarted stream asks for nothing twice.

Every request gives one row, failed ones too, so a series that fails never holds up the
others: a task that answers for many recorded series goes on with the rest while one
pauses. A request is given up after ``timeout`` seconds (10) and then counts as failed with
status 408. After each failure in a row the pause before the next request doubles, from
``pause`` seconds (1) up to ``LONGEST_PAUSE``.

``series`` is a JSON array of the ids to request. With ``url`` each series is requested
once every ``interval`` seconds (a day).
"""

from __future__ import annotations

import heapq
import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import TimeoutError as GivenUp
from functools import partial

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from rillet.sources.series_api import PAYLOAD_DDL, SeriesApiReader, SeriesPartition

LONGEST_PAUSE = 300.0
NO_ANSWER = 408
DAY = 86_400
#: Recorded text that one task answers with, if no single response is longer.
TASK_BYTES = 16 << 20
ANSWER = ["fetch_id", "series_id", "fetched_at", "http_status", "body"]


def write_recording(payloads: DataFrame, path: str) -> None:
    """Record landed responses at ``path``, those of each series in order of arrival.

    Rows with one ``fetch_id`` are copies of one response. Responses are numbered without
    their bodies, so a series with a large share of them does not pass through one task
    with its texts; files hold ranges of series and numbers, which an index lists.
    """
    once = payloads.select(*ANSWER).dropDuplicates(["fetch_id"])
    order = Window.partitionBy("series_id").orderBy("fetched_at", "fetch_id")
    numbers = payloads.select("fetch_id", "series_id", "fetched_at").dropDuplicates(["fetch_id"]).select("fetch_id", (F.row_number().over(order) - 1).cast("long").alias("request"))
    place = ["series_id", "request"]
    ordered = once.join(numbers, "fetch_id").withColumn("bytes", F.coalesce(F.octet_length("body"), F.lit(0))).repartitionByRange(*place).sortWithinPartitions(*place)
    # A task reads only the row groups that hold its requests.
    ordered.write.option("parquet.block.size", TASK_BYTES).parquet(f"{path}/responses")
    written = payloads.sparkSession.read.parquet(f"{path}/responses").select(*place, "bytes", F.col("_metadata.file_name").alias("file"))
    spans = written.groupBy("series_id", "file").agg(F.min("request").alias("first"), (F.max("request") + 1).alias("end"), F.sum("bytes").alias("bytes"))
    spans.coalesce(1).write.parquet(f"{path}/index")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class Requests(InputPartition):
    """The requests ``first`` to ``end`` (exclusive) for a series."""

    def __init__(self, series_id: str, first: int, end: int):
        super().__init__((series_id, first, end))
        self.series_id, self.first, self.end = series_id, first, end


class RecordedRequests(InputPartition):
    """Requests for neighbouring series, all answered by one file of a recording."""

    def __init__(self, file: str, requests: list[Requests]):
        super().__init__(file)
        self.file, self.requests = file, requests


def recorded_requests(index: list[dict], start: dict, end: dict) -> list[RecordedRequests]:
    """The requests from ``start`` to ``end`` in groups with up to ``TASK_BYTES`` of answers."""
    groups: list[RecordedRequests] = []
    filled = 0
    for row in sorted(index, key=lambda r: (r["file"], r["series_id"])):
        series, each = row["series_id"], row["bytes"] / (row["end"] - row["first"])
        stop, step = min(row["end"], end.get(series, 0)), max(1, int(TASK_BYTES / max(each, 1)))
        for first in range(max(row["first"], start.get(series, 0)), stop, step):
            requests = Requests(series, first, min(first + step, stop))
            size = each * (requests.end - first)
            if not groups or groups[-1].file != row["file"] or filled + size > TASK_BYTES:
                groups.append(RecordedRequests(row["file"], []))
                filled = 0
            groups[-1].requests.append(requests)
            filled += size
    return groups


class SeriesFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.series = set(json.loads(options["series"]))
        self.recording = options.get("recording")
        self.timeout, self.pause = float(options.get("timeout", "10")), float(options.get("pause", "1"))

    def _index(self) -> list[dict]:
        system, path = _open(f"{self.recording}/index")
        return [r for r in pq.read_table(path, filesystem=system).to_pylist() if r["series_id"] in self.series]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        if self.recording is None:
            return {s: int(time.time() // float(self.options.get("interval", DAY))) for s in self.series}
        offset: dict[str, int] = {}
        for row in self._index():
            offset[row["series_id"]] = max(row["end"], offset.get(row["series_id"], 0))
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if self.recording is None:
            # A response holds the whole history, so one request makes up for all that were missed.
            return [Requests(s, n - 1, n) for s, n in end.items() if n > start.get(s, 0)]
        return recorded_requests(self._index(), start, end)

    def _live(self, requests: Requests) -> Callable[[int], tuple]:
        """A function from the number of a request to its ``fetch_id, series_id, fetched_at, http_status, body``."""
        api = SeriesApiReader(self.options)

        def ask(number: int) -> tuple:
            *ids, status, body = next(api.read(SeriesPartition(requests.series_id)))
            return (*ids, NO_ANSWER if status is None and body is None else status, body)

        return ask

    def _recorded(self, group: RecordedRequests) -> Callable[[str, int], tuple]:
        """The same from a series and the number of a request for it."""
        system, path = _open(f"{self.recording}/responses/{group.file}")
        series = sorted({r.series_id for r in group.requests})
        wanted = [
            ("series_id", ">=", series[0]), ("series_id", "<=", series[-1]), ("series_id", "in", series),
            ("request", ">=", min(r.first for r in group.requests)), ("request", "<", max(r.end for r in group.requests)),
        ]
        recorded = pq.read_table(path, filesystem=system, filters=wanted)
        places = {place: i for i, place in enumerate(zip(*(recorded[c].to_pylist() for c in ("series_id", "request"))))}
        found = recorded.select(ANSWER)
        return lambda series_id, number: tuple(found.slice(places[series_id, number], 1).to_pylist()[0].values())

    def read(self, partition: Requests | RecordedRequests) -> Iterator[tuple]:
        if isinstance(partition, Requests):
            return answers(self._live(partition), partition, self.timeout, self.pause)
        ask = self._recorded(partition)
        return in_turn([_steps(partial(ask, r.series_id), r, self.timeout, self.pause) for r in partition.requests])


def failed(status: int | None) -> bool:
    return status is not None and not 200 <= status <= 299


def _steps(ask: Callable[[int], tuple], requests: Requests, timeout: float, pause: float) -> Iterator[tuple | float]:
    """The rows of ``answers``, and before each retry the seconds to pause."""
    failures, pool = 0, ThreadPoolExecutor(1)
    for number in range(requests.first, requests.end):
        if failures:
            yield min(pause * 2 ** (failures - 1), LONGEST_PAUSE)
        try:
            answer = pool.submit(ask, number).result(timeout)
        except GivenUp:
            answer = (None, requests.series_id, None, NO_ANSWER, None)
            # The late answer keeps its thread; the next request gets another.
            pool.shutdown(wait=False)
            pool = ThreadPoolExecutor(1)
        failures = failures + 1 if failed(answer[3]) else 0
        yield (number, *answer)
    pool.shutdown(wait=False)


def answers(ask: Callable[[int], tuple], requests: Requests, timeout: float, pause: float) -> Iterator[tuple]:
    """A row for each of the requests: its number and the answer, or status 408 without one in time."""
    for step in _steps(ask, requests, timeout, pause):
        if isinstance(step, float):
            time.sleep(step)
        else:
            yield step


def in_turn(series: list[Iterator[tuple | float]]) -> Iterator[tuple]:
    """The rows of all ``series``; while one pauses, the others go on."""
    due = [(0.0, i) for i in range(len(series))]
    while due:
        at, i = heapq.heappop(due)
        time.sleep(max(0.0, at - time.monotonic()))
        for step in series[i]:
            if isinstance(step, float):
                heapq.heappush(due, (time.monotonic() + step, i))
                break
            yield step


class SeriesFeed(DataSource):
    """``spark.readStream.format("series_feed")``: one row for each request, with its number in the series."""

    @classmethod
    def name(cls) -> str:
        return "series_feed"

    def schema(self) -> str:
        return f"request bigint, {PAYLOAD_DDL}"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SeriesFeedReader(self.options)


def series_feed(spark: SparkSession, catalog: DataFrame, **options: str) -> DataFrame:
    """Stream the responses of every series in ``catalog``; only its ids pass through Spark's driver."""
    spark.dataSource.register(SeriesFeed)
    ids = [r.series_id for r in catalog.select("series_id").distinct().collect()]
    return spark.readStream.format("series_feed").options(series=json.dumps(sorted(ids)), **options).load()
