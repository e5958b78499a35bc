"""A Spark data source that fetches series histories from an observations API.

Each requested series is one input partition, so executors fetch in
parallel and the driver only plans. Every response is landed raw, with its
HTTP status, as a row shaped like the ``payloads`` table; parsing and
validation happen later, in Spark (:mod:`rillet.sources.payloads`). A failed
request becomes a row too (status and error body, or NULLs when no response
arrived), so one bad series never stops the others.

Options:

* ``series`` – comma-separated series ids (required);
* ``url`` – a URL template with ``{series_id}`` and optionally ``{api_key}``;
* ``api_key_env`` – the environment variable holding the key, read on the
  executors (default ``SERIES_API_KEY``); it is required when the template
  uses ``{api_key}`` and never appears in landed rows or errors;
* ``timeout`` – seconds per request (default 10).
"""

from __future__ import annotations

import datetime as dt
import os
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAYLOAD_DDL = "fetch_id bigint, series_id string, fetched_at timestamp_ntz, http_status int, body string"


class SeriesPartition(InputPartition):
    def __init__(self, series_id: str):
        super().__init__(series_id)
        self.series_id = series_id


def _fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None)
            return status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, OSError, ValueError):
        return None, None


class SeriesApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.series = [s for s in options.get("series", "").split(",") if s]
        self.url = options["url"]
        self.key_env = options.get("api_key_env", "SERIES_API_KEY")
        self.timeout = float(options.get("timeout", "10"))

    def partitions(self) -> list[InputPartition]:
        return [SeriesPartition(s) for s in self.series]

    def read(self, partition: SeriesPartition) -> Iterator[tuple]:
        values = {"series_id": urllib.parse.quote(partition.series_id, safe="")}
        if "{api_key}" in self.url:
            key = os.environ.get(self.key_env)
            if not key:
                raise RuntimeError(f"environment variable {self.key_env} is not set")
            values["api_key"] = urllib.parse.quote(key, safe="")
        fetched_at = dt.datetime.now()
        status, body = _fetch(self.url.format(**values), self.timeout)
        fetch_id = uuid.uuid4().int >> 65
        yield (fetch_id, partition.series_id, fetched_at, status, body)


class SeriesApiDataSource(DataSource):
    """``spark.read.format("series_api")``: one landed response per requested series."""

    @classmethod
    def name(cls) -> str:
        return "series_api"

    def schema(self) -> str:
        return PAYLOAD_DDL

    def reader(self, schema) -> DataSourceReader:
        return SeriesApiReader(self.options)


def fetch_catalog_series(
    spark: SparkSession, catalog: DataFrame, url_template: str, **options: str
) -> DataFrame:
    """Fetch every catalog series' full history; returns the landed responses.

    Only the catalog's series ids pass through the driver, to plan one
    partition per series.
    """
    spark.dataSource.register(SeriesApiDataSource)
    ids = [r.series_id for r in catalog.select("series_id").distinct().collect() if r.series_id]
    reader = spark.read.format("series_api").option("url", url_template)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.option("series", ",".join(sorted(ids))).load()
