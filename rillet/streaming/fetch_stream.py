"""Fetching new responses of all series, each landed once.

The stream lands the answer to every request, failed ones too. What has been fetched
is read off those rows, so neither a restart nor the split into batches changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.payloads import http_ok
from rillet.sources.series_feed import series_feed, write_recording
from rillet.sources.sinks import scratch_root
from rillet.sources.tables import read_table


def start_fetch_stream(spark: SparkSession, catalog: DataFrame, target: str, checkpoint: str, **options: str) -> StreamingQuery:
    """Fetch what is new of each cataloged series into the append-only table at ``target``, then stop."""
    feed = series_feed(spark, catalog, **options)
    return feed.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def fetched_responses(requests: DataFrame) -> DataFrame:
    """The responses that did not fail, with the ``attempts`` that each took.

    Attempts are counted on numbers alone; bodies do not meet those of their series.
    """
    landed = requests.where(http_ok(F.col("http_status")))
    before = F.lag("request", 1, -1).over(Window.partitionBy("series_id").orderBy("request"))
    attempts = landed.select("series_id", "request").withColumn("attempts", F.col("request") - before)
    return landed.join(attempts, ["series_id", "request"]).select("series_id", "fetch_id", "fetched_at", "http_status", "body", "attempts")


def series_fetch_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every cataloged series from a recording of the landed ``payloads``."""
    root = scratch_root(spark, "series-fetch")
    write_recording(read_table(spark, tables_dir, "payloads"), f"{root}/recording")
    catalog = read_table(spark, tables_dir, "series_catalog")
    start_fetch_stream(spark, catalog, f"{root}/requests", f"{root}/checkpoint", recording=f"{root}/recording", pause="0.001").awaitTermination()
    return fetched_responses(spark.read.parquet(f"{root}/requests"))
