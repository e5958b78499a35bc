"""Incremental series jobs over payloads landing as files.

* :func:`start_refresh_stream` upserts each micro-batch into the versioned
  store with ``foreachBatch``. There is no watermark: a revision of a
  decades-old date is valid input. The store is the only state carried
  between batches, and since it keeps each value's ``fetched_at`` and
  ``position``, a replayed or late batch never undoes a newer value.
* :func:`start_landing_stream` appends every valid observation once to an
  observations table. Landed copies of a fetch are dropped by a streaming
  deduplication on ``fetch_id`` (one small state entry per fetch), and the
  file sink commits each batch exactly once with the checkpoint.

Both run with ``trigger(availableNow=True)``: process what has landed, then
stop; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.series_run import run_refresh
from rillet.sources import payloads as P
from rillet.streaming.sources import table_stream

OBSERVATION_COLUMNS = ("fetch_id", "series_id", "obs_date", "value", "fetched_at", "position")


def start_refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    store_root: str,
    checkpoint: str,
    status_log: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental refresh; each micro-batch commits a new store version."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        run_refresh(
            batch.sparkSession, batch, catalog, store_root, status_log, label=f"batch{batch_id}"
        )

    stream = table_stream(spark, landing_dir, "payloads", file_glob, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing valid observations into the append-only table at ``target``."""
    stream = table_stream(spark, landing_dir, "payloads", file_glob, max_files_per_trigger)
    observations = P.observations(stream.dropDuplicates(["fetch_id"])).select(*OBSERVATION_COLUMNS)
    return (
        observations.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
