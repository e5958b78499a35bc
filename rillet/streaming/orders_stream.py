"""Incremental order cleaning: orders arrive as a stream, survivors are kept.

Each micro-batch is gated, scrubbed and defaulted row by row, then merged
with the current survivors and deduplicated again. The survivors alone are
enough state: a removed order can never win later, because its key's
survivor already has a lower ``order_id``. A later-arriving lower id simply
displaces the kept one. Duplicates share their order date, so survivors are
stored by month and a batch reads and rewrites only the months it has orders
of. Parts by day would leave a small shop with thousands of tiny files.
A replayed batch merges to the same result, so the final table equals
cleaning the whole order table at once, whatever the batch split.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.cleaning import (
    DEFAULT_OPTIONS,
    ORDERS,
    UNKEYED,
    CleanOptions,
    dedupe_stage,
    prepare,
)
from rillet.sources.parted_table import PartedTable
from rillet.sources.tables import SCHEMAS
from rillet.streaming.sources import table_stream

MONTH = "order_month"
#: The cleaned order columns, the unkeyed marker and the first day of the order's month.
SURVIVORS_SCHEMA = T.StructType(
    [*SCHEMAS["shop_orders"].fields, T.StructField(UNKEYED, T.LongType()), T.StructField(MONTH, T.DateType())]
)


def survivors(spark: SparkSession, target_root: str) -> PartedTable:
    """The survivors table at ``target_root``, one part per month."""
    return PartedTable(spark, target_root, SURVIVORS_SCHEMA, MONTH, "order_id")


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    target_root: str,
    now: dt.datetime,
    options: CleanOptions = DEFAULT_OPTIONS,
    label: str = "",
) -> str:
    """Merge one batch of raw orders into the survivors table; returns the new version."""
    prepared = prepare(batch, ORDERS, now, options).withColumn(MONTH, F.trunc("order_date", "month"))
    prepared = prepared.select(*SURVIVORS_SCHEMA.names).persist(StorageLevel.DISK_ONLY)
    try:
        return survivors(spark, target_root).upsert(
            prepared, lambda kept, new: dedupe_stage(kept.unionByName(new), ORDERS, options), label
        )
    finally:
        prepared.unpersist()


def start_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    target_root: str,
    checkpoint: str,
    now: dt.datetime,
    options: CleanOptions = DEFAULT_OPTIONS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start cleaning landed order files incrementally into ``target_root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, target_root, now, options, f"batch{batch_id}")

    stream = table_stream(spark, landing_dir, "shop_orders", file_glob, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def cleaned_orders(spark: SparkSession, target_root: str) -> DataFrame:
    """The current survivors, as cleaned order rows."""
    return survivors(spark, target_root).rows().select(*ORDERS.columns)
