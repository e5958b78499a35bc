"""Runs of the streaming jobs over a folder of tables, each in a fresh folder.

Every run gets its own folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) for its checkpoint and outputs, processes what
has landed (``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.plans.cleaning_checks import RUN_TIME
from rillet.plans.series import STORE_COLUMNS
from rillet.plans.series_run import read_store, seed_store
from rillet.sources.sinks import scratch_root
from rillet.sources.tables import read_table
from rillet.streaming.orders_stream import cleaned_orders, start_orders_stream
from rillet.streaming.series_stream import (
    OBSERVATION_COLUMNS,
    start_landing_stream,
    start_refresh_stream,
)
from rillet.streaming.sources import table_landing


def series_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads into a store seeded from ``series_values``."""
    root = scratch_root(spark, "series-refresh-stream")
    store_root = f"{root}/store"
    seed_store(spark, store_root, read_table(spark, tables_dir, "series_values"))
    landing, files = table_landing(spark, tables_dir, "payloads")
    query = start_refresh_stream(
        spark,
        landing,
        read_table(spark, tables_dir, "series_catalog"),
        store_root,
        checkpoint=f"{root}/checkpoint",
        status_log=f"{root}/status",
        file_glob=files,
    )
    query.awaitTermination()
    return read_store(spark, store_root).select(*STORE_COLUMNS)


def observation_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads into an append-only observations table."""
    root = scratch_root(spark, "observation-landing")
    target = f"{root}/observations"
    landing, files = table_landing(spark, tables_dir, "payloads")
    query = start_landing_stream(
        spark, landing, target, checkpoint=f"{root}/checkpoint", file_glob=files
    )
    query.awaitTermination()
    return spark.read.parquet(target).select(*OBSERVATION_COLUMNS)


def clean_orders_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order table through incremental cleaning."""
    root = scratch_root(spark, "orders-incremental")
    target = f"{root}/orders"
    landing, files = table_landing(spark, tables_dir, "shop_orders")
    query = start_orders_stream(
        spark, landing, target, checkpoint=f"{root}/checkpoint", now=RUN_TIME,
        file_glob=files,
    )
    query.awaitTermination()
    return cleaned_orders(spark, target)
