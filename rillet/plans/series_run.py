"""Running the series refresh as a batch job over a stored table.

The store keeps each series in folders of its own, and a run rewrites only the series
that its payloads have values for. Data problems (bad bodies, invalid values, unknown
series) are filtered rows and status entries, never exceptions, so one bad series
cannot block the others. As the store keeps each value's ordering columns, running
again on the same input gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.plans.series import STORE_COLUMNS, catalog_filter, status_by_series, upserted
from rillet.sources.parted_table import PartedTable
from rillet.sources.payloads import observations, with_typed
from rillet.sources.sinks import append_rows, current_version, scratch_root
from rillet.sources.tables import SCHEMAS, read_table

STORE_SCHEMA = T.StructType([*SCHEMAS["series_values"].fields, T.StructField("fetch_id", T.LongType())])


def series_store(spark: SparkSession, store_root: str) -> PartedTable:
    """The store at ``store_root``, one part per series."""
    return PartedTable(spark, store_root, STORE_SCHEMA, "series_id", "obs_date")


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """All current rows of the store; a store that does not exist yet is empty."""
    return series_store(spark, store_root).rows()


def run_refresh(
    spark: SparkSession,
    payloads: DataFrame,
    catalog: DataFrame,
    store_root: str,
    status_log: str | None = None,
    now: dt.datetime | None = None,
    label: str = "",
) -> str:
    """Upsert ``payloads`` into the store at ``store_root``, which is created if absent.

    Returns the path of the committed list of folders; ``read_store`` reads the rows.
    """
    # Reading the bodies takes longest, and the store and the status both need them.
    payloads = with_typed(payloads).persist(StorageLevel.DISK_ONLY)
    try:
        incoming = catalog_filter(observations(payloads), catalog)
        path = series_store(spark, store_root).upsert(incoming, upserted, label)
        if status_log is not None:
            status = status_by_series(payloads, catalog).withColumn(
                "run_at", F.lit(now or dt.datetime.now()).cast("timestamp_ntz")
            )
            append_rows(status.withColumn("version", F.lit(path)), status_log)
        return path
    finally:
        payloads.unpersist()


def seed_store(spark: SparkSession, store_root: str, rows: DataFrame) -> str:
    """Commit ``rows`` as the store's first version when it has none."""
    path = current_version(spark, store_root)
    if path is not None:
        return path
    rows = rows.withColumn("fetch_id", F.lit(None).cast("bigint"))
    return series_store(spark, store_root).upsert(rows, lambda _, seed: seed, "seed")


def series_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh as a job over a store seeded from ``series_values``.

    The store and status log live in a fresh run folder; returns the store
    as the run left it.
    """
    root = scratch_root(spark, "series-refresh")
    store_root = f"{root}/store"
    seed_store(spark, store_root, read_table(spark, tables_dir, "series_values"))
    run_refresh(
        spark,
        read_table(spark, tables_dir, "payloads"),
        read_table(spark, tables_dir, "series_catalog"),
        store_root,
        status_log=f"{root}/status",
    )
    return read_store(spark, store_root).select(*STORE_COLUMNS)
