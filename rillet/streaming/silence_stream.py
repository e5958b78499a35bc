"""Watching landed payloads for series that stop delivering.

The state of the watch is a small table of stretches of time in which each series delivered
without a silence longer than its frequency allows. A micro-batch adds its delivery dates
and joins stretches that now meet, so a late payload closes or splits a silence, and neither
order of arrival nor a replayed batch changes the result. After each batch the silences are
reported anew, those that still last included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.broadcast import broadcast_if_small
from rillet.sources import payloads as P
from rillet.sources.sinks import read_current, scratch_root, write_version
from rillet.sources.tables import read_table
from rillet.streaming.sources import table_landing, table_stream

#: Days between two deliveries of a series that are no silence, by its frequency.
ALLOWED_DAYS = {"D": 3, "W": 7, "M": 31, "Q": 92, "A": 366}
#: Columns of the stretches. The row without a series spans all payloads, whether they delivered or not.
STRETCHES = "series_id string, first date, last date"


def deliveries(payloads: DataFrame) -> DataFrame:
    """The days on which each series delivered a valid observation and, without a series, on which anything was fetched."""
    of = F.explode(F.array(F.lit(None).cast("string"), F.when(F.col("status") == "ok", F.col("series_id"))))
    days = P.classified(payloads).select(of.alias("series_id"), F.to_date("fetched_at").alias("first")).distinct()
    return days.withColumn("last", F.col("first"))


def _allowed(frequency: str) -> Column:
    return F.coalesce(*[F.when(F.col(frequency) == f, days) for f, days in ALLOWED_DAYS.items()], F.lit(None).cast("int"))


def joined_stretches(stretches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stretches of one series become one where no silence lies between them.

    Series without a known frequency keep each run of days, in case the catalog learns of them.
    """
    known, _ = broadcast_if_small(catalog.select("series_id", "frequency"))
    days = F.when(F.col("series_id").isNull(), 1_000_000).otherwise(F.coalesce(_allowed("frequency"), F.lit(1)))
    series = Window.partitionBy("series_id").orderBy("first", "last")
    before = F.max("last").over(series.rowsBetween(Window.unboundedPreceding, -1))
    parted = stretches.join(known, "series_id", "left").withColumn("apart", F.coalesce(F.date_diff("first", before) > days, F.lit(False)).cast("int"))
    numbered = parted.withColumn("number", F.sum("apart").over(series))
    return numbered.groupBy("series_id", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def silences(stretches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Times in which a series of ``catalog`` was silent for longer than its frequency allows.

    ``next_delivery`` is null while a silence lasts; its days then count up to the latest
    payload of any series. A series that never delivered has a row of nulls.
    """
    end = stretches.where("series_id is null").agg(F.max("last")).first()[0]
    watched = catalog.select("series_id", _allowed("frequency").alias("allowed")).where("allowed is not null")
    following = F.lead("first").over(Window.partitionBy("series_id").orderBy("first"))
    rows = watched.join(stretches.where("series_id is not null").withColumn("next_delivery", following), "series_id", "left")
    silent = F.date_diff(F.coalesce("next_delivery", F.lit(end).cast("date")), "last")
    return rows.withColumn("silent_days", silent).where("last is null or silent_days > allowed").select("series_id", F.col("last").alias("last_delivery"), "next_delivery", "silent_days")


def start_silence_watch(
    spark: SparkSession, landing_dir: str, catalog: DataFrame, root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Bring the report at ``root`` up to date with all payloads that have landed."""

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = read_current(session, f"{root}/stretches", STRETCHES)
        path = write_version(joined_stretches(known.unionByName(deliveries(batch)), catalog), f"{root}/stretches", label=f"batch{batch_id}")
        write_version(silences(session.read.schema(STRETCHES).parquet(path), catalog), f"{root}/silences", label=f"batch{batch_id}")

    stream = table_stream(spark, landing_dir, "payloads", file_glob, max_files_per_trigger)
    return stream.writeStream.foreachBatch(watch).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()


def silent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of all cataloged series in the landed payloads."""
    root, catalog = scratch_root(spark, "silent-series"), read_table(spark, tables_dir, "series_catalog")
    landing, files = table_landing(spark, tables_dir, "payloads")
    start_silence_watch(spark, landing, catalog, root, file_glob=files).awaitTermination()
    return read_current(spark, f"{root}/silences")
