"""Reports on the value of orders: beside economic indicators as known at the time, and as quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.cleaning import ORDERS, clean_table
from rillet.plans.cleaning_checks import RUN_TIME
from rillet.plans.series_reports import vintage_history
from rillet.sources.sinks import scratch_root, write_version
from rillet.sources.tables import read_table

#: Size of the quantile sketches; their error in rank is then about 0.3%.
SKETCH_SIZE = 1000
QUANTILES = {"median_total": 0.5, "p90_total": 0.9, "p95_total": 0.95}
PERIODS = ("month", "quarter", "year")


def dated_orders(orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Cleaned orders, without those that have their date from cleaning."""
    return clean_table(orders, ORDERS, now).join(orders.where("order_date is null").select("order_id"), "order_id", "left_anti")


def known_values(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The newest value of each series that was known when each day from ``first`` to ``last`` began.

    ``history`` has every value with the time from which it was known. The newest value is the
    greatest by observation date and then by that time, so what is known on a day is a running
    maximum over arrivals, and each maximum holds for a range of days. No row meets all others
    of its series by a comparison of times.
    """
    newest = F.max(F.struct("obs_date", "known_from", "value"))
    arrivals = history.groupBy("series_id", F.date_add(F.to_date("known_from"), 1).alias("day")).agg(newest.alias("newest"))
    series = Window.partitionBy("series_id").orderBy("day")
    running = arrivals.select("series_id", "day", F.max("newest").over(series).alias("known"), F.date_sub(F.lead("day").over(series), 1).alias("until"))
    start, end = F.greatest("day", F.lit(first)), F.least(F.coalesce("until", F.lit(last)), F.lit(last))
    ranges = running.withColumns({"start": start, "end": end}).where("start <= end")
    return ranges.select("series_id", F.explode(F.sequence("start", "end")).alias("order_day"), "known.obs_date", "known.value")


def sales_and_indicators(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Number and value of each day's ``orders`` beside every series known when the day began."""
    days = orders.groupBy(F.to_date("order_date").alias("order_day")).agg(F.count("*").alias("orders"), F.sum("order_total").alias("sales"))
    first, last = days.agg(F.min("order_day"), F.max("order_day")).first()
    known = known_values(history, first or dt.date.min, last or dt.date.min)
    return known.join(days, "order_day").select("order_day", "series_id", "obs_date", "value", "orders", "sales")


def monthly_summaries(orders: DataFrame) -> DataFrame:
    """Number of orders and a quantile sketch of their totals for each month and state."""
    by = [F.to_date(F.trunc("order_date", "month")).alias("month"), F.trim("shipping_state").alias("shipping_state")]
    return orders.groupBy(*by).agg(F.count("*").alias("orders"), F.kll_sketch_agg_double("order_total", F.lit(SKETCH_SIZE)).alias("sketch"))


def value_quantiles(summaries: DataFrame) -> DataFrame:
    """Order values of every month, quarter, year and all time, by state and for all states (null) together."""
    periods = [F.struct(F.lit(p).alias("period"), F.to_date(F.trunc("month", p)).alias("period_start")) for p in PERIODS]
    periods.append(F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("period_start")))
    places = [F.struct(F.lit(False).alias("everywhere"), "shipping_state"), F.struct(F.lit(True).alias("everywhere"), F.lit(None).cast("string").alias("shipping_state"))]
    spread = summaries.withColumn("at", F.explode(F.array(*periods))).withColumn("place", F.explode(F.array(*places)))
    merged = spread.groupBy("at", "place").agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q).cast("double")).alias(name) for name, q in QUANTILES.items()]
    return merged.select("at.*", "place.shipping_state", "orders", *quantiles)


def sales_with_known_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales with what was known of each indicator, for forecasts without hindsight."""
    orders, *series = (read_table(spark, tables_dir, t) for t in ("shop_orders", "series_values", "payloads", "series_catalog"))
    return sales_and_indicators(dated_orders(orders, RUN_TIME), vintage_history(*series))


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly summaries of all orders and answer every period from them."""
    orders = dated_orders(read_table(spark, tables_dir, "shop_orders"), RUN_TIME)
    return value_quantiles(spark.read.parquet(write_version(monthly_summaries(orders), f"{scratch_root(spark, 'order-values')}/summaries")))
