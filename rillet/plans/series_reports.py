"""Reports over the refreshed series: revisions, past values, months and gaps.

All of them group or order by series and date. What one series can put into a task is
bounded by its calendar, not by how often it was fetched: repeated fetches of a date are
spread by ``(series_id, obs_date)`` and reduced to one row before a series meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.dates import calendar_attributes
from rillet.plans.series import KEY, candidates, refresh_store, revisions
from rillet.sources.tables import read_table

#: Months in one period, by frequency.
PERIOD_MONTHS = {"M": 1, "Q": 3, "A": 12}
#: A Monday from which weeks are counted.
FIRST_MONDAY = "1969-12-29"


def _year_and_month(date: Column) -> list[Column]:
    parts = calendar_attributes(date)
    return [parts[name].alias(name) for name in ("YearNumber", "MonthNumber")]


def value_changes(revised: DataFrame) -> DataFrame:
    """Number and size of the revisions of each series and month of ``obs_date``."""
    change = F.col("new_value") - F.col("old_value")
    return revised.groupBy("series_id", *_year_and_month(F.col("obs_date"))).agg(
        F.count("*").alias("revised_values"),
        F.avg(F.abs(change)).alias("mean_absolute_change"),
        F.min(change).alias("lowest_change"),
        F.max(change).alias("highest_change"),
    )


def vintage_history(store: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every value that a series had on a date, with when it became known and when another replaced it.

    Of candidates fetched at one time the refresh's choice counts. Equal values in a row are one version.
    """
    dates = Window.partitionBy(*KEY)
    arrival = dates.orderBy("fetched_at", "position", "fetch_id", "__src")
    last_of_fetch = ~F.lead("fetched_at").over(arrival).eqNullSafe(F.col("fetched_at")) | F.lead(F.lit(1)).over(arrival).isNull()
    settled = candidates(store, payloads, catalog).withColumn("settled", last_of_fetch).where("settled")
    known = dates.orderBy("fetched_at")
    versions = settled.withColumn("new", ~F.lag("value").over(known).eqNullSafe(F.col("value"))).where("new")
    return versions.select(*KEY, "value", F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(known).alias("known_until"))


def monthly_indicators(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """The mean value of each series and month, beside that of the same month a year before.

    Quarterly and annual values count for each month of their period; months without a value are absent.
    """
    months = F.coalesce(*[F.when(F.col("frequency") == f, n) for f, n in PERIOD_MONTHS.items()], F.lit(1))
    first = F.when(F.col("frequency") == "Q", F.trunc("obs_date", "quarter")).when(F.col("frequency") == "A", F.trunc("obs_date", "year"))
    first = F.coalesce(first, F.trunc("obs_date", "month"))
    covered = store.join(catalog.select("series_id", "subject", "frequency"), "series_id").select(
        "series_id", "subject", "value", F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    means = covered.groupBy("series_id", "subject", "month").agg(F.avg("value").alias("value"))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("series_id").orderBy(number).rangeBetween(-12, -12)
    return means.select("series_id", "subject", *_year_and_month(F.col("month")), "value", F.max("value").over(year_before).alias("year_before_value"))


def _monday(week: Column) -> Column:
    return F.date_add(F.lit(FIRST_MONDAY).cast("date"), (week * 7).cast("int"))


def _period_start(frequency: Column, period: Column) -> Column:
    """First day of a numbered period; daily periods are the weekdays, five to a week."""
    months = F.coalesce(*[F.when(frequency == f, n) for f, n in PERIOD_MONTHS.items()])
    day = F.date_add(_monday(F.floor(period / 5)), F.pmod(period, F.lit(5)).cast("int"))
    return F.when(frequency == "D", day).when(frequency == "W", _monday(period)).otherwise(
        F.add_months(F.lit("1970-01-01").cast("date"), (period * months).cast("int"))
    )


def gaps(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs of periods without a value between the first and last date of each series.

    Periods follow the catalog's frequency: weekdays, weeks from Monday, months, quarters
    or years. Series of another frequency have no rows. A weekend value of a daily
    series fills no period; it only counts where the series begins or ends with it.
    """
    known = catalog.where(F.col("frequency").isin("D", "W", *PERIOD_MONTHS)).select("series_id", "frequency")
    frequency, date = F.col("frequency"), F.col("obs_date")
    days = F.date_diff(date, F.lit(FIRST_MONDAY).cast("date"))
    week, weekday = F.floor(days / 7), F.pmod(days, F.lit(7))
    months = (F.year(date) - 1970) * 12 + F.month(date) - 1
    other = F.coalesce(F.when(frequency == "W", week), *[F.when(frequency == f, F.floor(months / n)) for f, n in PERIOD_MONTHS.items()])
    weekend = (frequency == "D") & (weekday > 4)
    # A weekend lies after its Friday and before the next Monday.
    rows = store.join(known, "series_id").select(
        "series_id", "frequency", "obs_date", weekend.alias("weekend"),
        F.when(frequency == "D", week * 5 + F.least(weekday, F.lit(4))).otherwise(other).alias("through"),
        F.when(frequency == "D", week * 5 + F.least(weekday, F.lit(5))).otherwise(other).alias("since"),
    )
    series = Window.partitionBy("series_id").orderBy("obs_date")
    edge = F.lag("obs_date").over(series).isNull() | F.lead("obs_date").over(series).isNull()
    filled = rows.withColumn("edge", edge).where("edge or not weekend")
    between = filled.withColumn("first", F.lag("through").over(series) + 1).withColumn("missing_periods", F.col("since") - F.col("first"))
    last = F.when(frequency == "D", _period_start(frequency, F.col("since") - 1)).otherwise(F.date_sub(_period_start(frequency, F.col("since")), 1))
    return between.where("missing_periods > 0").select(
        "series_id", _period_start(frequency, F.col("first")).alias("gap_start"), last.alias("gap_end"), F.col("missing_periods").cast("long")
    )


# --- runners over a folder of tables -------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("series_values", "payloads", "series_catalog")]


def series_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored values the landed payloads revise, and by how much."""
    return value_changes(revisions(*_inputs(spark, tables_dir)))


def series_vintage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of each series and date over all fetches."""
    return vintage_history(*_inputs(spark, tables_dir))


def economic_indicators_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed series on one monthly grid."""
    store, payloads, catalog = _inputs(spark, tables_dir)
    return monthly_indicators(refresh_store(store, payloads, catalog), catalog)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in the refreshed series."""
    store, payloads, catalog = _inputs(spark, tables_dir)
    return gaps(refresh_store(store, payloads, catalog), catalog)
