"""Calendar dimension: one row per day of an inclusive date range.

Days are generated with ``sequence`` and ``explode`` (not a recursive query),
so a range of any length is one generator step; the attributes are built-in
date functions. A start after the end yields the start day alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.dates import CALENDAR_COLUMNS, calendar_attributes
from rillet.sources.sinks import read_current, scratch_root, write_version
from rillet.sources.tables import read_table

DEFAULT_START = "2018-01-01"
DEFAULT_END = "2023-03-01"


def _days_between(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive; ``start`` alone when it is later."""
    return F.explode(F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 DAY")))


def calendar_of(bounds: DataFrame) -> DataFrame:
    """Calendar rows for the range held by ``bounds`` (columns ``start``, ``end``, one row)."""
    days = bounds.select(_days_between(F.col("start"), F.col("end")).alias("d"))
    attrs = calendar_attributes(F.col("d"))
    return days.select(*[attrs[name].alias(name) for name in CALENDAR_COLUMNS])


def calendar(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The calendar dimension from ``start`` to ``end`` (ISO dates), both included."""
    bounds = spark.range(1).select(
        F.to_date(F.lit(start)).alias("start"), F.to_date(F.lit(end)).alias("end")
    )
    return calendar_of(bounds)


def calendar_for_dates(dates: DataFrame, date_col: str) -> DataFrame:
    """A calendar from the least to the greatest value of ``date_col``.

    The bounds come from one partial min/max aggregate, so nothing passes
    through the driver; an input without dates gives an empty calendar.
    """
    bounds = dates.agg(F.min(date_col).alias("start"), F.max(date_col).alias("end")).filter(
        F.col("start").isNotNull()
    )
    return calendar_of(bounds)


def month_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per month touched by the range: ``month_start``, YearNumber, MonthNumber, MonthName."""
    start_m = F.trunc(F.to_date(F.lit(start)), "month")
    end_m = F.trunc(F.to_date(F.lit(end)), "month")
    months = spark.range(1).select(
        F.explode(F.sequence(start_m, F.greatest(start_m, end_m), F.expr("INTERVAL 1 MONTH"))).alias(
            "month_start"
        )
    )
    attrs = calendar_attributes(F.col("month_start"))
    return months.select(
        "month_start",
        attrs["YearNumber"].alias("YearNumber"),
        attrs["MonthNumber"].alias("MonthNumber"),
        attrs["MonthName"].alias("MonthName"),
    )


def on_calendar(
    rows: DataFrame, date_col: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Rows whose ``date_col`` lies in the calendar range, with that date's attributes.

    The attributes are computed from the date itself, so no join with a
    generated calendar (and no shuffle) is needed; the range filter reaches
    the Parquet scan.
    """
    day = F.col(date_col)
    attrs = calendar_attributes(day)
    in_range = day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return rows.filter(in_range).select(
        *rows.columns, *[attrs[n].alias(n) for n in CALENDAR_COLUMNS if n != "DateValue"]
    )


# --- runners over a folder of tables -------------------------------------------------


def reporting_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed reporting calendar, 2018-01-01 to 2023-03-01 (``tables_dir`` is not read)."""
    return calendar(spark)


def calendar_for_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calendar spanning the stored observation dates, rebuilt as a table and read back."""
    calendar = calendar_for_dates(read_table(spark, tables_dir, "series_values"), "obs_date")
    root = scratch_root(spark, "calendar")
    write_version(calendar, root)
    return read_current(spark, root, calendar.schema)


def series_on_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations inside the reporting calendar, with calendar attributes."""
    values = read_table(spark, tables_dir, "series_values").select("series_id", "obs_date", "value")
    return on_calendar(values, "obs_date").select(
        "series_id", "obs_date", "value", "DateKey", "YearNumber", "QuarterNumber",
        "MonthNumber", "MonthName", "DayName", "IsWeekend",
    )


# --- reference SQL (DuckDB), used by the tests -----------------------------------------

_CALENDAR_SELECT = """
  CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, d AS DateValue,
  CAST(day(d) AS TINYINT) AS DayNumber, CAST(month(d) AS TINYINT) AS MonthNumber,
  monthname(d) AS MonthName, CAST(quarter(d) AS TINYINT) AS QuarterNumber,
  CAST(year(d) AS SMALLINT) AS YearNumber, CAST(dayofweek(d) + 1 AS TINYINT) AS DayOfWeek,
  dayname(d) AS DayName, dayofweek(d) IN (0, 6) AS IsWeekend
"""

CALENDAR_FOR_SERIES_SQL = f"""
WITH b AS (SELECT min(obs_date) AS s, max(obs_date) AS e FROM series_values),
days AS (SELECT CAST(t.d AS DATE) AS d FROM b, range(b.s, b.e + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT {_CALENDAR_SELECT} FROM days
"""

SERIES_ON_CALENDAR_SQL = """
SELECT series_id, obs_date, value,
  CAST(strftime(obs_date, '%Y%m%d') AS INTEGER) AS DateKey,
  CAST(year(obs_date) AS SMALLINT) AS YearNumber,
  CAST(quarter(obs_date) AS TINYINT) AS QuarterNumber,
  CAST(month(obs_date) AS TINYINT) AS MonthNumber,
  monthname(obs_date) AS MonthName, dayname(obs_date) AS DayName,
  dayofweek(obs_date) IN (0, 6) AS IsWeekend
FROM series_values WHERE obs_date BETWEEN DATE '2018-01-01' AND DATE '2023-03-01'
"""
