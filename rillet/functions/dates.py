"""Date expressions: strict ISO parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """A real date written exactly ``yyyy-MM-dd``, else NULL (``2021-02-30``, ``2021``,
    ``2021/06/01`` all give NULL)."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Calendar columns of a date, typed as the calendar dimension declares them.

    DayOfWeek runs from 1 for Sunday to 7 for Saturday; names are full English
    names; weekends are Saturday and Sunday.
    """
    day_of_week = F.dayofweek(date)
    return {
        "DateKey": F.date_format(date, "yyyyMMdd").cast("int"),
        "DateValue": date,
        "DayNumber": F.dayofmonth(date).cast("tinyint"),
        "MonthNumber": F.month(date).cast("tinyint"),
        "MonthName": F.date_format(date, "MMMM"),
        "QuarterNumber": F.quarter(date).cast("tinyint"),
        "YearNumber": F.year(date).cast("smallint"),
        "DayOfWeek": day_of_week.cast("tinyint"),
        "DayName": F.date_format(date, "EEEE"),
        "IsWeekend": day_of_week.isin(1, 7),
    }


CALENDAR_COLUMNS = [
    "DateKey", "DateValue", "DayNumber", "MonthNumber", "MonthName", "QuarterNumber",
    "YearNumber", "DayOfWeek", "DayName", "IsWeekend",
]
