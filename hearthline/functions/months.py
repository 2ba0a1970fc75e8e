"""Calendar month arithmetic, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ABBREVIATIONS = tuple("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())


def parse_month(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date and truncate it to the month. Return null for any other text."""
    date = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def months_since(origin: dt.date, date: Column | str) -> Column:
    """Return the number of calendar months since ``origin``, ignoring the day of the month."""
    return month_number(date) - month_number_of(origin)


def month_number_of(day: dt.date) -> int:
    """Return the :func:`month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def add_months(day: dt.date, months: int) -> dt.date:
    """Add ``months`` to a Python date and return the first day of the resulting month."""
    year, month = divmod(month_number_of(day) + months, 12)
    return dt.date(year, month + 1, 1)


def list_month_starts(years: range) -> list[dt.date]:
    """Return the first day of every month in the given years."""
    return [dt.date(year, month, 1) for year in years for month in range(1, 13)]


def is_date_in_years(years: range, date_col: str = "date") -> Column:
    """Build a year-range predicate on a date column that can be pushed down to the Parquet scan."""
    return F.col(date_col).between(dt.date(years[0], 1, 1), dt.date(years[-1], 12, 31))
