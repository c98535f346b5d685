"""Date helpers. Differences count calendar boundaries crossed, not elapsed time."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, trunc

from salesvane.functions.numbers import ColumnOrName, as_column


def calendar_year(timestamp: ColumnOrName) -> Column:
    """Extract the year as a long."""
    return F.year(timestamp).cast("long")


def calendar_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(calendar_day(timestamp), "month")


def month_index(timestamp: ColumnOrName | date) -> Column:
    """Return a sequential month number, computed as ``year * 12 + month``."""
    if isinstance(timestamp, date):
        return lit(timestamp.year * 12 + timestamp.month).cast("long")
    return calendar_year(timestamp) * 12 + F.month(timestamp)


def calendar_months_between(
    start: ColumnOrName | date, end: ColumnOrName | date
) -> Column:
    """Count month boundaries from ``start`` to ``end``, e.g. 31 January to 1 February is 1."""
    return month_index(end) - month_index(start)


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count day boundaries from ``start`` to ``end``, e.g. 23:59 to 00:01 the next day is 1."""
    return datediff(end, start).cast("long")


def before(timestamp: ColumnOrName, day: date) -> Column:
    """Check if the timestamp precedes the start of ``day``. Supports Parquet predicate pushdown."""
    return as_column(timestamp) < lit(day.isoformat()).cast("timestamp_ntz")


def is_on_or_before(timestamp: ColumnOrName, day: date) -> Column:
    """Check if the timestamp is on or before ``day``, including the whole of that day."""
    return before(timestamp, day + timedelta(days=1))


def is_in_date_range(
    timestamp: ColumnOrName, start_date: date, end_date: date
) -> Column:
    """Check if the timestamp falls between the two dates, including both days in full."""
    return ~before(timestamp, start_date) & is_on_or_before(timestamp, end_date)


def shift_months(day: date, months: int) -> date:
    """Add or subtract months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
