"""Calendar helpers on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First calendar day of the month of ``day``, as a date."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``, as a date."""
    return F.date_trunc("week", day).cast("date")


def month_index(day: Column) -> Column:
    """Months since year 0, so that calendar-month distance is subtraction."""
    return F.year(day) * 12 + F.month(day) - 1


def utc_day(moment: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    micros, day = F.unix_micros(moment), 86_400 * 1_000_000
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))
