"""Date ranges, keys and labels for the warehouse calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    expr,
    lit,
    months_between,
    quarter,
    rpad,
    sequence,
    trunc,
)

# The calendar's first date is also the sentinel for an unknown valid-from date.
CALENDAR_START = date(1937, 1, 1)
CALENDAR_END = date(2100, 1, 1)

# Sentinel for the end date of a current row version and the shipped date of an unshipped order.
OPEN_END_DATE = date(2099, 12, 31)

# Day and month names are right-padded with spaces to the length of the longest name.
NAME_WIDTH = 9


def in_calendar(day: Column) -> Column:
    return day.between(CALENDAR_START, CALENDAR_END)


def to_date_key(day: Column) -> Column:
    """Convert a date to its date key. Keys are sequential, so no date dimension join is needed."""
    return datediff(day, lit(CALENDAR_START)) + 1


def from_date_key(key: Column) -> Column:
    """Convert a date key back to its date."""
    return date_add(lit(CALENDAR_START), key - 1)


def weekday_name(day: Column) -> Column:
    return rpad(date_format(day, "EEEE"), NAME_WIDTH, " ")


def month_name(day: Column) -> Column:
    return rpad(date_format(day, "MMMM"), NAME_WIDTH, " ")


def month_number(day: Column) -> Column:
    """Return the month as a zero-padded string, '01' to '12'."""
    return date_format(day, "MM")


def week_of_month(day: Column) -> Column:
    """Return the week of the month, 1 to 5. Week 1 is days 1 to 7, regardless of weekday."""
    return ceil(dayofmonth(day) / 7).cast("int")


def quarter_label(day: Column) -> Column:
    return quarter(day).cast("string")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return months_between(month_start(end), month_start(start)).cast("int")


def month_range(start: Column, end: Column) -> Column:
    """Return an array of month start dates from the month of `start` to that of `end`, inclusive."""
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
