"""Date and calendar functions, independent of the session time zone and locale."""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    elt,
    greatest,
    lit,
    make_date,
    quarter,
    trunc,
    when,
)

from starwright.functions import ColumnOrName, as_column

# Default date range of the warehouse calendar (inclusive). A build can override it.
FIRST_DAY = date(1970, 12, 29)
LAST_DAY = date(2049, 12, 31)

# Calendar labels. Weeks start on Sunday.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
QUARTER_LABELS = ("First", "Second", "Third", "Fourth")

# Partition for rows whose date is missing or outside the calendar range.
UNDATED_PARTITION = 0


def date_to_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def day_of(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date, dropping the time component."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def date_key(moment: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyymmdd key without checking the calendar range."""
    return F.year(moment) * 10000 + F.month(moment) * 100 + dayofmonth(moment)


def calendar_key(
    moment: ColumnOrName, first: date = FIRST_DAY, last: date = LAST_DAY
) -> Column:
    """Return the key of the calendar row that exactly matches a timestamp, or null if none does.

    Calendar rows are at midnight, so any other time of day yields null. The calendar has no gaps,
    so this expression can replace a join with it.
    """
    moment = as_column(moment)
    day = day_of(moment)
    is_midnight = moment == day.cast("timestamp_ntz")
    return when(is_midnight & day.between(first, last), date_key(day))


def in_calendar_range(
    key: ColumnOrName, first: date = FIRST_DAY, last: date = LAST_DAY
) -> Column:
    """Check whether a key is within the calendar range. Supports Parquet predicate pushdown."""
    return as_column(key).between(date_to_key(first), date_to_key(last))


def is_calendar_key(
    key: ColumnOrName, first: date = FIRST_DAY, last: date = LAST_DAY
) -> Column:
    """Check whether a yyyymmdd key is a valid date in the calendar (0 and 20230230 are not)."""
    year = key_year(key)
    month = key_month(key) % 100
    day = as_column(key) % 100
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    feb_days = when(is_leap, 29).otherwise(28)
    month_days = (
        when(month == 2, feb_days).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    )
    return (
        in_calendar_range(key, first, last)
        & month.between(1, 12)
        & day.between(1, month_days)
    )


def calendar_day(
    key: ColumnOrName, first: date = FIRST_DAY, last: date = LAST_DAY
) -> Column:
    """Convert a yyyymmdd key to a date, or null if it is invalid or outside the calendar."""
    day = make_date(key_year(key), key_month(key) % 100, as_column(key) % 100)
    return when(is_calendar_key(key, first, last), day)


def key_year(key: ColumnOrName) -> Column:
    """Extract the yyyy part of a date key without validating it."""
    return (as_column(key) / 10000).cast("int")


def key_month(key: ColumnOrName) -> Column:
    """Extract the yyyymm part of a date key without validating it."""
    return (as_column(key) / 100).cast("int")


def month_key_to_date(month_key: ColumnOrName) -> Column:
    """Convert a valid yyyymm key to the first day of that month."""
    month_key = as_column(month_key)
    return make_date((month_key / 100).cast("int"), month_key % 100, lit(1))


def month_partition(key: ColumnOrName) -> Column:
    """Return a date key's partition. Null and out-of-range keys share one to bound the count."""
    return when(in_calendar_range(key), key_month(key)).otherwise(UNDATED_PARTITION)


def month_partitions(first_day: date, last_day: date) -> frozenset[int]:
    """Return all partitions that can contain keys in a date range, including invalid keys."""
    min_key = date_to_key(max(first_day, FIRST_DAY))
    max_key = date_to_key(min(last_day, LAST_DAY))
    out_of_range = (
        [UNDATED_PARTITION] if first_day < FIRST_DAY or last_day > LAST_DAY else []
    )
    return frozenset([*range(min_key // 100, max_key // 100 + 1), *out_of_range])


def in_partitions(key: ColumnOrName, partitions: Collection[int]) -> Column:
    """Check whether a date key is in the given partitions, with range predicates for pushdown."""
    key, by_year = as_column(key), {}
    for month in sorted(set(partitions) - {UNDATED_PARTITION}):
        by_year.setdefault(month // 100, []).append(month)
    ranges = [
        key.between(months[0] * 100, months[-1] * 100 + 99)
        for months in by_year.values()
    ]
    if UNDATED_PARTITION in partitions:
        ranges.append(key.isNull() | ~in_calendar_range(key))
    return reduce(operator.or_, ranges, lit(False)) & month_partition(key).isin(
        *partitions
    )


def months_apart(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def day_name(day: ColumnOrName) -> Column:
    return _label_at(dayofweek(day), DAY_NAMES)


def month_name(day: ColumnOrName) -> Column:
    return _label_at(F.month(day), MONTH_NAMES)


def quarter_label(day: ColumnOrName) -> Column:
    return _label_at(quarter(day), QUARTER_LABELS)


def week_of_year(day: ColumnOrName) -> Column:
    """Return the week number (1-54). Weeks start on Sunday and 1 January is always in week 1.

    Spark's ``weekofyear`` returns the ISO week, which differs for about 40% of dates.
    """
    jan_1_offset = dayofweek(trunc(day_of(day), "year")) - 1
    return ((dayofyear(day) - 1 + jan_1_offset) / 7).cast("int") + 1


def weekday_number(day: ColumnOrName, period: str, since: date = FIRST_DAY) -> Column:
    """Return the occurrence number of a date's weekday in its ``month``, ``quarter`` or ``year``.

    Dates before ``since`` are excluded, so a period that began earlier is numbered from ``since``.
    """
    start_date = greatest(trunc(day, period), lit(since))
    return (datediff(day, start_date) / 7).cast("int") + 1


def _label_at(position: Column, labels: tuple[str, ...]) -> Column:
    # On a constant array, ``element_at`` returns the last element for a null position in ANSI mode.
    return elt(position, *map(lit, labels))
