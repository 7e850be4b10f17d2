"""Calendar arithmetic on dates and timestamps without time zone (``timestamp_ntz``).

Built-ins such as ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift times around daylight saving transitions. These functions do not.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    dayofweek,
    dayofyear,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    trunc,
    unix_date,
    year,
)

from ordermill.functions.numbers import integer_divide

_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def elapsed(time: Column) -> Column:
    """Return the interval since 0001-01-01. Intervals subtract like timestamps, but much faster."""
    return time - lit("0001-01-01").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(whole_seconds_between(start, end), lit(60))


def minute_component(minutes: Column) -> Column:
    """Return the signed minute component of a duration: 75 gives 15 and -75 gives -15."""
    return minutes % 60


def add_minutes(time: Column, minutes: Column | int) -> Column:
    """Return the timestamp ``minutes`` after ``time``."""
    return time + make_dt_interval(mins=lit(minutes))


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def slot_number(time: Column, minutes: int) -> Column:
    """Return the bucket index of ``time``, using buckets of ``minutes`` starting at the epoch."""
    return floor(whole_seconds_between(start_of_day(_EPOCH), time) / (60 * minutes))


def period_number(time: Column, days: int) -> Column:
    """Return the bucket index of ``time``, using buckets of ``days`` starting at the epoch."""
    return floor(unix_date(time.cast("date")) / days)


def weekday_from_sunday(time: Column) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(time) - 1


def week_from_new_year(day: Column) -> Column:
    """Return the week number, ``'01'`` to ``'53'``, counting seven-day weeks from 1 January."""
    return lpad(ceil(dayofyear(day) / 7).cast("string"), 2, "0")


def month_start(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
