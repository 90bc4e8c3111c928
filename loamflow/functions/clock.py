"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional hours."""
    return micros_between(start, end) / float(HOUR)


def period_start(micros: Column, period_micros: int) -> Column:
    """Floor ``micros`` to the start of its epoch-aligned period. Also handles timestamps before 1970."""
    return micros - pmod(micros, lit(period_micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (period_start(unix_micros(timestamp), DAY) / DAY).cast("int")
    )
