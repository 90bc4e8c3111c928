"""Strict parsers for the string fields sent by probes.

Each returns null for invalid input, regardless of the session's ANSI mode and time zone.
Spark's casts alone are too lenient: they accept ``NaN``, ``1d``, ``2024-1-5`` and much more.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    rpad,
    when,
)

from loamflow.functions.columns import as_column

_NUMBER = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_LOCAL_TIME = rf"{_DATE}[T ]{_TIME}{_OFFSET}?"
_DEPTH = r"(?<![0-9])([0-9]{1,3}) ?[cC][mM]"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def numeric_value(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(_matches(text, _NUMBER) & (F.abs(number) < math.inf), number)


def valid_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return when(_matches(text, _DATE), text.try_cast("date"))


def local_day(
    local_time: Column | str, its_instant: Column | str | None = None
) -> Column:
    """Extract the local date from an ISO 8601 timestamp without applying its offset.

    If the result of :func:`instant` is already available, pass it as ``its_instant`` to skip revalidation.
    """
    text = as_column(local_time)
    is_valid = (
        _matches(text, _LOCAL_TIME) if its_instant is None else isnotnull(its_instant)
    )
    return when(is_valid, text.substr(1, 10).try_cast("date"))


def wall_clock(local_time: Column | str) -> Column:
    """Extract the local ``HH:mm:ss`` from an ISO 8601 timestamp, with six fractional digits if nonzero."""
    text = as_column(local_time)
    micros = rpad(regexp_extract(text.substr(20, 7), r"\A\.([0-9]+)", 1), 6, "0")
    time_of_day = concat_ws(".", text.substr(12, 8), nullif(micros, lit("000000")))
    return when(local_day(text).isNotNull(), time_of_day)


def instant(local_time: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset."""
    text = as_column(local_time)
    has_offset = text.endswith("Z") | text.substr(-6, 1).isin("+", "-")
    text_with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(_matches(text, _LOCAL_TIME), text_with_offset.try_cast("timestamp"))


def depth_cm(probe_measure: Column | str) -> Column:
    """Extract the depth in cm from a label such as ``ch2 moisture 30 cm`` or ``MOISTURE (10CM)``."""
    return nullif(regexp_extract(probe_measure, _DEPTH, 1), lit("")).cast("int")
