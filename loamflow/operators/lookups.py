"""The eight lookup queries that return the latest rows from the sensor table.

Parameters are compared as literals and never interpolated into SQL. Date predicates prune the
table's daily partitions, other predicates are pushed down to the Parquet reader, and each task
keeps only its local top N rows. Date ranges are inclusive.
"""

import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
)

from loamflow.functions.agronomy import GREEK_MU, KNOWN_UNITS, MICRO_SIGN, has_unit_in

PAGE_SIZE = 30

Day = datetime.date | str


def newest_first() -> list[Column]:
    """Return the sort order for all lookups. It is a total ordering, so results are deterministic."""
    return [
        desc_nulls_last("date"),
        desc_nulls_last("local_time"),
        asc_nulls_last("id"),
        asc("message_id"),
    ]


def latest_by_site(table: DataFrame, site_id: str, n: int = PAGE_SIZE) -> DataFrame:
    """Return the latest rows for a site."""
    return _get_latest_rows(table, n, site_id)


def latest_by_probe(
    table: DataFrame, site_id: str, probe_id: str, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest rows for a probe at a site."""
    return _get_latest_rows(table, n, site_id, _probe_filter(probe_id))


def site_on_date(
    table: DataFrame, site_id: str, day: Day, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest rows for a site on a given date."""
    return _get_latest_rows(table, n, site_id, _date_range_filter(day, day))


def site_between_dates(
    table: DataFrame, site_id: str, start: Day, end: Day, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest rows for a site in a date range."""
    return _get_latest_rows(table, n, site_id, _date_range_filter(start, end))


def probe_on_date(
    table: DataFrame, site_id: str, probe_id: str, day: Day, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest rows for a probe on a given date."""
    return _get_latest_rows(
        table, n, site_id, _probe_filter(probe_id), _date_range_filter(day, day)
    )


def probe_between_dates(
    table: DataFrame,
    site_id: str,
    probe_id: str,
    start: Day,
    end: Day,
    n: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest rows for a probe in a date range."""
    return _get_latest_rows(
        table, n, site_id, _probe_filter(probe_id), _date_range_filter(start, end)
    )


def probe_unit_on_date(
    table: DataFrame,
    site_id: str,
    probe_id: str,
    day: Day,
    unit: str,
    n: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest rows for a probe and unit on a given date. Raises ``ValueError`` for an unknown unit."""
    return _get_latest_rows(
        table,
        n,
        site_id,
        _probe_filter(probe_id),
        _unit_filter(unit),
        _date_range_filter(day, day),
    )


def probe_unit_between_dates(
    table: DataFrame,
    site_id: str,
    probe_id: str,
    unit: str,
    start: Day,
    end: Day,
    n: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest rows for a probe and unit in a date range. Raises ``ValueError`` for an unknown unit."""
    return _get_latest_rows(
        table,
        n,
        site_id,
        _probe_filter(probe_id),
        _unit_filter(unit),
        _date_range_filter(start, end),
    )


def _get_latest_rows(
    table: DataFrame, n: int, site_id: str, *conditions: Column
) -> DataFrame:
    order_by = newest_first()
    page = (
        table.filter(reduce(and_, conditions, col("site_id") == site_id))
        .orderBy(*order_by)
        .limit(n)
    )
    return page.select(
        row_number()
        .over(Window.partitionBy("site_id").orderBy(*order_by))
        .alias("row_rank"),
        "*",
    )


def _probe_filter(probe_id: str) -> Column:
    return col("probe_id") == probe_id


def _date_range_filter(start: Day, end: Day) -> Column:
    start_iso, end_iso = (
        datetime.date.fromisoformat(str(day)).isoformat() for day in (start, end)
    )
    return col("date").between(lit(start_iso).cast("date"), lit(end_iso).cast("date"))


def _unit_filter(unit: str) -> Column:
    if unit.replace(GREEK_MU, MICRO_SIGN) not in KNOWN_UNITS:
        raise ValueError(
            f"Unknown unit {unit!r}; choose one of {', '.join(KNOWN_UNITS)}"
        )
    return has_unit_in(unit)
