"""Parse and filter raw string readings into typed inputs for downstream analyses.

These transforms apply to both archive and message readings, and support batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop

from loamflow.functions.agronomy import MOISTURE_UNIT, PLAUSIBLE_MOISTURE, has_unit_in
from loamflow.functions.columns import alias_columns, with_computed_columns
from loamflow.functions.parsing import instant, local_day, numeric_value
from loamflow.schemas import SENSOR, SITE

_TYPED_COLUMNS = {
    "value": (numeric_value, "soil_value"),
    "date": (local_day, "local_time"),
    "reading_at": (instant, "local_time"),
}


def add_typed_columns(readings: DataFrame, *columns: str) -> DataFrame:
    """Add the requested ``columns``: any of ``value``, ``date`` (local date) and ``reading_at`` (timestamp)."""
    if "reading_at" in columns and columns[-1] == "date":
        return with_computed_columns(
            add_typed_columns(readings, *columns[:-1]),
            date=local_day("local_time", "reading_at"),
        )
    parsers = {name: _TYPED_COLUMNS[name] for name in columns}
    return with_computed_columns(
        readings, **{name: parse(raw_col) for name, (parse, raw_col) in parsers.items()}
    )


def ensure_value_column(readings: DataFrame) -> DataFrame:
    """Add the numeric ``value`` column if it is missing."""
    return (
        readings
        if "value" in readings.columns
        else add_typed_columns(readings, "value")
    )


def filter_usable_readings(
    readings: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add the typed ``columns`` and drop readings with a null in any of ``keys`` or ``columns``."""
    return add_typed_columns(readings, *columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, *columns))
    )


def moisture(readings: DataFrame, keys: Sequence[str] = (), *columns: str) -> DataFrame:
    """Return usable moisture readings with their ``value``, including fault codes and spikes."""
    return filter_usable_readings(
        readings.filter(has_unit_in(MOISTURE_UNIT)), keys, "value", *columns
    )


def filter_plausible_moisture(
    readings: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return usable moisture readings whose ``value`` is within the physically possible range."""
    return moisture(readings, keys, *columns).filter(
        col("value").between(*PLAUSIBLE_MOISTURE)
    )


def aggregate_daily_moisture(
    readings: DataFrame, keys: Sequence[str] = SITE
) -> DataFrame:
    """Compute the count, mean, min, max and population variance of plausible moisture per ``keys`` and day."""
    return (
        filter_plausible_moisture(readings, keys, "date")
        .groupBy(*keys, "date")
        .agg(
            *alias_columns(
                n_readings=count("*"),
                moisture_mean=avg("value"),
                moisture_min=F.min("value"),
                moisture_max=F.max("value"),
                moisture_variance=var_pop("value"),
            )
        )
    )


def deduplicate_sensor_points(readings: DataFrame) -> DataFrame:
    """Deduplicate typed readings to one row per sensor and timestamp.

    Keeps the maximum ``value`` and, if the column is present, the earliest ``date``.
    """
    date_aggs = [F.min("date").alias("date")] if "date" in readings.columns else []
    return readings.groupBy(*SENSOR, "reading_at").agg(
        F.max("value").alias("value"), *date_aggs
    )
