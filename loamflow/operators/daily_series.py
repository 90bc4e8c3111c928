"""Daily time series with one row per key and date.

Series length is bounded by the date range, regardless of the number of readings per day, so an
entire series safely fits in one window partition or array.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    date_add,
    datediff,
    expr,
    lead,
    lit,
    pandas_udf,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from loamflow.functions.columns import with_computed_columns
from loamflow.operators.readings import aggregate_daily_moisture
from loamflow.schemas import SENSOR


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. ``rangeBetween`` offsets are calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("date"))


def fill_calendar(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing dates within each series, up to its last date.

    ``days_since`` is 0 on the original row, and ``days_missing`` is the length of the gap after it.
    """
    next_date = lead("date").over(date_window(keys))
    return (
        daily.withColumn(
            "days_missing", coalesce(datediff(next_date, "date") - 1, lit(0))
        )
        .withColumn("days_since", expr("explode(sequence(0, days_missing))"))
        .withColumn("date", date_add("date", "days_since"))
    )


def fill_daily_moisture(readings: DataFrame, keys: Sequence[str] = SENSOR) -> DataFrame:
    """Return a gap-free daily series of mean moisture, linearly interpolating missing days."""
    daily = aggregate_daily_moisture(readings, keys).withColumn(
        "next_mean", lead("moisture_mean").over(date_window(keys))
    )
    interpolation_sql = (
        "moisture_mean + (next_mean - moisture_mean) * days_since / (days_missing + 1)"
    )
    return fill_calendar(daily, keys).selectExpr(
        *keys,
        "date",
        "if(days_since = 0, n_readings, 0) AS n_readings",
        f"if(days_since = 0, moisture_mean, {interpolation_sql}) AS moisture",
        "if(days_since = 0, 0, days_missing) AS gap_days",
    )


def collect_series_arrays(
    daily: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Collect each series into one row: ``first_day``, ``last_day``, ``values`` and their zero-based offsets in ``days``."""
    points = sort_array(collect_list(struct("date", value_column)))
    return (
        daily.groupBy(*keys)
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            points.alias("points"),
        )
        .selectExpr(
            "* EXCEPT (points)",
            "transform(points, point -> datediff(point.date, first_day)) AS days",
            f"points.{value_column} AS values",
        )
    )


def map_series(
    series: DataFrame,
    func: Callable[..., tuple],
    input_columns: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each series in Arrow batches, for recurrences that window functions cannot express.

    ``func`` takes the ``input_columns`` of one row and returns a tuple matching the DDL string
    ``output_schema``. Output columns replace existing columns of the same name.
    """
    schema = StructType.fromDDL(output_schema)

    def process_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([func(*row) for row in zip(*columns)], columns=schema.names)

    computed = with_computed_columns(
        series, _result=pandas_udf(process_batch, schema)(*input_columns)
    )
    return computed.select(
        *(name for name in series.columns if name not in schema.names), "_result.*"
    )
