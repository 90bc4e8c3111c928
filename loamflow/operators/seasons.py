"""Seasonal weather analyses per site: running totals, moisture response to rain, and water balance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    date_add,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from loamflow.functions.agronomy import (
    ADEQUATE_ABOVE,
    BASE_TEMPERATURE,
    DRY_BELOW,
    FIELD_CAPACITY,
    degree_days,
)
from loamflow.functions.columns import alias_columns
from loamflow.operators.daily_series import (
    collect_series_arrays,
    date_window,
    fill_calendar,
    map_series,
)
from loamflow.operators.ranking import compute_group_medians
from loamflow.operators.readings import (
    aggregate_daily_moisture,
    filter_plausible_moisture,
    filter_usable_readings,
)
from loamflow.operators.weather import attach_weather
from loamflow.schemas import SITE

# A series with a smaller range than this is treated as constant, so its correlation is undefined.
MIN_SPAN = 1e-9


def _observed_days(readings: DataFrame) -> DataFrame:
    return (
        filter_usable_readings(readings, SITE, "date")
        .select("site_id", "date")
        .distinct()
    )


def running_weather_totals(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute running totals of ET0 and rain over the distinct dates on which each site reported."""
    running_window = date_window(SITE)
    totals = alias_columns(
        running_et0=F.sum("et0").over(running_window),
        running_rain=F.sum("rain").over(running_window),
    )
    return attach_weather(_observed_days(readings), weather).select(
        "site_id", "date", "et0", "rain", *totals
    )


def accumulated_degree_days(
    readings: DataFrame, weather: DataFrame, base_temperature: float = BASE_TEMPERATURE
) -> DataFrame:
    """Accumulate degree days over every date of a site's season; cold days and missing temperatures add zero."""
    running_window = date_window(SITE)
    season = attach_weather(fill_calendar(_observed_days(readings), SITE), weather)
    return season.withColumn(
        "gdd", degree_days("temperature", base_temperature)
    ).select(
        "site_id",
        "date",
        expr("days_since = 0").alias("has_readings"),
        "gdd",
        expr("sum(greatest(gdd, 0))").over(running_window).alias("accumulated_gdd"),
        expr("count_if(gdd IS NULL)")
        .over(running_window)
        .cast("int")
        .alias("n_unknown_days"),
    )


def moisture_weather_correlation(
    readings: DataFrame, weather: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Correlate each site's daily moisture change with each weather variable at lags of 0 to ``max_lag`` days."""
    previous_day_moisture = F.max("moisture_mean").over(
        date_window(SITE).rangeBetween(-1, -1)
    )
    changes = aggregate_daily_moisture(readings).withColumn(
        "change", col("moisture_mean") - previous_day_moisture
    )
    lagged_weather = (
        weather.unpivot("date", ["rain", "et0", "temperature"], "variable", "cause")
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("date", date_add("date", "lag_days"))
    )
    both_vary = (
        expr("least(max(cause) - min(cause), max(change) - min(change))") >= MIN_SPAN
    )
    covariance = when((count("*") >= 3) & both_vary, covar_pop("cause", "change"))
    return (
        changes.join(lagged_weather, "date")
        .filter("change IS NOT NULL AND cause IS NOT NULL")
        .groupBy("site_id", "variable", "lag_days")
        .agg(
            count("*").alias("n_pairs"),
            try_divide(covariance, stddev_pop("cause") * stddev_pop("change")).alias(
                "correlation"
            ),
            try_divide(covariance, var_pop("cause")).alias("slope"),
        )
    )


def estimate_field_capacity(
    readings: DataFrame,
    weather: DataFrame,
    heavy_rain_mm: float = 10,
    dry_mm: float = 1,
    drainage_days: int = 2,
) -> DataFrame:
    """Estimate each site's field capacity from its readings, to replace the default of 100 in its settings.

    Field capacity is the moisture that saturated soil retains after draining. It is measured as the
    site's median moisture ``drainage_days`` after each heavy rain, provided the days since are known
    to have been dry. Rain may not saturate dry soil, so the highest of these medians is used.
    """
    dates_before_dry_days = weather.filter(col("rain") < dry_mm).select(
        expr(
            f"explode(transform(sequence(1, {drainage_days:d}), back -> date_sub(date, back)))"
        ).alias("date")
    )
    dates_before_dry_spells = (
        dates_before_dry_days.groupBy("date")
        .count()
        .filter(col("count") == drainage_days)
    )
    heavy_rain_days = weather.filter(col("rain") >= heavy_rain_mm).join(
        dates_before_dry_spells, "date", "left_semi"
    )
    drained_dates = heavy_rain_days.select(
        date_add("date", drainage_days).alias("date")
    )

    medians = compute_group_medians(
        filter_plausible_moisture(readings, SITE, "date").join(drained_dates, "date"),
        ["site_id", "date"],
    )
    return medians.groupBy("site_id").agg(
        F.max("median").alias("field_capacity"),
        max_by("date", struct("median", "date")).alias("measured_on"),
        F.min("median").alias("lowest_level"),
        count("*").alias("n_soakings"),
    )


def soil_water_balance(
    readings: DataFrame,
    weather: DataFrame,
    dry_below: float = DRY_BELOW,
    refill_to: float = ADEQUATE_ABOVE,
    capacity: float = FIELD_CAPACITY,
) -> DataFrame:
    """Simulate the irrigation needed to keep each site's top 100 mm of soil from drying out.

    In that layer, one millimetre of water equals one percentage point of moisture. Storage starts at
    the first day's highest reading, gains rain, loses ET0, and is reset to ``refill_to`` whenever it
    drops below ``dry_below``.
    """

    def simulate_balance(
        initial_storage: float, net_inflows: np.ndarray
    ) -> tuple[list[float], list[float]]:
        storage, irrigation = [initial_storage], [0.0]
        for net_inflow in net_inflows[1:].tolist():
            level = min(round(storage[-1] + net_inflow, 6), capacity)
            storage.append(refill_to if level < dry_below else level)
            irrigation.append(storage[-1] - level)
        return storage, irrigation

    site_calendar = (
        aggregate_daily_moisture(readings)
        .groupBy("site_id")
        .agg(
            *alias_columns(
                first=F.min("date"),
                last=F.max("date"),
                start=min_by("moisture_max", "date"),
            )
        )
        .withColumn("day", expr("explode(sequence(0, datediff(last, first)))"))
        .withColumn("date", date_add("first", "day"))
    )
    daily_inflows = attach_weather(site_calendar, weather).withColumn(
        "gain", expr("coalesce(rain, 0) - coalesce(et0, 0)")
    )
    series = collect_series_arrays(daily_inflows, ["site_id", "start"], "gain")
    return (
        map_series(
            series,
            simulate_balance,
            ["start", "values"],
            "storage_mm array<double>, irrigation_mm array<double>",
        )
        .selectExpr(
            "site_id",
            "first_day",
            "posexplode(arrays_zip(storage_mm, irrigation_mm)) AS (day, water)",
        )
        .selectExpr("site_id", "date_add(first_day, day) AS date", "water.*")
        .withColumn(
            "total_irrigation_mm", F.sum("irrigation_mm").over(date_window(SITE))
        )
    )
