"""Detect gradual calibration drift in moisture sensors, relative to other sensors and the weather.

Each sensor's daily medians are regressed on weather-based wetness indices and the network baseline,
or the site baseline where that is much more precise. A linear trend that these do not explain is
drift, unless the site's other sensors share it, so site-wide drying does not flag any of them.
Drifting sensors would bias the network baseline, so a first pass identifies them and a second pass
excludes them from it.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    when,
)

from loamflow.operators.daily_series import collect_series_arrays, map_series
from loamflow.operators.joins import join_skewed
from loamflow.operators.ranking import compute_group_medians
from loamflow.operators.readings import filter_plausible_moisture
from loamflow.operators.weather import attach_weather
from loamflow.schemas import SENSOR
from loamflow.sources.scratch import materialize

# At least three sensors are needed for a majority to identify an outlier.
MIN_SITE_SENSORS = 3

# Decay time constants: weather effects last for days in shallow soil and for weeks in deep soil.
MEMORY_DAYS = {"quick_wetness": 4, "slow_wetness": 12}

# Probe resolution (%VWC). A smaller residual scale is not meaningful.
MIN_RESIDUAL_SCALE = 0.05

# The site baseline includes the sensor itself, so it is preferred only if it is this many times as precise.
SITE_ADVANTAGE = 3

STABLE = "stable"
DRIFTING = "drifting"
TOO_SHORT = "too_short"


class _Fit(NamedTuple):
    slope: float
    standard_error: float
    scatter: float


def _compute_wetness_indices(weather: DataFrame) -> DataFrame:
    """Compute exponentially weighted moving averages of rain minus ET0 for each date."""
    age = explode(sequence(lit(0), lit(4 * max(MEMORY_DAYS.values()))))
    ewma_exprs = (
        expr(f"sum(surplus * exp(-age / {days})) / sum(exp(-age / {days})) AS {name}")
        for name, days in MEMORY_DAYS.items()
    )
    daily_surplus = weather.selectExpr("date", "rain - et0 AS surplus").dropna()
    return (
        daily_surplus.withColumn("age", age)
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*ewma_exprs)
    )


def _with_network_baseline(daily: DataFrame, reference: DataFrame) -> DataFrame:
    """Add the ``network`` baseline: the daily mean deviation of the ``reference`` sensors from their own means.

    Each sensor is mean-centered first, so the baseline does not jump when a wetter or drier sensor
    starts or stops reporting.
    """
    # Small enough to broadcast: one row per date.
    baseline = broadcast(
        reference.groupBy("date").agg(expr("avg(moisture - level) AS network"))
    )
    return daily.join(baseline, "date", "left").fillna({"network": 0.0})


def _with_site_baseline(daily: DataFrame) -> DataFrame:
    """Add the ``site`` baseline: the site's median centered moisture, on days when enough sensors reported."""
    sensor_offset = expr("avg(moisture - network)").over(Window.partitionBy(*SENSOR))
    centered = materialize(daily.withColumn("value", col("moisture") - sensor_offset))
    site_medians = compute_group_medians(centered, ["site_id", "date"]).filter(
        col("n_values") >= MIN_SITE_SENSORS
    )
    return join_skewed(
        centered, site_medians.withColumnRenamed("median", "site"), ["site_id", "date"]
    )


def _fit_robust_trend(
    days: np.ndarray, moisture: np.ndarray, baseline: np.ndarray, *wetness: np.ndarray
) -> _Fit:
    """Fit a trend by iteratively reweighted least squares, using Cauchy weights to downweight outliers."""
    # Including the baseline's first difference accounts for deep sensors lagging behind the others.
    regressors = np.column_stack(
        [
            days,
            np.ones(len(days)),
            baseline,
            np.diff(baseline, prepend=baseline[0]),
            *wetness,
        ]
    )
    weights = np.ones(len(days))
    for _ in range(6):
        pseudoinverse = np.linalg.pinv(regressors * weights[:, None], rcond=1e-10)
        coefficients = pseudoinverse @ (moisture * weights)
        residuals = moisture - regressors @ coefficients
        # 1.4826 converts a median absolute deviation to a standard deviation; 2.385 is the usual Cauchy constant.
        scale = max(1.4826 * np.median(np.abs(residuals)), MIN_RESIDUAL_SCALE)
        weights = 1 / np.hypot(1, residuals / (2.385 * scale))
    # Soil moisture is autocorrelated across days, which reduces the effective sample size.
    residuals *= weights
    autocorr = np.clip(
        residuals[1:]
        @ residuals[:-1]
        / max(residuals @ residuals, MIN_RESIDUAL_SCALE**2),
        0,
        0.95,
    )
    return _Fit(
        coefficients[0],
        scale
        * np.linalg.norm(pseudoinverse[0])
        * np.sqrt((1 + autocorr) / (1 - autocorr)),
        scale,
    )


def _fit_drift(days, moisture, site, network, *wetness) -> tuple:
    """Return one sensor's slope against the network, the selected baseline's name, and the fit against it."""
    wetness = np.nan_to_num(wetness)
    has_site = ~np.isnan(site)
    network_fit = _fit_robust_trend(days, moisture, network, *wetness)
    if has_site.mean() >= 0.5:
        site_fit = _fit_robust_trend(
            days[has_site], moisture[has_site], site[has_site], *wetness[:, has_site]
        )
        if SITE_ADVANTAGE * site_fit.standard_error < network_fit.standard_error:
            return network_fit.slope, "site", *site_fit
    return network_fit.slope, "network", *network_fit


def _fit_relative_trends(daily: DataFrame, min_days: int) -> DataFrame:
    """Fit each sensor's trend and subtract the trend shared by the network or three quarters of its site."""
    input_cols = ["moisture", "site", "network", *MEMORY_DAYS]
    series = collect_series_arrays(
        daily.withColumn("day", struct(*input_cols)), SENSOR, "day"
    ).withColumn("n_days", size("days"))
    fitted = map_series(
        series,
        lambda days, *values: (
            _fit_drift(days, *values) if len(days) >= min_days else (None,) * 5
        ),
        ["days", *(f"values.{name}" for name in input_cols)],
        "trend double, basis string, drift_per_day double, standard_error double, scatter double",
    )
    fitted = materialize(fitted.drop("days", "values"))

    def aggregate_or_zero(agg_expr: str) -> Column:
        return expr(f"if(count(trend) >= {MIN_SITE_SENSORS}, {agg_expr}, 0)")

    median_trend = fitted.agg(
        aggregate_or_zero("percentile_approx(trend, 0.5)")
    ).first()[0]
    site_trend_expr = " - ".join(
        f"greatest(percentile_approx({sign}(trend - {median_trend!r}D), 0.25), 0)"
        for sign in "+-"
    )
    site_trends = fitted.groupBy("site_id").agg(
        (median_trend + aggregate_or_zero(site_trend_expr)).alias("shared")
    )
    return (
        join_skewed(fitted, site_trends, ["site_id"])
        .withColumn(
            "drift_per_day", expr("drift_per_day - if(basis = 'site', 0, shared)")
        )
        .withColumn(
            "total_drift", col("drift_per_day") * datediff("last_day", "first_day")
        )
        .drop("trend", "shared")
    )


def sensor_drift(
    readings: DataFrame,
    weather: DataFrame,
    min_days: int = 28,
    min_drift: float = 4.0,
    min_t_stat: float = 2.5,
) -> DataFrame:
    """Return each moisture sensor's drift and ``status``. Estimates are null with fewer than ``min_days`` days.

    ``is_drifting`` is true if ``total_drift`` between the sensor's first and last day is at least
    ``min_drift`` points in magnitude and ``drift_per_day`` is at least ``min_t_stat`` standard errors from 0.
    ``correction`` is then the offset to add to readings on the last day; the offset on the first day is 0.
    """
    medians = compute_group_medians(
        filter_plausible_moisture(readings, SENSOR, "date"), [*SENSOR, "date"]
    )
    sensor_mean = avg("median").over(Window.partitionBy(*SENSOR)).alias("level")
    daily = medians.select(
        *SENSOR, "date", col("median").alias("moisture"), sensor_mean
    )
    daily = materialize(attach_weather(daily, _compute_wetness_indices(weather)))
    is_significant = F.abs("drift_per_day") >= min_t_stat * col("standard_error")
    is_drifting = is_significant & (F.abs("total_drift") >= min_drift)

    first_fit = _fit_relative_trends(
        _with_network_baseline(daily, daily).withColumn("site", lit(float("nan"))),
        min_days,
    )
    non_drifting = daily.join(first_fit.filter(is_drifting), list(SENSOR), "left_anti")
    return _fit_relative_trends(
        _with_site_baseline(_with_network_baseline(daily, non_drifting)), min_days
    ).withColumns(
        {
            "status": when(is_drifting, DRIFTING)
            .when(~is_drifting, STABLE)
            .otherwise(TOO_SHORT),
            "is_drifting": is_drifting,
            "correction": when(is_drifting, -col("total_drift")).when(
                ~is_drifting, 0.0
            ),
        }
    )
