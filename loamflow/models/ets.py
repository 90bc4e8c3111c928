"""ETS(A,A,A): exponential smoothing with additive error, trend and seasonality, one model per site.

See Hyndman, Koehler, Snyder and Grose (2002). Each model is fitted to a site's daily mean moisture,
with missing days linearly interpolated. Spark computes the daily aggregates; only the
recurrence itself runs in NumPy.

Each model is stored as one row: ``alpha``, ``beta`` and ``gamma``, the ``sse`` over ``n_days``, and the
``level``, ``trend`` and ``season`` as of ``last_day``. The first seasonal term applies to the following day.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sqrt,
    when,
)

from loamflow.functions.agronomy import DRY_BELOW
from loamflow.functions.columns import alias_columns
from loamflow.operators.daily_series import collect_series_arrays, map_series
from loamflow.operators.readings import aggregate_daily_moisture
from loamflow.schemas import SITE


class Smoothing(NamedTuple):
    """Smoothing parameters for the level, trend and seasonal components."""

    alpha: float
    beta: float
    gamma: float


class _State(NamedTuple):
    """Model state between daily steps. Each scalar may also be an array, to vectorize across models."""

    level: float
    trend: float
    season: tuple[float, ...]
    sse: float = 0.0


DEFAULT_SMOOTHING = Smoothing(alpha=0.5, beta=0.01, gamma=0.1)

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BETAS = GAMMAS = (0.0, 0.01, 0.05, 0.1, 0.2)

# z-score for a two-sided 95% prediction interval.
Z_95 = 1.96

_STATE_COLUMNS = "sse double, level double, trend double, season array<double>"
MODEL_COLUMNS = (
    "site_id",
    "last_day",
    "n_days",
    *Smoothing._fields,
    "sse",
    "level",
    "trend",
    "season",
)


def _interpolate_missing_days(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.interp(np.arange(days[-1] + 1), days, values)


def _initial_state(series: np.ndarray, period: int) -> _State:
    level = series[:period].mean()
    trend = (series[period : 2 * period].mean() - level) / period
    return _State(level, trend, tuple(series[:period] - level))


def _smooth(
    state: _State, series: np.ndarray, smoothing: Smoothing
) -> Iterator[_State]:
    """Yield the state after each day. NaN values advance the state with zero error."""
    alpha, beta, gamma = smoothing
    for actual, is_observed in zip(series.tolist(), ~np.isnan(series)):
        level, trend, (term, *remaining_terms), sse = state
        error = actual - (level + trend + term) if is_observed else 0.0
        season = (*remaining_terms, term + gamma * error)
        state = _State(
            level + trend + alpha * error,
            trend + beta * error,
            season,
            sse + error * error,
        )
        yield state


def _final_state(state: _State, series: np.ndarray, smoothing: Smoothing) -> _State:
    for state in _smooth(state, series, smoothing):
        pass
    return state


def _site_series(readings: DataFrame, period: int) -> DataFrame:
    """Return the daily series of sites that span the two seasonal periods needed to initialize a model."""
    if period < 1:
        raise ValueError(f"A season lasts at least one day, not {period}")
    series = collect_series_arrays(
        aggregate_daily_moisture(readings), SITE, "moisture_mean"
    )
    return series.withColumn("n_days", datediff("last_day", "first_day") + 1).filter(
        col("n_days") >= 2 * period
    )


def ets_fit(
    readings: DataFrame, period: int = 7, smoothing: Smoothing | None = None
) -> DataFrame:
    """Fit one model per site. If ``smoothing`` is omitted, grid search for the parameters with the lowest SSE."""
    grid = np.array(
        [smoothing] if smoothing else list(itertools.product(ALPHAS, BETAS, GAMMAS)),
        dtype=float,
    )
    if grid.min() < 0 or grid.max() > 1:
        raise ValueError(f"Smoothing parameters lie from 0 to 1, unlike {smoothing}")

    def fit(days: np.ndarray, values: np.ndarray) -> tuple:
        series = _interpolate_missing_days(days, values)
        # Some parameter combinations are unstable and overflow on long series; their SSE ranks them last.
        with np.errstate(over="ignore", invalid="ignore"):
            level, trend, season, sse = _final_state(
                _initial_state(series, period), series, Smoothing(*grid.T)
            )
        best = np.nan_to_num(sse, nan=np.inf).argmin()
        return (
            *grid[best],
            sse[best],
            level[best],
            trend[best],
            [term[best] for term in season],
        )

    output_schema = f"alpha double, beta double, gamma double, {_STATE_COLUMNS}"
    return map_series(
        _site_series(readings, period), fit, ["days", "values"], output_schema
    ).select(*MODEL_COLUMNS)


def ets_update(models: DataFrame, readings: DataFrame) -> DataFrame:
    """Incrementally update each model with the ``readings`` after its ``last_day``, and add ``n_new_days``.

    Readings on or before ``last_day`` are ignored, so the update is idempotent.
    """

    def update_state(
        day_offsets, values, alpha, beta, gamma, sse, level, trend, season
    ) -> tuple:
        state = _State(level, trend, tuple(season), sse)
        if day_offsets is not None:
            series = np.full(day_offsets[-1], np.nan)
            series[day_offsets - 1] = values
            state = _final_state(state, series, Smoothing(alpha, beta, gamma))
        return state.sse, state.level, state.trend, list(state.season)

    new_days = (
        aggregate_daily_moisture(readings)
        .join(models.select("site_id", "last_day"), "site_id")
        .filter("date > last_day")
    )
    series = collect_series_arrays(new_days, SITE, "moisture_mean").withColumnRenamed(
        "last_day", "new_last_day"
    )
    day_offsets = expr("transform(days, day -> day + datediff(first_day, last_day))")
    models_with_series = models.join(series, "site_id", "left").withColumn(
        "ahead", day_offsets
    )

    input_columns = [
        "ahead",
        "values",
        *Smoothing._fields,
        "sse",
        "level",
        "trend",
        "season",
    ]
    progress_columns = {
        "n_days": expr("n_days + coalesce(datediff(new_last_day, last_day), 0)"),
        "last_day": coalesce("new_last_day", "last_day"),
        "n_new_days": expr("coalesce(array_size(days), 0)"),
    }
    updated_models = map_series(
        models_with_series, update_state, input_columns, _STATE_COLUMNS
    )
    return updated_models.withColumns(progress_columns).select(
        *MODEL_COLUMNS, "n_new_days"
    )


def _with_forecasts(models: DataFrame, horizon: int) -> DataFrame:
    if horizon < 1:
        raise ValueError(f"A forecast reaches at least one day ahead, not {horizon}")
    return models.withColumn(
        "horizon", explode(sequence(lit(1), lit(horizon)))
    ).selectExpr(
        "*",
        "date_add(last_day, horizon) AS date",
        "level + horizon * trend + season[pmod(horizon - 1, size(season))] AS forecast",
    )


def ets_forecast(models: DataFrame, horizon: int = 7) -> DataFrame:
    """Return each model's forecast for the next ``horizon`` days. Values are not clamped to any range."""
    return _with_forecasts(models, horizon).select(
        "site_id", "horizon", "date", "forecast"
    )


def with_next_forecast(models: DataFrame) -> DataFrame:
    """Add each model's one-day-ahead forecast as ``next_forecast``."""
    return (
        _with_forecasts(models, 1)
        .withColumnRenamed("forecast", "next_forecast")
        .drop("horizon", "date")
    )


def irrigation_outlook(
    models: DataFrame, horizon: int = 7, dry_threshold: float = DRY_BELOW
) -> DataFrame:
    """Return the first dates each site's forecast and its lower 95% prediction bound fall below ``dry_threshold``."""
    # An error at lag j propagates through the level, the trend and, at multiples of the period, the seasonal term.
    variance_factor = """aggregate(slice(sequence(1, horizon), 1, horizon - 1), 1D, (total, j) ->
        total + pow(alpha + j * beta + if(pmod(j, size(season)) = 0, gamma, 0), 2))"""
    return (
        _with_forecasts(models.withColumn("sigma", expr("sqrt(sse / n_days)")), horizon)
        .withColumn(
            "bound", col("forecast") - Z_95 * col("sigma") * sqrt(expr(variance_factor))
        )
        .groupBy("site_id", "last_day", "sigma")
        .agg(
            *alias_columns(
                lowest_forecast=F.min("forecast"),
                lowest_bound=F.min("bound"),
                first_dry_date=F.min(
                    when(col("forecast") < dry_threshold, col("date"))
                ),
                first_risk_date=F.min(when(col("bound") < dry_threshold, col("date"))),
            )
        )
    )


def ets_backtest(
    readings: DataFrame,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    period: int = 7,
    horizon: int = 7,
) -> DataFrame:
    """Run a rolling-origin backtest and compare its errors with a naive last-value baseline.

    Only days with readings are used as origins or targets, and origins start after the two seasonal
    periods used for initialization, which avoids look-ahead bias.
    """

    def compute_errors(days: np.ndarray, values: np.ndarray) -> tuple[list, list, list]:
        series = _interpolate_missing_days(days, values)
        observed = dict(zip(days.tolist(), values.tolist()))
        horizons, model_errors, naive_errors = [], [], []
        for origin, state in enumerate(
            _smooth(_initial_state(series, period), series, smoothing)
        ):
            if origin + 1 < 2 * period or origin not in observed:
                continue
            for step in range(1, horizon + 1):
                if (actual := observed.get(origin + step)) is not None:
                    horizons.append(step)
                    model_errors.append(
                        state.level
                        + step * state.trend
                        + state.season[(step - 1) % period]
                        - actual
                    )
                    naive_errors.append(observed[origin] - actual)
        return horizons, model_errors, naive_errors

    output_schema = "horizon array<int>, error array<double>, naive_error array<double>"
    return (
        map_series(
            _site_series(readings, period),
            compute_errors,
            ["days", "values"],
            output_schema,
        )
        .select("site_id", inline(arrays_zip("horizon", "error", "naive_error")))
        .groupBy("site_id", "horizon")
        .agg(
            *alias_columns(
                n_forecasts=count("*"),
                mae=avg(F.abs("error")),
                rmse=sqrt(avg(F.pow("error", 2))),
                naive_mae=avg(F.abs("naive_error")),
            )
        )
    )
