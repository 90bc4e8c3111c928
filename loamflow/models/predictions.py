"""Spark ML models trained across all sites to predict next-day moisture and the probability of dry soil.

Features come from trailing windows over daily series. Both models are linear in features that
encode the soil physics, so training takes few passes over the examples.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, weekday

from loamflow.functions.agronomy import DRY_BELOW, PLAUSIBLE_MOISTURE
from loamflow.operators.daily_series import date_window
from loamflow.operators.readings import aggregate_daily_moisture
from loamflow.operators.weather import attach_weather
from loamflow.schemas import SENSOR, SITE

# Typical daily rain and evapotranspiration (mm), used to impute missing weather.
USUAL_RAIN, USUAL_ET0 = 1.5, 4.0

# Spark updates an expanding window frame incrementally, but recomputes a sliding frame for every row.
UNBOUNDED_PRECEDING = Window.unboundedPreceding


def _with_recent_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the day's rain and ET0 and the previous day's rain, filling nulls with defaults."""
    lagged_rain = weather.selectExpr("date_add(date, 1) AS date", "rain AS rain_before")
    joined = attach_weather(
        attach_weather(daily, weather.select("date", "rain", "et0")), lagged_rain
    )
    return joined.fillna(
        {"rain": USUAL_RAIN, "rain_before": USUAL_RAIN, "et0": USUAL_ET0}
    )


def _with_rolling_aggregates(
    daily: DataFrame, keys: tuple[str, ...], frames: Mapping[str, tuple[str, int, int]]
) -> DataFrame:
    """Add rolling aggregates. ``frames`` maps each column name to (SQL, start, end), with offsets in calendar days."""
    window = date_window(keys)
    return daily.withColumns(
        {
            name: expr(sql).over(window.rangeBetween(start, end))
            for name, (sql, start, end) in frames.items()
        }
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("features")))


def build_moisture_examples(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build ``previous``, ``actual`` and ``features`` for each site and day whose previous day has readings."""
    history = _with_rolling_aggregates(
        _with_recent_weather(aggregate_daily_moisture(readings), weather),
        SITE,
        {
            "previous": ("max(moisture_mean)", -1, -1),
            "before_previous": ("max(moisture_mean)", -2, -2),
            "week_mean": ("avg(moisture_mean)", -7, -1),
            "month_low": ("min(moisture_mean)", -28, -1),
        },
    ).withColumn("change", expr("moisture_mean - previous"))
    # Site-specific statistics: response to rain, and mean moisture change on rainless days.
    dry_change_sql = "avg(if(rain + rain_before < 1, change, NULL))"
    site_stats = _with_rolling_aggregates(
        history,
        SITE,
        {
            "rain_effect": (
                "sum(change * (rain + rain_before))",
                UNBOUNDED_PRECEDING,
                -1,
            ),
            "rain_seen": ("sum(pow(rain + rain_before, 2))", UNBOUNDED_PRECEDING, -1),
            "dry_change": (dry_change_sql, -28, -1),
        },
    ).withColumn("weekday", weekday("date"))
    site_stats = _with_rolling_aggregates(
        site_stats, (*SITE, "weekday"), {"weekday_change": (dry_change_sql, -56, -1)}
    )

    # Least-squares slope of moisture change on rain, regularized towards 0 until the site has had significant rain.
    rain_response = "coalesce(rain_effect / (rain_seen + 100), 0)"
    features = (
        "rain",
        "rain_before",
        "et0",
        "previous",
        "rain * previous",
        f"rain * {rain_response}",
        f"rain_before * {rain_response}",
        "coalesce(previous - before_previous, 0)",
        "previous - week_mean",
        "previous - month_low",
        "et0 * (previous - month_low)",
        "coalesce(dry_change, 0)",
        "coalesce(weekday_change - dry_change, 0)",
    )
    return site_stats.filter("previous IS NOT NULL").selectExpr(
        "site_id",
        "date",
        "previous",
        "moisture_mean AS actual",
        f"array({', '.join(features)}) AS features",
    )


def fit_moisture_model(examples: DataFrame) -> PipelineModel:
    """Regress the daily moisture change on the features. With no examples, the model predicts no change."""
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    regression = LinearRegression(solver="normal", regParam=0.01)
    return Pipeline(stages=[regression]).fit(
        _vectorize_features(examples).withColumn("label", expr("actual - previous"))
    )


def predict_moisture(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``predicted`` mean moisture, clamped to the plausible range."""
    low, high = PLAUSIBLE_MOISTURE
    return model.transform(_vectorize_features(examples)).selectExpr(
        "* EXCEPT (features, prediction)",
        f"least(greatest(previous + prediction, {low}), {high}) AS predicted",
    )


def build_dryness_examples(
    readings: DataFrame,
    weather: DataFrame,
    dry_threshold: float = DRY_BELOW,
    days_ahead: int = 3,
) -> DataFrame:
    """Build ``features`` and the ``became_dry`` label for each sensor and day that is not already dry.

    ``became_dry`` is null if there are no readings in the next ``days_ahead`` days, as on the latest day.
    """
    history = _with_rolling_aggregates(
        _with_recent_weather(aggregate_daily_moisture(readings, SENSOR), weather),
        SENSOR,
        {
            "coming_low": ("min(moisture_min)", 1, days_ahead),
            "low_yesterday": ("min(moisture_min)", -1, -1),
            "low_a_week_ago": ("min(moisture_min)", -7, -7),
            "low_that_followed": ("min(moisture_min)", -6, min(days_ahead - 7, 0)),
            "week_low": ("min(moisture_min)", -7, 0),
            "season_low": ("min(moisture_mean)", UNBOUNDED_PRECEDING, 0),
            "dry_share": (
                f"avg(int(moisture_min < {dry_threshold}))",
                UNBOUNDED_PRECEDING,
                0,
            ),
        },
    ).withColumn("change", expr("moisture_min - low_yesterday"))
    history = _with_rolling_aggregates(
        history,
        SENSOR,
        {
            "usual_fall": (
                "avg(if(change < 0, least(-change, 5), NULL))",
                UNBOUNDED_PRECEDING,
                0,
            )
        },
    )

    margin = f"(moisture_min - {dry_threshold})"
    features = (
        # Distance to the threshold, in moisture points and in days at the sensor's average drying rate.
        f"ln(1 + {margin})",
        f"ln(1 + {margin} / (coalesce(usual_fall, 1) + 0.1))",
        # Historical lows and dry-day frequency, which reflect how dry the grower lets the soil get.
        f"tanh((week_low - {dry_threshold}) / 3)",
        f"tanh((season_low - {dry_threshold}) / 5)",
        "sqrt(dry_share)",
        # Recent trend, weekly irrigation pattern, and recent rain that is still infiltrating.
        "tanh(coalesce(change, 0) / 2)",
        "tanh(coalesce(low_that_followed - low_a_week_ago, 0) / 3)",
        "ln(1 + abs(rain))",
        "ln(1 + abs(rain_before))",
    )
    return history.filter(col("moisture_min") >= dry_threshold).selectExpr(
        *SENSOR,
        "date",
        "moisture_min",
        f"coming_low < {dry_threshold} AS became_dry",
        f"array({', '.join(features)}) AS features",
    )


def fit_dryness_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labeled examples.

    If there are none, return an empty pipeline, which :func:`predict_dryness` scores as probability 0.5.
    """
    labeled = (
        _vectorize_features(examples)
        .withColumn("label", col("became_dry").cast("double"))
        .dropna(subset="label")
    )
    if labeled.isEmpty():
        return PipelineModel([])
    return Pipeline(
        stages=[LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-5)]
    ).fit(labeled)


def predict_dryness(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``probability`` that the sensor's moisture falls below the dry threshold."""
    probability = vector_to_array(col("probability"))[1] if model.stages else lit(0.5)
    scored = model.transform(_vectorize_features(examples))
    return scored.select(
        *examples.drop("features").columns, probability.alias("probability")
    )
