"""Forecasting and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from loamflow.jobs import forecasting
from loamflow.models import crops, ets, neighbors, predictions, regimes
from loamflow.plans.dataset import Dataset
from loamflow.sources.scratch import materialize, scratch_path

FIRST_PREDICTED_DAY = "2024-03-01"


def _get_default_models_path(spark: SparkSession, folder: str) -> str:
    models_path = scratch_path(spark, "models")
    forecasting.train_ets(
        Dataset(spark, folder).readings(), models_path, smoothing=ets.DEFAULT_SMOOTHING
    )
    return models_path


def ets_fit(spark: SparkSession, folder: str, period: int = 7) -> DataFrame:
    """Fit and save an ETS model with trend and seasonality for each site's daily mean moisture."""
    return forecasting.train_ets(
        Dataset(spark, folder).readings(), scratch_path(spark, "models"), period
    )


def ets_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Forecast each site's daily mean moisture for ``horizon`` days from its saved model."""
    models_path = _get_default_models_path(spark, folder)
    return forecasting.forecast_from_models(
        spark, models_path, scratch_path(spark, "forecasts"), horizon
    )


def ets_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest forecast accuracy per site and horizon against a naive last-value baseline."""
    return ets.ets_backtest(Dataset(spark, folder).readings())


def ets_update_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Update the archive-trained models with new days from the feed, without refitting."""
    updated = forecasting.update_ets(
        Dataset(spark, folder).messages(), _get_default_models_path(spark, folder)
    )
    models = ets.with_next_forecast(updated)
    return models.select(
        "site_id", "last_day", "n_new_days", "level", "trend", "next_forecast"
    )


def irrigation_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each site's forecast and its lower bound first cross the irrigation threshold."""
    return ets.irrigation_outlook(
        ets.ets_fit(Dataset(spark, folder).readings(), smoothing=ets.DEFAULT_SMOOTHING)
    )


def predict_next_day_moisture(
    spark: SparkSession, folder: str, start: str = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict each site's daily moisture from ``start`` onward with a model trained on earlier dates."""
    dataset = Dataset(spark, folder)
    model_path = scratch_path(spark, "model")
    examples = materialize(
        predictions.build_moisture_examples(dataset.readings(), dataset.weather())
    )
    is_training = col("date") < lit(start).cast("date")
    forecasting.save_model(
        spark, predictions.fit_moisture_model(examples.filter(is_training)), model_path
    )
    return predictions.predict_moisture(
        forecasting.load_model(spark, model_path), examples.filter(~is_training)
    )


def predict_irrigation_need(
    spark: SparkSession,
    folder: str,
    start: str = FIRST_PREDICTED_DAY,
    days_ahead: int = 3,
) -> DataFrame:
    """Predict each sensor's dryness probability within ``days_ahead`` days, with actuals, from ``start`` onward."""
    dataset = Dataset(spark, folder)
    model_path = scratch_path(spark, "model")
    examples = predictions.build_dryness_examples(
        dataset.readings(), dataset.weather(), days_ahead=days_ahead
    )
    examples = materialize(examples.filter("became_dry IS NOT NULL"))
    # Labels look up to days_ahead days forward, so end training that much earlier to avoid leakage.
    cutoff = lit(start).cast("date")
    training = examples.filter(col("date") < date_sub(cutoff, days_ahead))
    forecasting.save_model(spark, predictions.fit_dryness_model(training), model_path)
    return predictions.predict_dryness(
        forecasting.load_model(spark, model_path),
        examples.filter(col("date") >= cutoff),
    )


def cluster_sites_by_moisture(
    spark: SparkSession, folder: str, k: int = 4
) -> DataFrame:
    """Cluster sites into regimes by moisture level and variability."""
    return regimes.cluster_sites_by_moisture(Dataset(spark, folder).readings(), k)


def similar_sites(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find each site's ``k`` nearest neighbors by weekly moisture."""
    return neighbors.find_similar_sites(Dataset(spark, folder).readings(), k)


def crop_growth_and_water_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each site's crop stage, maturity date and remaining water requirement for the season."""
    dataset = Dataset(spark, folder)
    return crops.crop_growth_and_water_forecast(
        dataset.readings(), dataset.weather(), dataset.plantings()
    )
