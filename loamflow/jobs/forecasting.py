"""Jobs that train, persist and update models, and forecast from them."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loamflow.models import ets
from loamflow.operators.messages import with_reading_fields
from loamflow.sources.files import Folder
from loamflow.sources.scratch import materialize
from loamflow.sources.table import Table, read_table, write_table


def train_ets(
    readings: DataFrame,
    models_path: str,
    period: int = 7,
    smoothing: ets.Smoothing | None = None,
) -> DataFrame:
    """Write one ETS model per site to ``models_path``, fitting the smoothing parameters unless provided."""
    return write_table(ets.ets_fit(readings, period, smoothing), models_path)


def forecast_from_models(
    spark: SparkSession, models_path: str, forecasts_path: str, horizon: int = 7
) -> DataFrame:
    """Write forecasts to ``forecasts_path`` using only the models stored at ``models_path``."""
    return write_table(
        ets.ets_forecast(read_table(spark, models_path), horizon), forecasts_path
    )


def update_ets(messages: DataFrame, models_path: str) -> DataFrame:
    """Update the stored models from the feed and return them with an ``n_new_days`` column."""
    table = Table(messages.sparkSession, models_path)
    updated_df = materialize(
        ets.ets_update(table.read(), with_reading_fields(messages))
    )
    if not updated_df.filter("n_new_days > 0").isEmpty():
        table.replace(updated_df.drop("n_new_days"))
    return updated_df


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a new model version at ``path``, keeping earlier ones. It becomes visible only once fully written."""
    folder = Folder(spark, path)
    name = f"model-{uuid.uuid4().hex}"
    model.save(f"{folder.path}/{name}")
    folder.create_text(f"{int(folder.last_match('[0-9]*') or 0) + 1:010d}", name)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version that :func:`save_model` saved at ``path``."""
    folder = Folder(spark, path)
    if (latest_version := folder.last_match("[0-9]*")) is None:
        raise FileNotFoundError(f"There is no model at {path}")
    return PipelineModel.load(f"{folder.path}/{folder.read_text(latest_version)}")
