"""Individual producer and ingestion stages, for debugging where a bad value is introduced."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators import enrichment, messages, weather
from loamflow.operators.readings import add_typed_columns
from loamflow.plans.dataset import READINGS, Dataset
from loamflow.schemas import DAILY_VALUES, READING_LABELS, ROW_METRICS, SITE_AGGREGATES
from loamflow.sources import inputs
from loamflow.sources.scratch import materialize

_MESSAGE_LABELS = ("message_id", "site_id", "local_time", "id", "soil_value", "unit")


def _load_decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_messages(Dataset(spark, folder).messages())


def _load_site_metric_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        _load_decoded_messages(spark, folder).select(*_MESSAGE_LABELS, *DAILY_VALUES)
    )


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive with its declared schema."""
    return inputs.scan_readings(spark, Dataset(spark, folder).path(READINGS))


def split_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Split each reading's local timestamp into date and time of day, as the producer does."""
    return messages.split_local_time(
        Dataset(spark, folder).readings().select(*READING_LABELS)
    )


def attach_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily temperature, rainfall and ET0 to each reading."""
    dataset = Dataset(spark, folder)
    return weather.attach_weather(
        add_typed_columns(dataset.readings().select(*READING_LABELS), "date"),
        dataset.weather(),
    )


def flatten_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and flatten each message into 26 typed columns, before any metrics are derived."""
    return _load_decoded_messages(spark, folder).drop("received_at")


def reading_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each message's row-level metrics: moisture, salinity, deficit, degree days and stress."""
    return enrichment.row_metrics(_load_decoded_messages(spark, folder)).select(
        *_MESSAGE_LABELS, *ROW_METRICS
    )


def soil_moisture_depletion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each message's value minus the previous value at the same site."""
    rates = enrichment.soil_moisture_depletion_rate(
        _load_site_metric_inputs(spark, folder)
    )
    return rates.select(*_MESSAGE_LABELS, "soil_moisture_depletion_rate")


def site_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feed's mean value, total ET0 and total rainfall per site and timestamp."""
    return enrichment.site_aggregates(_load_decoded_messages(spark, folder))


def attach_site_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each message with the three aggregates for its site and timestamp."""
    enriched = enrichment.attach_site_aggregates(
        _load_site_metric_inputs(spark, folder)
    )
    return enriched.select(*_MESSAGE_LABELS, *SITE_AGGREGATES)
