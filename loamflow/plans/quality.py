"""Checks for data quality, sensor health and message delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loamflow.jobs import cleaning
from loamflow.models.drift import sensor_drift
from loamflow.operators import (
    field_profile,
    quality,
    sensor_series,
    sessions,
    verdicts,
    weather,
)
from loamflow.plans.dataset import READINGS, Dataset
from loamflow.sources.scratch import scratch_path


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return their union with rejection reasons."""
    paths = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")
    clean, quarantined = cleaning.validate_archive(
        spark, Dataset(spark, folder).path(READINGS), *paths
    )
    combined = clean.unionByName(quarantined, allowMissingColumns=True)
    return combined.selectExpr(*clean.columns, "reasons IS NULL AS accepted", "reasons")


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages with no usable reading, recording the raw payload and rejection reason."""
    paths = scratch_path(spark, "accepted"), scratch_path(spark, "quarantine")
    _, quarantined = cleaning.validate_feed(Dataset(spark, folder).messages(), *paths)
    return quarantined


def build_trusted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive and feed, and route each reading to the trusted or quarantine table by its verdict."""
    dataset = Dataset(spark, folder)
    paths = (scratch_path(spark, "trusted"), scratch_path(spark, "quarantine"))
    trusted, quarantined = cleaning.build_trusted(
        dataset.readings(), dataset.messages(), *paths
    )
    return trusted.withColumn("verdict", lit(verdicts.TRUSTED)).unionByName(quarantined)


def profile_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's fields and data types, and report which fields are dropped during ingestion."""
    return field_profile.profile_fields(Dataset(spark, folder).messages())


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate archived readings, counting the copies of each row and the versions of each id."""
    paths = scratch_path(spark, "distinct"), scratch_path(spark, "conflicts")
    deduplicated, _ = cleaning.deduplicate(Dataset(spark, folder).readings(), *paths)
    return deduplicated


def reconcile_feed_with_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Report archive-only, feed-only and mismatched records per site and day."""
    dataset = Dataset(spark, folder)
    return quality.reconcile(dataset.readings(), dataset.feed_readings())


def message_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report message latency per site and day to show where alerts arrive too late."""
    return quality.message_delay_report(Dataset(spark, folder).feed_readings())


def missing_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    """List the dates whose readings still lack weather data and need a refetch."""
    dataset = Dataset(spark, folder)
    return weather.missing_weather_days(
        dataset.readings(), dataset.responses(), dataset.refetches()
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when a probe reported no data, including ongoing outages."""
    return sessions.reporting_gaps(Dataset(spark, folder).readings())


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that keep reporting the same value, making their readings and alerts unreliable."""
    return sensor_series.stuck_sensors(Dataset(spark, folder).readings())


def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and fault codes by their deviation from each sensor's baseline."""
    return quality.find_reading_outliers(Dataset(spark, folder).readings())


def sensor_drift_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each moisture sensor's drift relative to its neighbors and the weather, with a correction."""
    dataset = Dataset(spark, folder)
    return sensor_drift(dataset.readings(), dataset.weather())
