"""Irrigation queries: status, alerts, depletion, dry spells and wetting events."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.functions.agronomy import (
    ADEQUATE_ABOVE,
    DRY_BELOW,
    FIELD_CAPACITY,
    STRESS_ABOVE,
)
from loamflow.operators import irrigation, reports, seasons, sensor_series
from loamflow.plans.dataset import Dataset
from loamflow.schemas import READING_LABELS
from loamflow.sources.scratch import scratch_path
from loamflow.sources.table import write_table


def irrigation_status(
    spark: SparkSession,
    folder: str,
    low: float = DRY_BELOW,
    high: float = ADEQUATE_ABOVE,
) -> DataFrame:
    """Classify each reading's irrigation status as adequate, monitor or irrigate now."""
    return irrigation.irrigation_status(Dataset(spark, folder).readings(), low, high)


def water_stress_flag(
    spark: SparkSession,
    folder: str,
    field_capacity: float = FIELD_CAPACITY,
    threshold: float = STRESS_ABOVE,
) -> DataFrame:
    """Compute each moisture reading's water stress index and flag values above ``threshold``."""
    return irrigation.water_stress_flag(
        Dataset(spark, folder).readings(), field_capacity, threshold
    )


def moisture_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the alert table, with one row per archived reading and violated rule."""
    alerts = irrigation.alerts(Dataset(spark, folder).readings())
    return write_table(
        alerts.select(*READING_LABELS, "rule", "observed", "threshold"),
        scratch_path(spark, "alerts"),
    )


def metrics_with_site_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deficit, stress, degree days and status using the site settings in effect on each date."""
    dataset = Dataset(spark, folder)
    return irrigation.metrics_with_site_settings(
        dataset.readings(), dataset.settings(), dataset.weather()
    )


def estimate_field_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each site's field capacity setting from its moisture after heavy rain has drained."""
    dataset = Dataset(spark, folder)
    return seasons.estimate_field_capacity(dataset.readings(), dataset.weather())


def sensor_depletion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's moisture change and daily rate between consecutive points in event-time order."""
    return sensor_series.sensor_depletion_rate(Dataset(spark, folder).readings())


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's periods below the irrigation threshold, with start, minimum moisture and recovery time."""
    return sensor_series.dry_spells(Dataset(spark, folder).readings())


def hours_in_irrigation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hours each site's sensors spent in each irrigation status per UTC day."""
    return sensor_series.hours_in_irrigation_status(Dataset(spark, folder).readings())


def wetting_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sudden moisture increases and use weather data to attribute them to rain or irrigation."""
    dataset = Dataset(spark, folder)
    return sensor_series.wetting_events(dataset.readings(), dataset.weather())


def driest_sites_daily(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Rank the sites with the lowest median moisture each day to prioritize irrigation."""
    return reports.driest_sites_daily(Dataset(spark, folder).readings(), n)


def soil_water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's water requirement from a daily balance of rainfall and evapotranspiration."""
    dataset = Dataset(spark, folder)
    return seasons.soil_water_balance(dataset.readings(), dataset.weather())
