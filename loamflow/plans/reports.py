"""Dashboard tables and reports built from the archive."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators import (
    daily_series,
    reports,
    seasons,
    sensor_series,
    sketches,
    trends,
)
from loamflow.plans.dataset import Dataset
from loamflow.sources.scratch import scratch_path
from loamflow.sources.table import write_table


def sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog of sites, probes and measures, with current names and active periods."""
    return write_table(
        reports.sensor_catalog(Dataset(spark, folder).readings()),
        scratch_path(spark, "catalog"),
    )


def site_daily_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the grower dashboard table of soil metrics, alert counts and weather per site and day."""
    dataset = Dataset(spark, folder)
    return write_table(
        reports.site_daily_dashboard(dataset.readings(), dataset.weather()),
        scratch_path(spark, "dashboard"),
    )


def site_time_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three site aggregates and a moisture-only mean per site and timestamp."""
    dataset = Dataset(spark, folder)
    return reports.site_time_aggregates(dataset.readings(), dataset.weather())


def site_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the season's moisture and irrigation status by site and month, with all subtotals."""
    return reports.site_month_rollup(Dataset(spark, folder).readings())


def soil_moisture_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moisture variability per site and day."""
    return reports.soil_moisture_variability(Dataset(spark, folder).readings())


def rolling_site_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's trailing seven-day moisture and variability, with the previous week's mean."""
    return reports.rolling_site_moisture(Dataset(spark, folder).readings())


def moisture_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's daily moisture by soil depth, with the gradient between depths."""
    return reports.moisture_depth_profile(Dataset(spark, folder).readings())


def fill_daily_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor's irregular moisture readings to a gap-filled daily series."""
    return daily_series.fill_daily_moisture(Dataset(spark, folder).readings())


def assign_fixed_windows(
    spark: SparkSession, folder: str, seconds: float = 1.0
) -> DataFrame:
    """Assign each reading to a tumbling window and add the window bounds."""
    return sensor_series.assign_fixed_windows(
        Dataset(spark, folder).readings(), seconds
    )


def align_probe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each moisture reading to its probe's latest soil temperature and salinity."""
    return sensor_series.align_probe_measures(Dataset(spark, folder).readings())


def running_weather_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running totals of evapotranspiration and rainfall over the days each site reported."""
    dataset = Dataset(spark, folder)
    return seasons.running_weather_totals(dataset.readings(), dataset.weather())


def accumulated_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulate growing degree days over each site's season, including days without readings."""
    dataset = Dataset(spark, folder)
    return seasons.accumulated_degree_days(dataset.readings(), dataset.weather())


def moisture_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lagged correlations of each site's moisture response with rainfall, ET0 and temperature."""
    dataset = Dataset(spark, folder)
    return seasons.moisture_weather_correlation(dataset.readings(), dataset.weather())


def salinity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a robust trend for each salinity sensor to detect salt buildup."""
    return trends.salinity_trend(Dataset(spark, folder).readings())


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate lower, middle and upper quantiles for each unit, per site and network-wide."""
    return sketches.approx_value_quantiles(Dataset(spark, folder).readings())


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct records, probes and sites per day, per month and overall from stored daily sketches."""
    daily_sketches = sketches.daily_sketches(Dataset(spark, folder).readings())
    return sketches.distinct_counts(
        write_table(daily_sketches, scratch_path(spark, "sketches"))
    )


def sample_readings_per_site(
    spark: SparkSession, folder: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Draw a small, weighted, reproducible sample that covers every site and unit."""
    sample = sketches.sample_readings_per_site(
        Dataset(spark, folder).readings(), size, seed
    )
    return write_table(sample, scratch_path(spark, "extract"))
