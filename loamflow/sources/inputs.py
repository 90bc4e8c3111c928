"""Readers for the raw Parquet inputs, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loamflow import schemas


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read archived readings. Each row is one timestamped sensor value, with all columns as strings."""
    return spark.read.schema(schemas.READINGS).parquet(path)


def stream_readings(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream readings from Parquet files as they arrive in a directory."""
    return create_stream_reader(spark, max_files).schema(schemas.READINGS).parquet(path)


def scan_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the recorded weather API response for each date."""
    return spark.read.schema(schemas.WEATHER_RESPONSES).parquet(path)


def scan_weather_refetches(spark: SparkSession, path: str) -> DataFrame:
    """Read refetched weather API responses, zero or more per date."""
    return spark.read.schema(schemas.WEATHER_REFETCHES).parquet(path)


def scan_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the log of lookup requests with their raw parameters."""
    return spark.read.schema(schemas.LOOKUP_REQUESTS).parquet(path)


def scan_site_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read the history of site-specific agronomic settings."""
    return spark.read.schema(schemas.SITE_SETTINGS).parquet(path)


def scan_crop_types(spark: SparkSession, path: str) -> DataFrame:
    """Read crop types with their degree days and crop coefficients by growth stage."""
    return spark.read.schema(schemas.CROP_TYPES).parquet(path)


def scan_site_plantings(spark: SparkSession, path: str) -> DataFrame:
    """Read each site's past and planned plantings with their sowing dates."""
    return spark.read.schema(schemas.SITE_PLANTINGS).parquet(path)


def create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``max_files`` new files per micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ValueError if the files lack a declared column, which a scan would silently fill with nulls."""
    actual_columns = spark.read.parquet(path).columns
    if missing := [name for name in schema.names if name not in actual_columns]:
        raise ValueError(f"{path} lacks the declared columns: {', '.join(missing)}")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input with few partitions by ``key`` so that expensive per-row work uses all cores.

    Inputs that already have enough partitions, as large ones do, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
