"""Table maintenance: upserts, backfills, repairs, summary refreshes and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from loamflow.functions.columns import alias_columns
from loamflow.jobs import compaction, corrections, ingest, summaries
from loamflow.plans.dataset import Dataset
from loamflow.schemas import DAILY_VALUES, READING_LABELS, SITE_METRICS
from loamflow.sources.scratch import scratch_path
from loamflow.sources.table import read_table


def upsert_live_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the archive by record id, applying corrections and ignoring redeliveries."""
    dataset = Dataset(spark, folder)
    return corrections.merge_feed(
        dataset.messages(), scratch_path(spark, "readings"), dataset.readings()
    ).drop("date")


def backfill_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing or revised weather from the refetches and return the updated readings."""
    dataset = Dataset(spark, folder)
    paths = (scratch_path(spark, "readings"), scratch_path(spark, "weather"))
    corrections.store_with_weather(dataset.readings(), dataset.responses(), *paths)
    return corrections.backfill_weather(dataset.refetches(), *paths).select(
        *READING_LABELS,
        "date",
        "change",
        *DAILY_VALUES,
        "gdd",
        "cumulative_evapotranspiration",
        "cumulative_rainfall",
    )


def repair_batch_boundaries(
    spark: SparkSession, folder: str, batch_size: int = 1_000
) -> DataFrame:
    """Repair site metrics in a batch-loaded table and return the changed rows with old and new values."""
    table_path = scratch_path(spark, "sensors")
    ingest.load_in_count_batches(
        Dataset(spark, folder).messages(), table_path, batch_size
    )
    return corrections.repair_batch_boundaries(spark, table_path).select(
        "message_id",
        "batch_id",
        "site_id",
        "local_time",
        *SITE_METRICS,
        *(f"stored_{name}" for name in SITE_METRICS),
    )


def compact_sensor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a sensor table loaded by arrival date and return post-compaction statistics per date."""
    path = scratch_path(spark, "sensors")
    ingest.load_by_arrival_day(Dataset(spark, folder).messages(), path)
    file_stats = compaction.compact(spark, path).withColumnRenamed("date", "day")
    aggs = alias_columns(
        n_rows=count("*"),
        n_sites=count_distinct("site_id"),
        n_moisture=count("soil_moisture_content"),
        first_message_id=F.min("message_id"),
        last_message_id=F.max("message_id"),
    )
    return (
        read_table(spark, path)
        .groupBy("date")
        .agg(*aggs)
        .join(file_stats, expr("date <=> day"))
        .drop("day")
    )


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge the feed into the daily summary per site and unit, one arrival date at a time."""
    return summaries.refresh_daily_summary(
        Dataset(spark, folder).messages(), scratch_path(spark, "summary")
    )
