"""Jobs that publish archived readings as messages and load messages into the sensor table."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from loamflow.functions.clock import utc_date
from loamflow.operators.enrichment import (
    assign_count_batches,
    enrich_batches,
    enrich_by_day,
    with_row_id,
    with_day_partition,
)
from loamflow.operators.messages import decode_messages, produce_messages
from loamflow.operators.readings import filter_usable_readings, ensure_value_column
from loamflow.operators.weather import load_weather
from loamflow.schemas import WEATHER_RESPONSES
from loamflow.sources.feed import publish_messages, scan_messages
from loamflow.sources.files import Folder
from loamflow.sources.inputs import scan_readings, scan_weather_responses, spread
from loamflow.sources.layout import SORTED_ROW_BYTES, deal_out_by_day, rows_per_task
from loamflow.sources.scratch import create_small_dataframe, staged_in_pieces
from loamflow.sources.sensor_table import append_table, open_sensor_table
from loamflow.sources.table import LoadTransaction, Table, read_table, write_table
from loamflow.sources.weather_service import WeatherSource


class LiveWeather(NamedTuple):
    """A weather service and the path of the table that caches its raw responses."""

    service: WeatherSource
    answers: str


def build_weather_table(
    spark: SparkSession, readings_path: str, source: WeatherSource, table_path: str
) -> DataFrame:
    """Fetch weather from ``source`` for each date that has readings, and write the weather table."""
    return write_table(
        load_weather(scan_readings(spark, readings_path), source), table_path
    )


def get_weather_responses(readings: DataFrame, weather: str | LiveWeather) -> DataFrame:
    """Return the weather responses to publish with ``readings``, read from a path or fetched from a live service.

    Each date is requested only the first time it is seen. All responses are cached, including errors
    and missing responses; ``backfill_weather`` corrects those later.
    """
    spark = readings.sparkSession
    if not isinstance(weather, LiveWeather):
        return scan_weather_responses(spark, weather)
    cache = Table(spark, weather.answers).create(WEATHER_RESPONSES)
    dates_df = (
        filter_usable_readings(readings, (), "date")
        .selectExpr("date AS request_date")
        .distinct()
    )
    # Safe to collect: at most one row per calendar date.
    if (
        new_dates := dates_df.join(cache.read(), "request_date", "left_anti")
        .selectExpr("string(request_date)")
        .collect()
    ):
        requests_df = create_small_dataframe(spark, new_dates, "request_date date")
        responses_df = requests_df.join(
            weather.service(requests_df), "request_date", "left"
        )
        cache.append(
            responses_df.withColumn("fetched_at", current_timestamp()).select(
                WEATHER_RESPONSES.names
            )
        )
    return cache.read()


def produce(
    spark: SparkSession, source_path: str, weather: str | LiveWeather, target: str
) -> None:
    """Publish a message to ``target`` for each reading in ``source_path``, including that day's ``weather``."""
    readings = scan_readings(spark, source_path)
    publish_messages(
        produce_messages(
            spread(readings, "id"), get_weather_responses(readings, weather)
        ),
        target,
    )


@contextmanager
def enriched(messages: DataFrame) -> Iterator[DataFrame]:
    """Yield the enriched ``messages``, partitioned for the sensor table. Valid only inside the ``with`` block.

    JSON parsing is the expensive step, so decoded rows are staged in columnar format to avoid reparsing.
    """
    with staged_in_pieces(
        with_day_partition(ensure_value_column(decode_messages(messages))),
        SORTED_ROW_BYTES,
    ) as decoded_df:
        keyed_df = (
            decoded_df
            if "message_id" in decoded_df.columns
            else with_row_id(decoded_df)
        )
        yield enrich_by_day(
            keyed_df, rows_per_task(messages.sparkSession, SORTED_ROW_BYTES)
        )


def load_messages(
    messages: DataFrame, table_path: str, transaction: LoadTransaction | None = None
) -> DataFrame:
    """Enrich ``messages`` as one batch, append them to the sensor table, and return the table."""
    if not open_sensor_table(messages.sparkSession, table_path).has_load(transaction):
        with enriched(messages) as enriched_df:
            append_table(enriched_df, table_path, transaction, rebalance=False)
    return read_table(messages.sparkSession, table_path)


def load_in_count_batches(
    messages: DataFrame,
    table_path: str,
    batch_size: int = 1_000,
    transaction: LoadTransaction | None = None,
) -> DataFrame:
    """Load a message log, simulating a consumer that enriches messages in batches of ``batch_size``.

    The batches are independent, so they run in parallel in a single job.
    """
    batched_df = assign_count_batches(messages, "message_id", batch_size)
    append_table(enrich_batches(decode_messages(batched_df)), table_path, transaction)
    return read_table(messages.sparkSession, table_path)


def load_by_arrival_day(messages: DataFrame, table_path: str) -> None:
    """Load a message log as one batch, writing separate files for each UTC arrival day.

    This reproduces the file layout of daily loads in a single job.
    """
    day = utc_date("received_at")
    row_counts = messages.groupBy(day.cast("string")).count().collect()
    task_rows = rows_per_task(messages.sparkSession)
    tasks_by_day = {
        arrival_day: math.ceil(n_rows / task_rows) for arrival_day, n_rows in row_counts
    }
    with enriched(messages) as enriched_df:
        append_table(
            deal_out_by_day(enriched_df, day, tasks_by_day), table_path, rebalance=False
        )


def produce_and_load(
    spark: SparkSession,
    source_path: str,
    weather: str | LiveWeather,
    messages: str,
    table_path: str,
) -> DataFrame:
    """Publish and load the messages, and return the sensor table. Safe to retry after an interruption.

    The ``messages`` path identifies the run. Each publish attempt writes to its own subdirectory, and
    the first attempt to complete is loaded exactly once.
    """
    run_dir = Folder(spark, messages)
    attempt_id = next(
        (name for name in run_dir.children() if run_dir.has(name, "_PUBLISHED")), None
    )
    if attempt_id is None:
        attempt_id = f"attempt-{uuid.uuid4().hex}"
        produce(spark, source_path, weather, f"{run_dir.path}/{attempt_id}")
        Folder(spark, f"{run_dir.path}/{attempt_id}").create_text("_PUBLISHED", "")
    return load_messages(
        scan_messages(spark, f"{run_dir.path}/{attempt_id}", "lines"),
        table_path,
        LoadTransaction(attempt_id),
    )
