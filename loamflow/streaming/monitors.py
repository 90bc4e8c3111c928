"""Streaming jobs that maintain tables from the live feed without dropping late data.

Sensor status and forecast errors are streaming aggregations. Late data can reopen windows and sessions
at any time, so a state store would have to duplicate their entire tables, and depletion would have to
process a high-volume sensor in a single task. Those three merge each micro-batch into a table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from loamflow.functions import clock
from loamflow.functions.agronomy import DRY_BELOW, moisture_status
from loamflow.functions.columns import alias_columns
from loamflow.operators.messages import with_reading_fields
from loamflow.operators.readings import moisture, filter_plausible_moisture
from loamflow.operators.sessions import (
    MAX_SILENT_HOURS,
    merge_sessions,
    reporting_spans,
)
from loamflow.operators.slices import SlicedWindow
from loamflow.schemas import PROBE, SENSOR, SITE
from loamflow.sources.scratch import materialize, create_scratch_folder, staged
from loamflow.sources.table import LoadTransaction, Table, read_table
from loamflow.streaming.runner import (
    apply_batches,
    in_id_order,
    table_opener,
    upsert_updates,
)


def run_sensor_status(
    messages: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each sensor's latest moisture and irrigation status, by event time, into ``table``."""
    status_df = (
        filter_plausible_moisture(with_reading_fields(messages), SENSOR, "reading_at")
        .groupBy(*SENSOR)
        .agg(
            *alias_columns(
                newest=expr("max((reading_at, message_id, value AS moisture))"),
                n_messages=count("*"),
            )
        )
        .select(
            *SENSOR,
            "newest.*",
            moisture_status("newest.moisture").alias("status"),
            "n_messages",
        )
    )
    return upsert_updates(status_df, SENSOR, table, checkpoint, interval)


def run_forecast_errors(
    messages: DataFrame,
    table: str,
    forecasts: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the error between each site's daily mean moisture and the stored ``forecasts`` into ``table``."""
    keys = ["site_id", "date"]
    forecasts_df = read_table(messages.sparkSession, forecasts)
    # Join the raw stream only to the distinct forecast dates, which are few enough to broadcast. Join the
    # full forecasts after aggregating to one row per site and day, so high-volume sites cause no skew.
    errors_df = (
        filter_plausible_moisture(with_reading_fields(messages), SITE, "date")
        .join(broadcast(forecasts_df.select("date").distinct()), "date")
        .groupBy(keys)
        .agg(count("*").alias("n_readings"), avg("value").alias("actual"))
        .join(forecasts_df, keys)
        .selectExpr(
            *keys,
            "horizon",
            "forecast",
            "n_readings",
            "actual",
            "actual - forecast AS error",
        )
    )
    return upsert_updates(errors_df, keys, table, checkpoint, interval, day="date")


def _merge_windows(windows_df: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        n_readings=F.sum("n_readings"),
        moisture_mean=expr("sum(n_readings * moisture_mean) / sum(n_readings)"),
        moisture_min=F.min("moisture_min"),
        moisture_max=F.max("moisture_max"),
        n_irrigate_now=F.sum("n_irrigate_now"),
        start_date=clock.utc_date("window_start"),
    )
    return windows_df.groupBy("site_id", "window_start", "window_end").agg(
        *aggregations
    )


def sliding_windows(
    readings_df: DataFrame, length: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Aggregate plausible moisture readings by site and sliding window, adding each window's UTC ``start_date``."""
    windowed_df = (
        filter_plausible_moisture(readings_df, SITE, "reading_at")
        .withColumn("window", F.window("reading_at", length, slide))
        .selectExpr(
            "site_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "1 AS n_readings",
            *(f"value AS moisture_{stat}" for stat in ("mean", "min", "max")),
            f"int(value < {DRY_BELOW}) AS n_irrigate_now",
        )
    )
    return _merge_windows(windowed_df)


def run_sliding_moisture(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain each site's sliding moisture windows in ``table``, rewriting the partitions each batch affects."""

    def merge_batch(batch_df: DataFrame, target: Table, load: LoadTransaction) -> None:
        with staged(sliding_windows(batch_df, length, slide)) as new_df:
            days = target.days_of(new_df)
            target.replace(
                _merge_windows(target.read(days).unionByName(new_df)), load, days=days
            )

    readings_df = with_reading_fields(messages).select(
        "site_id", "local_time", "unit", "soil_value"
    )
    Table(messages.sparkSession, table).create(
        sliding_windows(readings_df).schema, day_column="start_date"
    )
    return apply_batches(readings_df, merge_batch, table, checkpoint, interval)


def run_probe_sessions(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    max_silent_hours: float = MAX_SILENT_HOURS,
) -> StreamingQuery:
    """Maintain each probe's sessions in ``table``. Late data may create, extend or merge sessions.

    Sessions are partitioned by UTC ``end_date``. Each batch merges only those within the session gap of
    its time range for that probe, and rewrites only the partitions for their old and new end dates.
    """
    session_gap = expr(f"INTERVAL {round(max_silent_hours * clock.HOUR)} MICROSECONDS")

    def with_end_date(sessions_df: DataFrame) -> DataFrame:
        return sessions_df.withColumn("end_date", clock.utc_date("ended_at"))

    def merge_batch(batch_df: DataFrame, target: Table, load: LoadTransaction) -> None:
        with create_scratch_folder(batch_df.sparkSession) as folder:
            new_df = materialize(reporting_spans(batch_df, max_silent_hours), folder)
            bounds_df = new_df.groupBy(*PROBE).agg(
                *alias_columns(
                    since=F.min("started_at") - session_gap,
                    until=F.max("ended_at") + session_gap,
                )
            )
            earliest_date = bounds_df.agg(
                clock.utc_date(F.min("since")).cast("string")
            ).first()[0]
            if earliest_date is None:
                return
            candidates_df = target.read(target.days_between(earliest_date)).join(
                bounds_df, list(PROBE)
            )
            affected_df = materialize(
                candidates_df.filter(
                    "ended_at >= since AND started_at <= until"
                ).select(new_df.columns),
                folder,
            )
            merged_df = materialize(
                merge_sessions(affected_df.union(new_df), max_silent_hours), folder
            )
            days = target.days_of(with_end_date(affected_df.union(merged_df)))
            unchanged_df = target.read(days).join(
                affected_df, [*PROBE, "started_at"], "left_anti"
            )
            target.replace(
                unchanged_df.unionByName(with_end_date(merged_df)), load, days=days
            )

    readings_df = with_reading_fields(messages).select(*PROBE, "local_time")
    Table(messages.sparkSession, table).create(
        with_end_date(reporting_spans(readings_df)).schema, day_column="end_date"
    )
    return apply_batches(readings_df, merge_batch, table, checkpoint, interval)


def _compute_depletion(readings_df: DataFrame) -> DataFrame:
    """Compare each incoming reading with the latest reading previously received from its sensor."""
    window = SlicedWindow(SENSOR, ["is_arrival", "message_id"])
    with_previous_df = window.with_earlier_max(
        window.cut(readings_df), previous=col("recency")
    ).filter("is_arrival")
    reading_at = col("reading_at")
    previous_at = col("previous.reading_at")
    return with_previous_df.select(
        "message_id",
        *SENSOR,
        "reading_at",
        "moisture",
        when(reading_at < previous_at, "late")
        .when(reading_at == previous_at, "repeat")
        .otherwise("new")
        .alias("arrival"),
        when(reading_at > previous_at, expr("moisture - previous.moisture")).alias(
            "depletion"
        ),
        when(
            reading_at > previous_at, clock.hours_between(previous_at, reading_at)
        ).alias("hours_elapsed"),
    )


def _prepend_sensor_state(readings_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union incoming readings with each sensor's stored reading, flagged so that the stored one sorts first.

    The latest reading has the highest ``recency``, with ties going to the lowest message id.
    """
    combined_df = readings_df.withColumn("is_arrival", lit(True)).unionByName(
        state_df.withColumn("is_arrival", lit(False))
    )
    return combined_df.withColumn(
        "recency", expr("(reading_at, ~message_id AS earliness, message_id, moisture)")
    )


def run_continuous_depletion(
    messages: DataFrame,
    table: str,
    last_readings: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each moisture message to ``table`` with its sensor's depletion, flagging late and duplicate readings.

    The ``last_readings`` state table stores each sensor's latest reading between batches. A batch that is
    out of message id order fails the job without modifying either table.
    """
    open_table = table_opener(table)

    def append_batch(
        batch_df: DataFrame, state_table: Table, load: LoadTransaction
    ) -> None:
        with staged(batch_df) as new_df:
            load = in_id_order(new_df, state_table, load)
            combined_df = _prepend_sensor_state(new_df, state_table.read())
            open_table(batch_df.sparkSession).append(
                _compute_depletion(combined_df), load
            )
            latest_df = combined_df.groupBy(*SENSOR).agg(
                F.max("recency").alias("newest")
            )
            state_table.replace(
                latest_df.select(*SENSOR, "newest.*").drop("earliness"), load
            )

    readings_df = moisture(with_reading_fields(messages), SENSOR, "reading_at")
    readings_df = readings_df.selectExpr(
        "message_id", *SENSOR, "reading_at", "value AS moisture"
    )
    empty_df = (
        Table(messages.sparkSession, last_readings)
        .create(readings_df.schema)
        .read()
        .limit(0)
    )
    Table(messages.sparkSession, table).create(
        _compute_depletion(_prepend_sensor_state(empty_df, empty_df)).schema
    )
    return apply_batches(readings_df, append_batch, last_readings, checkpoint, interval)
