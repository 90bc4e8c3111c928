"""Sessionization of probe readings and detection of reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, unix_micros

from loamflow.functions import clock
from loamflow.functions.columns import alias_columns
from loamflow.operators.readings import filter_usable_readings
from loamflow.schemas import PROBE
from loamflow.sources.scratch import materialize

MAX_SILENT_HOURS = 36


def reporting_spans(
    readings: DataFrame, max_gap_hours: float = MAX_SILENT_HOURS
) -> DataFrame:
    """Return each probe's first and last timestamp and message count per time bucket of ``max_gap_hours``.

    A session gap cannot fit inside one bucket, so these spans are sufficient to build sessions.
    Their number is bounded by the time range, regardless of how often a probe reports.
    """
    bucket_start = clock.period_start(
        unix_micros("reading_at"), round(max_gap_hours * clock.HOUR)
    )
    return (
        filter_usable_readings(readings, PROBE, "reading_at")
        .groupBy(*PROBE, bucket_start.alias("period"))
        .agg(
            *alias_columns(
                started_at=F.min("reading_at"),
                ended_at=F.max("reading_at"),
                n_messages=count("*"),
            )
        )
        .drop("period")
    )


def merge_sessions(
    spans: DataFrame, max_gap_hours: float = MAX_SILENT_HOURS
) -> DataFrame:
    """Merge a probe's spans, or existing sessions, that overlap or are at most ``max_gap_hours`` apart."""
    probe_window = Window.partitionBy(*PROBE).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        probe_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = clock.micros_between(max_previous_end, "started_at") > round(
        max_gap_hours * clock.HOUR
    )
    return (
        spans.withColumn("after_gap", is_after_gap)
        .withColumn("session", count_if("after_gap").over(probe_window))
        .groupBy(*PROBE, "session")
        .agg(
            *alias_columns(
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                n_messages=F.sum("n_messages"),
            )
        )
        .drop("session")
    )


def reporting_gaps(
    readings: DataFrame, max_gap_hours: float = MAX_SILENT_HOURS
) -> DataFrame:
    """Find each probe's gaps longer than ``max_gap_hours``. Open gaps are measured to the latest reading overall."""
    spans = materialize(reporting_spans(readings, max_gap_hours))
    gap_end = coalesce("resumed_at", "newest")
    return (
        spans.select(
            *PROBE,
            col("ended_at").alias("last_seen_at"),
            lead("started_at")
            .over(Window.partitionBy(*PROBE).orderBy("started_at"))
            .alias("resumed_at"),
            spans.agg(F.max("ended_at")).scalar().alias("newest"),
        )
        .filter(
            clock.micros_between("last_seen_at", gap_end)
            > round(max_gap_hours * clock.HOUR)
        )
        .withColumn("silent_hours", clock.hours_between("last_seen_at", gap_end))
        .drop("newest")
    )
