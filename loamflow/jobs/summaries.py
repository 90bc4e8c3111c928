"""Incremental refresh of the dashboard's daily summary."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from loamflow.functions.agronomy import canonical_unit
from loamflow.functions.clock import utc_date
from loamflow.functions.columns import alias_columns
from loamflow.operators.messages import with_reading_fields
from loamflow.operators.readings import filter_usable_readings
from loamflow.sources.scratch import staged
from loamflow.sources.table import LoadTransaction, Table

SUMMARY_KEY = ("site_id", "date", "unit")
_PARTIAL_AGG_COLUMNS = ("load", "n_readings", "value_min", "value_max", "value_sum")


class Extent(NamedTuple):
    """Reading count and message id range of one arrival day's load."""

    n_readings: int
    first_id: int
    last_id: int

    def covers(self, other: "Extent") -> bool:
        """Check whether ``other`` could be a subset of this extent, based on count and id range."""
        return (
            self.n_readings >= other.n_readings
            and self.first_id <= other.first_id <= other.last_id <= self.last_id
        )


def summarize_loads(messages: DataFrame) -> DataFrame:
    """Compute partial aggregates per summary key and ``load``, where a load is one UTC arrival day."""
    readings = filter_usable_readings(
        with_reading_fields(messages), ("site_id", "unit"), "value", "date"
    )
    aggregations = alias_columns(
        n_readings=count("*"),
        value_min=F.min("value"),
        value_max=F.max("value"),
        value_sum=F.sum("value"),
        first_id=F.min("message_id"),
        last_id=F.max("message_id"),
    )
    group_keys = alias_columns(unit=canonical_unit(), load=utc_date("received_at"))
    return readings.groupBy("site_id", "date", *group_keys).agg(*aggregations)


def merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge per-load partial aggregates into summary rows, retaining them in ``parts`` so a load can be replaced."""
    aggregations = alias_columns(
        n_readings=F.sum("n_readings"),
        value_min=F.min("value_min"),
        value_max=F.max("value_max"),
        value_sum=F.sum("value_sum"),
        n_loads=count("*").cast("int"),
        last_load=F.max("load"),
        parts=collect_list(struct(*_PARTIAL_AGG_COLUMNS)),
    )
    return partials_df.groupBy(*SUMMARY_KEY).agg(*aggregations)


def _is_new_or_updated_load(summary: Table, arrival_day: str, incoming: Extent) -> bool:
    if arrival_day not in summary.notes:
        return True
    stored = Extent(*summary.notes[arrival_day])
    if stored.covers(incoming):
        return False
    if not incoming.covers(stored) or incoming.n_readings == stored.n_readings:
        raise ValueError(
            f"The summary has other messages of {arrival_day}; pass all that arrived on that day so far"
        )
    return True


def refresh_daily_summary(messages: DataFrame, table_path: str) -> DataFrame:
    """Merge new or extended loads from ``messages`` into the summary table in order, and return the summary.

    Each load rewrites only the day partitions it has readings for, and is recorded in the same commit.
    ``messages`` may omit arrival days or end partway through one. A partial load is replaced when it
    is resubmitted with more messages.
    """
    with staged(summarize_loads(messages).sortWithinPartitions("load")) as partials_df:
        summary = Table(messages.sparkSession, table_path).create(
            merge_partial_aggregates(partials_df).schema, day_column="date"
        )
        # One row per load with its list of dates. Safe to collect: both are bounded by the number of calendar days.
        loads_df = partials_df.groupBy(col("load").cast("string")).agg(
            collect_set(col("date").cast("string")),
            F.sum("n_readings"),
            F.min("first_id"),
            F.max("last_id"),
        )
        for arrival_day, days, *extent in sorted(loads_df.collect()):
            if _is_new_or_updated_load(summary, arrival_day, Extent(*extent)):
                is_current_load = col("load") == lit(arrival_day).cast("date")
                other_loads_df = (
                    summary.read(days)
                    .select(*SUMMARY_KEY, inline("parts"))
                    .filter(~is_current_load)
                )
                merged_df = merge_partial_aggregates(
                    other_loads_df.union(
                        partials_df.filter(is_current_load).select(
                            other_loads_df.columns
                        )
                    )
                )
                summary.replace(
                    merged_df,
                    LoadTransaction(
                        f"arrivals of {arrival_day}", extent[0], {arrival_day: extent}
                    ),
                    days=days,
                )
    mean_sql = "value_sum / n_readings AS value_mean"
    return summary.read().selectExpr(
        *SUMMARY_KEY,
        "n_readings",
        "value_min",
        "value_max",
        mean_sql,
        "n_loads",
        "last_load",
    )
