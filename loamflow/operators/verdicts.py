"""Assign each reading a data quality verdict by applying all checks in order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from loamflow.operators.enrichment import with_row_id
from loamflow.operators.joins import join_skewed, split_by_keys
from loamflow.operators.quality import validate_readings, with_outlier_scores
from loamflow.operators.sensor_series import find_stuck_runs
from loamflow.schemas import READING_FIELDS, SENSOR
from loamflow.sources.scratch import materialize

INVALID = "invalid"
DUPLICATE = "duplicate"
OUTLIER = "outlier"
STUCK = "stuck"
TRUSTED = "trusted"

_COLUMNS = (*READING_FIELDS, "message_id", "value", "reading_at")
_POINT_KEYS = [*SENSOR, "reading_at"]


def _deduplicate_points(valid_readings: DataFrame) -> DataFrame:
    """Keep one row per sensor and timestamp, preferring the latest message and then the largest value."""
    sort_key = expr(
        "(message_id IS NULL AS is_archived, ~message_id AS earliness, -value AS lowness)"
    )
    deduplicated = valid_readings.groupBy(*SENSOR, "reading_at").agg(
        F.min(struct(sort_key, *_COLUMNS, "row_id")).alias("first")
    )
    return deduplicated.select(*(f"first.{name}" for name in (*_COLUMNS, "row_id")))


def _split_duplicates(valid_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows and their duplicates. Key hashes are counted first to narrow the candidates."""
    hashed = valid_readings.withColumn("_point", xxhash64(*_POINT_KEYS))
    duplicate_hashes = materialize(hashed.groupBy("_point").count().filter("count > 1"))
    candidates, unique_rows = split_by_keys(hashed, duplicate_hashes, ["_point"])
    deduplicated = materialize(_deduplicate_points(candidates))
    points = unique_rows.select(*_COLUMNS).union(deduplicated.select(*_COLUMNS))
    return points, candidates.join(deduplicated, "row_id", "left_anti")


def _detect_faults(points: DataFrame) -> DataFrame:
    """Return the sensor, timestamp and ``verdict`` of each outlier or stuck point."""
    # A stuck run lasts for days, so the time range bounds the number of runs collected per sensor.
    stuck_runs = (
        find_stuck_runs(points)
        .groupBy(*SENSOR)
        .agg(collect_list(struct("started_at", "ended_at")).alias("runs"))
    )
    scored = join_skewed(with_outlier_scores(points), materialize(stuck_runs), SENSOR)
    is_stuck = expr(
        "exists(runs, run -> reading_at BETWEEN run.started_at AND run.ended_at)"
    )
    verdict = when(col("is_outlier"), OUTLIER).when(is_stuck, STUCK)
    return scored.select(*_POINT_KEYS, verdict.alias("verdict")).filter(
        "verdict IS NOT NULL"
    )


def with_verdicts(readings: DataFrame) -> DataFrame:
    """Return each reading with its ``message_id``, typed columns and the first ``verdict`` that applies.

    A reading is *invalid* if it fails validation or has no measure, and a *duplicate* if another row
    with the same sensor and timestamp takes precedence. Only the remaining rows are used to detect
    *outlier* and *stuck* readings. All others are *trusted*.
    """
    is_valid = expr("accepted AND probe_measure IS NOT NULL AS is_valid")
    validated = with_row_id(
        materialize(validate_readings(readings).select(*_COLUMNS, is_valid))
    )
    points, duplicates = _split_duplicates(validated.filter("is_valid"))
    faults = materialize(_detect_faults(points.select(*_POINT_KEYS, "value")))
    fault_candidates, trusted = split_by_keys(points, faults, _POINT_KEYS)
    return (
        trusted.select(*_COLUMNS, lit(TRUSTED).alias("verdict"))
        .union(
            fault_candidates.join(faults, _POINT_KEYS, "left").select(
                *_COLUMNS, coalesce("verdict", lit(TRUSTED))
            )
        )
        .union(duplicates.select(*_COLUMNS, lit(DUPLICATE)))
        .union(validated.filter("NOT is_valid").select(*_COLUMNS, lit(INVALID)))
    )
