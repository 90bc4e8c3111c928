"""Data quality checks: validation, duplicates, outliers, reconciliation and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from loamflow.functions import clock
from loamflow.functions.agronomy import (
    KNOWN_UNITS,
    MOISTURE_UNIT,
    PLAUSIBLE_MOISTURE,
    has_unit_in,
)
from loamflow.functions.columns import alias_columns, with_computed_columns
from loamflow.functions.documents import with_parsed_json
from loamflow.functions.parsing import local_day, numeric_value, valid_date
from loamflow.operators.joins import join_skewed
from loamflow.operators.ranking import (
    compute_group_medians,
    exact_quantile,
    rank_distinct_values,
)
from loamflow.operators.readings import add_typed_columns, filter_usable_readings
from loamflow.schemas import MESSAGE, READING_FIELDS, READING_LABELS, SENSOR, SITE
from loamflow.sources.scratch import materialize

# Floating-point tolerance, so rounding error cannot push a score at the threshold above it.
SCORE_MARGIN = 1e-6


def _is_blank(column: str) -> Column:
    return expr(f"coalesce({column}, '') = ''")


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add typed columns, an ``accepted`` flag and all rejection ``reasons`` to each reading."""
    rejection_rules = {
        "missing_id": _is_blank("id"),
        "missing_site": _is_blank("site_id"),
        "missing_probe": _is_blank("probe_id"),
        "bad_time": isnull("date"),
        "bad_value": isnull("value"),
        "unknown_unit": isnull("unit") | ~has_unit_in(*KNOWN_UNITS),
        "out_of_range": has_unit_in(MOISTURE_UNIT)
        & ~col("value").between(*PLAUSIBLE_MOISTURE),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rejection_rules.items())
    )
    validated = with_computed_columns(
        add_typed_columns(readings, "value", "reading_at", "date"), reasons=reasons
    )
    return validated.selectExpr(
        "* EXCEPT (reasons)",
        "reasons = '' AS accepted",
        "nullif(reasons, '') AS reasons",
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add the first rejection ``reason``, or null if the message has a usable reading."""
    sensor_path = "_message.sensor_data"
    local_date = local_day(f"{sensor_path}.local_time")
    missing_key = (
        _is_blank(f"{sensor_path}.id")
        | _is_blank(f"{sensor_path}.site_id")
        | _is_blank(f"{sensor_path}.probe_id")
    )
    reason = (
        when(_is_blank("payload"), "empty")
        .when(isnull("_message"), "unreadable")
        .when(isnull(sensor_path), "no_reading")
        .when(missing_key, "missing_key")
        .when(local_date.isNull(), "bad_time")
        .when(~local_date.eqNullSafe(valid_date(f"{sensor_path}.date")), "bad_date")
        .when(numeric_value(f"{sensor_path}.soil_value").isNull(), "bad_value")
    )
    validated = with_computed_columns(
        with_parsed_json(messages, "_message", "payload", MESSAGE), reason=reason
    )
    return validated.select(*messages.columns, "reason", "_message.*")


def count_copies(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add each one's occurrence count as ``n_copies``."""
    return readings.groupBy(*READING_FIELDS).agg(count("*").alias("n_copies"))


def with_version_counts(distinct_readings: DataFrame) -> DataFrame:
    """Add ``n_versions``, the number of rows with the same record id, to deduplicated readings.

    Only the few conflicting ids are joined back; all other non-null ids default to one version.
    """
    version_counts = (
        distinct_readings.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(count("*").alias("n_versions"))
    )
    conflicts = materialize(version_counts.filter("n_versions > 1"))
    n_versions = expr("CASE WHEN id IS NOT NULL THEN coalesce(n_versions, 1) END")
    return distinct_readings.join(conflicts, "id", "left").withColumn(
        "n_versions", n_versions
    )


def get_latest_versions(feed_readings: DataFrame) -> DataFrame:
    """Return the reading with the highest ``message_id`` for each record id."""
    latest = max_by(struct(*READING_FIELDS, "message_id"), "message_id")
    return (
        feed_readings.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(latest.alias("newest"))
        .select("newest.*")
    )


def reconcile(archive: DataFrame, feed_readings: DataFrame) -> DataFrame:
    """Count archive-only, feed-only, matching and mismatched records per site and day.

    A record matches if each of its non-null values appears in both sources, which avoids collecting value sets.
    """
    record_keys = ("site_id", "date", "id")

    def prepare_source(readings: DataFrame, is_feed: bool) -> DataFrame:
        typed = add_typed_columns(
            filter_usable_readings(readings, ("id", "site_id"), "date"), "value"
        )
        return typed.select(*record_keys, "value", lit(is_feed).alias("is_feed"))

    value_presence = (
        prepare_source(archive, False)
        .unionByName(prepare_source(feed_readings, True))
        .groupBy(*record_keys, "value")
        .agg(
            *alias_columns(
                in_archive=bool_or(~col("is_feed")), in_feed=bool_or("is_feed")
            )
        )
    )
    records = value_presence.groupBy(*record_keys).agg(
        expr("bool_and(value IS NULL OR (in_archive AND in_feed))").alias("agrees"),
        *alias_columns(archived=bool_or("in_archive"), delivered=bool_or("in_feed")),
    )
    outcomes = {
        "n_archive_only": "NOT delivered",
        "n_feed_only": "NOT archived",
        "n_same": "archived AND delivered AND agrees",
        "n_different": "archived AND delivered AND NOT agrees",
    }
    counts = (
        count_if(expr(condition)).alias(name) for name, condition in outcomes.items()
    )
    return records.groupBy("site_id", "date").agg(*counts)


def with_outlier_scores(
    df: DataFrame, max_score: float = 10, min_values: int = 20
) -> DataFrame:
    """Add an outlier ``score`` and an ``is_outlier`` flag for each ``value``.

    The score is the distance from the sensor's median in median absolute deviations (MAD).
    It is null for sensors with fewer than ``min_values`` values or a MAD of zero.
    """
    medians = compute_group_medians(df, SENSOR).filter(col("n_values") >= min_values)
    with_medians = join_skewed(
        df,
        materialize(medians.selectExpr(*SENSOR, "median AS sensor_median")),
        SENSOR,
        "inner",
    )

    abs_deviation = F.abs(col("value") - col("sensor_median"))
    mads = compute_group_medians(
        with_medians.withColumn("value", abs_deviation), [*SENSOR, "sensor_median"]
    ).filter("median > 0")
    mads = materialize(
        mads.selectExpr(*SENSOR, "sensor_median", "median AS sensor_mad")
    )
    scored = join_skewed(df, mads, SENSOR).withColumn(
        "score", abs_deviation / col("sensor_mad")
    )
    return scored.withColumn("is_outlier", col("score") > max_score + SCORE_MARGIN)


def find_reading_outliers(
    readings: DataFrame, max_score: float = 10, min_values: int = 20
) -> DataFrame:
    """Return readings more than ``max_score`` median absolute deviations from their sensor's median."""
    scored = with_outlier_scores(
        filter_usable_readings(readings, SENSOR, "value", "date"), max_score, min_values
    )
    return scored.filter("is_outlier").select(
        *READING_LABELS, "value", "sensor_median", "sensor_mad", "score"
    )


def message_delay_report(
    feed_readings: DataFrame, late_after_seconds: float = 3_600
) -> DataFrame:
    """Summarize the delay in seconds from event time to message arrival, per site and UTC arrival date."""
    delay_seconds = clock.micros_between("reading_at", "received_at") / float(
        clock.SECOND
    )
    delays = filter_usable_readings(feed_readings, SITE, "reading_at").withColumns(
        {"received_date": clock.utc_date("received_at"), "value": delay_seconds}
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_equal")).otherwise(0))

    keys = ["site_id", "received_date"]
    metrics = alias_columns(
        n_messages=F.sum("n_equal"),
        delay_p50=exact_quantile(50),
        delay_p95=exact_quantile(95),
        delay_max=F.max("value"),
        n_late=count_where(col("value") > late_after_seconds),
        n_early=count_where(col("value") < 0),
    )
    return rank_distinct_values(delays, keys).groupBy(*keys).agg(*metrics)
