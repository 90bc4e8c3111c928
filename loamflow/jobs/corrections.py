"""Idempotent jobs that correct stored rows, rewriting only the affected day partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from loamflow.functions.parsing import local_day
from loamflow.operators import enrichment, weather
from loamflow.operators.joins import join_skewed, anti_join_keys
from loamflow.operators.messages import with_reading_fields
from loamflow.operators.quality import get_latest_versions
from loamflow.operators.readings import add_typed_columns, ensure_value_column
from loamflow.schemas import (
    DAILY_ET0,
    DAILY_RAIN,
    DAILY_VALUES,
    READING_FIELDS,
    SITE_METRICS,
)
from loamflow.sources.scratch import materialize, create_scratch_folder
from loamflow.sources.table import Table, write_table

# Differences below this tolerance are caused by floating-point summation order.
METRIC_TOLERANCE = 1e-7


def merge_feed(messages: DataFrame, table_path: str, archive: DataFrame) -> DataFrame:
    """Upsert the feed into the readings table by record id, and return the table's contents.

    The table is initialized from ``archive``. The latest message for an id replaces all rows with that id,
    unless they already came from that message or a later one. ``action`` records whether a row was
    kept, inserted or updated.
    """
    spark = messages.sparkSession
    initial_df = archive.selectExpr(
        *READING_FIELDS, "'kept' AS action", "bigint(NULL) AS message_id"
    )
    initial_df = initial_df.withColumn("date", local_day("local_time"))
    target = Table(spark, table_path).create(initial_df.schema, day_column="date")
    existing_df = initial_df if target.is_empty else target.read()

    with create_scratch_folder(spark) as scratch_dir:
        latest_df = materialize(
            add_typed_columns(
                get_latest_versions(with_reading_fields(messages)), "date"
            ),
            scratch_dir,
        )
        existing_version = expr("struct(max(message_id) AS message_id) AS old")
        matched_df = materialize(
            existing_df.select("id", "message_id").join(latest_df, "id", "left_semi"),
            scratch_dir,
        )
        existing_versions_df = matched_df.groupBy("id").agg(existing_version)
        upserts_df = (
            latest_df.join(existing_versions_df, "id", "left")
            .filter("old.message_id IS NULL OR old.message_id < message_id")
            .withColumn("action", expr("if(old IS NULL, 'inserted', 'updated')"))
            .drop("old")
        )
        if target.is_empty:
            target.replace(
                anti_join_keys(initial_df, matched_df, ["id"], scratch_dir).unionByName(
                    upserts_df
                )
            )
        else:
            upserts_df = materialize(upserts_df, scratch_dir)
            # A correction can change a reading's date, so rewrite both its old and new partitions.
            if days := target.days_of(
                existing_df.join(upserts_df, "id", "left_semi").unionByName(upserts_df)
            ):
                target.replace(
                    target.read(days)
                    .join(upserts_df, "id", "left_anti")
                    .unionByName(upserts_df),
                    days=days,
                )
    return target.read()


def store_with_weather(
    readings: DataFrame, responses: DataFrame, table_path: str, weather_path: str
) -> None:
    """Write the weather table, then the readings enriched with weather and derived metrics, partitioned by day."""
    weather_df = write_table(weather.to_weather_rows(responses), weather_path).select(
        "date", *DAILY_VALUES
    )
    enriched_df = enrichment.apply_weather(
        add_typed_columns(readings, "date"), weather_df
    )
    Table(readings.sparkSession, table_path).create(
        enriched_df.schema, day_column="date"
    ).replace(enriched_df)


def backfill_weather(
    refetches: DataFrame, table_path: str, weather_path: str
) -> DataFrame:
    """Upsert ``refetches`` into the weather table and backfill the stored rows for the affected days.

    ``table_path`` points to the sensor table or one written by :func:`store_with_weather`. Returns the
    backfilled rows with a ``change`` column. The weather table is updated last, so a retry after an
    interruption detects the same changes and backfills those days again.
    """
    target, weather_table = (
        Table(refetches.sparkSession, path) for path in (table_path, weather_path)
    )
    upserts_df = materialize(
        weather.get_latest_complete_refetches(refetches).exceptAll(weather_table.read())
    )
    changes_df = materialize(
        weather.detect_weather_changes(weather_table.read(), upserts_df)
    )

    if days := target.days_of(changes_df):
        stored_columns = [
            name for name in changes_df.columns if name in target.schema.names
        ]
        target.replace(
            enrichment.apply_weather(
                target.read(days), changes_df.select(stored_columns)
            ),
            days=days,
        )
    if not upserts_df.isEmpty():
        weather_table.replace(
            weather_table.read()
            .join(upserts_df, "date", "left_anti")
            .unionByName(upserts_df)
        )
    return target.read(days).join(changes_df.select("date", "change"), "date")


def _differs(name: str) -> str:
    null_mismatch = f"({name} IS NULL) <> (stored_{name} IS NULL)"
    return (
        f"coalesce(abs({name} - stored_{name}) > {METRIC_TOLERANCE}, {null_mismatch})"
    )


def compute_boundary_corrections(sensor_df: DataFrame) -> DataFrame:
    """Recompute site metrics over a full scan of the sensor table and return the rows that differ.

    Only the columns needed for the metrics are shuffled. Previous values are in columns prefixed ``stored_``.
    """
    # Content columns are used as sort keys only for rows without a message id.
    content_columns = [
        name
        for name in enrichment.CONTENT_ORDER
        if name not in (*enrichment.ARRIVAL_ORDER, "row_id")
    ]
    key_columns = ("row_id", "date", "batch_id", "site_id", *enrichment.ARRIVAL_ORDER)
    stored_columns = [f"stored_{name}" for name in SITE_METRICS]
    projected_df = ensure_value_column(enrichment.with_row_id(sensor_df)).selectExpr(
        *key_columns,
        "value",
        DAILY_ET0,
        DAILY_RAIN,
        *(
            f"if(message_id IS NULL, {name}, NULL) AS {name}"
            for name in content_columns
        ),
        # Tiebreaker so the same duplicate row sorts first even if a rewrite changes the physical order.
        "soil_moisture_depletion_rate <=> 0 AS is_copy",
        *(f"{name} AS stored_{name}" for name in SITE_METRICS),
    )
    order = (*enrichment.ARRIVAL_ORDER, *content_columns, "value", "is_copy", "row_id")
    has_mismatch = " OR ".join(map(_differs, SITE_METRICS))
    return (
        enrichment.site_metrics(projected_df, order=order)
        .filter(has_mismatch)
        .select(*key_columns, *SITE_METRICS, *stored_columns)
    )


def repair_batch_boundaries(spark: SparkSession, table_path: str) -> DataFrame:
    """Replace metrics that reset at batch boundaries with values computed over the full sensor table.

    Only the output of :func:`compute_boundary_corrections` is staged and joined to the affected day
    partitions. Returns the corrections.
    """
    target = Table(spark, table_path)
    corrections_df = materialize(compute_boundary_corrections(target.read()))
    if days := target.days_of(corrections_df):
        metrics_df = corrections_df.select(
            "row_id", struct(*SITE_METRICS).alias("right")
        )
        df = enrichment.with_row_id(target.read(days)).join(
            metrics_df, "row_id", "left"
        )
        repaired_df = df.withColumns(
            {
                name: expr(f"if(right IS NULL, {name}, right.{name})")
                for name in SITE_METRICS
            }
        )
        target.replace(repaired_df.select(target.schema.names), days=days)
    return corrections_df
