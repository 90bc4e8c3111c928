"""Test that table cleaning and correction jobs are idempotent and do not lose data."""

import pytest
from pyspark.sql.functions import lit

from loamflow import schemas
from loamflow.jobs import cleaning, compaction, corrections, ingest, summaries
from loamflow.operators.readings import add_typed_columns
from loamflow.operators.weather import to_weather_rows
from loamflow.plans import sql, upkeep
from loamflow.plans.dataset import Dataset
from loamflow.sources.table import Table, read_table, write_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    message,
    reading,
    make_response,
    run_sql,
    values,
    make_weather_document,
)


def make_message_log(spark, *messages):
    return make_df(spark, messages, schemas.MESSAGE_LOG)


def test_validation_reports_missing_column(spark, tmp_path):
    make_df(spark, [reading()]).drop("unit").write.parquet(str(tmp_path / "in"))
    with pytest.raises(ValueError, match="lacks the declared columns: unit"):
        cleaning.validate_archive(
            spark, *(str(tmp_path / name) for name in ("in", "clean", "bad"))
        )


def test_every_message_is_either_accepted_or_quarantined(
    spark, awkward_folder, tmp_path
):
    messages_df = Dataset(spark, awkward_folder).messages()
    accepted_df, rejected_df = cleaning.validate_feed(
        messages_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert sorted(
        values(accepted_df, "message_id") + values(rejected_df, "message_id")
    ) == values(messages_df, "message_id")
    assert accepted_df.filter("date IS NULL OR id IS NULL").isEmpty()


def test_validation_tolerates_malformed_optional_fields_but_rejects_trailing_text(
    spark, tmp_path
):
    # Both payloads are synthetic: a valid reading with malformed optional fields, and one with trailing text.
    valid_payload = message(0, reading())["payload"]
    malformed_payload = valid_payload.replace(
        "null}", '{"latitude": "x"}, "fw": 1, "fw": 2}'
    )
    messages_df = make_message_log(
        spark,
        message(1, malformed_payload),
        message(2, valid_payload + ',{"_end_of_frame":true}]} junk'),
    )
    accepted_df, rejected_df = cleaning.validate_feed(
        messages_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert values(accepted_df, "message_id", "soil_value", "latitude") == [
        (1, "20", None)
    ]
    assert values(rejected_df, "message_id", "reason") == [(2, "unreadable")]


def test_each_reading_gets_first_matching_verdict(spark, tmp_path):
    moisture_values = [20 + n % 3 for n in range(20)] + [25] * 6 + [99]
    archive_rows = [
        reading(value, timestamp_at(days=n), id=str(n))
        for n, value in enumerate(moisture_values)
    ]
    archive_rows += [
        archive_rows[1],
        reading(5, timestamp_at(days=2), id="lower"),
        reading(id="nameless", probe_measure=None),
    ]
    messages_df = make_message_log(
        spark,
        message(1, reading(19, id="live")),
        message(2, reading("ERR", timestamp_at(days=3), id="3")),
    )
    for _ in range(2):
        trusted_df, rejected_df = cleaning.build_trusted(
            make_df(spark, archive_rows),
            messages_df,
            str(tmp_path / "a"),
            str(tmp_path / "b"),
        )
        assert values(trusted_df, "id") == sorted(
            ["live", "1", "2", *map(str, range(4, 20))]
        )
        assert values(rejected_df, "verdict", "id") == [
            *(("duplicate", reading_id) for reading_id in ("0", "1", "lower")),
            *(("invalid", reading_id) for reading_id in ("3", "nameless")),
            ("outlier", "26"),
            *(("stuck", str(n)) for n in range(20, 26)),
        ]


@pytest.fixture
def anti_joined(spark, monkeypatch) -> list[int]:
    """Record how many full reading rows enter each anti join; all are shuffled when both sides are large."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def count_and_join(df, other, on=None, how=None):
        if how == "left_anti" and "site_name" in df.columns:
            row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(dataframe_cls, "join", count_and_join)
    return row_counts


def test_build_trusted_anti_joins_full_rows_only_for_duplicate_candidates(
    spark, tmp_path, anti_joined
):
    archive_df = make_df(
        spark,
        [reading(20 + n % 3, timestamp_at(n % 499), id=str(n)) for n in range(500)],
    )
    messages_df = make_message_log(
        spark, message(1, reading(21, timestamp_at(7), id="7"))
    )
    trusted_df, rejected_df = cleaning.build_trusted(
        archive_df, messages_df, str(tmp_path / "a"), str(tmp_path / "b")
    )
    assert trusted_df.count() == 499 and values(rejected_df, "id", "verdict") == [
        ("0", "duplicate")
    ]
    assert max(anti_joined) < 50


def test_deduplication_reports_conflicts_and_leaves_no_duplicates(spark, tmp_path):
    rows = [
        reading(1),
        reading(1),
        reading(2),
        reading(1, id="2"),
        reading(id=None),
        reading(3, id=None),
    ]
    deduplicated_df, conflicts_df = cleaning.deduplicate(
        make_df(spark, rows), str(tmp_path / "a"), str(tmp_path / "b")
    )
    assert values(conflicts_df, "id", "soil_value", "n_copies") == [
        ("1", "1", 2),
        ("1", "2", 1),
    ]
    rerun_df, _ = cleaning.deduplicate(
        deduplicated_df, str(tmp_path / "a"), str(tmp_path / "b")
    )
    assert values(rerun_df, "n_copies") == [1] * 5


def test_merge_upserts_across_partitions_and_ignores_replayed_and_stale_messages(
    spark, tmp_path
):
    path = str(tmp_path)
    archive_df = make_df(
        spark,
        [
            reading(1),
            reading(2),
            reading(3, timestamp_at(days=1), id="2"),
            reading(4, timestamp_at(days=9), id=None),
        ],
    )
    first_batch_df = make_message_log(
        spark,
        message(5, reading(50)),
        message(6, reading(60, id="new")),
        message(7, reading(id=None)),
    )
    corrections.merge_feed(first_batch_df, path, archive_df)
    original_files = Table(spark, path).read(["2024-01-10"]).inputFiles()

    corrections.merge_feed(
        make_message_log(spark, message(8, reading(80, timestamp_at(days=2), id="2"))),
        path,
        archive_df,
    )
    version = Table(spark, path).version
    merged_df = corrections.merge_feed(
        first_batch_df.union(make_message_log(spark, message(1, reading(10, id="2")))),
        path,
        archive_df,
    )
    assert values(merged_df, "id", "soil_value", "action", "message_id") == [
        (None, "4", "kept", None),
        ("1", "50", "updated", 5),
        ("2", "80", "updated", 8),
        ("new", "60", "inserted", 6),
    ]
    assert Table(spark, path).version == version
    assert Table(spark, path).read(["2024-01-10"]).inputFiles() == original_files


def test_backfill_rewrites_only_changed_sensor_partitions_and_resumes_after_interrupt(
    spark, tmp_path, monkeypatch
):
    sensor_path = str(tmp_path / "sensors")
    weather_path = str(tmp_path / "weather")
    enriched_message = message(
        3, reading(time=timestamp_at(days=1)), weather=make_weather_document()
    )
    ingest.load_messages(
        make_message_log(
            spark, message(1, reading()), message(2, reading()), enriched_message
        ),
        sensor_path,
    )
    write_table(
        to_weather_rows(
            make_df(spark, [make_response(day(1))], schemas.WEATHER_RESPONSES)
        ),
        weather_path,
    )
    responses = [
        make_response(day(0), 13, 1, 1),
        make_response(day(0), 15, 2, 3),
        make_response(day(0), 19, None, 1),
        make_response(day(1)),
    ]
    refetches_df = make_df(
        spark,
        [row | {"fetch_id": n} for n, row in enumerate(responses)],
        schemas.WEATHER_REFETCHES,
    )
    original_files = Table(spark, sensor_path).read(["2024-01-02"]).inputFiles()

    def replace_and_interrupt(*args, original_replace=Table.replace, **kwargs):
        original_replace(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace", replace_and_interrupt)
        corrections.backfill_weather(refetches_df, sensor_path, weather_path)
    assert (
        values(
            corrections.backfill_weather(refetches_df, sensor_path, weather_path),
            "change",
        )
        == ["filled"] * 2
    )
    assert values(
        read_table(spark, sensor_path),
        "message_id",
        "timezone",
        "gdd",
        "cumulative_rainfall",
    ) == [
        (1, "GMT", 3, 4),
        (2, "GMT", 3, 4),
        (3, "GMT", 8.5, 1.5),
    ]
    assert Table(spark, sensor_path).read(["2024-01-02"]).inputFiles() == original_files

    versions = [Table(spark, path).version for path in (sensor_path, weather_path)]
    assert corrections.backfill_weather(
        refetches_df, sensor_path, weather_path
    ).isEmpty()
    assert [
        Table(spark, path).version for path in (sensor_path, weather_path)
    ] == versions


def test_duplicates_without_message_ids_are_repaired_only_once(spark, tmp_path):
    payloads_df = make_message_log(spark, *[message(1, reading(30))] * 2).select(
        "payload"
    )
    for _ in range(3):
        ingest.load_messages(payloads_df, str(tmp_path))
    assert corrections.repair_batch_boundaries(spark, str(tmp_path)).count() == 2
    assert values(read_table(spark, str(tmp_path)), "soil_moisture_depletion_rate") == [
        0
    ] * 5 + [30]
    assert corrections.repair_batch_boundaries(spark, str(tmp_path)).isEmpty()


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, awkward_folder
):
    report_df = upkeep.compact_sensor_table(spark, awkward_folder)
    expected_sql = f"""
        SELECT date, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
               count(value) FILTER (unit = '%VWC') AS n_moisture,
               min(message_id) AS first_message_id, max(message_id) AS last_message_id,
               count(DISTINCT epoch_us(received_at) // 86400000000) AS files_before, 1::BIGINT AS files_after
        FROM ({sql.load_statement("feed")}) GROUP BY date"""
    assert_same_rows(report_df, run_sql(awkward_folder, expected_sql))


def test_compaction_commits_only_after_validation_passes(spark, tmp_path, monkeypatch):
    for message_id in range(2):
        original_df = ingest.load_messages(
            make_message_log(spark, message(message_id, reading())), str(tmp_path)
        )
    original_check = compaction.require_same_rows
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(
            compaction,
            "require_same_rows",
            lambda old_df, new_df: original_check(
                old_df, new_df.withColumn("gdd", lit(1.0))
            ),
        )
        compaction.compact(spark, str(tmp_path))
    assert sorted(read_table(spark, str(tmp_path)).inputFiles()) == sorted(
        original_df.inputFiles()
    )

    assert values(
        compaction.compact(spark, str(tmp_path)), "files_before", "files_after"
    ) == [(2, 1)]
    assert_same_rows(read_table(spark, str(tmp_path)), original_df)
    version = Table(spark, str(tmp_path)).version
    compaction.compact(spark, str(tmp_path))
    assert Table(spark, str(tmp_path)).version == version


def test_unpartitioned_table_is_compacted_to_target_file_size(spark, tmp_path):
    df = spark.range(0, 4_000, 1, 12)
    write_table(df, str(tmp_path))
    target_file_size = (
        compaction.get_file_stats_by_day(Table(spark, str(tmp_path)))[None].size // 2
        + 1
    )
    report_df = compaction.compact(spark, str(tmp_path), target_file_size)
    assert values(report_df, "date", "files_before", "files_after") == [(None, 12, 2)]
    assert_same_rows(read_table(spark, str(tmp_path)), df)


def test_summary_refresh_is_incremental_and_idempotent(spark, tmp_path):
    initial_messages = [
        message(1, reading(10)),
        message(2, reading(5, timestamp_at(days=-1))),
    ]
    late_message = message(3, reading(20), received_at=timestamp_at(days=3))
    summaries.refresh_daily_summary(
        make_message_log(spark, *initial_messages), str(tmp_path)
    )
    original_files = Table(spark, str(tmp_path)).read(["2023-12-31"]).inputFiles()
    for _ in range(2):
        summary_df = summaries.refresh_daily_summary(
            make_message_log(spark, *initial_messages, late_message), str(tmp_path)
        )
        assert values(
            summary_df, "date", "n_readings", "value_mean", "n_loads", "last_load"
        ) == [
            (day(-1), 1, 5, 1, day(0)),
            (day(0), 2, 15, 2, day(3)),
        ]
    assert (
        Table(spark, str(tmp_path)).read(["2023-12-31"]).inputFiles() == original_files
    )


def test_partial_then_full_day_refresh_matches_single_run(spark, tmp_path):
    morning, noon, evening = (
        message(n, reading(10 * n), received_at=timestamp_at(6 * n)) for n in (1, 2, 3)
    )
    metric_columns = ("n_readings", "value_mean", "value_max", "n_loads")
    summaries.refresh_daily_summary(make_message_log(spark, morning), str(tmp_path))
    with pytest.raises(ValueError, match="pass all that arrived"):
        summaries.refresh_daily_summary(
            make_message_log(spark, noon, evening), str(tmp_path)
        )
    for messages in ([morning, evening], [morning, noon, evening], [morning]):
        summary_df = summaries.refresh_daily_summary(
            make_message_log(spark, *messages), str(tmp_path)
        )
    assert values(summary_df, *metric_columns) == [(3, 20, 30, 1)]


def test_initial_merge_prunes_archive_before_anti_join(spark, tmp_path, anti_joined):
    archive_df = make_df(spark, [reading(id=str(n)) for n in range(500)])
    messages_df = make_message_log(
        spark, message(1, reading(21, id="7")), message(2, reading(id="new"))
    )
    merged_df = corrections.merge_feed(messages_df, str(tmp_path), archive_df)
    assert values(merged_df, "action") == ["inserted", *["kept"] * 499, "updated"]
    assert max(anti_joined) < 50


def test_accepted_readings_are_written_once_without_sorting(
    spark, tmp_path, written_plans
):
    source_path, clean_path, quarantine_path = (
        str(tmp_path / name) for name in ("in", "clean", "bad")
    )
    make_df(
        spark, [reading(20), reading(20), reading(101, "2024-02-30T10:00:00")]
    ).write.parquet(source_path)
    written_plans.clear()
    accepted_df, quarantined_df = cleaning.validate_archive(
        spark, source_path, clean_path, quarantine_path
    )
    assert len(written_plans) == 2 and not any(
        ") Sort" in plan for plan in written_plans
    )
    assert accepted_df.columns == [
        *schemas.READING_FIELDS,
        "value",
        "reading_at",
        "date",
    ]
    assert (
        values(accepted_df, "value", "reading_at", "date")
        == [(20, timestamp_at(), day(0))] * 2
    )
    assert values(quarantined_df, "value", "date", "reasons") == [
        (101, None, "bad_time,out_of_range")
    ]
    assert Table(spark, clean_path).unused_folders() == []


@pytest.mark.parametrize("day_column", [None, "date"])
def test_revalidation_overwrites_both_tables_even_with_empty_output(
    spark, tmp_path, day_column
):
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "bad")
    Table(spark, clean_path).create(
        add_typed_columns(make_df(spark, []), "value", "reading_at", "date").schema,
        day_column,
    )
    for run_index, (valid_values, invalid_values) in enumerate(
        [([20], []), ([], [101]), ([], []), ([30], [-1])]
    ):
        source_path = str(tmp_path / str(run_index))
        make_df(spark, map(reading, valid_values + invalid_values)).write.parquet(
            source_path
        )
        cleaning.validate_archive(spark, source_path, clean_path, quarantine_path)
        assert (
            values(Table(spark, clean_path).read([str(day(0))]), "value")
            == valid_values
        )
        assert values(read_table(spark, quarantine_path), "value") == invalid_values
