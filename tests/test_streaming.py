"""Test that streaming jobs resume from checkpoints and are unaffected by batch boundaries or replays."""

import json
import shutil

import pytest

from loamflow import schemas
from loamflow.operators.messages import decode_messages
from loamflow.plans import sql
from loamflow.sources.feed import read_messages
from loamflow.sources.table import Table, read_table, write_table
from loamflow.streaming import monitors
from tests.support import (
    timestamp_at,
    day,
    make_df,
    message,
    reading,
    values,
)


def copy_checkpoint_before_commit(checkpoint: str, batch_id: int) -> str:
    """Copy a checkpoint without the given batch's commit files and return the copy's path."""
    copy_path = f"{checkpoint}-earlier"
    commit_files = [str(batch_id), f".{batch_id}.crc"]
    shutil.copytree(
        checkpoint,
        copy_path,
        ignore=lambda path, _: commit_files if path.endswith("commits") else [],
    )
    return copy_path


def append_readings(spark, source_path: str, *readings: dict) -> None:
    make_df(spark, readings).coalesce(1).write.mode("append").parquet(source_path)


class FeedHarness:
    """Test harness that appends messages to a source directory and restarts the job after each append."""

    def __init__(self, spark, folder, job, *other_tables: str):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.source, self.table, self.checkpoint = (
            str(folder / name) for name in ("source", "table", "progress")
        )
        self.other_tables = [str(folder / name) for name in other_tables]

    def deliver(self, *messages: dict):
        make_df(self.spark, messages, schemas.MESSAGE_LOG).coalesce(1).write.mode(
            "append"
        ).parquet(self.source)
        return self.run()

    def run(self):
        stream_df = read_messages(self.spark, self.source)
        query = self.job(stream_df, self.table, *self.other_tables, self.checkpoint)
        query.awaitTermination()
        self.progress = query.lastProgress
        return read_table(self.spark, self.table)

    def repeat_last_batch(self):
        """Replay the last micro-batch by restarting from a checkpoint copy that lacks its commit."""
        last_batch_id = self.progress["batchId"]
        self.checkpoint = copy_checkpoint_before_commit(self.checkpoint, last_batch_id)
        result_df = self.run()
        assert self.progress["batchId"] == last_batch_id
        return result_df

    def files_of(self, partition_date: str) -> list[str]:
        return Table(self.spark, self.table).read([partition_date]).inputFiles()


def test_late_message_does_not_overwrite_newer_status(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitors.run_sensor_status)
    feed.deliver(message(1, reading(40, timestamp_at(5))))
    feed.deliver(message(2, reading(5, timestamp_at(4))))
    assert values(feed.repeat_last_batch(), "message_id", "status", "n_messages") == [
        (1, "adequate", 2)
    ]


def test_late_message_merges_sessions(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitors.run_probe_sessions)
    assert (
        feed.deliver(
            message(1, reading(time=timestamp_at(0))),
            message(2, reading(time=timestamp_at(72))),
        ).count()
        == 2
    )
    feed.deliver(message(3, reading(time=timestamp_at(36))))
    assert values(feed.repeat_last_batch(), "started_at", "ended_at", "n_messages") == [
        (timestamp_at(0), timestamp_at(72), 3)
    ]


def test_unaffected_session_partitions_are_not_rewritten(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitors.run_probe_sessions)
    feed.deliver(*(message(n, reading(time=timestamp_at(days=n))) for n in (0, 10, 20)))
    original_files = feed.files_of("2024-01-01") + feed.files_of("2024-01-21")
    feed.deliver(message(21, "ping"))
    sessions_df = feed.deliver(message(22, reading(time=timestamp_at(days=11))))
    assert values(sessions_df, "end_date", "n_messages") == [
        (day(0), 1),
        (day(11), 2),
        (day(20), 1),
    ]
    assert (
        len(original_files) == 2
        and feed.files_of("2024-01-01") + feed.files_of("2024-01-21") == original_files
    )


def test_forecast_errors_count_messages_once_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    feed = FeedHarness(spark, tmp_path, monitors.run_forecast_errors, "forecasts")
    forecasts = [
        {"site_id": "s", "horizon": n + 1, "date": day(n), "forecast": 20.0 - n}
        for n in (0, 1)
    ]
    write_table(
        make_df(
            spark, forecasts, "site_id string, horizon int, date date, forecast double"
        ),
        *feed.other_tables,
    )
    feed.deliver(*(message(n, reading(21, timestamp_at(days=n))) for n in range(3)))
    original_files = feed.files_of("2024-01-01")
    feed.deliver(
        message(3, reading(11, timestamp_at(days=1))),
        message(4, reading(101, timestamp_at(days=1))),
    )
    errors = values(
        feed.repeat_last_batch(), "horizon", "n_readings", "actual", "error"
    )
    assert errors == [(1, 1, 21, 1), (2, 2, 16, -3)]
    assert original_files and feed.files_of("2024-01-01") == original_files


def test_message_is_counted_once_in_each_of_four_sliding_windows(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitors.run_sliding_moisture)
    feed.deliver(message(1, reading(30, timestamp_at(6))))
    feed.deliver(message(2, reading(10, timestamp_at(5.9))))
    assert values(
        feed.repeat_last_batch(),
        "window_start",
        "n_readings",
        "moisture_mean",
        "n_irrigate_now",
    ) == [
        (timestamp_at(-18), 1, 10, 1),
        *((timestamp_at(hours), 2, 20, 1) for hours in (-12, -6, 0)),
        (timestamp_at(6), 1, 30, 0),
    ]


def test_depletion_spans_batches_and_is_idempotent_on_replay(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitors.run_continuous_depletion, "last")
    feed.deliver(message(1, reading(30, timestamp_at(2))))
    feed.deliver(
        message(2, reading(9, timestamp_at(1))),
        message(3, reading(26, timestamp_at(4))),
        message(4, reading(1, timestamp_at(4))),
    )
    assert values(feed.repeat_last_batch(), "message_id", "arrival", "depletion") == [
        (1, "new", None),
        (2, "late", None),
        (3, "new", -4),
        (4, "repeat", None),
    ]
