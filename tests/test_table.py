"""Test that table writes are atomic, loads are idempotent, and data files are never deleted."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from loamflow.sources.files import Folder
from loamflow.sources.scratch import materialize, staged
from loamflow.sources.table import LoadTransaction, Table, read_table, write_table
from tests.support import day, make_df, values


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [{"n": 1, "date": day(0)}, {"n": 2, "date": day(1)}, {"n": 3}],
        "n int, date date",
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "a table")).create(
        rows.schema, day_column="date"
    )
    table.append(rows, LoadTransaction("first"))
    return table


def test_missing_table_raises_and_new_table_is_empty(spark, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    empty_table = Table(spark, str(tmp_path)).create(rows.schema, day_column="date")
    empty_table.append(rows.limit(0))
    assert empty_table.read().dtypes == rows.dtypes
    assert empty_table.is_empty and empty_table.read().count() == 0


def test_unused_folders_raises_for_non_table_path(spark, tmp_path):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).unused_folders()


def test_append_matches_columns_by_name_and_skips_committed_loads(spark, table, rows):
    reopened_table = Table(spark, table.path)
    reopened_table.append(rows, LoadTransaction("first"))
    reopened_table.append(rows.select("date", "n"), LoadTransaction("first", 1))
    assert values(read_table(spark, table.path), "n") == [1, 1, 2, 2, 3, 3]


def test_reopening_from_known_version_skips_listing_and_preserves_notes(
    spark, table, rows, monkeypatch
):
    known_version = table.version
    table.append(rows, LoadTransaction("second", notes={"seen": 7}))
    table.record(LoadTransaction("second", notes={"seen": 8}))
    table.append(rows, LoadTransaction("third"))
    monkeypatch.setattr(Folder, "last_match", None)
    reopened_table = Table(spark, table.path, known_version)
    assert (reopened_table.version, reopened_table.notes) == (
        known_version + 2,
        {"seen": 7},
    )
    assert reopened_table.days_between("2024-01-02") == ["2024-01-02"]


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="bigint"):
        table.append(rows.withColumn("n", col("n").cast("long")))


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    original_files = table.read(["2024-01-02"]).inputFiles()
    table.replace(
        rows.filter("n = 1").withColumn("n", lit(10)), days=["2024-01-01", None]
    )
    assert values(table.read(), "n") == [2, 10]
    assert table.read(["2024-01-02"]).inputFiles() == original_files
    assert len(table.unused_folders()) == 2 and all(
        map(os.path.isdir, table.unused_folders())
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    with pytest.raises(PySparkException):
        table.replace(rows.repartition(3).filter("assert_true(n < 3) IS NULL"))
    assert values(read_table(spark, table.path), "n") == [1, 2, 3]


def test_concurrent_write_is_rejected_without_data_loss(spark, table, rows):
    stale_table = Table(spark, table.path)
    table.append(rows)
    with pytest.raises(RuntimeError, match="Another job"):
        stale_table.replace(rows)
    assert read_table(spark, table.path).count() == 6


def test_overwrite_replaces_table_and_preserves_reader_snapshots(rows, tmp_path):
    snapshot_df = write_table(rows, str(tmp_path))
    assert values(write_table(snapshot_df.filter("n > 2"), str(tmp_path)), "n") == [3]
    assert values(snapshot_df, "n") == [1, 2, 3]


def test_scratch_files_use_checkpoint_dir_and_staged_files_are_cleaned_up(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert all(checkpoint_dir in file for file in materialize(rows).inputFiles())
    with staged(rows) as staged_df:
        files = [file.removeprefix("file://") for file in staged_df.inputFiles()]
        assert all(map(os.path.exists, files))
    assert files and not any(map(os.path.exists, files))
