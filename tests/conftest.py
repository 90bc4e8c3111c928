"""Shared fixtures."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from loamflow.operators import slices
from loamflow.session import build_session
from tests import awkward

# Test jobs are too short to benefit from the JVM's optimizing compiler, and on a local file system Hadoop
# spawns a process for every file that it writes.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        # Results must not depend on the session time zone, so test in one with a 30-minute DST shift.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that even small test groups are split into many slices."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 3)


@pytest.fixture
def written_plans(monkeypatch, capsys, settings) -> list[str]:
    """Capture the physical plan of every Parquet write during the test, including staging writes."""
    settings({"spark.sql.debug.maxToStringFields": "200"})
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
