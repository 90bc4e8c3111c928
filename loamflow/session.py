"""Spark session configuration tuned for these jobs. They also run on any other session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Late messages create many small date partitions, where cost depends on file count rather than size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Some streaming queries hold more state than fits on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams and batch loads rerun the same plans; these two settings keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, which is slow for wide schemas.
    "spark.sql.ui.explainMode": "simple",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Recording the Python call site of each expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SPLITS_PER_CORE = 4

# Per session and overridden config key: the original value, then each active override, oldest first.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_setting_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("loamflow").config(
        map={**SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # The default of 200 shuffle partitions would give each stream 200 state stores on a single machine.
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a session size setting, such as ``64m``, in bytes."""
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the ``with`` block.

    Contexts from different threads may overlap. The most recent active override takes precedence,
    and the last context to exit restores the original value.
    """
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _setting_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _setting_overrides.setdefault((spark, key), {spark: previous_value})
        overrides[token] = value
    try:
        yield
    finally:
        with _setting_overrides_lock:
            del overrides[token]
            if len(overrides) == 1:
                del _setting_overrides[spark, key]
            if (effective_value := next(reversed(overrides.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)


def get_scan_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that give each core several input splits, reducing idle time from stragglers and skew."""
    key = "spark.sql.files.minPartitionNum"
    return {
        key: str(
            max(
                int(spark.conf.get(key, None) or 0),
                SPLITS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        )
    }
