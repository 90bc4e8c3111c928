"""File-based JSON message feeds, used in place of a message broker.

Two formats are supported. ``parquet`` is a consumer log with ``message_id``, ``received_at`` and
``payload`` columns. ``lines`` is the producer's output: UTF-8 text with one payload per line.
Streaming queries write each batch to a subdirectory. The operators also accept any other source
with these columns.
"""

from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loamflow.schemas import MESSAGE_LOG
from loamflow.sources.inputs import create_stream_reader, spread

FeedFormat = Literal["parquet", "lines"]

# Repeated weather data makes messages compress about 10x. Compressed files are not splittable,
# so cap them at a size that a single task can read quickly.
LINE_WRITE_OPTIONS = {"compression": "lz4", "maxRecordsPerFile": "500000"}

# At the default compression level, gzip takes longer than generating the messages.
GZIP_WRITE_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _read_payloads(
    reader: DataFrameReader | DataStreamReader, source: str, feed_format: FeedFormat
) -> DataFrame:
    reader = reader.option("recursiveFileLookup", True)
    if feed_format == "parquet":
        return reader.schema(MESSAGE_LOG).parquet(source)
    if feed_format == "lines":
        return reader.text(source).withColumnRenamed("value", "payload")
    raise ValueError(f"Unknown feed format {feed_format!r}; use 'parquet' or 'lines'")


def scan_messages(
    spark: SparkSession, source: str, feed_format: FeedFormat = "parquet"
) -> DataFrame:
    """Read all messages currently in ``source`` as a batch DataFrame."""
    messages = _read_payloads(spark.read, source, feed_format)
    return spread(messages, "message_id") if feed_format == "parquet" else messages


def read_messages(
    spark: SparkSession,
    source: str,
    feed_format: FeedFormat = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Read messages arriving in the ``source`` directory as a streaming DataFrame."""
    return _read_payloads(create_stream_reader(spark, max_files), source, feed_format)


def publish_messages(messages: DataFrame, target: str, **options: str) -> None:
    """Append each ``payload`` as a text line in the ``target`` directory, passing ``options`` to the writer."""
    messages.select("payload").write.options(**LINE_WRITE_OPTIONS | options).mode(
        "append"
    ).text(target)


def backup_jsonl(messages: DataFrame, path: str) -> None:
    """Append messages to a portable backup in gzipped JSON Lines format."""
    publish_messages(messages, path, **GZIP_WRITE_OPTIONS)
