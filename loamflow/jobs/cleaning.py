"""Jobs that split raw input into valid and quarantine tables without losing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loamflow.operators import quality, verdicts
from loamflow.operators.joins import anti_join_keys
from loamflow.operators.messages import with_reading_fields, to_typed_columns
from loamflow.schemas import READING_FIELDS, READINGS
from loamflow.session import changed_settings, get_scan_split_settings
from loamflow.sources.files import Folder
from loamflow.sources.inputs import require_columns, scan_readings, spread
from loamflow.sources.scratch import materialize, create_scratch_folder, staged
from loamflow.sources.table import Table, write_table

# A task falls back to sorting by partition once this many files are open. Two output partitions never hit the limit.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def validate_archive(
    spark: SparkSession, source_path: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid, typed readings to ``clean_path`` and rejected ones, with reasons, to ``quarantine_path``.

    Readings are validated and partitioned by outcome in a single pass. The accepted partition's files
    become the clean table, so only rejected rows are written twice.
    """
    require_columns(spark, source_path, READINGS)
    validated_df = quality.validate_readings(
        spread(scan_readings(spark, source_path), "id")
    )
    table = Table(spark, clean_path)
    with table.draft_folder() as staging_dir, changed_settings(
        spark, _UNSORTED_WRITES | get_scan_split_settings(spark)
    ):
        validated_df.write.parquet(
            staging_dir.path, mode="append", partitionBy="accepted"
        )
        accepted_dir = "accepted=true"
        rejected_dir = "accepted=false"
        for partition_dir in (accepted_dir, rejected_dir):
            Folder(spark, f"{staging_dir.path}/{partition_dir}").make()
        table.replace_from(
            staging_dir, accepted_dir, validated_df.drop("accepted", "reasons").schema
        )
        rejected_df = spark.read.schema(validated_df.drop("accepted").schema).parquet(
            f"{staging_dir.path}/{rejected_dir}"
        )
        return table.read(), write_table(rejected_df, quarantine_path)


def validate_feed(
    messages: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write flattened valid messages to ``accepted_path`` and raw invalid ones to ``quarantine_path``.

    Each message is validated once, so it is written to exactly one of the two tables.
    """
    validated_df = quality.validate_messages(messages).withColumn(
        "payload", expr("if(reason IS NULL, NULL, payload)")
    )
    with staged(to_typed_columns(validated_df)) as staged_df:
        rejected_df = staged_df.filter("reason IS NOT NULL").select(
            "message_id", "received_at", "reason", "payload"
        )
        return (
            write_table(
                staged_df.filter("reason IS NULL").drop("reason", "payload"),
                accepted_path,
            ),
            write_table(rejected_df, quarantine_path),
        )


def build_trusted(
    archive: DataFrame, messages: DataFrame, trusted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Merge the feed into the archive, write the trusted readings, and quarantine the rest with their verdicts."""
    with create_scratch_folder(archive.sparkSession) as scratch_dir:
        latest_df = materialize(
            quality.get_latest_versions(with_reading_fields(messages)), scratch_dir
        )
        replaced_ids_df = materialize(
            archive.select("id").join(latest_df, "id", "left_semi"), scratch_dir
        )
        unchanged_df = anti_join_keys(
            spread(archive, "id"), replaced_ids_df, ["id"], scratch_dir
        )
        validated_df = verdicts.with_verdicts(
            unchanged_df.unionByName(latest_df, allowMissingColumns=True)
        )
    return (
        write_table(
            validated_df.filter(col("verdict") == verdicts.TRUSTED).drop("verdict"),
            trusted_path,
        ),
        write_table(
            validated_df.filter(col("verdict") != verdicts.TRUSTED), quarantine_path
        ),
    )


def deduplicate(
    readings: DataFrame, table_path: str, conflicts_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write deduplicated readings to ``table_path``, and copy those that share an id to ``conflicts_path``."""
    with staged(quality.count_copies(readings)) as distinct_df:
        counted_df = quality.with_version_counts(distinct_df).select(
            *READING_FIELDS, "n_copies", "n_versions"
        )
        stored_df = write_table(counted_df, table_path)
    return stored_df, write_table(stored_df.filter("n_versions > 1"), conflicts_path)
