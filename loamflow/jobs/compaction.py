"""Compaction of the small files that incremental loads leave in a table."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loamflow.functions.columns import content_hash
from loamflow.sources.layout import deal_out_by_day
from loamflow.sources.scratch import create_small_dataframe
from loamflow.sources.table import Day, Table


class FileStats(NamedTuple):
    """File count and total size of one day partition."""

    count: int
    size: int


def get_file_stats_by_day(table: Table) -> dict[Day, FileStats]:
    """Return the file count and total size of each day partition."""
    files_df = (
        table.read(with_file=True).select(table.day.alias("day"), "_file").distinct()
    )
    stats_df = files_df.groupBy(col("day").cast("string")).agg(
        F.count("*"), F.sum("_file.size")
    )
    return {day: FileStats(count, size) for day, count, size in stats_df.collect()}


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise if the DataFrames differ in row count or order-independent checksum, including duplicate rows."""
    fingerprint = F.count("*"), F.sum(content_hash(*old.columns).cast("decimal(38)"))
    before, after = old.agg(*fingerprint).union(new.agg(*fingerprint)).collect()
    if before != after:
        raise RuntimeError(
            f"The rewritten rows differ from the stored ones: {tuple(after)} for {tuple(before)}"
        )


def compact(
    spark: SparkSession, table: str, file_bytes: int = 256 * 2**20
) -> DataFrame:
    """Compact each day partition of ``table`` that has more files than its size requires.

    The new files are committed only after they are read back and verified to contain the same rows.
    Returns ``files_before`` and ``files_after`` for every ``date``.
    """
    target = Table(spark, table)
    stats_before = stats_after = get_file_stats_by_day(target)
    target_counts = {
        day: math.ceil(stats.size / file_bytes) for day, stats in stats_before.items()
    }
    if fragmented := {
        day: n_files
        for day, n_files in target_counts.items()
        if n_files < stats_before[day].count
    }:
        df = target.read(fragmented)
        repartitioned_df = deal_out_by_day(df, target.day, fragmented)
        target.replace(
            repartitioned_df,
            days=fragmented,
            rebalance=False,
            check=lambda new: require_same_rows(df, new),
        )
        stats_after = get_file_stats_by_day(target)

    file_counts = [
        (day, stats.count, stats_after[day].count)
        for day, stats in stats_before.items()
    ]
    return create_small_dataframe(
        spark, file_counts, "date date, files_before long, files_after long"
    )
