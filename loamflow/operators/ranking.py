"""Per-group top N rows and exact quantiles, computed without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, row_number, xxhash64

from loamflow.operators.slices import SLICE_COLUMNS, SlicedWindow


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle.
    Above that threshold, a first pass over salted groups prunes the rows instead.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= n)

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = take_top_n(df, *keys, salt)
    return take_top_n(df, *keys)


def rank_distinct_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct ``value`` per group with its frequency and cumulative count.

    ``n_equal`` is the value's frequency, ``n_before`` the number of smaller values and ``n_total`` the
    group size. Group the result by ``keys`` and aggregate with :func:`exact_quantile` or :func:`median`.
    """
    window = SlicedWindow(keys, ["value"])
    value_counts = df.groupBy(*keys, "value").agg(count("*").alias("n_equal"))
    sliced = window.cut(value_counts, carry=["n_equal"])
    return window.with_running_count(sliced, col("n_equal")).drop(*SLICE_COLUMNS)


def _value_at(position: str) -> Column:
    return expr(f"max(value) FILTER (WHERE n_before < {position})")


def exact_quantile(percent: int) -> Column:
    """Aggregate ranked values to the nearest-rank percentile, at position ``ceil(n * percent / 100)``."""
    return _value_at(f"(n_total * {percent:d} + 99) DIV 100")


def median() -> Column:
    """Aggregate ranked values to their median, averaging the two middle values if the count is even."""
    return exact_quantile(50) / 2 + _value_at("n_total DIV 2 + 1") / 2


def compute_group_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of ``value`` and the row count ``n_values`` per group."""
    grouped = rank_distinct_values(df, keys).groupBy(*keys)
    return grouped.agg(median().alias("median"), F.sum("n_equal").alias("n_values"))
