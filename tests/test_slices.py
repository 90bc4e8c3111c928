"""Tests that sliced windows and rankings match unsliced window results while keeping slices small."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, isnull, lag, lit

from loamflow.operators import ranking, slices
from loamflow.operators.slices import SLICE_COLUMNS, SlicedWindow, with_global_position
from tests.support import assert_same_rows, make_df, values

pytestmark = pytest.mark.usefixtures("tiny_slices")

SLICED_WINDOW = SlicedWindow(["key"], ["time", "n"])


def reference_window():
    return Window.partitionBy("key").orderBy("time", "n")


@pytest.fixture(scope="module")
def data():
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["hot", "hot", None, "", f"k{rng.randrange(40)}"]),
            "time": rng.choice([None, 5, 5, rng.randrange(100)]),
            "n": n,
            "value": rng.choice([None, *[1.0] * 8, float(rng.randrange(50))]),
        }
        for n in range(1_500)
    ]


@pytest.fixture
def rows(spark, data):
    return make_df(spark, data, "key string, time int, n int, value double")


def test_previous_matches_lag(rows):
    actual_df = SLICED_WINDOW.cut(rows, ["value"]).select(
        "n", SLICED_WINDOW.previous("value", 0.0), SLICED_WINDOW.previous("time")
    )
    expected_df = rows.select(
        "n",
        lag("value", 1, 0.0).over(reference_window()),
        lag("time").over(reference_window()),
    )
    assert_same_rows(actual_df.toDF(*"abc"), expected_df.toDF(*"abc"))


def test_running_counts_and_maxima_carry_across_slice_boundaries(rows):
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    running_count_df = SLICED_WINDOW.with_running_count(
        SLICED_WINDOW.cut(rows), col("n")
    )
    expected_columns = {
        "n_before": coalesce(F.sum("n").over(preceding_window), lit(0)),
        "n_total": F.sum("n").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        running_count_df.drop(*SLICE_COLUMNS), rows.withColumns(expected_columns)
    )
    running_max_df = SLICED_WINDOW.with_earlier_max(
        SLICED_WINDOW.cut(rows), high=col("value")
    )
    assert_same_rows(
        running_max_df.drop(*SLICE_COLUMNS),
        rows.withColumn("high", F.max("value").over(preceding_window)),
    )


def test_peers_are_aggregated_across_slice_boundaries(rows):
    actual_df = SLICED_WINDOW.with_peer_aggregates(
        SLICED_WINDOW.cut(rows), mean=avg("value")
    )
    expected_df = rows.withColumn(
        "mean", avg("value").over(Window.partitionBy("key", "time"))
    )
    assert_same_rows(actual_df.drop(*SLICE_COLUMNS), expected_df)


def test_runs_are_merged_across_slice_boundaries(rows, data):
    window = SlicedWindow(["key"], ["n"])
    lagged_df = window.cut(rows, ["value"]).withColumn(
        "before", window.previous("value", -1.0)
    )
    is_run_start = expr("value IS DISTINCT FROM before")
    is_long_run = col("size") >= 3
    runs_df = window.runs(
        lagged_df,
        is_run_start,
        is_long_run,
        first=(F.min, col("n")),
        size=(F.sum, lit(1)),
    )
    sorted_rows = sorted(data, key=lambda row: (repr(row["key"]), row["n"]))
    expected = [
        list(run)
        for _, run in itertools.groupby(
            sorted_rows, lambda row: (row["key"], row["value"])
        )
    ]
    assert values(runs_df, "first", "size") == sorted(
        (run[0]["n"], len(run)) for run in expected if len(run) >= 3
    )


def test_hot_key_is_split_into_small_deterministic_slices(rows):
    sliced_df = SLICED_WINDOW.cut(rows)
    assert max(values(sliced_df.groupBy("key", "_slice").count(), "count")) < 75
    assert_same_rows(
        sliced_df.select("n", "_slice"),
        SLICED_WINDOW.cut(rows.repartition(5)).select("n", "_slice"),
    )


def test_hot_key_with_wide_rows_is_split_at_high_shuffle_partition_count(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 100)
    settings({"spark.sql.shuffle.partitions": "20000"})
    wide_df = spark.range(3_000).selectExpr(
        "'hot' AS key", "repeat('label ', 500) AS time", "id AS n"
    )
    slice_sizes = Counter(SLICED_WINDOW.cut(wide_df).select("_slice").collect())
    assert len(slice_sizes) > 20 and max(slice_sizes.values()) < 600


def test_byte_limit_caps_slice_boundaries_but_keeps_minimum(spark, monkeypatch):
    wide_df = spark.range(2_000).selectExpr(
        "'hot' AS key", "repeat('x', 1000) AS time", "id AS n"
    )
    for max_bytes in (200_000, 1):
        monkeypatch.setattr(slices, "MAX_CUT_BYTES", max_bytes)
        results = values(
            SLICED_WINDOW.cut(wide_df).withColumn(
                "before", SLICED_WINDOW.previous("n", -1)
            ),
            "n",
            "before",
            "_slice",
        )
        assert all(previous == n - 1 for n, previous, _ in results)
        assert (
            slices.MIN_GROUP_BOUNDARIES
            <= results[-1][2]
            <= max(max_bytes // 1_000, slices.MIN_GROUP_BOUNDARIES)
        )


def test_small_groups_are_rarely_split(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id AS n"
    )
    split_keys = values(
        SLICED_WINDOW.cut(df).filter("_slice > 0").select("key").distinct(), "key"
    )
    assert split_keys[0] == -1 and len(split_keys) < 5


def test_global_positions_are_consecutive_for_sparse_sort_keys(rows, data):
    numbered_df = with_global_position(
        rows.withColumn("sparse", expr("n * n - 77")), ["sparse"]
    )
    assert values(numbered_df, "n", "n_before", "n_total") == [
        (n, n, len(data)) for n in range(len(data))
    ]


def test_medians_are_exact(rows, data):
    medians_df = ranking.compute_group_medians(
        rows.selectExpr("key", "double(n DIV 7) AS value"), ["key"]
    )
    for key, median, size in values(medians_df, "key", "median", "n_values"):
        group_values = [row["n"] // 7 for row in data if row["key"] == key]
        assert (median, size) == (statistics.median(group_values), len(group_values))


@pytest.mark.parametrize("n", [3, 1_200])
def test_top_n_per_group_handles_small_and_large_n(rows, n):
    top_df = ranking.top_n_per_group(
        rows.withColumn("all", isnull("n")), ["all"], [desc("n")], n, "place"
    )
    assert values(top_df, "place", "n") == [
        (rank, 1_500 - rank) for rank in range(1, n + 1)
    ]
