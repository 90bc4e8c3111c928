"""Tests that splitting rows with a key bitmap preserves all rows and produces no false negatives."""

import pytest

from loamflow.operators import joins
from tests.support import assert_same_rows, values


@pytest.mark.parametrize(
    ("max_blocks", "most_candidates"), [(joins.MAX_BLOCKS, 1_000), (1, 5_000)]
)
def test_key_bitmap_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, max_blocks, most_candidates
):
    monkeypatch.setattr(joins, "MAX_BLOCKS", max_blocks)
    df = spark.range(10_000).selectExpr("string(nullif(id DIV 2, 7)) AS key", "id")
    keys_df = df.filter("id < 500")
    candidate_ids, unmatched_ids = (
        values(split_df, "id") for split_df in joins.split_by_keys(df, keys_df, ["key"])
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert (
        candidate_ids[:500] == list(range(500)) and len(candidate_ids) < most_candidates
    )
    for excluded_df in (keys_df, keys_df.limit(0)):
        assert_same_rows(
            joins.anti_join_keys(df, excluded_df, ["key"]),
            df.join(excluded_df, "key", "left_anti"),
        )
