"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from loamflow.llm import queries, vector_search
from loamflow.llm.vector_search import (
    Quantizer,
    build_index,
    search,
    prune_candidate_pairs,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, collect_records, values


def table(spark, vectors):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors]
    return make_df(spark, rows, "vec_id long, embedding array<float>")


def verify_and_compute_recall(result, vectors: np.ndarray, k: int) -> float:
    """Validate ranking and scores, expecting every 20th vector as a query, and return recall@k."""
    result = result.toPandas().sort_values(["query_id", "rank"])
    n_hits = 0
    assert sorted(set(result.query_id)) == list(range(0, len(vectors), 20))
    for query_id, matches in result.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        assert (
            list(matches["rank"]) == list(range(1, k + 1)) and matches.vec_id.is_unique
        )
        assert matches.equals(
            matches.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        assert np.allclose(matches.score, scores[matches.vec_id], rtol=1e-12, atol=0)
        n_hits += (matches.score >= np.sort(scores)[-k] - 1e-9).sum()
    return n_hits / len(result)


def test_clustered_vectors_of_any_norm_need_few_probes_and_duplicates_are_indexed_once(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 50))[
        rng.integers(40, size=6_000)
    ] + 0.4 * rng.normal(size=(6_000, 50))
    vectors = (vectors * rng.lognormal(0, 0.3, (6_000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors))
    index = build_index(df, shard_values=50 * 200, max_sample_values=50 * 2_000)
    shard_sizes = values(index.shards.selectExpr("size(vec_ids) AS n"), "n")
    assert (sum(shard_sizes), index.copies.count()) == (4_001, 1_999) and max(
        shard_sizes
    ) < 300
    assert (
        verify_and_compute_recall(
            search(index, df.where("vec_id % 20 = 0"), 10, n_trial_queries=100),
            vectors,
            10,
        )
        > 0.9
    )
    trial_queries = df.where("vec_id % 50 = 1").toDF("query_id", "vector").toArrow()
    assert vector_search.compute_recall_curve(index, trial_queries, 10)[3] > 0.95


def test_dense_cluster_of_near_duplicates_is_searched_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_PART_VALUES", 20 * 8)
    vectors = np.random.default_rng(4).normal(size=(1_500, 20)).astype(np.float32)
    vectors[::3] = vectors[0] + vectors[::3] / 100
    df = table(spark, enumerate(vectors))
    index = build_index(df, shard_values=20 * 30)
    assert max(values(index.shards.selectExpr("size(vec_ids) AS n"), "n")) < 50
    assert (
        verify_and_compute_recall(
            search(index, df.where("vec_id % 20 = 0"), 10), vectors, 10
        )
        > 0.9
    )


def test_pruning_drops_most_distant_candidates_early_and_keeps_almost_all_neighbours():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 128))[rng.integers(30, size=900)] + 0.5 * rng.normal(
        size=(900, 128)
    )
    blocks = Quantizer(
        vectors[:1], np.linalg.qr(rng.normal(size=(128, 128)))[0]
    ).column_blocks(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = 2 - 2 * unit_vectors @ unit_vectors.T
    thresholds = np.broadcast_to(np.sort(distances)[:, 10:11] + 1e-5, distances.shape)
    assert (
        len(prune_candidate_pairs(blocks[:2], blocks[:2], thresholds, 128)[0])
        < 0.05 * distances.size
    )
    pairs = prune_candidate_pairs(blocks, blocks, thresholds, 128)
    assert (distances[pairs] <= thresholds[pairs] + 1e-5).all() and len(
        pairs[0]
    ) > 0.98 * (distances <= thresholds).sum()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (9, [1, 0]),
    ]
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [9, 9, 9]]
    df = add_conflicting_columns(
        table(spark, [*valid, (None, [9, 9]), *enumerate(invalid, 10)]),
        "vector",
        "score",
        "list_id",
    )
    result = search(
        build_index(df),
        df.where("vec_id = 0 OR vec_id > 9").union(df.where("vec_id = 0")),
        20,
    )
    assert values(result, *result.columns) == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 9, 1),
        (0, 4, 4, -1),
    ]


def test_probes_more_lists_when_too_few_candidates_are_found(spark):
    df = table(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(100, 4)).astype(np.float32)),
    )
    assert (
        search(build_index(df), df.where("vec_id < 3"), 99, recall=0.1).count()
        == 3 * 99
    )


@pytest.mark.parametrize(
    "vectors", [[], [(0, None)], [(0, [1.0])]], ids=["empty", "unusable", "alone"]
)
def test_returns_empty_result_without_candidates(spark, vectors):
    assert search(
        build_index(table(spark, vectors)), table(spark, [(0, [1.0])]), 5
    ).isEmpty()


def test_recall_on_sample_embeddings(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = collect_records(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id")
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        verify_and_compute_recall(
            queries.find_nearest_vectors(spark, folder), vectors, 20
        )
        > 0.93
    )
