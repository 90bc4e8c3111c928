"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive dimension sampling.

Vectors are normalized, randomly rotated and stored in column blocks. The first d of D rotated
dimensions then account for about d / D of any squared distance, with known variance, so after each block
a hypothesis test can prune candidates that are already too distant to reach the top k (Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison
Operations", 2023). The few remaining candidates are scored exactly on the original vectors.

The number of lists to probe is calibrated by running a brute-force search on a sample of the queries.
Clustered embeddings need only a few lists, while unstructured ones need most of them.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from loamflow.functions.columns import alias_columns
from loamflow.llm.batches import with_arrow_columns, to_list_array, cache_per_worker
from loamflow.llm.frames import uniform
from loamflow.operators.joins import join_skewed
from loamflow.operators.ranking import top_n_per_group
from loamflow.sources.scratch import materialize

BLOCK_DIMS = 16
# Prune a candidate if its partial distance exceeds the scaled limit by this many standard deviations.
ABANDON_SIGMAS = 3.0
_KMEANS_ROUNDS = 8
_MAX_CELLS_PER_BATCH = 1 << 20
# A list's queries are split into parts of about this many values, and each part is joined to all of its shards.
_PART_VALUES = 1 << 18
_HITS_SCHEMA = "query_id long, vec_id long, score double, list_id int"


class Quantizer(NamedTuple):
    """Coarse quantizer holding the unit-norm centroids of the inverted lists and the rotation matrix."""

    centroids: np.ndarray
    rotation: np.ndarray

    def closest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list id of the nearest centroid for each vector."""
        batches = np.array_split(
            vectors, len(vectors) * len(self.centroids) // _MAX_CELLS_PER_BATCH + 1
        )
        return np.concatenate(
            [(batch @ self.centroids.T).argmax(axis=1) for batch in batches]
        )

    def probe_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, in descending order of centroid similarity."""
        return np.argsort(-vectors @ self.centroids.T, axis=1, kind="stable")

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rotated unit vectors with shape (block, vector, dimension), zero-padding the last block."""
        rotated = np.pad(
            _normalize_vectors(vectors) @ self.rotation,
            [(0, 0), (0, -len(self.rotation) % BLOCK_DIMS)],
        )
        return np.ascontiguousarray(
            rotated.reshape(len(vectors), -1, BLOCK_DIMS).swapaxes(0, 1), np.float32
        )


class VectorIndex(NamedTuple):
    """Deduplicated vectors, keyed by their smallest id, in size-bounded ``shards`` that each belong to one list.

    ``copies`` holds the ``copy_id`` of every duplicate, so identical vectors are scanned only once.
    """

    quantizer: Quantizer
    shards: DataFrame
    copies: DataFrame


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, n_dims).astype(float)


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        *alias_columns(vec_id=col(vec_id).cast("long"), vector=col(vector))
    ).dropna()
    return df.filter(
        forall("vector", lambda x: F.abs(x) < math.inf)
        & exists("vector", lambda x: x != 0)
    )


def _fit_quantizer(sample: np.ndarray, n_lists: int, seed: int) -> Quantizer:
    """Fit spherical k-means on the distinct unit vectors and draw a uniformly random rotation."""
    rng = np.random.default_rng(seed)
    points = np.unique(_normalize_vectors(sample), axis=0)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    quantizer = Quantizer(rng.permutation(points)[:n_lists], rotation)
    for _ in range(_KMEANS_ROUNDS if len(points) else 0):
        # Start from a tiny multiple of the previous centroids so that empty lists keep theirs.
        sums = 1e-9 * quantizer.centroids
        np.add.at(sums, quantizer.closest(points), points)
        quantizer = Quantizer(_normalize_vectors(sums), rotation)
    return quantizer


def _shard_lists(df: DataFrame, rows_per_part: float) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each list on the first column, returning ``members`` per part and ``n_parts`` per list."""
    # Small enough to broadcast: one row per list.
    part_counts = broadcast(
        df.groupBy("list_id").agg(ceil(count("*") / rows_per_part).alias("n_parts"))
    )
    part = pmod(xxhash64(df.columns[0]), "n_parts").alias("part")
    members = collect_list(struct(*df.drop("list_id").columns)).alias("members")
    return (
        df.join(part_counts, "list_id").groupBy("list_id", part).agg(members),
        part_counts,
    )


def build_index(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    max_sample_values: int = 1 << 22,
    shard_values: int = 1 << 17,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors, fitting the quantizer on a sample of at most ``max_sample_values`` values.

    A vector is skipped if it or its id is null, if it is all zeros or contains a null or non-finite value,
    or if its dimension is not the most common one. Other columns are ignored, and empty input produces
    an empty index. Lists with more than ``shard_values`` values are sharded by id.
    """
    valid = materialize(_filter_valid_vectors(vectors, vec_id, vector))
    deduped = materialize(
        valid.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("n")
        )
    )
    duplicates = join_skewed(
        valid.withColumnRenamed("vec_id", "copy_id"),
        deduped.filter("n > 1"),
        ["vector"],
        "inner",
    )
    duplicates = materialize(
        duplicates.filter("copy_id != vec_id").select("vec_id", "copy_id").distinct()
    )

    dim_counts = deduped.groupBy(size("vector").alias("n_dims")).agg(
        count("*"), F.sum("n").alias("n")
    )
    n_dims, n_rows, _ = dim_counts.orderBy(desc("n"), "n_dims").first() or (1, 0, 0)
    deduped = deduped.filter(size("vector") == n_dims).select("vec_id", "vector")
    sample_size = max(max_sample_values // n_dims, 1)
    # Downsample first, otherwise every task would send a full sample to the task that applies the global limit.
    downsampled = deduped.filter(uniform("vector") * n_rows < 2 * sample_size + 20)
    sample = (
        downsampled.orderBy(xxhash64("vec_id", "vector")).limit(sample_size).toArrow()
    )
    n_lists = max(min(math.isqrt(n_rows) // 2, len(sample) // 8), 1)
    quantizer = _fit_quantizer(_to_matrix(sample["vector"], n_dims), n_lists, seed)
    get_quantizer = cache_per_worker(vectors.sparkSession, Quantizer, *quantizer)

    def assign_lists(batch: pa.Array) -> list:
        return [get_quantizer().closest(_to_matrix(batch, n_dims))]

    def rotate_shards(shards: pa.Array) -> list:
        matrices = (_to_matrix(shards[i : i + 1], n_dims) for i in range(len(shards)))
        return [
            to_list_array(
                get_quantizer().column_blocks(matrix).ravel() for matrix in matrices
            )
        ]

    assigned = materialize(
        with_arrow_columns(deduped, col("vector"), "list_id int", assign_lists)
    )
    shards, _ = _shard_lists(assigned, shard_values / n_dims)
    shards = shards.select(
        "list_id",
        *alias_columns(
            vec_ids=col("members.vec_id"), vectors=flatten("members.vector")
        ),
    )
    shards = materialize(
        with_arrow_columns(shards, col("vectors"), "blocks array<float>", rotate_shards)
    )
    return VectorIndex(quantizer, shards, duplicates)


def prune_candidate_pairs(
    query_blocks: np.ndarray,
    candidate_blocks: np.ndarray,
    limits: np.ndarray,
    n_dims: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune pairs block by block against the squared distance ``limits``; return the remaining pairs' indices.

    After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
    Beta(d / 2, (D - d) / 2). A (query, candidate) pair is pruned when its partial distance rejects the
    hypothesis that its full distance is within the limit.
    """
    fractions = np.minimum(
        np.arange(1, len(candidate_blocks) + 1) * BLOCK_DIMS / n_dims, 1
    )
    bounds = np.minimum(
        fractions
        + ABANDON_SIGMAS * np.sqrt(fractions * (1 - fractions) / (n_dims / 2 + 1)),
        1,
    ).tolist()
    query_head = query_blocks[0]
    candidate_head = candidate_blocks[0]
    sq_dists = (
        np.square(query_head).sum(axis=1)[:, None]
        + np.square(candidate_head).sum(axis=1)
        - 2 * query_head @ candidate_head.T
    )
    keep = sq_dists <= bounds[0] * limits
    (query_idx, candidate_idx), sq_dists, limits = (
        np.nonzero(keep),
        sq_dists[keep],
        limits[keep],
    )
    for query_block, candidate_block, bound in zip(
        query_blocks[1:], candidate_blocks[1:], bounds[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        sq_dists += np.einsum("ij,ij->i", diffs, diffs)
        keep = np.flatnonzero(sq_dists <= bound * limits)
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        sq_dists = sq_dists[keep]
        limits = limits[keep]
    return query_idx, candidate_idx


def _top_k_batch(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, list_id: int, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` hits per query as a record batch."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    columns = [
        query_ids[order],
        vec_ids[order],
        scores[order],
        np.full(len(order), list_id, np.int32),
    ]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score", "list_id"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting list columns to NumPy arrays."""
    for batch in batches:
        for cells in zip(*batch.columns):
            values = (
                cell.values.to_numpy() if pa.types.is_list(cell.type) else cell.as_py()
                for cell in cells
            )
            yield dict(zip(batch.schema.names, values))


def _scan(tile: dict, quantizer: Quantizer, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits in a shard, excluding those below the query's score threshold."""
    n_dims = len(quantizer.rotation)
    n_vectors = len(tile["vec_ids"])
    vectors, all_queries = (
        tile[name].reshape(-1, n_dims).astype(float) for name in ("vectors", "queries")
    )
    blocks = tile["blocks"].reshape(-1, n_vectors, BLOCK_DIMS)
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(4 * _MAX_CELLS_PER_BATCH // vectors.size, 1)
    for batch_slice in (
        slice(start, start + batch_size)
        for start in range(0, len(all_queries), batch_size)
    ):
        queries = all_queries[batch_slice]
        thresholds = tile["floors"][batch_slice]
        # Convert score thresholds to squared distances between unit vectors, with a tolerance for rounding.
        limits = (
            2
            + 1e-4
            - 2 * (thresholds / np.linalg.norm(queries, axis=1))[:, None] / norms
        ).astype(np.float32)
        query_idx, candidate_idx = prune_candidate_pairs(
            quantizer.column_blocks(queries), blocks, limits, n_dims
        )
        scores = (queries[query_idx] * vectors[candidate_idx]).sum(axis=1)
        keep = scores >= thresholds[query_idx]
        query_ids = tile["query_ids"][batch_slice][query_idx[keep]]
        vec_ids = tile["vec_ids"][candidate_idx[keep]]
        yield _top_k_batch(query_ids, vec_ids, scores[keep], tile["list_id"], k)


def _rank_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Rank hits and keep the top ``k`` per query. Spark applies the limit in each task before the shuffle."""
    return top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _probe_lists(
    index: VectorIndex, queries: DataFrame, probe_range: slice, k: int
) -> DataFrame:
    """Scan ``probe_range`` of each query's probe order, in tiles that pair a shard with a subset of its queries."""
    n_dims = len(index.quantizer.rotation)
    get_quantizer = cache_per_worker(queries.sparkSession, Quantizer, *index.quantizer)

    def select_lists(vectors: pa.Array) -> list:
        return [
            to_list_array(
                get_quantizer().probe_order(_to_matrix(vectors, n_dims))[:, probe_range]
            )
        ]

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_rows(batches):
            yield from _scan(tile, get_quantizer(), k)

    assigned = materialize(
        with_arrow_columns(queries, col("vector"), "lists array<int>", select_lists)
    )
    probes = assigned.select(
        "query_id", "floor", "vector", explode("lists").alias("list_id")
    )
    query_parts, part_counts = _shard_lists(probes, _PART_VALUES / n_dims)
    query_parts = query_parts.select(
        "list_id",
        "part",
        *alias_columns(
            query_ids=col("members.query_id"),
            floors=col("members.floor"),
            queries=flatten("members.vector"),
        ),
    )
    shards = index.shards.join(part_counts, "list_id").withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    return query_parts.join(shards, ["list_id", "part"]).mapInArrow(
        scan_tiles, _HITS_SCHEMA
    )


def compute_recall_curve(index: VectorIndex, sample: pa.Table, k: int) -> np.ndarray:
    """Return the fraction of the sample queries' exact neighbors that are in their first 1, 2, ... lists."""
    n_dims = len(index.quantizer.rotation)
    n_lists = len(index.quantizer.centroids)
    sample = sample.sort_by("query_id")
    query_ids = sample["query_id"].to_numpy()
    queries = _to_matrix(sample["vector"], n_dims)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(query_ids), k), -np.inf)
        for shard in _iter_rows(batches):
            scores = queries @ shard["vectors"].reshape(-1, n_dims).T
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
            rows, columns = np.nonzero(scores >= top_scores[:, :1])
            yield _top_k_batch(
                query_ids[rows],
                shard["vec_ids"][columns],
                scores[rows, columns],
                shard["list_id"],
                k,
            )

    exact_hits = _rank_top_k_hits(
        index.shards.drop("blocks").mapInArrow(search_exact, _HITS_SCHEMA), k
    ).toArrow()
    if not len(exact_hits):
        return np.ones(max(n_lists, 1))
    list_ranks = np.argsort(index.quantizer.probe_order(queries), axis=1)
    probe_depths = list_ranks[
        np.searchsorted(query_ids, exact_hits["query_id"].to_numpy()),
        exact_hits["list_id"].to_numpy(),
    ]
    return np.cumsum(np.bincount(probe_depths, minlength=n_lists)) / len(exact_hits)


def _search_distinct_vectors(
    index: VectorIndex, queries: DataFrame, n_probes: int, k: int
) -> DataFrame:
    """Find the top ``k`` distinct vectors per query, raising its score threshold after each round of probing."""

    def run_probe_round(
        top_hits: DataFrame, probe_round: tuple[slice, bool]
    ) -> DataFrame:
        probe_range, is_fallback = probe_round
        top_hits = materialize(top_hits)
        thresholds = top_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        pending = queries.join(thresholds, "query_id", "left").filter(
            col("floor").isNull() | lit(not is_fallback)
        )
        hits = _probe_lists(index, pending.fillna(-math.inf, "floor"), probe_range, k)
        return _rank_top_k_hits(top_hits.drop("rank").unionByName(hits), k)

    # The nearest lists set each query's pruning threshold. The last round is a fallback for queries with < k hits.
    n_initial = math.ceil(n_probes / 16)
    rounds = [
        (slice(n_initial, n_probes), False),
        (slice(n_probes, len(index.quantizer.centroids)), True),
    ]
    initial_hits = _rank_top_k_hits(
        _probe_lists(
            index, queries.withColumn("floor", lit(-math.inf)), slice(n_initial), k
        ),
        k,
    )
    return functools.reduce(
        run_probe_round, [r for r in rounds if r[0].start < r[0].stop], initial_hits
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.96,
    n_trial_queries: int = 256,
) -> DataFrame:
    """Return up to ``k`` approximate neighbors per query: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    The number of lists to probe is calibrated to reach the target ``recall`` on a sample of up to
    ``n_trial_queries`` queries. Ties are broken by the smaller id, and self-matches are excluded. Queries
    that would be invalid for indexing return no rows. Duplicate rows count once; if a query id has
    several vectors, the first in sort order is used.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    n_dims = len(index.quantizer.rotation)
    n_lists = len(index.quantizer.centroids)
    queries = _filter_valid_vectors(queries, vec_id, vector).filter(
        (size("vector") == n_dims) & lit(n_lists > 0)
    )
    queries = materialize(
        queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
    )
    sample = queries.orderBy(xxhash64("query_id")).limit(n_trial_queries).toArrow()
    # Search for k + 1 neighbors, since one of them may be the query itself.
    n_probes = (
        int(
            np.searchsorted(
                compute_recall_curve(index, sample, k + 1),
                1 - (1 - recall) * k / (k + 1),
            )
        )
        + 1
    )
    duplicates = top_n_per_group(
        index.copies, ["vec_id"], ["copy_id"], k, "place"
    ).groupBy("vec_id")
    duplicates = duplicates.agg(collect_list("copy_id").alias("copy_ids"))
    matches = join_skewed(
        _search_distinct_vectors(index, queries, n_probes, k + 1),
        duplicates,
        ["vec_id"],
    )
    hits = matches.selectExpr(
        "query_id",
        "score",
        "explode(array_append(coalesce(copy_ids, array()), vec_id)) AS vec_id",
    )
    hits = (
        hits.filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _rank_top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")
