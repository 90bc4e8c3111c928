"""Approximate nearest neighbor search over weekly moisture curves, with roughly constant work per site.

A forest of random trees partitions the curves into small leaves: each oversized cell samples a few
curves as pivots, and each curve is assigned to its nearest pivot. Curves are compared only within a leaf.
A final refinement pass adds neighbors of neighbors as candidates (Dong, Charikar and Li, 2011), which
recovers most of the neighbors that all trees missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    map_keys,
    sort_array,
    trunc,
    unix_date,
    xxhash64,
)

from loamflow.functions.columns import alias_columns
from loamflow.operators.joins import join_skewed
from loamflow.operators.ranking import top_n_per_group
from loamflow.operators.readings import aggregate_daily_moisture
from loamflow.sources.scratch import materialize

N_TREES = 6
LEAF_CURVES = 400
MAX_PIVOTS = 16


def build_weekly_curves(readings: DataFrame, min_days: int = 14) -> DataFrame:
    """Return weekly mean moisture for sites with at least ``min_days`` days, imputing missing weeks with the site mean."""
    weekly = (
        aggregate_daily_moisture(readings)
        .groupBy("site_id", unix_date(trunc("date", "week")).alias("week"))
        .agg(
            *alias_columns(
                n_days=count("*"),
                n=F.sum("n_readings"),
                total=expr("sum(n_readings * moisture_mean)"),
            )
        )
    )
    sites = materialize(
        weekly.groupBy("site_id")
        .agg(
            expr("map_from_entries(collect_list((week, total / n)))").alias("means"),
            expr("sum(total) / sum(n)").alias("overall"),
            F.sum("n_days").alias("n_days"),
        )
        .filter(col("n_days") >= min_days)
    )
    weeks = sites.select(explode(map_keys("means")).alias("week")).agg(
        sort_array(collect_set("week"))
    )
    curve_sql = "transform(weeks, week -> coalesce(means[week], overall)) AS curve"
    return sites.withColumn("weeks", weeks.scalar()).selectExpr("site_id", curve_sql)


def _distance(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square) / size({left}))"


def assign_forest_leaves(curves: DataFrame) -> DataFrame:
    """Assign each of the distinct ``curves`` to one leaf ``cell`` per tree; ``n_pivots`` counts its pivot comparisons.

    A cell is identified by its path from the root. Each iteration descends one level in all trees, using joins that Spark can split.
    """
    pending = curves.selectExpr(
        "site_id", "curve", f"explode(sequence(1, {N_TREES})) AS tree", "0 AS n_pivots"
    )
    pending = pending.withColumn("cell", col("tree").cast("string")).drop("tree")
    leaves = pending.limit(0)
    # Break ties so that a pivot is assigned to itself even if distances underflow; this ensures every cell shrinks.
    pivot_distances = f"transform(pivots, p -> ({_distance('curve', 'p.curve')}, p.site_id <> site_id, p.place AS place))"
    while True:
        oversized_cells = (
            pending.groupBy("cell")
            .agg(count("*").alias("size"))
            .filter(col("size") > LEAF_CURVES)
        )
        sampled = top_n_per_group(
            pending,
            ["cell"],
            [xxhash64("cell", "site_id"), "site_id"],
            MAX_PIVOTS,
            "place",
        )
        sampled = sampled.join(oversized_cells, "cell").filter(
            col("place") <= ceil(2 * col("size") / LEAF_CURVES)
        )
        pivots = materialize(
            sampled.groupBy("cell").agg(
                expr("collect_list((place, site_id, curve)) AS pivots")
            )
        )
        if pivots.isEmpty():
            return leaves.unionByName(pending)
        assigned = pending.join(pivots, "cell", "left").selectExpr(
            "site_id",
            "curve",
            "n_pivots + coalesce(array_size(pivots), 0) AS n_pivots",
            f"concat_ws('.', cell, array_min({pivot_distances}).place) AS cell",
            "pivots IS NULL AS is_leaf",
        )
        assigned = materialize(assigned)
        leaves = leaves.unionByName(assigned.filter("is_leaf").drop("is_leaf"))
        pending = assigned.filter("NOT is_leaf").drop("is_leaf")


def _nearest_in_leaves(leaves: DataFrame, k: int) -> DataFrame:
    def find_leaf_neighbors(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("site_id")
        curves = np.stack(leaf["curve"].to_numpy())
        # One matrix product gives all squared distances, up to a per-row constant; centering first preserves precision.
        centered = curves - curves.mean(axis=0)
        distance_scores = (centered**2).sum(axis=1) - 2 * centered @ centered.T
        np.fill_diagonal(distance_scores, np.inf)
        nearest = np.argsort(distance_scores, axis=1, kind="stable")[
            :, : min(k, len(leaf) - 1)
        ]
        query_idx = np.arange(len(leaf)).repeat(nearest.shape[1])
        neighbor_idx = nearest.ravel()
        distances = np.sqrt(
            ((curves[query_idx] - curves[neighbor_idx]) ** 2).mean(axis=1)
        )
        site_ids = leaf["site_id"]
        return pa.table(
            {
                "site_id": site_ids.take(query_idx),
                "neighbor_site_id": site_ids.take(neighbor_idx),
                "distance": distances,
            }
        )

    return leaves.groupBy("cell").applyInArrow(
        find_leaf_neighbors, "site_id string, neighbor_site_id string, distance double"
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        pairs, ["site_id"], ["distance", "neighbor_site_id"], k, "neighbor_rank"
    )
    return ranked.select("site_id", "neighbor_rank", "neighbor_site_id", "distance")


def _search_distinct_curves(curves: DataFrame, k: int) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each of the distinct ``curves``."""
    leaf_neighbors = _top_k_neighbors(
        _nearest_in_leaves(assign_forest_leaves(curves), k + 2).distinct(), k + 2
    )
    leaf_neighbors = materialize(leaf_neighbors.select("site_id", "neighbor_site_id"))
    two_hop_neighbors = (
        leaf_neighbors.toDF("site_id", "via")
        .join(leaf_neighbors.toDF("via", "neighbor_site_id"), "via")
        .drop("via")
    )
    # Fixed fallback candidates provide neighbors for a curve that falls only into singleton leaves.
    fallback_ids = [
        site_id
        for (site_id,) in curves.select("site_id")
        .orderBy("site_id")
        .limit(k + 1)
        .collect()
    ]
    fallback_pairs = curves.select(
        "site_id", explode(lit(fallback_ids).cast("array<string>"))
    )
    candidates = (
        leaf_neighbors.union(two_hop_neighbors)
        .union(fallback_pairs)
        .filter("site_id <> neighbor_site_id")
        .distinct()
    )
    neighbor_curves = curves.selectExpr("site_id AS neighbor_site_id", "curve AS other")
    pairs = candidates.join(neighbor_curves, "neighbor_site_id").join(curves, "site_id")
    return _top_k_neighbors(
        pairs.withColumn("distance", expr(_distance("curve", "other"))), k
    )


def find_nearest_curves(curves: DataFrame, k: int = 5) -> DataFrame:
    """Return each site's approximate ``k`` nearest neighbors, ranked by the exact RMS difference in ``curve``.

    Identical curves are deduplicated before the search, and only the first ``k + 1`` sites that share
    a curve are eligible as neighbors.
    """
    sites_by_curve = top_n_per_group(
        curves, ["curve"], ["site_id"], k + 1, "copy"
    ).groupBy("curve")
    distinct_curves = materialize(
        sites_by_curve.agg(
            *alias_columns(site_id=F.min("site_id"), sites=collect_list("site_id"))
        )
    )
    self_pairs = distinct_curves.selectExpr(
        "site_id", "site_id AS neighbor_site_id", "0D AS distance"
    )
    candidates = (
        _search_distinct_curves(distinct_curves.drop("sites"), k)
        .select(self_pairs.columns)
        .union(self_pairs)
        .join(
            distinct_curves.selectExpr(
                "site_id AS neighbor_site_id", "explode(sites) AS site"
            ),
            "neighbor_site_id",
        )
        .groupBy("site_id")
        .agg(
            expr(
                "sort_array(collect_list((distance, site AS neighbor_site_id))) AS offers"
            )
        )
    )
    candidates_by_curve = distinct_curves.join(candidates, "site_id").select(
        "curve", "offers"
    )
    neighbors_sql = (
        f"slice(filter(offers, offer -> offer.neighbor_site_id <> site_id), 1, {k:d})"
    )
    return (
        join_skewed(curves, candidates_by_curve, ["curve"], "inner")
        .selectExpr("site_id", f"posexplode({neighbors_sql}) AS (place, offer)")
        .selectExpr(
            "site_id",
            "place + 1 AS neighbor_rank",
            "offer.neighbor_site_id",
            "offer.distance",
        )
    )


def find_similar_sites(readings: DataFrame, k: int = 5) -> DataFrame:
    """Find each site's ``k`` most similar sites by moisture history, for use as substitutes when its probes fail."""
    return find_nearest_curves(build_weekly_curves(readings), k)
