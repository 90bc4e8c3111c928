"""K-means clustering of sites into moisture regimes by mean and standard deviation.

Lloyd's algorithm is initialized from equal-sized groups ordered by mean moisture. Unlike random
initialization, this is deterministic and can only improve on that baseline grouping. Each
iteration is a single aggregation over the sites that returns one row per regime.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, count_if, expr, lit, struct

from loamflow.functions.columns import (
    exact_stddev,
    alias_columns,
    with_computed_columns,
)
from loamflow.operators.readings import filter_plausible_moisture
from loamflow.operators.slices import with_global_position
from loamflow.schemas import SITE
from loamflow.sources.scratch import materialize, create_small_dataframe

Point = tuple[float, float]

_LABELS_SCHEMA = "regime int, cluster int, center_mean double, center_stddev double"


def compute_site_features(readings: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of moisture for each site."""
    mean = expr("if(min(value) = max(value), min(value), avg(value))")
    by_site = filter_plausible_moisture(readings, SITE, "date").groupBy("site_id")
    return by_site.agg(
        *alias_columns(
            moisture_mean=mean, moisture_stddev=exact_stddev("value", sample=False)
        )
    )


def _nearest_center(centers: list[Point]) -> Column:
    distances = (
        f"hypot(moisture_mean - {x!r}D, moisture_stddev - {y!r}D)" for x, y in centers
    )
    candidates = ", ".join(
        f"named_struct('d', {distance}, 'i', {i})"
        for i, distance in enumerate(distances)
    )
    return expr(f"array_min(array({candidates})).i") if centers else lit(0)


def _summarize_clusters(assigned: DataFrame) -> list[Row]:
    """Collect the size, center, minimum and maximum points, and reassigned site count of each ``regime``."""
    point = struct("moisture_mean", "moisture_stddev")
    aggregates = alias_columns(
        n_sites=count("*"),
        n_moved=count_if("moved"),
        center=struct(avg("moisture_mean"), avg("moisture_stddev")),
        lowest=F.min(point),
        highest=F.max(point),
    )
    return sorted(assigned.groupBy("regime").agg(*aggregates).collect())


def _update_centers(clusters: list[Row], k: int) -> list[Point]:
    """Return the cluster centers, reseeding empty clusters with points from the largest splittable ones."""
    splittable = sorted(
        (r for r in clusters if r.lowest != r.highest), key=lambda r: -r.n_sites
    )
    reseed_points = [
        r.lowest if tuple(r.center) == tuple(r.highest) else r.highest
        for r in splittable
    ]
    return [tuple(point) for point in [r.center for r in clusters] + reseed_points][:k]


def cluster_points(
    points: DataFrame, k: int = 4, tolerance: float = 0.002, max_iterations: int = 1_000
) -> DataFrame:
    """Add each site's ``cluster``, numbered from driest to wettest, and that cluster's center.

    Converges when the fraction of sites that would change cluster is at most ``tolerance``, and
    raises ``RuntimeError`` if that takes more than ``max_iterations``. Produces ``k`` clusters, or one
    per distinct point if there are fewer than ``k``.
    """
    # The first n mod k groups each get one extra site.
    initial_cluster = expr(f"""int(greatest(
        n_before DIV (n_total DIV {k:d} + 1),
        (n_before - pmod(n_total, {k:d})) DIV nullif(n_total DIV {k:d}, 0)))""")
    ordered = with_global_position(points, ["moisture_mean", "site_id"])
    initial_stats = _summarize_clusters(
        ordered.withColumns({"regime": initial_cluster, "moved": lit(True)})
    )

    centers = _update_centers(initial_stats, k)
    clusters = _summarize_clusters(
        points.withColumns({"regime": _nearest_center(centers), "moved": lit(True)})
    )
    for _ in range(max_iterations):
        new_centers = _update_centers(clusters, k)
        assigned = with_computed_columns(
            points, regime=_nearest_center(new_centers), old=_nearest_center(centers)
        )
        new_clusters = _summarize_clusters(
            assigned.withColumn("moved", expr("regime <> old"))
        )
        has_all_clusters = len(new_centers) == len(clusters)
        if has_all_clusters and sum(r.n_moved for r in new_clusters) <= tolerance * sum(
            r.n_sites for r in clusters
        ):
            break
        centers, clusters = new_centers, new_clusters
    else:
        raise RuntimeError(
            f"The regimes have not settled after {max_iterations} iterations"
        )

    label_rows = [
        (r.regime, i, *r.center)
        for i, r in enumerate(sorted(clusters, key=lambda r: r.center))
    ]
    labels = create_small_dataframe(points.sparkSession, label_rows, _LABELS_SCHEMA)
    return (
        points.withColumn("regime", _nearest_center(centers))
        .join(broadcast(labels), "regime")
        .drop("regime")
    )


def cluster_sites_by_moisture(readings: DataFrame, k: int = 4) -> DataFrame:
    """Cluster sites into ``k`` moisture regimes, so that irrigation can be planned per cluster."""
    return cluster_points(materialize(compute_site_features(readings)), k)
