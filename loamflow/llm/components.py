"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step redirects edges to the smallest node in a neighborhood, so long chains converge in a
logarithmic number of iterations. Minima are aggregated map-side and joined back with sort-merge
joins, whose skewed keys Spark splits, so no single process holds all the edges of a component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from loamflow.sources.scratch import materialize


def _get_min_max_neighbors(edges: DataFrame) -> DataFrame:
    """Return each node's minimum and maximum neighbor, materialized so that downstream joins can split skewed keys."""
    return materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("lowest"), F.max("other").alias("highest")
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges = edges.filter(col("a") != col("b"))
    # From here on, every edge is directed from the larger node to the smaller one.
    edges = materialize(
        edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("other")
        ).distinct()
    )
    while True:
        neighbor_bounds = _get_min_max_neighbors(edges)
        min_neighbors = neighbor_bounds.select(col("node").alias("other"), "lowest")
        two_hop_edges = materialize(
            edges.join(min_neighbors.hint("merge"), "other", "left")
        )
        if (
            neighbor_bounds.filter("lowest != highest").isEmpty()
            and two_hop_edges.filter("lowest IS NOT NULL").isEmpty()
        ):
            return edges.withColumnRenamed("other", "root")
        large_stars = two_hop_edges.select(
            "node", coalesce("lowest", "other").alias("other")
        )
        source_node = when(col("other") == col("lowest"), col("node")).otherwise(
            col("other")
        )
        small_stars = large_stars.join(
            _get_min_max_neighbors(large_stars).hint("merge"), "node"
        )
        edges = materialize(
            small_stars.select(
                source_node.alias("node"), col("lowest").alias("other")
            ).distinct()
        )
