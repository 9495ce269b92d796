"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum aggregation and a join. Adjacency lists are never collected, the edge count never
grows, and in practice even a long chain converges in a logarithmic number of iterations.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.llm.frames import hint_hash_join
from crawlrisk.session import materialize_as_table

# Shuffle partitions are tuned for the corpus, which is usually far larger than the graph, so size files by edge count.
_EDGES_PER_FILE = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the minimum of its component. Roots themselves are omitted."""
    oriented_edges = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize_as_table(oriented_edges.distinct())
    n_files = max(
        math.ceil(edges.count() / _EDGES_PER_FILE),
        edges_df.sparkSession.sparkContext.defaultParallelism,
    )

    def write_table(df: DataFrame) -> DataFrame:
        # A checkpoint would keep the planner's size estimate, which is squared by every join until planning stalls.
        return materialize_as_table(df.coalesce(n_files))

    while True:
        min_neighbours = write_table(_find_min_neighbours(edges))
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star = edges.join(
            hint_hash_join(min_neighbours), F.expr("low = node"), "left"
        )
        if (
            min_neighbours.filter("has_several").isEmpty()
            and not large_star.filter("root IS NOT NULL").count()
        ):
            return min_neighbours.select("node", "root")
        edges = write_table(
            large_star.selectExpr("high", "coalesce(root, low) AS low").distinct()
        )

        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        small_star = edges.join(
            hint_hash_join(write_table(_find_min_neighbours(edges))),
            F.expr("high = node"),
        )
        edges = write_table(
            small_star.selectExpr(
                "IF(low = root, high, low) AS high", "root AS low"
            ).distinct()
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    by_node = edges.groupBy(F.col("high").alias("node"))
    return by_node.agg(
        F.min("low").alias("root"), F.expr("count(*) > 1 AS has_several")
    )
