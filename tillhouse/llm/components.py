"""Connected components of a document graph, using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node's minimum
neighbour is computed by partial aggregation and joined back to its edges with a salted join, so
no single task has to hold all the edges of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import salted_join
from tillhouse.llm.scratch import Materializer


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's edge ``count`` and ``least``, the minimum id of it and its neighbours."""
    min_id = F.min(F.least("node", "other")).alias("least")
    return edges.groupBy("node").agg(min_id, F.count("*").alias("count"))


def _with_min_neighbour(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    return salted_join(
        edges, node_stats.drop("count"), ["node"], "other", counts=node_stats
    )


def find_component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``doc_id`` to its ``root``, the minimum id in its component. Roots have no row.

    ``edges`` has two id columns, in either order. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    id_columns = edges.columns
    descending_edges = materialize(
        edges.select(
            F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("other")
        )
        .where("node > other")
        .distinct()
    )
    while True:
        ascending_edges = descending_edges.toDF("other", "node")
        node_stats = materialize(
            _aggregate_neighbours(descending_edges.unionByName(ascending_edges))
        )
        if node_stats.where("least < node AND count > 1").isEmpty():
            return descending_edges.toDF("doc_id", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = materialize(
            _with_min_neighbour(ascending_edges, node_stats)
            .select("other", "least")
            .toDF("node", "other")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        child = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
            F.col("other")
        )
        small_star = _with_min_neighbour(
            large_star, materialize(_aggregate_neighbours(large_star))
        ).select(child, "least")
        descending_edges = materialize(small_star.toDF("node", "other").distinct())
