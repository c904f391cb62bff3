"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step
increases the edge count, and long chains converge in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.large_groups import min_of, with_group_aggregates
from tillhouse.session import checkpointed


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``least`` column with the minimum of each edge's node and that node's neighbours."""
    min_node = min_of(F.least("node", "neighbour"))
    return with_group_aggregates(edges, ["node"], "neighbour", least=min_node)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("neighbour") > F.col("node")
    )
    return ascending_edges.select("neighbour", "least").toDF("node", "neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour = F.col("neighbour")
    source = F.when(neighbour == F.col("least"), F.col("node")).otherwise(neighbour)
    return (
        _with_min_neighbour(edges)
        .select(source, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    not_converged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row."""
    endpoints = (src_col, dst_col)
    current_edges = checkpointed(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
        )
        .where(F.col("node") != F.col("neighbour"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointed(
            _small_star(checkpointed(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "root")
