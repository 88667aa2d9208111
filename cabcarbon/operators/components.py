"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each edge points
from a node to a smaller one, its parent. The edge count never grows, and a chain of n nodes
converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.sources.scratch import checkpoint, materialize


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and children, and their ``lowest`` parent."""
    return checkpoint(
        edges.selectExpr("stack(2, node, parent, parent, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(F.min("parent").alias("lowest"), F.count("*").alias("links"))
        .filter("lowest IS NOT NULL AND links > 1")
        .select("node", "lowest")
    )


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if any."""
    joined = edges.join(unconverged.toDF("parent", "lowest"), "parent", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    new_edges = edges.join(min_parents, "node").selectExpr(
        "IF(parent = lowest, node, parent)", "lowest"
    )
    return new_edges.toDF("node", "parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two columns of orderable IDs.

    Returns each ``node`` and its ``component``, the smallest ID connected to it. The smallest node
    of each component is omitted, so callers should left join and fall back to the node's own ID.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    ]
    # Materialize edges as tables, not checkpoints. A checkpoint keeps the planner's size estimate,
    # whose number of digits would double with every self-join until planning takes minutes.
    parent_edges = materialize(
        edges.select(*endpoints).filter("node <> parent").distinct(), "links"
    )
    while not (unconverged := _find_unconverged_nodes(parent_edges)).isEmpty():
        parent_edges = materialize(
            _small_star(_large_star(parent_edges, unconverged)), "links"
        )
    return parent_edges.withColumnRenamed("parent", "component")
