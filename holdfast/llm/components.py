"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import stage
from holdfast.operators.frames import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node of each component has no output row. In each iteration, a node picks its smallest neighbor as
    its parent, shortcuts to its grandparent, and rewires its other edges to the parents of their endpoints (Liu and
    Tarjan, 2019). The edge count never grows, and the iteration count is polylogarithmic in the component size.
    """
    edges = stage(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = lookup_join(
            lookup_join(edges, parents, ["node"], "inner"),
            parents.toDF("root", "next"),
            ["root"],
        )
        source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        target = F.coalesce("next", "root")
        rewired = joined.where(source != target).select(
            F.greatest(source, target), F.least(source, target)
        )
        edges = stage(rewired.toDF("node", "root").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, larger)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("larger") & (F.count("*") > 1)).alias("open"))
        .where("open")
        .count()
        == 0
    )
