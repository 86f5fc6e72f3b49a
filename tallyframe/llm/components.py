"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyframe.llm.tasks import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node ID.

    The smallest node of each component is omitted from the result. Self-loops, duplicate edges and edges with
    a null endpoint are ignored. The number of iterations is logarithmic in the component size. The edge count
    never grows, and the edges of high-degree nodes are only aggregated or joined, so adaptive query execution
    can split the skewed work across tasks.
    """
    src, dst = col("first"), col("second")
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    oriented_edges = (
        input_edges.toDF("first", "second")
        .filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
    )
    edges = store(oriented_edges.distinct(), "links")
    while not _is_star_forest(edges):
        grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
        large_star_edges = edges.join(grandparents, "parent", "left").select(
            node, coalesce(min_parent, parent).alias("parent")
        )
        small_star_edges = large_star_edges.join(
            _find_min_parents(large_star_edges), "node"
        ).select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        edges = store(small_star_edges.distinct(), "links")
    return edges.withColumnRenamed("parent", "component")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node.

    The result is materialized because Spark splits a skewed join only if neither side comes directly from an
    aggregation on the join key.
    """
    return store(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest_parents"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    is_inner = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
