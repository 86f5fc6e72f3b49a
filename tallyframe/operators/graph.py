"""Breadth-first search over a table of directed edges."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from tallyframe.operators.sizing import SizedDataFrame, estimate_row_bytes
from tallyframe.storage import checkpoint


def shortest_path_lengths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its minimum number of ``hops`` from any start node.

    ``edges`` has columns ``source`` and ``target`` and is read once per iteration, so it should be deduplicated
    and materialized. ``start_nodes`` has the column ``node``. The search runs until no new nodes are found,
    with no iteration limit. Each iteration is checkpointed to truncate lineage and tolerate executor loss,
    and measures its frontier, which is broadcast only while it is small.
    """
    candidates_df = start_nodes.select(
        "node", lit(0).alias("hops"), lit(True).alias("is_new")
    )
    node_aggs = [F.min("hops").alias("hops"), bool_and("is_new").alias("is_new")]
    frontier_bytes = F.sum(
        when(col("is_new"), estimate_row_bytes(candidates_df.schema))
    ).alias("size")
    while True:
        observation = Observation()
        visited_df = checkpoint(
            candidates_df.groupBy("node")
            .agg(*node_aggs)
            .observe(observation, frontier_bytes)
        )
        frontier = SizedDataFrame(
            visited_df.filter("is_new"), observation.get["size"] or 0
        )
        if frontier.size == 0:
            return visited_df.drop("is_new")
        outgoing_edges = edges.join(frontier.for_join(), col("source") == col("node"))
        candidates_df = visited_df.withColumn("is_new", lit(False)).union(
            outgoing_edges.select("target", col("hops") + 1, "is_new")
        )
