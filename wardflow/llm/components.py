"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b: bigint) with one node of its component. Columns: node, component.

    Each round every node joins its least neighbour and the edges move along, which keeps the graph connected and
    removes a fixed share of nodes as long as ids are in random order, as hashes are. A hub's edges are aggregated before they meet.
    """
    edges = written(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = written(both.groupBy(F.col("a").alias("from")).agg(F.least(F.min("b"), F.col("from")).alias("to")), "edge-steps")
        labels = written(labels.join(step, F.col("component") == F.col("from"), "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
        moved = edges.join(step.select(F.col("from").alias("a"), F.col("to").alias("a2")), "a").join(step.select(F.col("from").alias("b"), F.col("to").alias("b2")), "b")
        edges = written(moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).where("a < b").distinct(), "edges")
    return labels
