"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and label (the smallest node reachable) for every node of ``edges`` (columns a and b).

    Each turn, every node moves to its smallest neighbour and on to where that
    one moves; edges are then drawn between the nodes moved to.  Chains shrink
    by half or more at each turn, so turns grow with the logarithm of the
    longest chain.  A node with very many edges is met by plain aggregation.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    live, labels = cut_lineage(both.filter("a <> b").distinct()), None
    while labels is None or not live.isEmpty():
        to = live.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        on = to.select(F.col("a").alias("to"), F.col("to").alias("further"))
        moved = cut_lineage(to.join(on, "to").select(F.col("a").alias("label"), F.col("further").alias("new")))
        labels = cut_lineage(moved.select(F.col("label").alias("node"), F.col("new").alias("label")) if labels is None
                             else labels.join(moved, "label", "left").select("node", F.coalesce("new", "label").alias("label")))
        ends = moved.select(F.col("label").alias("b"), F.col("new").alias("new_b"))
        live = cut_lineage(live.join(moved.withColumnRenamed("label", "a"), "a").join(ends, "b")
                           .filter("new <> new_b").select(F.col("new").alias("a"), F.col("new_b").alias("b")).distinct())
    return labels
