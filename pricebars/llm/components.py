"""Connected components of an edge list, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.session import fresh_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new table in the shared folder and read it back: later steps start from there."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least node among them and the node itself.

    Each edge (a, b) has a > b. With ``smaller_only`` a node's neighbours are those below it, and it
    is pointed there itself; otherwise its neighbours above it are moved.
    """
    if smaller_only:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.where("a <> b").union(least.select("a", F.col("least").alias("b"))).distinct()
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.select(F.col("b").alias("node"), F.col("a").alias("above")).join(least, F.col("node") == least["a"])
    return moved.select(F.col("above").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The connected components of edges (a, b) between 64-bit node numbers.

    Returns (node, root) for every node with an edge to another one; ``root`` is the component's
    least node. Nulls and loops are ignored. Each round is a grouped minimum and a join, written to
    the shared folder, so neither a hub with millions of edges nor a lost executor costs the run;
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        edges = saved(_stars(_stars(edges, smaller_only=False), smaller_only=True), "edges")
