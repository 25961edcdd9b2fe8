"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichlab.session import checkpoint_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map every node with an edge to the smallest node of its component.

    Returns `node` and `component`, one row per node.  Edges point either way;
    loops and repeated edges do no harm, and edges with a null end are ignored.
    Alternates two star steps, which hang all neighbours of a node on their
    smallest, until nothing changes; a chain of n nodes takes O(log n) passes.
    """
    checkpoint_root(edges.sparkSession)
    found = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"),
                     (F.col(a) != F.col(b)).alias("apart"))
        .where("apart").select("node", "component").distinct().checkpoint()
    )
    before = None
    while True:
        now = found.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return found
        before = now
        found = _hang_smaller(_hang_larger(found)).checkpoint()


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("component", "node")).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    return (
        both.join(least, "node").where("next > node")
        .select(F.col("next").alias("node"), F.col("least").alias("component")).distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of those neighbours."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.union(least).where("node != component").distinct()
