"""Connected components of an edge table, in few passes and without long lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land


def _content(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and different for others but by a very rare chance."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``edges`` (a, b).

    ``component`` is the smallest node of the component.  Each pass links all
    neighbours of a node to the smallest of them, in turn for the larger ones
    and for all, which halves long chains; it ends when only stars are left.
    Groups are reduced to their minimum before rows are joined back, so a
    node with very many neighbours is never gathered in one task.
    """
    current = land(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Neighbours above a node move to the node's smallest neighbour.
        large = land(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .distinct(), "edges")
        # Then a node's smaller neighbours, and the node itself, move to the smallest of these.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        following = land(small.select("e.a", "e.b").where("a <> b").distinct(), "edges")
        current, before = following, current
        if _content(current) == _content(before):
            break
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
