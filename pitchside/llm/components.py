"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import materialise


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest neighbour of u or u itself."""
    return edges.join(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (u, v).

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then itself and its smaller neighbours to the smallest of these. Neighbours are
    joined and never gathered, so a node with very many of them does not fill a task. Edges with a
    NULL end and loops are ignored.
    """
    edges = materialise(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), "edges")
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = seen
        both = edges.union(edges.select("v", "u"))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _nearest(large)
        edges = materialise(small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                            .select("e.u", "e.v").where("u <> v").distinct(), "edges")
