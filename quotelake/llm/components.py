"""Connected components of a link table, by DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.scratch import materialize


def _to_lowest(edges: DataFrame) -> DataFrame:
    """For each node of (node, peer), its lowest peer or itself, beside every edge."""
    lowest = edges.groupBy("node").agg(F.min("peer").alias("low"))
    return edges.join(lowest.select("node", F.least("node", "low").alias("low")), "node")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node <> peer").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two BIGINT columns, any names).

    The component is its smallest node. Each round hangs a node's larger peers, then its
    smaller ones, on its lowest peer, which at least halves long chains; a node with very
    many links is reduced by partial aggregates first. Rounds end when nothing moves.
    A null on either side of a link, and links from a node to itself, are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(_distinct_edges(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer"))
                                        .where(a.isNotNull() & b.isNotNull())), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "peer")), F.sum(F.col("peer") % 1000003)).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("peer", "node")).toDF("node", "peer")
        upper = _distinct_edges(_to_lowest(both).where("peer > node").select(F.col("peer").alias("node"),
                                                                            F.col("low").alias("peer")))
        lower = _to_lowest(upper)
        edges = materialize(_distinct_edges(lower.select(F.col("peer").alias("node"), F.col("low").alias("peer"))
                                            .union(lower.select("node", "low"))), "links")
    stars = edges.select("node", F.col("peer").alias("component"))
    return stars.union(edges.select("peer", "peer").distinct())
