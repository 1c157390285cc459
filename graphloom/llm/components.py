"""Connected components of an undirected link table.

Works on links alone, by repeated star contraction: every node links its
larger neighbours to its smallest one, then its smaller neighbours to the
smallest.  Each component becomes a star around its smallest id after a number
of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize, measured_broadcasts


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")
    ).select("e.u", "e.v")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or other) neighbours to its least neighbour."""
    pairs = _both_ways(links)
    if not larger:
        pairs = pairs.where("v < u")
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    joined = pairs.join(least, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("m").alias("a"),
                                             F.col("v").alias("b"))
    else:
        moved = joined.select(F.col("m").alias("a"), F.explode(
            F.array("u", "v")).alias("b"))
    return moved.where("a < b").distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)),
                           F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links(a, b)`` mentions.

    ``component`` is the smallest node id reachable.  Nodes are of an integer
    type.  Repeated links and self-links are allowed (a node with nothing but
    self-links is not returned); links with a NULL end are ignored.  An empty
    table gives no rows.
    """
    with measured_broadcasts(links.sparkSession):
        links = materialize(
            links.where("a IS NOT NULL AND b IS NOT NULL AND a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            "links")
        seen = _signature(links)
        while seen[0]:
            links = materialize(_star(_star(links, True), False), "links")
            now = _signature(links)
            if now == seen:
                break
            seen = now
    members = links.select(F.col("b").alias("node"),
                           F.col("a").alias("component"))
    centres = links.select(F.col("a").alias("node"),
                           F.col("a").alias("component")).distinct()
    return members.unionByName(centres)
