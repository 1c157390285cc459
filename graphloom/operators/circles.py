"""Groups of vertices that reach each other (strongly connected components).

One well-connected vertex is searched from in both directions first; in most
link graphs that settles the one giant group.  Groups never cross the border
between what such a search reached and what it didn't, so only edges inside
either part remain.  They are settled in rounds: edges that can't lie on a
circle are peeled off, every vertex learns the least id that reaches it, and the
vertices that reach that id back, inside its colour, form its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.degrees import degrees
from graphloom.operators.frontier import ACTIVE, null_or, relax
from graphloom.operators.graph import Graph
from graphloom.operators.layout import EdgeLayout, layout_edges
from graphloom.session import materialize


def reverse(edges: DataFrame) -> DataFrame:
    """The same edges in the other direction."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def id_bytes(ids: DataFrame) -> int:
    """Length of the longest id, which bounds the size of a message."""
    return ids.agg(F.max(F.octet_length(F.col("id").cast("string")))
                   ).first()[0] or 0


def reached_from(layout: EdgeLayout, ids: DataFrame, start: Column,
                 width: int) -> DataFrame:
    """``(id, reached)``: whether a path leads there from a ``start`` vertex."""
    state = ids.select("*", F.when(start, True).alias("reached"),
                       F.coalesce(start, F.lit(False)).alias(ACTIVE))
    found = relax(layout, state.select("id", "reached", ACTIVE), "reached",
                  message=lambda: F.lit(True), merge=F.max,
                  better=null_or(lambda new, old: F.lit(False)),
                  row_bytes=lambda _round: 64 + width).state
    return found.select("id", F.col("reached").isNotNull().alias("reached"))


def _inside(edges: DataFrame, parts: DataFrame) -> DataFrame:
    """Edges whose two ends have the same ``part``."""
    for end in ("src", "dst"):
        edges = edges.join(parts.select(F.col("id").alias(end), F.col("part")
                                        .alias(f"{end}_part")), end)
    return materialize(edges.where("src_part = dst_part")
                       .select("src", "dst"), "inner-edges")


def _peel(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges that start or end a path, while that drops many of them."""
    before, count = None, edges.count()
    while count and (before is None or count < 0.9 * before):
        entered = reverse(edges).select("src").distinct()
        left = reverse(edges).select("dst").distinct()
        edges = materialize(edges.join(entered, "src", "left_semi")
                            .join(left, "dst", "left_semi")
                            .select("src", "dst"), "peeled-edges")
        before, count = count, edges.count()
    return edges, count


def circle_groups(g: Graph) -> DataFrame:
    """``(id, group_id)``: the least id among those that reach each other.

    A vertex on no circle is a group of its own.  Parallel edges and self-loops
    change nothing.
    """
    ids = g.vertices.select("id")
    width = id_bytes(ids)
    edges = materialize(g.edges.where("src <> dst").select("src", "dst")
                        .distinct(), "distinct-edges")
    pivot = degrees(Graph(ids, edges)).orderBy(
        F.least("in_degree", "out_degree").desc(), "id").limit(1).collect()
    if not pivot or not min(pivot[0]["in_degree"], pivot[0]["out_degree"]):
        return ids.select("id", F.col("id").alias("group_id"))
    start = F.col("id") == F.lit(pivot[0]["id"])
    ahead = reached_from(layout_edges(edges), ids, start, width)
    behind = reached_from(layout_edges(reverse(edges)), ids, start, width)
    parts = materialize(
        ahead.join(behind.withColumnRenamed("reached", "reaches"), "id")
        .select("id", (F.col("reached").cast("int") * 2
                       + F.col("reaches").cast("int")).alias("part")), "parts")
    first = parts.where("part = 3")
    found = first.select("id", F.lit(first.agg(F.min("id")).first()[0])
                         .alias("group_id"))
    edges, count = _peel(_inside(edges, parts.where("part < 3")))
    while count:
        state = edges.select(F.explode(F.array("src", "dst")).alias("id")
                             ).distinct().select(
            "id", F.col("id").alias("part"), F.lit(True).alias(ACTIVE))
        colours = relax(layout_edges(edges), state, "part",
                        message=lambda: F.col("part"), merge=F.min,
                        better=lambda new, old: new < old,
                        row_bytes=lambda _round: 64 + 2 * width).state
        edges = _inside(edges, colours)
        closed = materialize(colours.join(reached_from(
            layout_edges(reverse(edges)), colours,
            F.col("id") == F.col("part"), width), "id"), "closed-groups")
        found = found.unionByName(closed.where("reached").select(
            "id", F.col("part").alias("group_id")))
        edges, count = _peel(_inside(edges, closed.where("NOT reached")))
    return ids.join(found, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"))
