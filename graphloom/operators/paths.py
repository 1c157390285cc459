"""Single- and multi-source shortest paths over non-negative weights.

Frontier Bellman-Ford on DataFrames: a vertex whose best path improved sends
``cost + weight`` along its out-edges; each destination keeps the least
offer.  Unreached vertices never send, so there is no infinity sentinel and
no overflow: their cost, hops and path are NULL.

With routes the state is the struct ``(cost, hops, path)`` compared as a
whole: least cost, then fewest arcs, then the smaller id sequence.  Under
non-negative weights the best path to a vertex extends a best path to its
predecessor, so relaxing with this total order finds the best path, never
repeats a vertex, and stops on zero-weight cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.frontier import ACTIVE, RelaxResult, null_or, relax
from graphloom.operators.graph import Graph, label_vertices
from graphloom.operators.layout import layout_edges


def check_source(vertices: DataFrame, source) -> None:
    """Raise ``ValueError`` when ``source`` is not a vertex id."""
    if vertices.where(F.col("id") == F.lit(source)).limit(1).count() == 0:
        raise ValueError(f"unknown source vertex {source!r}")


def _weighted_layout(g: Graph, weight_col: str):
    return layout_edges(
        g.edges.select("src", "dst",
                       F.col(weight_col).cast("bigint").alias("weight")),
        pair_aggs={"weight": F.min("weight")})


def shortest_path_costs(g: Graph, source, weight_col: str = "weight"
                        ) -> DataFrame:
    """``(id, cost)``: least total weight from ``source``; NULL if unreached.

    Edges must already be valid (known endpoints, non-negative weights);
    parallel edges are folded to their least weight.
    """
    check_source(g.vertices, source)
    layout = _weighted_layout(g, weight_col)
    is_src = F.col("id") == F.lit(source)
    state = g.vertices.select(
        "id", F.when(is_src, F.lit(0).cast("bigint")).alias("cost"),
        is_src.alias(ACTIVE))
    result = relax(layout, state, "cost",
                   message=lambda: F.col("cost") + F.col("weight"),
                   merge=F.min,
                   better=null_or(lambda new, old: new < old),
                   row_bytes=lambda _round: 32)
    return result.state


def _route_relax(g: Graph, source, weight_col: str,
                 with_path: bool = True) -> RelaxResult:
    check_source(g.vertices, source)
    layout = _weighted_layout(g, weight_col)
    is_src = F.col("id") == F.lit(source)

    def entry(cost, hops, path):
        fields = [cost.alias("cost"), hops.alias("hops")]
        return F.struct(*fields, *([path.alias("path")] if with_path else []))

    start = entry(F.lit(0).cast("bigint"), F.lit(0),
                  F.array(F.col("id").cast("bigint")))
    state = g.vertices.select("id", F.when(is_src, start).alias("best"),
                              is_src.alias(ACTIVE))

    def message():
        return entry(F.col("best.cost") + F.col("weight"),
                     F.col("best.hops") + 1,
                     F.array_append("best.path", F.col("dst").cast("bigint"))
                     if with_path else None)

    result = relax(layout, state, "best", message=message, merge=F.min,
                   better=null_or(lambda new, old: new < old),
                   row_bytes=lambda rnd: 64 + 8 * (rnd + 1) * with_path)
    return result


def shortest_paths(g: Graph, source, weight_col: str = "weight") -> DataFrame:
    """``(id, cost, hops, path)`` of the chosen cheapest path to each vertex."""
    state = _route_relax(g, source, weight_col).state
    return state.select("id", F.col("best.cost").alias("cost"),
                        F.col("best.hops").alias("hops"),
                        F.col("best.path").alias("path"))


def shortest_path_lengths(g: Graph, source, weight_col: str = "weight"
                          ) -> DataFrame:
    """``(id, cost, hops)`` of the same paths, without carrying their nodes."""
    state = _route_relax(g, source, weight_col, with_path=False).state
    return state.select("id", F.col("best.cost").alias("cost"),
                        F.col("best.hops").alias("hops"))


def multi_source_costs(g: Graph, sources: list, weight_col: str = "weight"
                       ) -> DataFrame:
    """``(source, id, cost)`` for every source in ``sources``, reached only.

    All searches run in one loop keyed by ``(source, id)``; the edges are
    laid out once and shared.
    """
    if not sources:
        return g.vertices.sparkSession.createDataFrame(
            [], "source bigint, id bigint, cost bigint")
    layout = _weighted_layout(g, weight_col)
    src_array = F.array(*[F.lit(s).cast("bigint") for s in sources])
    state = (g.vertices.select("id", F.explode(src_array).alias("source"))
             .select("source", "id",
                     F.when(F.col("id") == F.col("source"),
                            F.lit(0).cast("bigint")).alias("cost"),
                     (F.col("id") == F.col("source")).alias(ACTIVE)))
    result = relax(layout, state, "cost",
                   message=lambda: F.col("cost") + F.col("weight"),
                   merge=F.min,
                   better=null_or(lambda new, old: new < old),
                   row_bytes=lambda _round: 40, keys=("source",))
    return result.state.where(F.col("cost").isNotNull()).select(
        "source", "id", "cost")


def closure_costs(g: Graph, source, closed: list, weight_col: str = "weight"
                  ) -> DataFrame:
    """``(closed, id, cost)``: least costs when one vertex at a time is closed.

    No path may enter the closed vertex.  Closing the source itself changes
    nothing, since no cheapest path returns to it, so ``closed = source`` gives
    the ordinary costs.  All closures share one loop and one edge layout.
    """
    check_source(g.vertices, source)
    layout = _weighted_layout(g, weight_col)
    keys = F.array(*[F.lit(c).cast("bigint") for c in closed])
    is_src = F.col("id") == F.lit(source)
    state = g.vertices.select(
        F.explode(keys).alias("closed"), "id",
        F.when(is_src, F.lit(0).cast("bigint")).alias("cost"),
        is_src.alias(ACTIVE))
    return relax(layout, state, "cost",
                 message=lambda: F.when(F.col("dst") != F.col("closed"),
                                        F.col("cost") + F.col("weight")),
                 merge=F.min, better=null_or(lambda new, old: new < old),
                 row_bytes=lambda _round: 40, keys=("closed",)).state


def render_route(paths: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``route``: the path's display labels as ``[A,C,E]``.

    The path is exploded with positions, each id joined to its label, and the
    labels gathered back per vertex in path order.  Every gathered list is
    one path (at most the hop count of the longest cheapest path), not a
    group that grows with the data.
    """
    steps = (paths.where(F.col("path").isNotNull())
             .select(F.col("id").alias("_target"),
                     F.posexplode("path").alias("pos", "id")))
    # Every route starts at the source: its id is on as many rows as there are
    # routes.
    named = label_vertices(steps, labels, label_col="display", display="display")
    routes = (named.groupBy("_target")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "display")))
                   .alias("_steps"))
              .select(F.col("_target").alias("id"),
                      F.concat(F.lit("["),
                               F.array_join(F.col("_steps.display"), ","),
                               F.lit("]")).alias("route")))
    return paths.join(routes, "id", "left")


def predecessor_tree(paths: DataFrame, edges: DataFrame,
                     weight_col: str = "weight") -> DataFrame:
    """``(id, parent, arc_weight)`` from the second-last element of each path."""
    tree = (paths.where(F.col("hops") >= 1)
            .select("id", F.element_at("path", -2).alias("parent")))
    least = (edges.groupBy(F.col("src").alias("parent"),
                           F.col("dst").alias("id"))
             .agg(F.min(F.col(weight_col).cast("bigint")).alias("arc_weight")))
    return tree.join(least, ["parent", "id"]).select("id", "parent",
                                                     "arc_weight")
