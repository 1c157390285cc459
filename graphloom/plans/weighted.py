"""Weighted graph of valued, labelled nodes and weighted arcs.

Maximum propagation, shortest-path costs and routes, reports built on them,
and unweighted PageRank of the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators.graph import (
    Graph, complete_vertices, flag_endpoints, label_vertices as _label,
    property_graph, require_unique_ids, triplets)
from graphloom.operators.messages import (
    aggregate_messages as _agg, pregel as _pregel)
from graphloom.operators.pagerank import pagerank
from graphloom.operators.paths import (
    check_source, closure_costs, multi_source_costs, predecessor_tree, render_route,
    shortest_path_costs as _costs, shortest_path_lengths,
    shortest_paths as _paths)
from graphloom.operators.propagation import (
    graph_max as _graph_max, max_value_messages as _messages,
    propagate_max_rounds)
from graphloom.session import scratch_dir
from graphloom.sources.tables import read_table

DEFAULT_SOURCE = 0
# Hub node ids used as sources of the multi-source report.
HUB_SOURCES = tuple(range(16))


def weighted_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per node id: ``id, label, value`` as stored.

    Rows with equal ids are equal, so they collapse with a keyed aggregate.
    """
    return (read_table(spark, folder, "nodes")
            .select(F.col("node_id").alias("id"), "label", "value")
            .dropDuplicates(["id"]))


def arcs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arcs").select("src", "dst", "weight")


def _flag_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Arcs with ``reason``: the first defect, or NULL for a usable arc."""
    flagged = flag_endpoints(arcs(spark, folder), weighted_graph_nodes(
        spark, folder).select("id"))
    return flagged.select(
        "src", "dst", "weight",
        F.when(~F.col("src_known"), "unknown_src")
        .when(~F.col("dst_known"), "unknown_dst")
        .when(F.col("weight").isNull(), "null_weight")
        .when(F.col("weight") < 0, "negative_weight").alias("reason"))


def invalid_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Arcs that path costs cannot use, with the first reason that applies."""
    return _flag_arcs(spark, folder).where(F.col("reason").isNotNull())


def valid_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Arcs with known endpoints and a non-negative weight."""
    return (_flag_arcs(spark, folder).where(F.col("reason").isNull())
            .select("src", "dst", "weight"))


def complete_node_set(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes plus every id only the arcs mention, with NULL attributes."""
    return complete_vertices(weighted_graph_nodes(spark, folder),
                             arcs(spark, folder))


def node_graph(spark: SparkSession, folder: str) -> Graph:
    """Nodes and all arcs with two known endpoints (weights unchecked)."""
    return property_graph(weighted_graph_nodes(spark, folder),
                          arcs(spark, folder))


def path_graph(spark: SparkSession, folder: str) -> Graph:
    """Nodes and the valid arcs only."""
    nodes = weighted_graph_nodes(spark, folder)
    require_unique_ids(nodes)
    return Graph(nodes, valid_arcs(spark, folder))


def arc_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every arc with both endpoints' label and value."""
    return triplets(node_graph(spark, folder)).select(
        "src", "src_label", "src_value", "weight", "dst", "dst_label",
        "dst_value")


def max_value_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One round of maximum propagation: best offer per receiving node."""
    return _messages(node_graph(spark, folder))


def first_relaxation(spark: SparkSession, folder: str,
                     source=DEFAULT_SOURCE) -> DataFrame:
    """Cheapest single valid arc from ``source`` to each out-neighbour."""
    g = path_graph(spark, folder)
    check_source(g.vertices, source)
    return (g.edges.where((F.col("src") == F.lit(source))
                          & (F.col("dst") != F.lit(source)))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min(F.col("weight").cast("bigint")).alias("cost")))


def propagate_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest value among each node and every node that reaches it."""
    return propagate_max_rounds(node_graph(spark, folder)).state.select(
        "id", "value")


def graph_max(spark: SparkSession, folder: str) -> DataFrame:
    """The largest node value."""
    return _graph_max(weighted_graph_nodes(spark, folder))


def max_propagation_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds that changed a value, and how many nodes ended changed."""
    g = node_graph(spark, folder)
    result = propagate_max_rounds(g)
    changed = (result.state.join(
        g.vertices.select("id", F.col("value").alias("_stored")), "id")
        .agg(F.count_if(~F.col("value").eqNullSafe(F.col("_stored")))
             .alias("changed")))
    return changed.select(F.lit(result.rounds).cast("int").alias("rounds"),
                          "changed")


def max_value_job(spark: SparkSession, folder: str,
                  output: str | None = None) -> DataFrame:
    """Propagate maxima to a fixed point; report the largest value.

    The per-node propagated values are written to ``output/propagated``.  The
    reported maximum is the true maximum of the node values, which is also
    the maximum of the propagated values.
    """
    g = node_graph(spark, folder)
    propagated = propagate_max_rounds(g).state.select("id", "value")
    target = output or scratch_dir(spark, "max-value")
    propagated.write.mode("overwrite").parquet(f"{target}/propagated")
    return g.vertices.agg(F.max("value").alias("max_value"),
                          F.count(F.lit(1)).alias("vertices"))


def shortest_path_costs(spark: SparkSession, folder: str,
                        source=DEFAULT_SOURCE) -> DataFrame:
    """Least total weight from ``source`` to every node."""
    return _costs(path_graph(spark, folder), source)


def shortest_paths(spark: SparkSession, folder: str,
                   source=DEFAULT_SOURCE) -> DataFrame:
    """Cost, hop count and node sequence of each node's chosen path."""
    return _paths(path_graph(spark, folder), source)


def route_arc_weights(spark: SparkSession, folder: str,
                      source=DEFAULT_SOURCE) -> DataFrame:
    """Every arc of each chosen route with its weight and running cost.

    Lets a reader audit a reported cost arc by arc.  Of parallel arcs the
    cheapest counts, as on the route itself.
    """
    g = path_graph(spark, folder)
    steps = _paths(g, source).select(
        "id", "path", F.posexplode(F.slice(
            "path", 2, F.greatest(F.size("path") - 1, F.lit(0))))
        .alias("at", "dst")).select(
        "id", (F.col("at") + 1).alias("step"),
        F.get("path", F.col("at")).alias("src"), "dst")
    cheapest = g.edges.groupBy("src", "dst").agg(
        F.min("weight").cast("bigint").alias("weight"))
    so_far = (Window.partitionBy("id").orderBy("step")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.join(cheapest, ["src", "dst"]).select(
        "id", "step", "src", "dst", "weight",
        F.sum("weight").over(so_far).alias("running_cost"))


def label_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every arc as stored, with the display labels of both ends."""
    nodes = weighted_graph_nodes(spark, folder)
    labelled = _label(_label(arcs(spark, folder), nodes, "src"), nodes, "dst")
    return labelled.select("src", "src_label", "dst", "dst_label", "weight")


def path_report(spark: SparkSession, folder: str,
                source=DEFAULT_SOURCE) -> DataFrame:
    """Each node's route rendered with labels, with source and target labels."""
    g = path_graph(spark, folder)
    paths = _paths(g, source)
    # The source exists (checked above), so this is exactly one label.
    source_label = _label(g.vertices.where(F.col("id") == F.lit(source)).select(
        "id"), g.vertices).first()["id_label"]
    routed = _label(render_route(paths, g.vertices.withColumnRenamed(
        "label", "display")), g.vertices)
    return routed.select("id", F.lit(source_label).alias("source_label"),
                         F.col("id_label").alias("target_label"), "route",
                         "cost")


def cost_report(spark: SparkSession, folder: str,
                source=DEFAULT_SOURCE) -> DataFrame:
    """Each node's display label and cheapest cost from ``source``."""
    g = path_graph(spark, folder)
    return _label(_costs(g, source), g.vertices, display="label").select(
        "id", "label", "cost")


def unreachable_nodes(spark: SparkSession, folder: str,
                      source=DEFAULT_SOURCE) -> DataFrame:
    """Nodes no valid path from ``source`` reaches."""
    g = path_graph(spark, folder)
    return (_costs(g, source).where(F.col("cost").isNull())
            .join(g.vertices.select("id", "label"), "id").select("id", "label"))


def reachability_summary(spark: SparkSession, folder: str,
                         source=DEFAULT_SOURCE) -> DataFrame:
    """Counts, largest cost, cost total and longest chosen path."""
    return shortest_path_lengths(path_graph(spark, folder), source).agg(
        F.lit(source).cast("bigint").alias("source"),
        F.count(F.lit(1)).alias("nodes"),
        F.count("cost").alias("reached"),
        F.max("cost").alias("max_cost"),
        F.sum("cost").cast("bigint").alias("sum_cost"),
        F.max("hops").alias("max_hops"))


def shortest_path_tree(spark: SparkSession, folder: str,
                       source=DEFAULT_SOURCE) -> DataFrame:
    """The last arc of each reached node's chosen path."""
    g = path_graph(spark, folder)
    return predecessor_tree(_paths(g, source), g.edges)


def hot_source_costs(spark: SparkSession, folder: str,
                     sources: tuple = HUB_SOURCES) -> DataFrame:
    """Least costs from each existing hub node to every reached node.

    The candidate hub ids are a fixed short list; which of them exist is
    read with one filtered scan, at most ``len(sources)`` rows.
    """
    g = path_graph(spark, folder)
    present = [r["id"] for r in g.vertices.where(
        F.col("id").isin(list(sources))).select("id").collect()]
    return multi_source_costs(g, sorted(present))


def hub_closure_job(spark: SparkSession, folder: str, source=DEFAULT_SOURCE,
                    close: tuple = HUB_SOURCES[1:]) -> DataFrame:
    """What closing each hub in turn costs the nodes that ``source`` reaches.

    ``cut_off`` nodes can't be reached any more, ``delayed`` ones only at a
    higher cost; ``added_cost`` sums the increases.
    """
    g = path_graph(spark, folder)
    present = [r["id"] for r in g.vertices.where(
        F.col("id").isin(list(close)) & (F.col("id") != F.lit(source)))
        .select("id").collect()]
    costs = closure_costs(g, source, [source, *sorted(present)])
    usual = costs.where(F.col("closed") == F.lit(source)).select(
        "id", F.col("cost").alias("usual"))
    more = F.col("cost") - F.col("usual")
    other = F.col("id") != F.col("closed")
    return (costs.where(F.col("closed") != F.lit(source)).join(usual, "id")
            .groupBy("closed").agg(
                F.count_if(other & F.col("usual").isNotNull()
                           & F.col("cost").isNull()).alias("cut_off"),
                F.count_if(other & (more > 0)).alias("delayed"),
                F.coalesce(F.sum(F.when(other, more)), F.lit(0))
                .cast("bigint").alias("added_cost")))


def farthest_nodes(spark: SparkSession, folder: str, k: int = 10,
                   source=DEFAULT_SOURCE) -> DataFrame:
    """The ``k`` reached nodes with the greatest cost."""
    paths = shortest_path_lengths(path_graph(spark, folder), source).where(
        F.col("cost").isNotNull())
    order = [F.col("cost").desc(), F.col("hops").desc(), F.col("id").asc()]
    top = paths.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order))
                      .cast("int").alias("position"), "id", "cost", "hops")


def node_pagerank(spark: SparkSession, folder: str,
                  iterations: int = 11) -> DataFrame:
    """Unweighted PageRank of the nodes over all arcs with known endpoints."""
    g = node_graph(spark, folder)
    return pagerank(Graph(g.vertices.select("id"),
                          g.edges.select("src", "dst")),
                    iterations).select("id", "pagerank")


def shortest_cost_report_job(spark: SparkSession, folder: str,
                             source=DEFAULT_SOURCE,
                             output: str | None = None) -> DataFrame:
    """Quarantine unusable arcs, then report each node's cheapest cost."""
    target = output or scratch_dir(spark, "cost-report")
    invalid_arcs(spark, folder).write.mode("overwrite").parquet(
        f"{target}/quarantine/arcs")
    return cost_report(spark, folder, source)


def shortest_route_report_job(spark: SparkSession, folder: str,
                              source=DEFAULT_SOURCE,
                              output: str | None = None) -> DataFrame:
    """Quarantine unusable arcs, then report each node's cheapest route."""
    target = output or scratch_dir(spark, "route-report")
    invalid_arcs(spark, folder).write.mode("overwrite").parquet(
        f"{target}/quarantine/arcs")
    return path_report(spark, folder, source)


def aggregate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One general message round: total weight of arcs from valued nodes.

    Sends each arc's weight to its head when the tail holds a value and the
    weight is known; messages are summed per receiving node.
    """
    g = node_graph(spark, folder)
    return _agg(g, F.col("value"),
                message=F.col("weight").cast("bigint"),
                merge=F.sum,
                where=F.col("src_state").isNotNull()
                & F.col("weight").isNotNull())


def pregel(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum propagation written with the general vertex-centric loop.

    A tail sends its value when it is larger than the head's (or the head
    has none); heads keep the larger of their value and the best message.
    The result equals ``propagate_max``.
    """
    g = node_graph(spark, folder)
    state, _rounds = _pregel(
        g, initial=F.col("value"), message=F.col("src_state"),
        merge=F.max,
        update=lambda old, msg: F.greatest(old, msg),
        where=F.col("src_state").isNotNull()
        & (F.col("dst_state").isNull()
           | (F.col("src_state") > F.col("dst_state"))))
    return state.select("id", F.col("state").alias("value"))
