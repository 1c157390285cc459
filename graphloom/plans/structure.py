"""Large-scale structure of the article link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.circles import (
    circle_groups, id_bytes, reached_from, reverse)
from graphloom.operators.graph import Graph
from graphloom.operators.layout import layout_edges
from graphloom.plans.articles import article_graph
from graphloom.session import materialize


def link_structure(g: Graph) -> DataFrame:
    """``(id, group_id, group_size, region)`` of every vertex.

    A group holds the vertices that reach each other; the largest one is the
    ``core``.  Others lead ``in`` to it, are led ``out`` to from it, or neither
    (``other``).
    """
    edges = materialize(g.edges.select("src", "dst").distinct(), "links")
    groups = materialize(circle_groups(Graph(g.vertices, edges)), "groups")
    sizes = materialize(groups.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size")), "group-sizes")
    largest = sizes.orderBy(F.desc("group_size"), "group_id").first()
    core = F.col("group_id") == F.lit(largest and largest["group_id"])
    width = id_bytes(groups)
    after = reached_from(layout_edges(edges), groups, core, width)
    before = reached_from(layout_edges(reverse(edges)), groups, core, width)
    return (groups.join(sizes, "group_id")
            .join(after.withColumnRenamed("reached", "after"), "id")
            .join(before.withColumnRenamed("reached", "before"), "id")
            .select("id", "group_id", "group_size",
                    F.when(core, "core").when(F.col("before"), "in")
                    .when(F.col("after"), "out").otherwise("other")
                    .alias("region")))


def link_structure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which articles link in circles, and which lead into or out of the core."""
    return link_structure(article_graph(spark, folder))
