"""Vertex degrees, zero included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph


def degrees(g: Graph) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every vertex in one pass.

    Each edge contributes one out-count to its source and one in-count to its
    destination; both are summed in a single aggregate that Spark combines
    map-side, so a hub receiving a large share of the edges ships one
    partial row per map partition.  Parallel edges count each time.
    """
    ends = g.edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"),
                 F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"),
                 F.lit(0).alias("o")))).alias("e")).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("i").alias("i"),
                                    F.sum("o").alias("o"))
    return (g.vertices.select("id").join(counts, "id", "left")
            .select("id",
                    F.coalesce("i", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("o", F.lit(0)).cast("bigint")
                    .alias("out_degree")))


def _degree(g: Graph, end: str, name: str) -> DataFrame:
    counts = (g.edges.groupBy(F.col(end).alias("id"))
              .agg(F.count(F.lit(1)).alias(name)))
    return (g.vertices.select("id").join(counts, "id", "left")
            .select("id", F.coalesce(F.col(name), F.lit(0)).alias(name)))


def out_degrees(g: Graph) -> DataFrame:
    """``(id, out_degree)`` for every vertex; parallel edges count each."""
    return _degree(g, "src", "out_degree")


def in_degrees(g: Graph) -> DataFrame:
    """``(id, in_degree)`` for every vertex; parallel edges count each."""
    return _degree(g, "dst", "in_degree")
