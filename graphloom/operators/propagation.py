"""Maximum-value propagation along directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.frontier import ACTIVE, RelaxResult, null_or, relax
from graphloom.operators.graph import Graph, join_side
from graphloom.operators.layout import layout_edges


def propagate_max_rounds(g: Graph, value_col: str = "value",
                         max_rounds: int | None = None) -> RelaxResult:
    """Give every vertex the largest value among itself and its ancestors.

    Weights and parallel edges do not matter, so edges are folded to distinct
    pairs.  Round 1 starts from every vertex holding a value; afterwards only
    vertices whose value grew send.  NULL values never send and are replaced
    by any incoming value.  ``rounds`` counts rounds that changed a value.
    """
    layout = layout_edges(g.edges.select("src", "dst"),
                          pair_aggs={"mult": F.count(F.lit(1))})
    state = g.vertices.select(
        "id", F.col(value_col).alias("value"),
        F.col(value_col).isNotNull().alias(ACTIVE))
    result = relax(layout, state, "value",
                   message=lambda: F.col("value"),
                   merge=F.max,
                   better=null_or(lambda new, old: new > old),
                   row_bytes=lambda _round: 32,
                   max_rounds=max_rounds)
    return result


def propagate_max(g: Graph, value_col: str = "value") -> DataFrame:
    """``(id, value)``: the propagated maximum of every vertex."""
    return propagate_max_rounds(g, value_col).state


def max_value_messages(g: Graph, value_col: str = "value") -> DataFrame:
    """One round of propagation: the best offer each vertex receives.

    An edge offers the source value when it is not NULL and the destination
    holds NULL or less; each receiving vertex keeps its largest offer.
    Self-loops never offer (a value is never more than itself).
    """
    v = join_side(g.vertices.select("id", F.col(value_col).alias("value")))
    offers = (g.edges.select("src", "dst")
              .join(v.withColumnRenamed("id", "src")
                    .withColumnRenamed("value", "src_value"), "src")
              .join(v.withColumnRenamed("id", "dst")
                    .withColumnRenamed("value", "dst_value"), "dst")
              .where(F.col("src_value").isNotNull()
                     & (F.col("dst_value").isNull()
                        | (F.col("dst_value") < F.col("src_value")))))
    return (offers.groupBy(F.col("dst").alias("id"))
            .agg(F.max("src_value").alias("msg")))


def graph_max(vertices: DataFrame, value_col: str = "value") -> DataFrame:
    """One row ``max_value``: the largest non-NULL value of the graph."""
    return vertices.agg(F.max(value_col).alias("max_value"))
