"""PageRank estimated from random walks (Monte Carlo).

Every vertex starts ``walks`` walkers.  At each step a walker stops with the
reset probability ``r`` (or when its vertex has no out-edges) and otherwise
moves along a uniformly chosen out-edge, parallel edges counted separately.
The expected number of visits to ``v`` over all walks is ``rank(v) / r`` for
the fixed point of the unscaled update rule, so ``r * visits / walks``
estimates that rank; it is then scaled to sum to the vertex count.

Walkers that stand on one vertex are a number, not rows.  They are dealt over its
out-edges by systematic sampling: the edges lie side by side on a circle, the walkers
step on it at even distances from a random start.  Each walker still takes every edge
with the same probability, and as many leave as move; they only avoid each other, which
makes the estimate steadier.  A step thus costs at most one row per edge, however many
walkers there are, and its messages are combined before they are shuffled.  Walks end
with probability ``r`` per step, so the loop ends after about ``log(walkers) / r`` steps.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.frontier import BROADCAST_BYTES
from graphloom.operators.graph import Graph
from graphloom.operators.layout import EdgeLayout, frontier_messages, layout_edges
from graphloom.session import cut_lineage, cut_lineage_observed


def place_edges(layout: EdgeLayout) -> EdgeLayout:
    """Add ``first``: how many edges of the same source lie before each pair.

    The pairs of a hot source are placed in two levels: its buckets, and the pairs
    within each, so that no task gets all of them.
    """
    def before(keys: list[str], order: str, size: str):
        return F.coalesce(F.sum(size).over(
            Window.partitionBy(*keys).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    cold = cut_lineage(layout.cold.withColumn("first", before(["src"], "dst", "mult")))
    if not layout.hot_count:
        return replace(layout, cold=cold, hot=cold.where(F.lit(False)))
    hot = layout.hot.withColumn("bucket", F.pmod(
        F.xxhash64("dst"), F.lit(layout.partitions)))
    buckets = hot.groupBy("src", "bucket").agg(F.sum("mult").alias("size")).select(
        "src", "bucket", before(["src"], "bucket", "size").alias("offset"))
    return replace(layout, cold=cold, hot=cut_lineage(
        hot.join(buckets, ["src", "bucket"]).select(
            *layout.hot.columns, (F.col("offset") + before(
                ["src", "bucket"], "dst", "mult")).alias("first"))))


def sampled_pagerank(g: Graph, walks: int = 32, reset_prob: float = 0.15,
                     seed: int = 7) -> DataFrame:
    """``(id, pagerank)`` estimated from ``walks`` walkers per vertex.

    Each step is one job, which also counts the walkers that arrive.  Every step's
    arrivals are kept, so the visits are one aggregate over all of them at the end.
    """
    layout = place_edges(layout_edges(g.edges.select("src", "dst")))
    step = 0

    def settle(arrived: DataFrame) -> tuple[DataFrame, dict]:
        """Draw how many of the arrived walkers go on, and where they start to step."""
        return cut_lineage_observed(arrived.select(
            "id", "here", F.floor(F.col("here") * F.lit(1.0 - reset_prob)
                                  + F.rand(seed + 2 * step)).alias("moving"),
            F.rand(seed + 2 * step + 1).alias("turn")),
            rows=F.count_if(F.col("moving") > 0))

    def passed(edges):
        """Walkers that leave by the first ``edges`` edges of their vertex."""
        return F.floor(edges * F.col("moving") / F.col("out_degree") + F.col("turn"))

    leaving = (passed(F.col("first") + F.col("mult")) - passed(F.col("first")))
    state, seen = settle(g.vertices.select("id", F.lit(walks).cast("bigint").alias("here"))
                         .repartition(layout.partitions, "id"))
    visited = [state]
    while seen["rows"]:
        step += 1
        sent = frontier_messages(layout, state.where("moving > 0"), seen["rows"],
                                 [leaving.alias("sent")], BROADCAST_BYTES, row_bytes=80)
        state, seen = settle(sent.where("sent > 0").groupBy(F.col("dst").alias("id"))
                             .agg(F.sum("sent").alias("here")))
        visited.append(state)
    union = visited[0].select("id", "here")
    for v in visited[1:]:
        union = union.unionByName(v.select("id", "here"))
    counts = union.groupBy("id").agg(F.sum("here").alias("visits"))
    raw, totals = cut_lineage_observed(
        counts.select("id", (F.lit(reset_prob) * F.col("visits") / F.lit(walks))
                      .alias("rank")),
        n=F.count(F.lit(1)), total=F.sum("rank"))
    total = totals["total"] or 0.0
    factor = (totals["n"] / total) if total else 1.0
    return raw.select("id", (F.col("rank") * F.lit(factor)).alias("pagerank"))
