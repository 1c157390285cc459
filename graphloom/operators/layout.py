"""Edge layout for iterative algorithms.

Iterative jobs join the vertex state to the edges on ``src`` in every round.
Shuffling the edge table each round would dominate the cost, so the edges are
laid out once:

* **cold** edges (sources of ordinary out-degree) are hash-partitioned by
  ``src`` and checkpointed.  A state table hash-partitioned by ``id`` with the
  same partition count joins them without any exchange.
* **hot** edges (sources whose out-degree alone would overload one
  partition) are spread by ``(src, dst)`` instead.  Their few source states are
  broadcast to them; the number of hot sources is bounded by construction
  (at most ``hot_factor * partitions``), which is the proven size bound for
  that broadcast.

Parallel edges are folded into one row with a multiplicity, so a pair linked
a thousand times costs one row per round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import (
    cut_lineage, cut_lineage_observed, shuffle_partitions)


@dataclass
class EdgeLayout:
    """Edges prepared for repeated joins on ``src``.

    ``cold`` and ``hot`` both have ``src, dst, mult`` and ``out_degree`` (the
    source's total out-degree, parallel edges counted); ``hot_ids`` lists the
    hot sources.  ``partitions`` is the hash partition count of ``cold``.
    """

    cold: DataFrame
    hot: DataFrame
    hot_ids: DataFrame
    partitions: int
    edge_count: int
    hot_count: int


# Out-degree below which a source is never treated as hot.
HOT_FLOOR = 10_000


def hot_threshold(edge_count: int, partitions: int, hot_factor: int = 4,
                  floor: int = 10_000) -> int:
    """Out-degree above which a source is split off as hot.

    With threshold ``T >= edge_count / (hot_factor * partitions)`` there can
    be at most ``hot_factor * partitions`` hot sources.
    """
    return max(floor, -(-edge_count // (hot_factor * partitions)))


def layout_edges(edges: DataFrame, partitions: int | None = None,
                 pair_aggs: dict | None = None, hot_factor: int = 4,
                 floor: int | None = None) -> EdgeLayout:
    """Fold parallel edges, split hot sources and checkpoint both parts.

    ``pair_aggs`` maps output names to aggregate expressions over the edge
    columns, evaluated per ``(src, dst)`` pair; the default is the
    multiplicity ``mult``.  Steps:

    1. out-degrees (combined map-side per source);
    2. hot sources: out-degree above ``hot_threshold`` (boundedly many);
    3. cold edges are partitioned by ``src`` and folded into ``(src, dst)`` pairs
       there, so each crosses the network once;
    4. hot edges are folded into pairs hash-partitioned on both ends, so that a hot
       source spreads and a repeated pair is combined map-side.
    """
    spark = edges.sparkSession
    aggs = dict(pair_aggs or {"mult": F.count(F.lit(1))})
    names = list(aggs)
    agg_cols = [expr.alias(name) for name, expr in aggs.items()]
    # The loop uses the session's shuffle partition count: Spark reuses an
    # existing hash partitioning for a join only when it has at least that
    # many partitions, so any smaller count would re-shuffle the state.
    parts = partitions or shuffle_partitions(spark)
    degrees, stats = cut_lineage_observed(
        edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")),
        e=F.sum("out_degree"), m=F.max("out_degree"))
    edge_count = int(stats["e"] or 0)
    max_degree = int(stats["m"] or 0)
    threshold = hot_threshold(edge_count, parts, hot_factor,
                              HOT_FLOOR if floor is None else floor)

    if max_degree > threshold:
        hot_ids = cut_lineage(degrees.where(F.col("out_degree") > threshold))
        hot_count = hot_ids.count()
    else:
        hot_ids = degrees.where(F.lit(False))
        hot_count = 0

    cold_edges = edges
    if hot_count:
        cold_edges = edges.join(F.broadcast(hot_ids.select("src")), "src",
                                "left_anti")
    # Checkpointed rather than cached: the laid-out edges then survive
    # executor loss and keep their partitioning by source.
    cold = cut_lineage(cold_edges.repartition(parts, "src")
                       .groupBy("src", "dst").agg(*agg_cols)
                       .join(degrees, "src")
                       .select("src", "dst", *names, "out_degree"))
    if hot_count:
        hot = cut_lineage(edges.join(F.broadcast(hot_ids.select("src")), "src",
                                     "left_semi")
                          .groupBy("src", "dst").agg(*agg_cols)
                          .join(F.broadcast(hot_ids), "src")
                          .select("src", "dst", *names, "out_degree"))
    else:
        hot = cold.where(F.lit(False))
    return EdgeLayout(cold=cold, hot=hot, hot_ids=hot_ids, partitions=parts,
                      edge_count=edge_count, hot_count=hot_count)


def edge_messages(layout: EdgeLayout, state: DataFrame,
                  payload: list, id_col: str = "id") -> DataFrame:
    """Join the state to the edges on ``src`` and evaluate ``payload``.

    ``payload`` are Column expressions over the state columns, ``mult`` and
    ``out_degree``; the result has ``dst`` plus the payload columns.  Cold
    edges join a co-partitioned state without an exchange; hot edges get their
    (boundedly few) source states by broadcast.
    """
    src_state = state.withColumnRenamed(id_col, "src")
    cold = layout.cold.join(src_state, "src").select("dst", *payload)
    if not layout.hot_count:
        return cold
    hot_state = src_state.join(F.broadcast(layout.hot_ids.select("src")),
                               "src", "left_semi")
    hot = layout.hot.join(F.broadcast(hot_state), "src").select("dst", *payload)
    return cold.unionByName(hot)


def frontier_messages(layout: EdgeLayout, frontier: DataFrame,
                      frontier_rows: int, payload: list,
                      broadcast_bytes: int, row_bytes: int,
                      id_col: str = "id") -> DataFrame:
    """Join the changed vertices to their out-edges and evaluate ``payload``.

    When the counted frontier times a bound on its row size fits in
    ``broadcast_bytes``, the frontier is broadcast and every edge partition
    streams past it in place, with no exchange and no skew.  Otherwise the
    co-partitioned join of ``edge_messages`` is used.
    """
    if frontier_rows * row_bytes <= broadcast_bytes:
        src_state = F.broadcast(frontier.withColumnRenamed(id_col, "src"))
        edges = layout.cold
        if layout.hot_count:
            edges = edges.unionByName(layout.hot)
        return edges.join(src_state, "src").select("dst", *payload)
    return edge_messages(layout, frontier, payload, id_col)
