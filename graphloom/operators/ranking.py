"""Rank tuning: settling of the top k, damping sweeps and distribution stats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph
from graphloom.operators.pagerank import (
    DEFAULT_RESET, SWEEP_DAMPINGS, PageRankLoop, reset_for, unpivot_ranks)
from graphloom.session import cut_lineage


@dataclass
class Stabilization:
    """Outcome of the top-k settling search."""

    iterations: int
    converged: bool
    top: DataFrame  # position, id, pagerank (scaled ranks of that round)


def _top_rows(loop: PageRankLoop, slot: int, k: int,
              totals: list[float]) -> list:
    """The ``k`` top rows of one rank column; only k rows reach the Spark driver."""
    ranks = loop.scaled(totals).select(
        "id", F.col(loop.rank_col(slot)).alias("pagerank"))
    # orderBy + limit plans as a top-k that returns its k rows in order, so
    # the positions are just their order.
    ordered = (ranks.orderBy(F.round("pagerank", 9).desc(), F.col("id").asc())
               .limit(k).collect())
    return [{"position": i + 1, "id": r["id"], "pagerank": r["pagerank"]}
            for i, r in enumerate(ordered)]


def run_analysis(g: Graph, k: int = 10, max_iter: int = 19,
                 reset_prob: float = DEFAULT_RESET,
                 dampings: tuple[float, ...] | None = SWEEP_DAMPINGS,
                 sweep_iterations: int = 11,
                 ) -> tuple[Stabilization, DataFrame | None]:
    """Settle the top ``k`` and sweep damping values in one shared loop.

    The settling search needs ranks after 1, 2, ... rounds; the sweep needs
    every damping value after ``sweep_iterations`` rounds.  Both are columns
    of one PageRank state, so the loop runs ``max(settle round,
    sweep_iterations)`` rounds in total instead of one run per candidate and
    per damping.  Only the k top ids of each round reach the Spark driver.

    Returns the settling outcome and the sweep as ``(damping, id, pagerank)``
    (or ``None`` when ``dampings`` is None).
    """
    # A damping value of the sweep may share the settling search's column.
    resets = list(dict.fromkeys(
        [reset_prob, *[reset_for(d) for d in dampings or ()]]))
    loop = PageRankLoop(g, resets)
    spark = g.vertices.sparkSession
    id_type = g.vertices.schema["id"].dataType.simpleString()
    sweep = None
    previous_ids = None
    settled: Stabilization | None = None
    last_top: list = []

    def top_frame(rows: list) -> DataFrame:
        return spark.createDataFrame(
            [(r["position"], r["id"], r["pagerank"]) for r in rows],
            f"position int, id {id_type}, pagerank double")

    while True:
        need_settle = settled is None and loop.rounds_done < max_iter
        need_sweep = dampings and sweep is None
        if not (need_settle or need_sweep):
            break
        sweep_round = need_sweep and loop.rounds_done + 1 == sweep_iterations
        loop.step()
        if not (need_settle or sweep_round):
            continue
        totals = loop.totals()
        if need_settle:
            last_top = _top_rows(loop, 0, k, totals)
            ids = [r["id"] for r in last_top]
            i = loop.rounds_done
            if i >= 2 and ids == previous_ids:
                settled = Stabilization(i, True, top_frame(last_top))
            elif i == max_iter:
                settled = Stabilization(i, False, top_frame(last_top))
            previous_ids = ids
        if sweep_round:
            sweep = _by_damping(cut_lineage(loop.scaled(totals)), dampings,
                                resets)
            loop.keep_first()
    if settled is None:
        settled = Stabilization(0, False, top_frame(last_top))
    return settled, sweep


def rank_stabilization(g: Graph, k: int = 10, max_iter: int = 19,
                       reset_prob: float = DEFAULT_RESET) -> Stabilization:
    """First round count whose ordered top ``k`` equals the previous round's."""
    settled, _ = run_analysis(g, k, max_iter, reset_prob, dampings=None)
    return settled


def settled_tops(g: Graph, dampings: tuple[float, ...] = SWEEP_DAMPINGS,
                 k: int = 10, max_iter: int = 19) -> DataFrame:
    """The settled top ``k`` of every damping value, each on its own.

    Returns ``damping, iterations, converged, position, id, pagerank``.  All
    values share one loop, which ends when the last of them has settled.
    """
    loop = PageRankLoop(g, [reset_for(d) for d in dampings])
    open_columns = dict.fromkeys(range(len(dampings)))
    rows = []
    while open_columns and loop.rounds_done < max_iter:
        loop.step()
        totals = loop.totals()
        for i, previous in list(open_columns.items()):
            top = _top_rows(loop, i, k, totals)
            ids = [r["id"] for r in top]
            converged = previous is not None and ids == previous
            if converged or loop.rounds_done == max_iter:
                rows += [(float(dampings[i]), loop.rounds_done, converged,
                          r["position"], r["id"], r["pagerank"]) for r in top]
                del open_columns[i]
            else:
                open_columns[i] = ids
    id_type = g.vertices.schema["id"].dataType.simpleString()
    return g.vertices.sparkSession.createDataFrame(
        rows, "damping double, iterations int, converged boolean, "
        f"position int, id {id_type}, pagerank double")


def damping_sweep(g: Graph, dampings: tuple[float, ...] = SWEEP_DAMPINGS,
                  iterations: int = 11) -> DataFrame:
    """Scaled ranks ``(damping, id, pagerank)`` for every damping value.

    All damping values share one loop: each is a rank column of the state.
    """
    resets = [reset_for(d) for d in dampings]
    loop = PageRankLoop(g, resets)
    for _ in range(iterations):
        loop.step()
    return _by_damping(cut_lineage(loop.scaled()), dampings, resets)


def _by_damping(wide: DataFrame, dampings: tuple[float, ...],
                resets: list[float]) -> DataFrame:
    """``(damping, id, pagerank)`` from one rank column per reset."""
    columns = [F.col(PageRankLoop.rank_col(resets.index(reset_for(d))))
               .alias(PageRankLoop.rank_col(i)) for i, d in enumerate(dampings)]
    damp = F.element_at(F.array(*[F.lit(float(d)) for d in dampings]),
                        F.col("slot") + 1)
    return unpivot_ranks(wide.select("id", *columns), len(dampings)).select(
        damp.alias("damping"), "id", "pagerank")


def distribution_stats(ranks: DataFrame, group: str = "damping",
                       value: str = "pagerank") -> DataFrame:
    """Per group: ``n``, ``mean`` and the population stddev of ``value / n``.

    ``stddev_pop(value / n) = stddev_pop(value) / n``, so one aggregate pass
    gives both statistics without a second pass to learn ``n``.
    """
    return (ranks.groupBy(group)
            .agg(F.count(value).alias("n"),
                 F.avg(value).alias("mean"),
                 (F.stddev_pop(value) / F.count(value))
                 .alias("stddev_normalized")))


def top_per_group(ranks: DataFrame, group: str, k: int = 10,
                  rank_col: str = "pagerank") -> DataFrame:
    """The ``k`` best rows of every group, with ``position`` 1..k.

    Uses a ranking window bounded by ``k``; Spark plans it as a per-group
    top-k (``WindowGroupLimit``) that keeps k rows per group on the map side
    before the shuffle.
    """
    order = Window.partitionBy(group).orderBy(F.round(rank_col, 9).desc(),
                                              F.col("id").asc())
    return (ranks.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select(group, F.col("position").cast("int"), "id", rank_col))
