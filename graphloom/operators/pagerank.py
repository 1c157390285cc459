"""PageRank as a loop of DataFrame rounds.

Update rule, for every vertex ``v`` and reset probability ``r``::

    rank(v) = r + (1 - r) * sum over edges u->v of rank(u) / out_degree(u)

Every vertex starts at 1.0.  Parallel edges count once each, self-loops
count, the rank of a vertex with no out-edges is not passed on, and a vertex
with no in-edges gets exactly ``r``.  ``normalize`` scales the ranks after the
last round so that they sum to the vertex count.

One round is one join and one aggregate.  The state ``(id, rank...)`` is
hash-partitioned by ``id`` like the cold edges are by ``src``, so the join
needs no exchange; the only shuffle is the per-destination sum, which Spark
combines map-side (a hub that receives a tenth of all edges ships one partial
sum per map partition).  Each round is checkpointed, which bounds the plan and
makes the loop survive executor loss.

Several reset probabilities run as several rank columns of one state.  They share
the messages too: what walkers that never stop carry to ``v`` in ``t`` steps,
``walk_t(v)``, is the same for all of them, and a round adds
``(1 - r)^t * (walk_t(v) - walk_(t-1)(v))`` to each rank.  So a message is one
number, however many columns there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph
from graphloom.operators.layout import EdgeLayout, edge_messages, layout_edges
from graphloom.session import cut_lineage, cut_lineage_observed

DEFAULT_RESET = 0.15
# Damping values of the standard sweep, 0.70 to 0.95 in steps of 0.05.
SWEEP_DAMPINGS = (0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def reset_for(damping: float) -> float:
    """``1 - damping`` computed in decimal, so 0.85 gives exactly 0.15."""
    return float(Decimal(1) - Decimal(str(damping)))


@dataclass
class RoundStats:
    """Per-round figures of one rank column."""

    round: int
    total: float
    l1_change: float | None = None
    max_change: float | None = None


@dataclass
class PageRankLoop:
    """A running PageRank over one graph for one or more reset probabilities.

    ``state`` holds ``id`` and one column ``rank_<i>`` per reset probability
    (and ``prev_<i>`` when ``track_change`` is set, and ``walk`` for several).  With
    one, a vertex's new rank depends only on its incoming messages, so a round joins
    the combined
    messages to a checkpointed, id-partitioned table of vertex ids rather than to
    the previous state: each round's plan refers to the previous round once.
    Every round is checkpointed; the same job observes the column totals.
    """

    graph: Graph
    resets: list[float]
    track_change: bool = False
    partitions: int | None = None
    layout: EdgeLayout = field(init=False)
    state: DataFrame = field(init=False)
    vertex_count: int = field(init=False)
    rounds_done: int = field(init=False, default=0)
    _pending: int = field(init=False, default=0)
    _seen: dict | None = field(init=False, default=None)

    def __post_init__(self) -> None:
        self.layout = layout_edges(self.graph.edges, self.partitions)
        parts = self.layout.partitions
        self._ids = cut_lineage(self.graph.vertices.select("id")
                                .repartition(parts, "id"))
        self.vertex_count = self._ids.count()
        k = len(self.resets)
        cols = [F.lit(1.0).alias(self.rank_col(i)) for i in range(k)]
        if self.track_change:
            cols += [F.lit(1.0).alias(self.prev_col(i)) for i in range(k)]
        if k > 1:
            cols.append(F.lit(1.0).alias("walk"))
        self.state = self._ids.select("id", *cols)

    @staticmethod
    def rank_col(i: int) -> str:
        return f"rank_{i}"

    @staticmethod
    def prev_col(i: int) -> str:
        return f"prev_{i}"

    def step(self) -> DataFrame:
        """Run one round and checkpoint it."""
        shared = len(self.resets) > 1
        carried = "walk" if shared else self.rank_col(0)
        messages = edge_messages(self.layout, self.state, [
            (F.col(carried) * F.col("mult") / F.col("out_degree")).alias("part")])
        sums = (messages.groupBy(F.col("dst").alias("id"))
                .agg(F.sum("part").alias("arrived")))
        base = self.state if self.track_change or shared else self._ids
        updated = base.join(sums, "id", "left")
        arrived = F.coalesce("arrived", F.lit(0.0))
        cols = [F.col("id")]
        for i, r in enumerate(self.resets):
            if shared and self.rounds_done:
                rank = F.col(self.rank_col(i)) + F.lit(
                    (1.0 - r) ** (self.rounds_done + 1)) * (arrived - F.col("walk"))
            else:
                rank = F.lit(r) + F.lit(1.0 - r) * arrived
            cols.append(rank.alias(self.rank_col(i)))
            if self.track_change:
                cols.append(F.col(self.rank_col(i)).alias(self.prev_col(i)))
        if shared:
            cols.append(arrived.alias("walk"))
        self.state = updated.select(*cols)
        self.rounds_done += 1
        self._pending += 1
        return self.materialize()

    def keep_first(self) -> None:
        """Go on with the first reset probability alone."""
        self.materialize()
        self.resets = self.resets[:1]
        self.state = self.state.select(
            "id", *[c for c in (self.rank_col(0), self.prev_col(0))
                    if c in self.state.columns])

    def materialize(self) -> DataFrame:
        """Checkpoint the pending rounds (no-op when nothing is pending).

        The checkpoint job also observes each column's total (and, when
        changes are tracked, the L1 and largest change), so reading them
        costs no further pass.
        """
        if self._pending:
            metrics = {f"t_{i}": F.sum(self.rank_col(i))
                       for i in range(len(self.resets))}
            if self.track_change:
                for i in range(len(self.resets)):
                    diff = F.abs(F.col(self.rank_col(i))
                                 - F.col(self.prev_col(i)))
                    metrics[f"l1_{i}"] = F.sum(diff)
                    metrics[f"mx_{i}"] = F.max(diff)
            self.state, self._seen = cut_lineage_observed(self.state,
                                                          **metrics)
            self._pending = 0
        return self.state

    def _figures(self) -> dict:
        self.materialize()
        if self._seen is None:
            # Nothing has run yet: every rank is still its start value 1.0.
            return {f"t_{i}": float(self.vertex_count)
                    for i in range(len(self.resets))}
        return self._seen

    def totals(self) -> list[float]:
        """Sum of each rank column of the current state."""
        seen = self._figures()
        return [float(seen[f"t_{i}"] or 0.0) for i in range(len(self.resets))]

    def change_stats(self, i: int = 0) -> RoundStats:
        """Total rank and L1 / max change of column ``i`` in the last round."""
        seen = self._figures()
        return RoundStats(self.rounds_done, float(seen[f"t_{i}"] or 0.0),
                          float(seen.get(f"l1_{i}") or 0.0),
                          float(seen.get(f"mx_{i}") or 0.0))

    def scaled(self, totals: list[float] | None = None,
               normalize: bool = True) -> DataFrame:
        """Current state with each rank column scaled to sum to ``n``."""
        if not normalize:
            return self.state.select("id", *[self.rank_col(i)
                                             for i in range(len(self.resets))])
        totals = totals if totals is not None else self.totals()
        cols = [F.col("id")]
        for i, total in enumerate(totals):
            factor = self.vertex_count / total if total else 1.0
            cols.append((F.col(self.rank_col(i)) * F.lit(factor))
                        .alias(self.rank_col(i)))
        return self.state.select(*cols)


def pagerank(g: Graph, iterations: int = 11, reset_prob: float = DEFAULT_RESET,
             normalize: bool = True) -> DataFrame:
    """Vertices with a ``pagerank`` column after ``iterations`` rounds."""
    loop = PageRankLoop(g, [reset_prob])
    for _ in range(iterations):
        loop.step()
    ranks = cut_lineage(loop.scaled(normalize=normalize)
                        .select("id", F.col("rank_0").alias("pagerank")))
    return g.vertices.join(ranks, "id")


def pagerank_multi(g: Graph, resets: list[float], iterations: int = 11,
                   normalize: bool = True) -> DataFrame:
    """Long table ``(reset index, id, pagerank)`` for several resets at once.

    Returns columns ``slot`` (position in ``resets``), ``id`` and ``pagerank``.
    """
    loop = PageRankLoop(g, list(resets))
    for _ in range(iterations):
        loop.step()
    wide = cut_lineage(loop.scaled(normalize=normalize))
    return unpivot_ranks(wide, len(resets))


def unpivot_ranks(wide: DataFrame, k: int) -> DataFrame:
    """Turn ``rank_0..rank_{k-1}`` into rows ``(slot, id, pagerank)``."""
    return wide.unpivot("id", [f"rank_{i}" for i in range(k)],
                        "slot", "pagerank").select(
        F.regexp_extract("slot", "([0-9]+)$", 1).cast("int").alias("slot"),
        "id", "pagerank")


def pagerank_to_tolerance(g: Graph, reset_prob: float = DEFAULT_RESET,
                          tol: float = 1e-6, max_rounds: int = 200,
                          normalize: bool = True) -> tuple[DataFrame, int, bool]:
    """Run until no unscaled rank moves by more than ``tol``.

    Returns ``(vertices + pagerank, rounds, converged)``.
    """
    loop = PageRankLoop(g, [reset_prob], track_change=True)
    converged = False
    while loop.rounds_done < max_rounds:
        loop.step()
        if loop.change_stats(0).max_change <= tol:
            converged = True
            break
    ranks = cut_lineage(loop.scaled(normalize=normalize)
                        .select("id", F.col("rank_0").alias("pagerank")))
    rounds = loop.rounds_done
    return g.vertices.join(ranks, "id"), rounds, converged


def round_deltas(g: Graph, rounds: int = 19,
                 reset_prob: float = DEFAULT_RESET) -> list[RoundStats]:
    """L1 and largest change and the total of the unscaled ranks per round."""
    loop = PageRankLoop(g, [reset_prob], track_change=True)
    out = []
    for _ in range(rounds):
        loop.step()
        out.append(loop.change_stats(0))
    return out


def top_ranked(ranks: DataFrame, k: int = 10, rank_col: str = "pagerank",
               extra: list[str] | None = None) -> DataFrame:
    """The ``k`` highest ranks with ``position`` 1..k.

    Ties are broken by the rank rounded to 9 decimals, then by ``id``
    ascending.  ``orderBy().limit()`` plans as a top-k
    (``TakeOrderedAndProject``): each partition keeps k rows, never a full sort.
    """
    cols = ["id"] + (extra or []) + [rank_col]
    top = (ranks.select(*cols)
           .orderBy(F.round(rank_col, 9).desc(), F.col("id").asc())
           .limit(k))
    order = Window.orderBy(F.round(rank_col, 9).desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      *cols)
