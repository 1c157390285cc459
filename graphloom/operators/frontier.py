"""Frontier relaxation: the loop behind propagation and shortest paths.

A vertex state is improved by messages from in-neighbours until nothing
improves.  Only vertices that changed in the last round (the frontier) send,
which is the active-edge rule of vertex-centric graph systems.  A round:

1. join the frontier to its out-edges (broadcast when the counted frontier
   is small, else the co-partitioned join of the edge layout);
2. evaluate the message and combine messages per destination with the merge
   aggregate; Spark runs it partially on the map side, so a hub destination
   receives one partial row per map partition;
3. keep the messages that improve the state (joined by the state keys, by which
   all its tables are partitioned, so there is no exchange of the state);
4. checkpoint those rows, and only those: they are the next frontier.

The state is thus a base and the changes of some rounds.  Values only get better, so a
message counts if it beats the base and every change; no table has to be rewritten to
find that out.  Every few rounds the changes are folded into one table, or into a new
base once they add up to half of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.layout import EdgeLayout, frontier_messages
from graphloom.session import cut_lineage, cut_lineage_observed

ACTIVE = "_active"
FOLD_AFTER = 6
BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass
class RelaxResult:
    state: DataFrame
    rounds: int            # rounds that changed at least one value
    converged: bool
    written: int           # rows written after the first state


def relax(layout: EdgeLayout, state: DataFrame, value: str,
          message: Callable[[], Column], merge: Callable[[Column], Column],
          better: Callable[[Column, Column], Column],
          row_bytes: Callable[[int], int],
          keys: tuple[str, ...] = (), max_rounds: int | None = None,
          ) -> RelaxResult:
    """Improve ``state[value]`` along edges until no value changes.

    ``state`` has the extra ``keys`` (e.g. a source id for several searches
    at once), ``id``, the ``value`` column and a boolean ``_active`` marking
    the first frontier.  ``message()`` builds the message from the frontier
    columns and the edge columns (``dst`` and the layout's pair aggregates).
    ``merge`` combines messages for one destination; ``better(new, old)``
    tells whether a message improves the state.  ``row_bytes(round)`` bounds
    the size of a frontier row in that round (used for the broadcast check).
    Raises when ``max_rounds`` is reached with values still changing.
    """
    all_keys = list(keys) + ["id"]
    state, seen = cut_lineage_observed(
        state.repartition(layout.partitions, *all_keys),
        active=F.sum(F.col(ACTIVE).cast("long")), rows=F.count(F.lit(1)))
    frontier = state.where(F.col(ACTIVE)).select(*all_keys, value)
    base, changes = state.select(*all_keys, value), []
    active, size = int(seen["active"] or 0), seen["rows"]
    rounds = written = changed = 0

    def meets(table: DataFrame) -> tuple[DataFrame, Column]:
        old = table.select(*[F.col(k).alias(f"_old_{k}") for k in all_keys],
                           F.col(value).alias("_old"))
        return old, reduce(Column.__and__, [
            F.col(k) == F.col(f"_old_{k}") for k in all_keys])

    def folded() -> DataFrame:
        rows = reduce(DataFrame.unionByName, changes)
        return rows.groupBy(*all_keys).agg(merge(F.col(value)).alias(value))

    def resolved() -> DataFrame:
        if not changes:
            return base
        return base.join(folded().withColumnRenamed(value, "_new"), all_keys,
                         "left").select(*all_keys, F.coalesce("_new", value)
                                        .alias(value))

    while active:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(
                f"values still changing after {max_rounds} rounds")
        msgs = frontier_messages(
            layout, frontier, active,
            [*[F.col(k) for k in keys], message().alias("_msg")],
            BROADCAST_BYTES, row_bytes(rounds + 1))
        combined = (msgs.groupBy(*[F.col(k) for k in keys],
                                 F.col("dst").alias("id"))
                    .agg(merge(F.col("_msg")).alias("_msg"))
                    .where(F.col("_msg").isNotNull()))
        is_better = better(F.col("_msg"), F.col("_old"))
        old, same = meets(base)
        improved = combined.join(old, same & is_better, "left_semi")
        for change in changes:
            old, same = meets(change)
            improved = improved.join(old, same & ~is_better, "left_anti")
        frontier, seen = cut_lineage_observed(
            improved.select(*all_keys, F.col("_msg").alias(value)),
            active=F.count(F.lit(1)))
        active = seen["active"]
        if not active:
            break
        rounds, written, changed = rounds + 1, written + active, changed + active
        changes.append(frontier)
        if len(changes) >= FOLD_AFTER:
            if 2 * changed >= size:
                base, changes = cut_lineage(resolved()), []
                written, changed = written + size, 0
            else:
                changes = [cut_lineage(folded())]
                written += changed
    return RelaxResult(resolved(), rounds, True, written)


def null_or(cmp: Callable[[Column, Column], Column]
            ) -> Callable[[Column, Column], Column]:
    """``better`` rule where any message beats a NULL state."""
    return lambda new, old: old.isNull() | cmp(new, old)
