"""General message passing over edge triplets.

``aggregate_messages`` is one round: every edge whose triplet passes the send
test offers a message to its destination, and messages are merged per
destination with an aggregate.  ``pregel`` repeats rounds with a vertex
update until no message is sent; after the first round only out-edges of
vertices that just received a message are active.

The send test, the message and the merge are Column expressions and
aggregate functions, so every round stays inside Spark's generated code; no
Python runs per row.  Triplet columns are the edge columns plus
``src_state`` and ``dst_state``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from graphloom.operators.changes import ChangedState
from graphloom.operators.graph import (
    BROADCAST_LIMIT_BYTES, Graph, total_bytes)
from graphloom.session import (
    cut_lineage, cut_lineage_observed, materialize, shuffle_partitions)


def aggregate_messages(g: Graph, state: Column, message: Column,
                       merge: Callable[[Column], Column],
                       where: Column | None = None) -> DataFrame:
    """``(id, msg)``: merged messages of one round.

    ``state`` is an expression over the vertex columns giving each vertex's
    state; ``message`` and ``where`` are expressions over the triplet.
    """
    v = g.vertices.select("id", state.alias("_state"))
    return _round(g.edges, v, v, message, merge, where)


def _round(edges: DataFrame, senders: DataFrame, receivers: DataFrame,
           message: Column, merge: Callable[[Column], Column],
           where: Column | None, small_receivers: bool = False) -> DataFrame:
    heads = receivers.select(F.col("id").alias("dst"),
                             F.col("_state").alias("dst_state"))
    trip = (edges
            .join(senders.select(F.col("id").alias("src"),
                                 F.col("_state").alias("src_state")), "src")
            .join(F.broadcast(heads) if small_receivers else heads, "dst"))
    if where is not None:
        trip = trip.where(where)
    return (trip.select(F.col("dst").alias("id"), message.alias("_msg"))
            .groupBy("id").agg(merge(F.col("_msg")).alias("msg")))


def pregel(g: Graph, initial: Column, message: Column,
           merge: Callable[[Column], Column],
           update: Callable[[Column, Column], Column],
           where: Column | None = None,
           max_iter: int | None = None) -> tuple[DataFrame, int]:
    """Run vertex-centric rounds until no message is sent or ``max_iter``.

    ``initial`` gives each vertex's starting state from its columns;
    ``update(state, msg)`` is the vertex program applied to vertices that
    received a message.  Returns ``((id, state), rounds run)``.  Each round
    checkpoints the vertices that received a message, so the plan stays shallow and
    little is written when few are left; the same job counts and measures them.

    Edges meet their receiver's state by broadcast while the measured state is
    small.  A larger one is shuffled, and the round's messages are then written
    under adaptive execution, which splits a hub that receives many edges.
    """
    # Laid out once by sender: every round reuses it without another scan.
    edges = cut_lineage(g.edges.repartition("src"))
    state = g.vertices.select("id", initial.alias("_state")).repartition(
        shuffle_partitions(g.vertices.sparkSession), "id")
    plain = isinstance(state.schema["_state"].dataType, AtomicType)
    state, seen = cut_lineage_observed(state, size=total_bytes(state),
                                       rows=F.count(F.lit(1)))
    kept = ChangedState(state, ["id"], seen["rows"])
    senders, size = state, seen["size"] or 0
    rounds = 0
    while max_iter is None or rounds < max_iter:
        # Old values count too, so this never underestimates the state.
        small = plain and size <= BROADCAST_LIMIT_BYTES
        msgs = _round(edges, senders, kept.look_up(), message, merge, where, small)
        if not small:
            msgs = materialize(msgs, "messages")
        updated = (kept.look_up(msgs.where(F.col("msg").isNotNull()))
                   .select("id", update(F.col("_state"), F.col("msg"))
                           .alias("_state")))
        senders, seen = kept.put(updated, size=total_bytes(updated))
        size += seen["size"] or 0
        rounds += 1
        if not seen["rows"]:
            break
    return kept.look_up().select("id", F.col("_state").alias("state")), rounds
