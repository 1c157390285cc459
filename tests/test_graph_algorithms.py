"""Hand-worked graphs and edge cases of the graph operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphloom.operators.graph import (
    Graph, complete_vertices, known_edges, property_graph, triplets)
from graphloom.operators.messages import aggregate_messages, pregel
from graphloom.operators.pagerank import (
    pagerank, pagerank_to_tolerance, round_deltas, top_ranked)
from graphloom.operators.paths import (
    multi_source_costs, render_route, shortest_path_costs, shortest_paths)
from graphloom.operators.propagation import (
    graph_max, max_value_messages, propagate_max, propagate_max_rounds)
from graphloom.operators.ranking import (
    damping_sweep, distribution_stats, rank_stabilization)


def graph(spark, vertices, edges, vschema="id bigint, value int",
          eschema="src bigint, dst bigint, weight int"):
    return Graph(spark.createDataFrame(vertices, vschema),
                 spark.createDataFrame(edges, eschema))


def as_dict(df, key="id", value="value"):
    return {r[key]: r[value] for r in df.collect()}


# -- maximum propagation ----------------------------------------------------

def test_max_propagation_small_cycle(spark):
    g = graph(spark, [(1, 9), (2, 1), (3, 6), (4, 8)],
              [(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1)])
    result = propagate_max_rounds(g)
    assert as_dict(result.state) == {1: 9, 2: 9, 3: 9, 4: 9}
    assert result.rounds == 2
    assert graph_max(g.vertices).first()["max_value"] == 9


def test_true_maximum_does_not_depend_on_first_vertex(spark):
    g = graph(spark, [(1, 1), (2, 9)], [(1, 2, 1)])
    assert as_dict(propagate_max(g)) == {1: 1, 2: 9}
    assert graph_max(g.vertices).first()["max_value"] == 9


def test_largest_int_propagates_and_nulls_take_values(spark):
    g = graph(spark, [(1, 2147483647), (2, None), (3, 5), (4, None)],
              [(1, 2, 1), (2, 3, 1)])
    assert as_dict(propagate_max(g)) == {1: 2147483647, 2: 2147483647,
                                         3: 2147483647, 4: None}


def test_one_message_round(spark):
    g = graph(spark, [(1, 5), (2, 3), (3, None), (4, 7)],
              [(1, 2, 1), (1, 3, 1), (4, 2, 1), (2, 1, 1), (4, 4, 1)])
    assert as_dict(max_value_messages(g), value="msg") == {2: 7, 3: 5}


def test_general_pregel_equals_propagation(spark):
    g = graph(spark, [(1, 9), (2, 1), (3, 6), (4, 8), (5, None)],
              [(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1),
               (5, 5, 1)])
    state, _ = pregel(
        g, F.col("value"), F.col("src_state"), F.max,
        lambda old, msg: F.greatest(old, msg),
        where=F.col("src_state").isNotNull()
        & (F.col("dst_state").isNull()
           | (F.col("src_state") > F.col("dst_state"))))
    assert as_dict(state, value="state") == as_dict(propagate_max(g))


def test_aggregate_messages_sums_offers(spark):
    g = graph(spark, [(1, 1), (2, 2), (3, None)],
              [(1, 3, 4), (2, 3, 5), (3, 1, 7)])
    msgs = aggregate_messages(g, F.col("value"), F.col("weight"), F.sum,
                              where=F.col("src_state").isNotNull())
    assert as_dict(msgs, value="msg") == {3: 9}


# -- shortest paths -----------------------------------------------------------

def route_graph(spark):
    labels = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
    edges = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3),
             (5, 4, 4), (4, 6, 11)]
    return graph(spark, labels, edges, vschema="id bigint, label string")


def test_shortest_paths_with_routes(spark):
    g = route_graph(spark)
    paths = shortest_paths(g, 1)
    labels = g.vertices.select("id", F.col("label").alias("display"))
    rows = {r["id"]: (r["cost"], r["hops"], r["route"])
            for r in render_route(paths, labels).collect()}
    assert rows == {1: (0, 0, "[A]"), 2: (4, 1, "[A,B]"), 3: (2, 1, "[A,C]"),
                    4: (9, 3, "[A,C,E,D]"), 5: (5, 2, "[A,C,E]"),
                    6: (20, 4, "[A,C,E,D,F]")}


@pytest.mark.parametrize("parts", [1, 7])
def test_paths_do_not_depend_on_partitioning(spark, parts):
    g = route_graph(spark)
    g = Graph(g.vertices.repartition(parts), g.edges.repartition(parts))
    paths = {r["id"]: list(r["path"]) for r in shortest_paths(g, 1).collect()}
    assert paths[6] == [1, 3, 5, 4, 6]
    for path in paths.values():
        assert len(path) == len(set(path))


def test_unreachable_cycle_terminates_with_null_cost(spark):
    g = graph(spark, [(1, 0), (2, 0), (3, 0), (4, 0)],
              [(1, 2, 1), (3, 4, 1), (4, 3, 1), (4, 1, 1)])
    costs = as_dict(shortest_path_costs(g, 1), value="cost")
    assert costs == {1: 0, 2: 1, 3: None, 4: None}


def test_diamond_tie_prefers_smaller_path(spark):
    g = graph(spark, [(1, 0), (2, 0), (3, 0), (4, 0)],
              [(1, 3, 1), (3, 4, 1), (1, 2, 1), (2, 4, 1)])
    paths = {r["id"]: list(r["path"]) for r in shortest_paths(g, 1).collect()}
    assert paths[4] == [1, 2, 4]


def test_zero_weight_cycle_terminates(spark):
    g = graph(spark, [(1, 0), (2, 0), (3, 0)],
              [(1, 2, 0), (2, 3, 0), (3, 2, 0), (3, 1, 0)])
    rows = {r["id"]: (r["cost"], r["hops"])
            for r in shortest_paths(g, 1).collect()}
    assert rows == {1: (0, 0), 2: (0, 1), 3: (0, 2)}


def test_fewest_hops_break_cost_ties(spark):
    g = graph(spark, [(1, 0), (2, 0), (3, 0)],
              [(1, 2, 0), (2, 3, 2), (1, 3, 2)])
    rows = {r["id"]: list(r["path"]) for r in shortest_paths(g, 1).collect()}
    assert rows[3] == [1, 3]


def test_unknown_source_is_an_error(spark):
    g = route_graph(spark)
    with pytest.raises(ValueError):
        shortest_path_costs(g, 99)


def test_edges_to_unknown_vertices_are_ignored_or_completed(spark):
    vertices = spark.createDataFrame([(1, "A"), (2, "B")],
                                     "id bigint, label string")
    edges = spark.createDataFrame([(1, 2, 1), (7, 2, 1), (2, 8, 3)],
                                  "src bigint, dst bigint, weight int")
    g = property_graph(vertices, edges)
    assert sorted((r["src"], r["dst"]) for r in g.edges.collect()) == [(1, 2)]
    full = complete_vertices(vertices, edges)
    assert {r["id"]: r["known"] for r in full.collect()} == {
        1: True, 2: True, 7: False, 8: False}
    costs = as_dict(shortest_path_costs(Graph(full, edges), 1), value="cost")
    assert costs == {1: 0, 2: 1, 7: None, 8: 4}


def test_multi_source_matches_single_source(spark):
    g = route_graph(spark)
    multi = {(r["source"], r["id"]): r["cost"]
             for r in multi_source_costs(g, [1, 3]).collect()}
    for s in (1, 3):
        single = as_dict(shortest_path_costs(g, s), value="cost")
        assert {k: v for k, v in single.items() if v is not None} == {
            i: c for (src, i), c in multi.items() if src == s}


def test_triplets_carry_both_ends(spark):
    g = route_graph(spark)
    row = triplets(g).where("src = 1 AND dst = 3").first()
    assert (row["src_label"], row["dst_label"], row["weight"]) == ("A", "C", 2)


# -- PageRank -------------------------------------------------------------------

def social(spark):
    people = [("a", "Alice", 34), ("b", "Bob", 36), ("c", "Charlie", 30),
              ("d", "David", 29), ("e", "Esther", 32), ("f", "Fanny", 36),
              ("g", "Gabby", 60)]
    rels = [("a", "b", "friend"), ("e", "d", "friend"), ("d", "a", "friend"),
            ("a", "e", "friend"), ("b", "c", "follow"), ("c", "b", "follow"),
            ("f", "c", "follow"), ("e", "f", "follow")]
    return graph(spark, people, rels, "id string, name string, age int",
                 "src string, dst string, relationship string")


def ranks(df):
    return {r["id"]: round(r["pagerank"], 6) for r in df.collect()}


def test_pagerank_hand_worked(spark):
    g = social(spark)
    assert ranks(pagerank(g, 1, normalize=False)) == {
        "a": 1.0, "b": 1.425, "c": 1.85, "d": 0.575, "e": 0.575,
        "f": 0.575, "g": 0.15}
    assert ranks(pagerank(g, 11, normalize=False)) == {
        "a": 0.392742, "b": 2.30899, "c": 2.410947, "d": 0.284925,
        "e": 0.317471, "f": 0.284925, "g": 0.15}
    scaled = ranks(pagerank(g, 11))
    assert scaled == {"a": 0.447023, "b": 2.628119, "c": 2.744167,
                      "d": 0.324305, "e": 0.361349, "f": 0.324305,
                      "g": 0.170732}
    assert abs(sum(scaled.values()) - 7) < 1e-6


def test_top_ranked_breaks_ties_by_id(spark):
    top = top_ranked(pagerank(social(spark), 11), 10).collect()
    assert [r["id"] for r in top] == ["c", "b", "a", "e", "d", "f", "g"]
    assert [r["position"] for r in top] == list(range(1, 8))


def test_rank_stabilization_and_convergence_flag(spark):
    g = social(spark)
    settled = rank_stabilization(g, 10, 19)
    assert (settled.iterations, settled.converged) == (14, True)
    assert [r["id"] for r in settled.top.orderBy("position").collect()] == [
        "c", "b", "a", "e", "d", "f", "g"]
    capped = rank_stabilization(g, 10, 5)
    assert (capped.iterations, capped.converged) == (5, False)


def test_damping_sweep_statistics(spark):
    sweep = damping_sweep(social(spark))
    stats = {round(r["damping"], 2): (r["n"], round(r["mean"], 6),
                                      round(r["stddev_normalized"], 6))
             for r in distribution_stats(sweep).collect()}
    assert stats == {0.7: (7, 1.0, 0.105061), 0.75: (7, 1.0, 0.119047),
                     0.8: (7, 1.0, 0.134834), 0.85: (7, 1.0, 0.152791),
                     0.9: (7, 1.0, 0.173396), 0.95: (7, 1.0, 0.197283)}
    slice85 = {r["id"]: round(r["pagerank"], 9)
               for r in sweep.where(F.col("damping") == 0.85).collect()}
    direct = {r["id"]: round(r["pagerank"], 9)
              for r in pagerank(social(spark), 11).collect()}
    assert slice85 == direct


def test_round_deltas_and_tolerance(spark):
    g = social(spark)
    deltas = round_deltas(g, 3)
    assert [d.round for d in deltas] == [1, 2, 3]
    assert round(deltas[0].total, 6) == round(1 + 1.425 + 1.85 + 3 * 0.575
                                              + 0.15, 6)
    assert deltas[0].max_change == pytest.approx(0.85)
    ranked, rounds, converged = pagerank_to_tolerance(g, tol=1e-6)
    assert converged and rounds < 200
    last = round_deltas(g, rounds)[-1]
    assert last.max_change <= 1e-6
    assert ranked.count() == 7


def test_isolated_vertices_keep_reset_probability(spark):
    g = graph(spark, [(1, 0), (2, 0), (3, 0)], [(1, 2, 1)])
    raw = ranks(pagerank(g, 5, normalize=False))
    assert raw[3] == 0.15 and raw[1] == 0.15


def test_empty_graph_gives_no_ranks(spark):
    g = graph(spark, [], [])
    assert pagerank(g, 3).count() == 0


def test_known_edges_keeps_parallel_edges_and_loops(spark):
    v = spark.createDataFrame([("x",), ("y",)], "id string")
    e = spark.createDataFrame([("x", "y"), ("x", "y"), ("y", "y"),
                               ("x", "z")], "src string, dst string")
    assert known_edges(v, e).count() == 3


def test_settled_round_equals_a_fresh_run(spark):
    g = social(spark)
    settled = rank_stabilization(g, 10, 19)
    fresh = top_ranked(pagerank(g, settled.iterations), 10)
    got = [(r["id"], round(r["pagerank"], 9))
           for r in settled.top.orderBy("position").collect()]
    want = [(r["id"], round(r["pagerank"], 9))
            for r in fresh.orderBy("position").collect()]
    assert got == want
