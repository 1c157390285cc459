"""Plan shapes and the hot-source split that only large inputs trigger."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graphloom.operators import layout
from graphloom.operators.graph import Graph
from graphloom.operators.pagerank import PageRankLoop, pagerank
from graphloom.operators.paths import shortest_paths
from graphloom.operators.propagation import propagate_max
from graphloom.plans import articles
from graphloom.session import session_setting


def skewed_graph(spark):
    """Vertex 0 sends a third of all edges; the rest is random."""
    rng = random.Random(11)
    n = 40
    edges = [(0, rng.randrange(n), rng.randint(0, 3)) for _ in range(60)]
    edges += [(rng.randrange(1, n), rng.randrange(n), rng.randint(0, 3))
              for _ in range(120)]
    vertices = [(i, rng.choice([None, rng.randint(0, 99)])) for i in range(n)]
    return Graph(spark.createDataFrame(vertices, "id bigint, value int"),
                 spark.createDataFrame(edges,
                                       "src bigint, dst bigint, weight int"))


def collect(df, key="id"):
    return {r[key]: tuple(r) for r in df.collect()}


def test_hot_sources_are_split_and_results_unchanged(spark, monkeypatch):
    g = skewed_graph(spark)
    plain_ranks = collect(pagerank(g, 11))
    plain_paths = collect(shortest_paths(g, 0))
    plain_max = collect(propagate_max(g))

    monkeypatch.setattr(layout, "HOT_FLOOR", 1)
    split = layout.layout_edges(g.edges.select("src", "dst"))
    assert split.hot_count >= 1
    hot_sources = {r["src"] for r in split.hot.select("src").collect()}
    assert 0 in hot_sources
    assert split.cold.where(F.col("src") == 0).count() == 0

    ranks = collect(pagerank(g, 11))
    assert ranks.keys() == plain_ranks.keys()
    for key, row in ranks.items():
        assert row[-1] == pytest.approx(plain_ranks[key][-1], abs=1e-12)
    assert collect(shortest_paths(g, 0)) == plain_paths
    assert collect(propagate_max(g)) == plain_max


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_pagerank_round_has_one_exchange(spark, small):
    g = articles.article_graph(spark, small)
    loop = PageRankLoop(g, [0.15])
    loop.step()
    from graphloom.operators.layout import edge_messages
    contrib = [(F.col("rank_0") * F.col("mult") / F.col("out_degree"))
               .alias("c_0")]
    sums = (edge_messages(loop.layout, loop.state, contrib)
            .groupBy(F.col("dst").alias("id")).agg(F.sum("c_0").alias("s")))
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert exchanges(loop.state.join(sums, "id", "left")) == 1
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")


def test_laying_out_edges_shuffles_them_once(spark, monkeypatch):
    shuffles, cut = [], layout.cut_lineage

    def counted(df):
        if "dst" in df.columns:
            with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
                shuffles.append(exchanges(df.select("*")))
        return cut(df)

    monkeypatch.setattr(layout, "cut_lineage", counted)
    split = layout.layout_edges(skewed_graph(spark).edges.select("src", "dst"))
    assert split.hot_count == 0 and sum(shuffles) == 1


def test_edge_table_is_one_map_stage(spark, small):
    edges = articles.link_graph_edges(spark, small)
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("ReadSchema: struct<line_id:bigint,line:string>" in s
                        for s in scan)


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    from graphloom.operators.ranking import top_per_group
    ranks = spark.range(1000).select(
        (F.col("id") % 6).cast("double").alias("damping"),
        F.col("id").cast("string").alias("id"),
        F.rand(3).alias("pagerank"))
    top = top_per_group(ranks, "damping", 10)
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = top._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
    below_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in below_exchange
    assert top.count() == 60


def test_several_damping_values_share_one_number_per_message(spark, monkeypatch):
    from graphloom.operators import pagerank as P
    g = Graph(spark.range(5), spark.createDataFrame(
        [(0, 1), (1, 2), (2, 0), (2, 1), (3, 1), (3, 1), (1, 1)],
        "src bigint, dst bigint"))
    sent, messages = [], P.edge_messages

    def counted(layout, state, payload):
        sent.append(len(payload))
        return messages(layout, state, payload)

    monkeypatch.setattr(P, "edge_messages", counted)
    together = P.pagerank_multi(g, [0.05, 0.15, 0.3], 6, normalize=False).collect()
    assert sent == [1] * 6
    for slot, reset in enumerate([0.05, 0.15, 0.3]):
        alone = {r["id"]: r["pagerank"] for r in pagerank(
            g, 6, reset, normalize=False).collect()}
        found = {r["id"]: r["pagerank"] for r in together if r["slot"] == slot}
        assert found == pytest.approx(alone, rel=1e-12)
        assert found[4] == reset        # nobody links to it
