"""Approximate queries: error bounds against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from graphloom.operators import layout, random_walks
from graphloom.operators.graph import Graph
from graphloom.plans import articles, rank_dumps


def test_distinct_linkers_within_bounds(spark, medium):
    approx = {r["id"]: r["distinct_sources"] for r in
              articles.approx_distinct_linkers(spark, medium).collect()}
    edges = articles.link_graph_edges(spark, medium)
    exact = {r["dst"]: r["n"] for r in
             edges.groupBy("dst").agg(F.countDistinct("src").alias("n"))
             .collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n <= 10:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_rank_quantiles_within_rank_bounds(spark, medium):
    got = rank_dumps.approx_rank_quantiles(spark, medium).collect()
    values = rank_dumps.read_rank_dumps(spark, medium)
    for row in got:
        vals = sorted(r["pagerank"] for r in
                      values.where(F.col("damping") == row["damping"])
                      .select("pagerank").collect())
        n = len(vals)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sampled_pagerank_tracks_exact_ranks(spark, small):
    exact = {r["id"]: r["pagerank"] for r in
             articles.pagerank_to_tolerance(spark, small).collect()}
    sampled = {r["id"]: r["pagerank"] for r in
               articles.approx_pagerank_sampled(spark, small,
                                                walks=64).collect()}
    assert set(sampled) == set(exact)
    assert abs(sum(sampled.values()) - len(exact)) < 1e-6
    top_exact = sorted(exact, key=exact.get, reverse=True)[:10]
    top_sampled = sorted(sampled, key=sampled.get, reverse=True)[:10]
    assert len(set(top_exact) & set(top_sampled)) >= 7
    heavy = [k for k in exact if exact[k] > 2]
    for k in heavy:
        assert abs(sampled[k] - exact[k]) <= 0.25 * exact[k]


def test_distinct_linkers_are_exact_when_few_and_close_when_many(spark, medium):
    approx = {r["id"]: r["distinct_sources"] for r in
              articles.approx_distinct_linkers(spark, medium).collect()}
    edges = articles.link_graph_edges(spark, medium)
    exact = {r["dst"]: r["n"] for r in
             edges.groupBy("dst").agg(F.countDistinct("src").alias("n"))
             .collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (0.05 * n if n > 10 else 0)


@pytest.mark.parametrize("floor", [1, 10_000])
def test_walkers_are_dealt_evenly_and_none_is_lost(spark, monkeypatch, floor):
    monkeypatch.setattr(layout, "HOT_FLOOR", floor)
    # Vertex 0 links to 1..40, three times to 1; all walks end there.
    edges = [(0, i) for i in range(1, 41)] + [(0, 1)] * 2
    g = Graph(spark.range(41), spark.createDataFrame(edges, "src bigint, dst bigint"))
    steps, messages = [], random_walks.frontier_messages

    def counted(*args, **kwargs):
        sent = messages(*args, **kwargs)
        steps.append({r["dst"]: r["sent"] for r in sent.collect()})
        return sent

    monkeypatch.setattr(random_walks, "frontier_messages", counted)
    ranks = {r["id"]: r["pagerank"] for r in
             random_walks.sampled_pagerank(g, walks=4200).collect()}
    sent, *later = steps
    assert not any(later)
    assert sum(sent.values()) == 3570       # 85 % of the walkers, in 40 rows
    assert sent.keys() == set(range(1, 41))
    assert abs(sent.pop(1) - 255) <= 1 and all(abs(n - 85) <= 1 for n in sent.values())
    assert sum(ranks.values()) == pytest.approx(41)
