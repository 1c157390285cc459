"""Random small graphs checked against plain-Python brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from graphloom.operators.graph import Graph
from graphloom.operators.pagerank import pagerank
from graphloom.operators.paths import shortest_paths
from graphloom.operators.propagation import propagate_max


def random_graph(seed: int, n: int, m: int, max_weight: int = 4):
    rng = random.Random(seed)
    vertices = [(i, rng.choice([None, rng.randint(-50, 50)])) for i in range(n)]
    edges = [(rng.randrange(n), rng.randrange(n), rng.randint(0, max_weight))
             for _ in range(m)]
    return vertices, edges


def to_graph(spark, vertices, edges):
    return Graph(spark.createDataFrame(vertices, "id bigint, value int"),
                 spark.createDataFrame(edges,
                                       "src bigint, dst bigint, weight int"))


def best_paths_brute_force(n, edges, source):
    """Least (cost, hops, path) over all simple paths, by enumeration."""
    out = {}
    adjacency = {}
    for s, d, w in edges:
        adjacency.setdefault(s, []).append((d, w))

    def walk(node, cost, path):
        key = (cost, len(path) - 1, path)
        if node not in out or key < out[node]:
            out[node] = key
        for nxt, w in adjacency.get(node, []):
            if nxt not in path:
                walk(nxt, cost + w, path + [nxt])

    walk(source, 0, [source])
    return {v: out.get(v) for v in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_shortest_paths_match_enumeration(spark, seed):
    vertices, edges = random_graph(seed, 8, 18)
    expected = best_paths_brute_force(8, edges, 0)
    got = {r["id"]: (None if r["cost"] is None
                     else (r["cost"], r["hops"], list(r["path"])))
           for r in shortest_paths(to_graph(spark, vertices, edges),
                                   0).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [5, 6])
def test_propagation_matches_reachability(spark, seed):
    vertices, edges = random_graph(seed, 25, 40)
    values = dict(vertices)
    parents = {}
    for s, d, _ in edges:
        parents.setdefault(d, set()).add(s)

    def ancestors(v):
        seen, stack = {v}, [v]
        while stack:
            for p in parents.get(stack.pop(), ()):
                if p not in seen:
                    seen.add(p)
                    stack.append(p)
        return seen

    expected = {}
    for v in values:
        found = [values[a] for a in ancestors(v) if values[a] is not None]
        expected[v] = max(found) if found else None
    got = {r["id"]: r["value"]
           for r in propagate_max(to_graph(spark, vertices, edges)).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [7, 8])
def test_pagerank_matches_power_iteration(spark, seed):
    vertices, edges = random_graph(seed, 30, 70)
    n = len(vertices)
    out_degree = np.zeros(n)
    for s, _, _ in edges:
        out_degree[s] += 1
    rank = np.ones(n)
    for _ in range(11):
        incoming = np.zeros(n)
        for s, d, _ in edges:
            incoming[d] += rank[s] / out_degree[s]
        rank = 0.15 + 0.85 * incoming
    rank = rank * n / rank.sum()
    got = {r["id"]: r["pagerank"]
           for r in pagerank(to_graph(spark, vertices, edges), 11).collect()}
    assert all(abs(got[i] - rank[i]) < 1e-9 for i in range(n))
