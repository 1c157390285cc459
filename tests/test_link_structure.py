"""Groups and regions of link graphs against searches from every vertex."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from graphloom.operators.graph import Graph
from graphloom.plans.articles import article_graph
from graphloom.plans.structure import link_structure


def by_hand(ids, edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    reach = {}
    for i in ids:
        seen, stack = {i}, [i]
        while stack:
            for n in out[stack.pop()] - seen:
                seen.add(n)
                stack.append(n)
        reach[i] = seen
    group = {i: min(j for j in reach[i] if i in reach[j]) for i in ids}
    size = Counter(group.values())
    core = min(size, key=lambda x: (-size[x], x), default=None)
    return {(i, g, size[g], "core" if g == core else "in" if core in reach[i]
             else "out" if i in reach[core] else "other")
            for i, g in group.items()}


def random_links(seed):
    rng = random.Random(seed)
    ids = [str(i) for i in range(60)]
    links = [tuple(rng.choices(ids, k=2)) for _ in range(45)]
    for start in (5, 20, 33, 50):         # separate circles of several sizes
        ring = ids[start:start + 2 + start // 10]
        links += zip(ring, ring[1:] + ring[:1])
    return ids, links


@pytest.mark.parametrize("ids, edges", [
    random_links(1), random_links(2), (["a", "b"], [("a", "b"), ("a", "a")]),
    (["a"], []), ([], [])])
def test_groups_and_regions(spark, ids, edges):
    g = Graph(spark.createDataFrame([(i,) for i in ids], "id string"),
              spark.createDataFrame(edges, "src string, dst string"))
    rows = link_structure(g).collect()
    assert len(rows) == len(ids)
    assert set(map(tuple, rows)) == by_hand(ids, edges)


def test_article_links(spark, small):
    g = article_graph(spark, small)
    rows = link_structure(g).collect()
    assert set(map(tuple, rows)) == by_hand(
        [r["id"] for r in g.vertices.collect()],
        {(r["src"], r["dst"]) for r in g.edges.collect()})
