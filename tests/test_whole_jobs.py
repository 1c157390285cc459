"""Whole jobs against plain Python over the same small tables."""

from __future__ import annotations

import heapq
import os
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from graphloom.plans import articles, publish, rank_uses, social, weighted


def test_friend_suggestions(spark, small):
    friends = defaultdict(set)
    for r in social.social_edges(spark, small).collect():
        if r["relationship"] == "friend" and r["src"] != r["dst"]:
            friends[r["src"]].add(r["dst"])
            friends[r["dst"]].add(r["src"])
    expected = []
    for person, own in friends.items():
        shared = Counter(c for f in own for c in friends[f]
                         if c != person and c not in own)
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected += [(person, i, c, n) for i, (c, n) in enumerate(best, 1)]
    rows = social.friend_suggestion_job(spark, small).collect()
    assert sorted(map(tuple, rows)) == sorted(expected) and expected


def cheapest(out, source, closed):
    costs, queue = {}, [(0, source)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node in costs:
            continue
        costs[node] = cost
        for dst, weight in out[node]:
            if dst != closed:
                heapq.heappush(queue, (cost + weight, dst))
    return costs


def test_hub_closures(spark, small):
    out = defaultdict(list)
    for r in weighted.valid_arcs(spark, small).collect():
        out[r["src"]].append((r["dst"], r["weight"]))
    usual = cheapest(out, 0, None)
    expected = []
    for hub in range(1, 16):
        costs = cheapest(out, 0, hub)
        more = [costs[n] - c for n, c in usual.items() if n in costs]
        expected.append((hub, len(set(usual) - set(costs) - {hub}),
                         sum(m > 0 for m in more), sum(more)))
    rows = weighted.hub_closure_job(spark, small).collect()
    assert sorted(map(tuple, rows)) == expected
    assert any(r["delayed"] for r in rows)


def title_words(title):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " "
                   for c in title)
    return {w.lower() for w in kept.split(" ") if w}


def test_title_search(spark, small):
    found = defaultdict(list)
    for r in articles.pagerank_articles(spark, small).collect():
        for word in title_words(r["name"]):
            found[word].append((-round(r["pagerank"], 9), r["id"], r["name"]))
    expected = {(word, i, key, name, len(all_))
                for word, all_ in found.items()
                for i, (_, key, name) in enumerate(sorted(all_)[:10], 1)}
    rows = rank_uses.title_search_job(spark, small).collect()
    assert {(r["word"], r["position"], r["id"], r["name"], r["matches"])
            for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_monthly_ranks_equal_those_of_the_lines_until_then(spark, small):
    history = rank_uses.monthly_rank_history_job(spark, small).collect()
    by_month = defaultdict(dict)
    for r in history:
        by_month[r["month"]][r["id"]] = r
    months = sorted(by_month)
    assert len(months) > 2
    for at in (1, len(months) - 1):
        folder = tempfile.mkdtemp(prefix="until-")
        for table in ("article_lines", "link_lines"):
            lines = spark.read.parquet(f"{small}/{table}.parquet")
            lines.where(F.trunc("file_time", "month") <= F.lit(months[at])
                        ).write.parquet(f"{folder}/{table}.parquet")
        ranks = {r["id"]: r["pagerank"] for r in
                 articles.pagerank_articles(spark, folder).collect()}
        got = by_month[months[at]]
        assert {i: r["pagerank"] for i, r in got.items()} == pytest.approx(ranks)
        earlier = by_month[months[at - 1]]
        assert all(r["previous"] == (earlier[i]["pagerank"] if i in earlier
                                     else None) for i, r in got.items())


def test_publishing_checks_first_and_doubles_nothing(spark, small):
    target = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(ValueError, match="malformed line"):
        publish.publish_graphs(spark, small, target)
    assert os.listdir(target) == []
    first = publish.publish_graphs(spark, small, target, "drop").collect()
    # What an interrupted run left behind doesn't stop the next one.
    cut_short = tempfile.mkdtemp(prefix="published-")
    for row in first[:2]:
        os.makedirs(row["location"].replace(target, cut_short))
    recovered = publish.publish_graphs(spark, small, cut_short, "drop").collect()
    assert [r["rows"] for r in recovered] == [r["rows"] for r in first]
    assert recovered == publish.publish_graphs(spark, small, cut_short,
                                               "drop").collect()
    again = publish.graph_publish_job(spark, small, target).collect()
    assert first == again and len(first) == 10
    rows = {(r["graph"], r["dataset"]): r["rows"] for r in first}
    assert rows["article", "edges"] == articles.link_graph_edges(
        spark, small).count()
    assert rows["article", "rejected_edges"] == articles.malformed_link_lines(
        spark, small).count() + articles.dangling_links(spark, small).count()
    for r in first:
        assert spark.read.parquet(r["location"]).count() == r["rows"]


def test_publishing_looks_link_ends_up_once(spark, small, monkeypatch):
    from graphloom.operators import graph
    looked_up = []
    measure = graph.measured_side

    def counted(df, limit=None):
        looked_up.append(any("article_lines" in f for f in df.inputFiles()))
        return measure(df, limit)

    monkeypatch.setattr(graph, "measured_side", counted)
    publish._collect_datasets(spark, small)
    assert sum(looked_up) == 1
