"""Titles, links and linkers over time, and SQL access, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from graphloom.operators.differences import version_differences
from graphloom.operators.graph import label_vertices
from graphloom.plans import (
    articles, link_history, rank_uses, sql_access, titles, weighted)

SPACE = " \t\n\x0b\f\r"


def fields(line):
    out, rest = [], line.strip(SPACE)
    for c in SPACE:
        rest = rest.replace(c, " ")
    return [f for f in rest.split(" ") if f] or out


@pytest.fixture(scope="module")
def links(spark, small):
    """``(line_id, src, dst, file_time)`` of every valid link line."""
    rows = articles.link_lines(spark, small).collect()
    return [(r["line_id"], *fields(r["line"]), r["file_time"]) for r in rows
            if r["line"] is not None and len(fields(r["line"])) == 2]


@pytest.fixture(scope="module")
def versions(spark, small):
    """``id -> [(file_time, line_id, name)]``."""
    out = defaultdict(list)
    times = {r["line_id"]: r["file_time"]
             for r in articles.article_lines(spark, small).collect()}
    for r in articles.parse_article_lines(spark, small).collect():
        out[r["id"]].append((times[r["line_id"]], r["line_id"], r["name"]))
    return out


def title_at(rows, time=None):
    known = [(n, name) for t, n, name in rows if time is None or t <= time]
    return max(known)[1] if known else None


def test_links_show_the_title_of_their_time(spark, small, links, versions):
    got = {r["line_id"]: tuple(r)[1:] for r in
           titles.link_titles_as_of(spark, small).collect()}
    assert got == {n: (dst, time, title_at(versions[dst], time),
                       title_at(versions[dst]))
                   for n, src, dst, time in links
                   if src in versions and dst in versions}


def test_title_periods_and_clashes(spark, small, versions):
    spans = []
    for v, rows in versions.items():
        name = None
        for time in sorted({t for t, _, _ in rows}):
            now = title_at(rows, time)
            if now != name:
                if name is not None:
                    spans[-1][3] = time
                spans.append([v, now, time, None])
                name = now
    by_name = defaultdict(list)
    for s in spans:
        by_name[s[1]].append(s)
    want = {(v, since): (name, until, sum(
        o[0] != v and (until is None or o[2] < until)
        and (o[3] is None or since < o[3]) for o in by_name[name]))
        for v, name, since, until in spans}
    got = {(r["id"], r["since"]): (r["name"], r["until"], r["clashes"])
           for r in titles.title_clash_job(spark, small).collect()}
    assert got == want


def test_monthly_link_versions_differ_as_counted(spark, small, links, versions):
    months = defaultdict(Counter)
    for _, src, dst, time in links:
        if src in versions and dst in versions:
            months[time.date().replace(day=1)][src, dst] += 1
    want, old = set(), None
    for month in sorted(months):
        for pair in (months[month].keys() | old.keys()) if old is not None else ():
            before, after = old[pair], months[month][pair]
            if before != after:
                want.add((month, *pair, before, after, "added" if not before else
                          "removed" if not after else "recounted"))
        old = months[month]
    got = [tuple(r) for r in link_history.link_version_diff(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_equal_versions_have_no_differences(spark):
    rows = [(version, f"v{i}", f"v{i % 7}") for version in (1, 2, 3)
            for i in range(50)]
    edges = spark.createDataFrame(rows + [(3, "v1", "v1")],
                                  "version int, src string, dst string")
    assert [tuple(r) for r in version_differences(edges).collect()] == [
        (3, "v1", "v1", 1, 2)]
    assert version_differences(edges.where("version = 1")).count() == 0
    assert version_differences(edges.limit(0)).count() == 0


def test_linkers_add_up_over_days_and_months(spark, small, links):
    want = defaultdict(list)
    for _, src, dst, time in links:
        day = time.date()
        for level, start in (("day", day), ("month", day.replace(day=1)),
                             ("total", None)):
            want[dst, level, start].append(src)
    got = link_history.linker_rollup(spark, small).collect()
    assert len(got) == len(want)
    for r in got:
        linkers = want[r["id"], r["level"], r["start"]]
        assert r["links"] == len(linkers)
        assert r["linkers"] == pytest.approx(len(set(linkers)), rel=0.05)


def bursts_of(rows, pause):
    """``(dst, src, time)`` rows to ``(id, first, last, links, linkers)``."""
    out, by_dst = [], defaultdict(list)
    for dst, src, time in rows:
        by_dst[dst].append((time, src))
    for dst, found in by_dst.items():
        found.sort()
        burst = []
        for time, src in found:
            if burst and time - burst[-1][0] > pause:
                out.append((dst, burst))
                burst = []
            burst.append((time, src))
        out.append((dst, burst))
    return sorted((dst, b[0][0], b[-1][0], len(b), len({s for _, s in b}))
                  for dst, b in out)


def test_pages_of_the_ranking(spark, small):
    whole = rank_uses.article_rank_positions(spark, small).orderBy("position"
                                                                    ).collect()
    assert [r["position"] for r in whole] == list(range(1, len(whole) + 1))
    assert len(whole) == articles.article_vertices(spark, small).count()
    top = articles.top_ranked_articles(spark, small).orderBy("position").collect()
    assert [r["id"] for r in whole[:10]] == [r["id"] for r in top]
    page = rank_uses.article_rank_positions(spark, small, 21, 30).orderBy(
        "position").collect()
    assert [r["id"] for r in page] == [r["id"] for r in whole[20:30]]


def test_sql_rules_equal_the_parsers(spark, small):
    rows = sql_access.sql_line_rules(spark, small).collect()
    valid = {(r["kind"], r["line_id"], r["first"], r["second"]) for r in rows
             if r["verdict"] == "valid"}
    assert valid == {
        (kind, *r) for kind, parsed in (
            ("article", articles.parse_article_lines(spark, small)),
            ("link", articles.parse_link_lines(spark, small)))
        for r in map(tuple, parsed.collect())}
    assert len(rows) == (articles.article_lines(spark, small).count()
                         + articles.link_lines(spark, small).count())
    verdicts = spark.sql(
        "SELECT article_line_verdict('12 '), article_line_verdict(' \\t'), "
        "link_line_verdict('a'), link_line_verdict(''), link_line_verdict('a b c'), "
        "article_line_verdict('1 b c')")
    assert tuple(verdicts.first()) == ("one_field", "blank", "one_field", "blank",
                                       "extra_fields", "valid")
    odd = spark.sql("SELECT article_line_verdict(NULL), link_line_src(NULL), "
                    "article_line_name(' 1  a\n b '), link_line_dst('a b c')")
    assert tuple(odd.first()) == (None, None, "a\n b", None)


def test_graph_queries_by_name_in_sql(spark, small):
    sql_access.register_queries(spark, small, "article_in_degree", "graph_max")
    assert spark.sql("SELECT sum(in_degree) FROM article_in_degree").first()[0] == \
        articles.link_graph_edges(spark, small).count()
    with pytest.raises(ValueError, match="no_such"):
        sql_access.register_queries(spark, small, "no_such")


def test_labels_of_hubs_unknown_ids_and_nulls(spark):
    nodes = spark.createDataFrame(
        [(1, " Hub "), (1, " Hub "), (2, None), (4, "x")], "id int, label string")
    rows = spark.createDataFrame(
        [(i, 1) for i in range(100)] + [(100, 2), (101, 3), (102, None), (102, None)],
        "label int, at int")
    got = label_vertices(rows, nodes, "at").collect()
    assert len(got) == 104
    assert Counter(r["at_label"] for r in got) == {
        " Hub ": 100, "2": 1, "3": 1, None: 2}


def test_every_arc_keeps_its_row(spark, small):
    labelled = weighted.label_vertices(spark, small)
    stored = weighted.arcs(spark, small)
    assert Counter((r["src"], r["dst"], r["weight"]) for r in labelled.collect()
                   ) == Counter(tuple(r) for r in stored.collect())
