"""Invariants the jobs promise, checked on the small stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphloom.plans import articles, rank_dumps, social, weighted
from graphloom.sources.tables import read_table


def test_every_line_is_parsed_quarantined_or_blank(spark, small):
    for table, parse, bad in (
            ("article_lines", articles.parse_article_lines,
             articles.malformed_article_lines),
            ("link_lines", articles.parse_link_lines,
             articles.malformed_link_lines)):
        total = read_table(spark, small, table).count()
        blank = read_table(spark, small, table).where(
            F.col("line").rlike("^[ \\t\\n\\x0B\\f\\r]*\\z")).count()
        assert parse(spark, small).count() + bad(spark, small).count() \
            + blank == total


def test_degree_sums_equal_edge_count(spark, small):
    edges = articles.link_graph_edges(spark, small).count()
    out_sum = articles.article_out_degree(spark, small).agg(
        F.sum("out_degree")).first()[0]
    in_sum = articles.article_in_degree(spark, small).agg(
        F.sum("in_degree")).first()[0]
    vertices = articles.article_vertices(spark, small).count()
    per_degree = articles.in_degree_distribution(spark, small).agg(
        F.sum("articles")).first()[0]
    assert out_sum == in_sum == edges
    assert per_degree == vertices


def test_ranks_sum_to_vertex_count_and_keep_order(spark, small):
    scaled = {r["id"]: r["pagerank"] for r in
              articles.pagerank_articles(spark, small).collect()}
    raw = {r["id"]: r["pagerank"] for r in
           articles.pagerank_articles_raw(spark, small).collect()}
    assert abs(sum(scaled.values()) - len(scaled)) < 1e-6
    assert sorted(scaled, key=lambda k: (-scaled[k], k)) == \
        sorted(raw, key=lambda k: (-raw[k], k))
    isolated = [r["id"] for r in
                articles.isolated_articles(spark, small).collect()]
    assert all(abs(raw[i] - 0.15) < 1e-12 for i in isolated)


def test_routes_add_up_to_their_cost(spark, small):
    paths = weighted.shortest_paths(spark, small).where(
        F.col("hops") >= 1).collect()
    arcs = {}
    for r in weighted.valid_arcs(spark, small).collect():
        key = (r["src"], r["dst"])
        arcs[key] = min(arcs.get(key, r["weight"]), r["weight"])
    for row in paths:
        path = list(row["path"])
        assert len(path) == len(set(path)) == row["hops"] + 1
        assert sum(arcs[(a, b)] for a, b in zip(path, path[1:])) == row["cost"]
    tree = {r["id"]: (r["parent"], r["arc_weight"]) for r in
            weighted.shortest_path_tree(spark, small).collect()}
    costs = {r["id"]: r["cost"] for r in
             weighted.shortest_path_costs(spark, small).collect()}
    for node, (parent, weight) in tree.items():
        assert costs[node] == costs[parent] + weight


def test_relationships_are_kept_or_rejected(spark, small):
    total = read_table(spark, small, "relationships").count()
    kept = social.social_edges(spark, small).count()
    rejected = social.rejected_relationships(spark, small).count()
    assert kept + rejected == total


def test_inventory_matches_reader(spark, small):
    inventory = rank_dumps.rank_dump_inventory(spark, small)
    accepted = inventory.agg(F.sum("accepted")).first()[0]
    rejected = inventory.agg(F.sum("rejected")).first()[0]
    assert accepted == rank_dumps.read_rank_dumps(spark, small).count()
    assert rejected == rank_dumps.rank_dump_rejects(spark, small).count()
    lines = inventory.agg(F.sum("lines")).first()[0]
    assert lines == read_table(spark, small, "rank_dumps").count()
