"""Jobs over tables that are folders of part files, loaded in several steps."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from graphloom.operators import graph as G
from graphloom.plans import articles, rank_dumps, weighted


@pytest.fixture(scope="module")
def parts(spark, small):
    """The line tables of the small folder, three part files each."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for table in ("article_lines", "link_lines"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(
            3, "line_id").write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows(df, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v
                        for v in r) for r in df.collect())


def halves(spark, small, table):
    lines = spark.read.parquet(f"{small}/{table}.parquet")
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    return lines.where(F.col("line_id") <= middle), lines.where(
        F.col("line_id") > middle)


def test_ingest_keeps_the_quarantine_of_earlier_loads(spark, small):
    once, twice = (tempfile.mkdtemp(prefix="ingest-") for _ in range(2))
    articles.link_ingest_job(spark, small, once)
    for part in halves(spark, small, "link_lines"):
        folder = tempfile.mkdtemp(prefix="half-")
        part.write.parquet(f"{folder}/link_lines.parquet")
        spark.read.parquet(f"{small}/article_lines.parquet").write.parquet(
            f"{folder}/article_lines.parquet")
        articles.link_ingest_job(spark, folder, twice)
    for table in ("links", "quarantine/link_lines",
                  "quarantine/dangling_links"):
        left, right = (spark.read.parquet(f"{base}/{table}")
                       for base in (once, twice))
        assert left.count() == right.count() > 0
        assert left.exceptAll(right.select(*left.columns)).count() == 0


@pytest.mark.parametrize("ids", [[1, 1, 2], [1, None]])
def test_graphs_reject_null_and_repeated_ids(spark, ids):
    vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
    edges = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    with pytest.raises(ValueError):
        G.property_graph(vertices, edges)


def test_edges_of_a_hub_are_settled_before_loops_use_them(spark, monkeypatch):
    monkeypatch.setattr(G, "BROADCAST_LIMIT_BYTES", 0)
    vertices = spark.range(1000)
    edges = spark.range(5000).select(
        (F.col("id") % 1200).alias("src"),
        F.when(F.col("id") % 10 == 0, 7).otherwise(F.col("id") % 900)
        .alias("dst"))
    known = G.known_edges(vertices, edges)
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert known.count() == edges.where("src < 1000").count()
    flagged = G.flag_endpoints(edges, vertices)
    assert flagged.where("src_known AND dst_known").count() == known.count()


def test_few_missing_ends_spare_the_edges_their_shuffle(spark, monkeypatch):
    monkeypatch.setattr(G, "BROADCAST_LIMIT_BYTES", 1000)
    vertices = spark.range(1000)
    edges = spark.createDataFrame(
        [(i, (i * 7) % 1003) for i in range(1000)] + [(None, 1), (1, None)],
        "src bigint, dst bigint")
    missing = [(i, (i * 7) % 1003) for i in range(1000) if (i * 7) % 1003 >= 1000]
    known, dangling = G.split_by_endpoints(vertices, edges)
    assert "Exchange hashpartitioning" not in (
        known._jdf.queryExecution().executedPlan().toString())
    assert known.count() == G.known_edges(vertices, edges).count() \
        == 1000 - len(missing)
    assert sorted((r["src"], r["dst"]) for r in dangling.collect()
                  if r["src"] and r["dst"]) == sorted(missing)
    assert dangling.count() == len(missing) + 2


def test_rank_histogram_buckets_open_at_powers_of_two(spark):
    # Made-up ranks at and next to bucket borders.
    values = ["1.0", "1.9999999999999998", "2", "0.5", "0.49999999999999994",
              "0", "-3", "0.125", "x"]
    lines = spark.createDataFrame(
        [(i, "d/dist_0.85.txt", i, v) for i, v in enumerate(values)],
        "dump_line_id bigint, file_path string, line_no int, line string")
    folder = tempfile.mkdtemp(prefix="ranks-")
    lines.write.parquet(f"{folder}/rank_dumps.parquet")
    got = {r["bucket"]: (r["lower"], r["ranks"]) for r in
           rank_dumps.rank_histogram(spark, folder).collect()}
    assert got == {0: (1.0, 2), 1: (2.0, 1), -1: (0.5, 1), -2: (0.25, 1),
                   -3: (0.125, 1), None: (None, 2)}


def test_route_arcs_add_up_to_the_reported_costs(spark, small):
    arcs = weighted.route_arc_weights(spark, small)
    last = {r["id"]: (r["step"], r["running_cost"]) for r in
            arcs.orderBy("id", "step").collect()}
    costs = {r["id"]: (r["hops"], r["cost"]) for r in
             weighted.shortest_paths(spark, small).where("hops > 0").collect()}
    assert last == costs


def test_settled_tops_contain_the_usual_damping_value(spark, small):
    tops = articles.settled_top_by_damping(spark, small)
    assert tops.select("damping").distinct().count() == 6
    usual = articles.rank_stabilization(spark, small)
    assert rows(tops.where("damping = 0.85").select(*usual.columns)) == rows(
        usual)
