"""Line parsing rules, rank distribution files and idempotent loads."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from graphloom.operators.ranking import distribution_stats
from graphloom.sources.lines import (
    classify_edge_lines, classify_vertex_lines, parse_edge_lines,
    parse_vertex_lines)
from graphloom.sources.rank_files import (
    classify_rank_dumps, read_rank_distributions, read_rank_files,
    write_rank_distributions)


def lines(spark, texts):
    rows = [(i, "f.txt", i + 1, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id bigint, source_file string, line_no int, "
              "file_time timestamp, line string")


def test_vertex_lines(spark):
    df = lines(spark, ["10\tGraph theory", "007   Markov  chain",
                       "  42 Padded title \r", "", "   \t ", "lonely",
                       "x\x0bVertical tab", "a\u00a0b c"])
    status = [r["status"] for r in
              classify_vertex_lines(df).orderBy("line_id").collect()]
    assert status == ["ok", "ok", "ok", "blank", "blank", "one_field", "ok",
                      "ok"]
    rows = [(r["id"], r["name"]) for r in
            parse_vertex_lines(df).orderBy("line_id").collect()]
    # A no-break space is not whitespace: it stays inside the id.
    assert rows == [("10", "Graph theory"), ("007", "Markov  chain"),
                    ("42", "Padded title"), ("x", "Vertical tab"),
                    ("a\u00a0b", "c")]


def test_edge_lines(spark):
    df = lines(spark, ["1\t2", " 3  4 \r", "5", "6 7 8", "", "09 9", "9 9"])
    status = [r["status"] for r in
              classify_edge_lines(df).orderBy("line_id").collect()]
    assert status == ["ok", "ok", "one_field", "extra_fields", "blank", "ok",
                      "ok"]
    rows = [(r["src"], r["dst"]) for r in
            parse_edge_lines(df).orderBy("line_id").collect()]
    assert rows == [("1", "2"), ("3", "4"), ("09", "9"), ("9", "9")]


def test_rank_files_round_trip(spark):
    ranks = spark.createDataFrame(
        [(0.85, "a", 0.5), (0.85, "b", 1.5), (0.7, "a", 1e-7),
         (0.7, "b", 1.9999999)], "damping double, id string, pagerank double")
    folder = tempfile.mkdtemp(prefix="ranks-")
    written = {r["damping"]: (r["file_name"], r["values"]) for r in
               write_rank_distributions(ranks, folder).collect()}
    assert written == {0.85: ("dist_0.85.txt", 2), 0.7: ("dist_0.70.txt", 2)}
    back = sorted((r["damping"], r["pagerank"])
                  for r in read_rank_files(spark, folder).collect())
    assert back == [(0.7, 1e-7), (0.7, 1.9999999), (0.85, 0.5), (0.85, 1.5)]
    stats = distribution_stats(read_rank_distributions(spark, folder)).where(
        F.col("damping") == 0.85).first()
    assert (stats["n"], stats["mean"], stats["stddev_normalized"]) == (
        2, 1.0, 0.25)


def test_rank_dump_rules(spark):
    rows = [(0, "dist/run-1/dist_0.85.txt", 1, " 1.5 "),
            (1, "dist/run-1/dist_0.85.txt", 2, "1.234560E-4"),
            (2, "dist/run-1/dist_0.85.txt", 3, "NaN"),
            (3, "dist/run-1/dist_0.85.txt", 4, ""),
            (4, "dist/run-1/dist_0.85.txt", 5, "1e999"),
            (5, "dist/run-1/dist_0.80.txt.bak", 1, "2.0"),
            (6, "dist/run-1/summary.csv", 1, "pagerank"),
            (7, "dist/run-2/dist_0.85.txt", 1, "-2")]
    df = spark.createDataFrame(rows, "dump_line_id bigint, file_path string, "
                                     "line_no int, line string")
    got = {r["dump_line_id"]: (r["counted"], r["status"], r["pagerank"])
           for r in classify_rank_dumps(df).collect()}
    assert got == {0: (True, "accepted", 1.5), 1: (True, "accepted", 1.23456e-4),
                   2: (True, "rejected", None), 3: (True, "blank", None),
                   4: (True, "rejected", None), 5: (False, None, None),
                   6: (False, None, None), 7: (True, "accepted", -2.0)}


def test_text_file_readers(spark):
    import pytest

    from graphloom.sources.lines import read_edges, read_vertices
    folder = tempfile.mkdtemp(prefix="text-")
    with open(f"{folder}/vertices.txt", "w") as fh:
        fh.write("10\tGraph theory\n007   Markov  chain\n\n  42 Walks \r\n")
    with open(f"{folder}/edges.txt", "w") as fh:
        fh.write("10\t007\n10 10\n\n42 10 9\n")
    vertices = sorted(map(tuple, read_vertices(
        spark, f"{folder}/vertices.txt").collect()))
    assert vertices == [("007", "Markov  chain"), ("10", "Graph theory"),
                        ("42", "Walks")]
    edges = sorted(map(tuple, read_edges(
        spark, f"{folder}/edges.txt", drop_malformed=True).collect()))
    assert edges == [("10", "007"), ("10", "10")]
    with pytest.raises(ValueError):
        read_edges(spark, f"{folder}/edges.txt")


def test_missing_distribution_leaves_others_unchanged(spark):
    from graphloom.sources.rank_files import read_rank_dumps
    rows = [(0, "d/dist_0.70.txt", 1, "0.5"), (1, "d/dist_0.70.txt", 2, "1.5"),
            (2, "d/dist_0.90.txt", 1, "2.0"), (3, "d/dist_0.90.txt", 2, "x")]
    df = spark.createDataFrame(rows, "dump_line_id bigint, file_path string, "
                                     "line_no int, line string")
    stats = {r["damping"]: (r["n"], r["mean"], r["stddev_normalized"])
             for r in distribution_stats(read_rank_dumps(df)).collect()}
    assert stats == {0.7: (2, 1.0, 0.25), 0.9: (1, 2.0, 0.0)}
