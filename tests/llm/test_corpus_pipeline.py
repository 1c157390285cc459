"""Stages of the corpus pipeline.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(21)
    a, b, c, d, e, f = (" ".join(str(rng.random()) for _ in range(60))
                        for _ in range(6))
    rows = [(4, a, "x"), (3, a, "x"), (3, a, "x"),  # copies and an equal row
            (None, a, "x"), (None, b, "x"), (None, b, "x"), (None, c, None),
            (7, d, "x"), (7, e, "x"),               # one id, two documents
            (8, e, "x"), (9, f, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, a, "x"), (None, b, "x"), (None, c, None), (7, d, "x"), (7, e, "x"),
         (9, f, "x")], key=str)


def test_no_table_with_a_row_per_document_passes_the_spark_driver(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "concat_ws(' ', id, id * 7, id * 11, id * 13) AS text")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.count() == len(kept.collect()) > 0
    assert "BroadcastHashJoin" not in (
        kept._jdf.queryExecution().executedPlan().toString())
