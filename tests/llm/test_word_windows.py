"""Removal of repeated word windows against a walk through all windows."""

from __future__ import annotations

import random

import pytest

from graphloom.llm import word_windows

SCHEMA = "doc_id bigint, text string"


def brute_force(docs, width=20):
    """Ids must be unique here."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").split()
        drop = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                drop.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(drop), " ".join(
            w for i, w in enumerate(words) if i not in drop))
    return out


def results(docs):
    return {r["doc_id"]: tuple(r)[1:] for r in
            word_windows.remove_repeated_windows(docs).collect()}


@pytest.mark.parametrize("vocabulary", [1, 3, 500])
def test_equals_a_walk_through_all_windows(spark, vocabulary):
    rng = random.Random(vocabulary)
    parts = [" ".join(str(rng.randint(0, vocabulary))
                      for _ in range(rng.randint(1, 60))) for _ in range(30)]
    docs = [(i, "\t ".join(rng.choice(parts) for _ in range(rng.randint(0, 8))))
            for i in range(60)] + [(100, None), (101, " \n "), (102, "short")]
    rng.shuffle(docs)
    assert results(spark.createDataFrame(docs, SCHEMA).repartition(5)
                   ) == brute_force(docs)


def test_small_blocks_and_a_full_sketch_change_nothing(spark, monkeypatch):
    rng = random.Random(7)
    text = [str(rng.randint(0, 10**6)) for _ in range(3000)]
    docs = [(i, " ".join(text[i * 20:i * 20 + 300])) for i in range(100)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(3)
    monkeypatch.setattr(word_windows, "_HELD", 50)
    want = brute_force(docs)
    assert results(frame) == want
    # With few counters nearly all of them are above one.
    crowded = word_windows.repeated_stretches(frame, max_counters=1)
    assert {r["doc_id"] for r in crowded.collect()} == {
        doc_id for doc_id, row in want.items() if row[1]}


def test_rows_without_or_with_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(None, passage), (1, passage), (1, passage), (2, passage + " end"),
         (3, "x " * 5)], SCHEMA).selectExpr(
        "doc_id", "text", "1 AS version", "'a' AS start", "2 AS found")
    got = sorted((tuple(r)[:3] for r in word_windows.remove_repeated_windows(
        docs).collect()), key=str)
    assert got == sorted([(None, 40, 0), (1, 40, 0), (1, 40, 0), (2, 41, 40),
                          (3, 5, 0)], key=str)


def test_empty_table_and_a_very_long_text(spark):
    assert not results(spark.createDataFrame([], SCHEMA))
    long = " ".join(map(str, range(200_000)))
    got = results(spark.createDataFrame([(1, long), (2, long)], SCHEMA))
    assert got[1][1] == 0 and got[2][:2] == (200_000, 200_000)
