"""Periodic runs against a word-by-word search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from graphloom.llm import periodic_runs
from graphloom.llm.text_bytes import mix

SCHEMA = "doc_id bigint, text string"


def brute_force(w):
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((a, n, q) for (a, n), q in found.items()),
                  key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("matrix", [256, 1 << 16])
def test_random_documents_at_all_scales(matrix, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_MATRIX", matrix)
    rng = random.Random(matrix)
    for _ in range(60):
        docs = []
        for _ in range(rng.randint(1, 4)):
            w, size = [], rng.choice([0, 5, 100, 400, 900])
            while len(w) < size:
                q = rng.choice([1, 2, 3, 7, 31, 32, 33, 50, 64, 100, 127, 128])
                part = [rng.randint(0, rng.choice([1, 3, 50])) for _ in range(q)]
                times = rng.choice([1, 3, 4, 5])
                w += (part * times)[:rng.randint(1, q * times)]
            docs.append(w)
        first = np.cumsum([0] + [len(d) for d in docs])
        word = mix(np.array([x for d in docs for x in d], np.uint64))
        got = zip(*(x.tolist() for x in periodic_runs.find_runs(word, first)))
        assert list(got) == [(first[i] + a, n, q) for i, d in enumerate(docs)
                             for a, n, q in brute_force(d)]


def test_collapsed_text_and_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(1, "a " + "b c\n" * 5 + "d"), (2, None), (3, ""), (4, "no no no no no"),
         (None, "x " * 6), (1, "a " + "b c\n" * 5 + "d"),
         (5, f"{line} " * 4 + "w0 w1 end")], SCHEMA).selectExpr(
        "*", "1 AS runs", "'x' AS collapsed")
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]],
            r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect()]
    twice = (1, 12, [(1, 10, 2)], "a b c d")
    assert sorted(got, key=str) == sorted([
        twice, twice, (2, 0, [], ""), (3, 0, [], ""),
        (4, 5, [], "no no no no no"), (None, 6, [(0, 6, 1)], "x"),
        (5, 163, [(0, 162, 40)], f"{line} end")], key=str)


def test_strongest_run_and_empty_table(spark):
    docs = spark.createDataFrame(
        [(1, "a b " * 4 + "- " + "c " * 9 + "- " + "d " * 9), (2, "one")], SCHEMA)
    rows = {r["doc_id"]: r for r in periodic_runs.run_summary(
        periodic_runs.periodic_runs(docs)).collect()}
    assert tuple(rows[1])[1:6] == (3, 9, 9, 1, 9000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_long_loop_of_one_word(spark):
    docs = spark.createDataFrame([(1, "x " * 300_000)], SCHEMA)
    row = periodic_runs.periodic_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1)]
    assert row["collapsed"] == "x"
