"""Running values, positions, as-of lookups and lifetimes against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from graphloom.operators.history import as_of, count_overlaps, lifetimes
from graphloom.operators.ordered import positions, running

START = dt.datetime(2026, 1, 1)


def at(day):
    return None if day is None else START + dt.timedelta(days=day)


def test_running_values_cross_the_borders_of_ranges(spark):
    rng = random.Random(2)
    # Group "hub" holds two thirds of the rows, so it spans several ranges.
    rows = [(rng.choice(["hub", "hub", "hub", "hub", "a", "b", None]), i,
             rng.choice([None, rng.randint(0, 99)])) for i in range(400)]
    rng.shuffle(rows)
    got = running(spark.createDataFrame(rows, "g string, i int, v int"), "g", ["i"],
                  sums={"total": F.col("v")}, latest={"top": F.col("v")}, ranges=7)
    want, total, top = {}, {}, {}
    for g, i, v in sorted((r for r in rows if r[0]), key=lambda r: r[1]):
        total[g] = total.get(g, 0) + (v or 0)
        top[g] = max((x for x in (top.get(g), v) if x is not None), default=None)
        want[i] = (total[g], top[g])
    assert {r["i"]: (r["total"], r["top"]) for r in got.collect()} == want


@pytest.mark.parametrize("first, last", [(1, None), (1, 5), (90, 120), (195, 999),
                                         (300, 400)])
def test_any_page_of_an_order(spark, first, last):
    rows = [(i, i % 10) for i in range(200)]
    random.Random(3).shuffle(rows)
    page = positions(spark.createDataFrame(rows, "id int, score int"),
                     [F.col("score").desc(), F.col("id").asc()], first, last, 6)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(tuple(r) for r in page.collect()) == [
        (p, *row) for p, row in enumerate(ranked, 1)
        if first <= p <= (last or 200)]


def history(rng, keys, rows):
    return [(rng.choice(keys), at(rng.randint(0, 30)), i, rng.choice("xyz"))
            for i in range(rows)]


def held(versions, key, time):
    known = [(v, value) for k, t, v, value in versions
             if k == key and time is not None and t <= time]
    return max(known)[1] if known else None


def test_as_of_takes_the_greatest_version_known_by_then(spark):
    rng = random.Random(4)
    versions = history(rng, ["hub", "a", "b"], 40)
    events = [(i, rng.choice(["hub", "hub", "hub", "a", "b", "new", None]),
               rng.choice([None, at(rng.randint(0, 30))])) for i in range(300)]
    got = as_of(
        spark.createDataFrame(events, "n int, key string, time timestamp"),
        spark.createDataFrame(versions, "key string, time timestamp, version int, "
                              "value string"))
    assert got.columns == ["n", "key", "time", "value"]
    assert sorted((tuple(r) for r in got.collect())) == [
        (n, k, t, held(versions, k, t)) for n, k, t in events]


def test_lifetimes_and_their_overlaps(spark):
    rng = random.Random(5)
    versions = history(rng, ["a", "b", "c", "d", "e"], 60)
    spans = lifetimes(spark.createDataFrame(
        versions, "key string, time timestamp, version int, value string"))
    want = []
    for key in "abcde":
        value = since = None
        for day in range(31):
            now = held(versions, key, at(day))
            if now != value:
                if value:
                    want.append((key, value, since, at(day)))
                value, since = now, at(day)
        want.append((key, value, since, None))
    assert sorted(map(tuple, spans.collect()), key=str) == sorted(want, key=str)

    def meets(a, b):
        return ((b[3] is None or a[2] < b[3]) and (a[3] is None or b[2] < a[3]))

    counted = count_overlaps(spans, "value").collect()
    assert sorted(map(tuple, counted), key=str) == sorted(
        ((*a, sum(a is not b and a[1] == b[1] and meets(a, b) for b in want))
         for a in want), key=str)


def test_equal_spans_meet_each_other(spark):
    spans = spark.createDataFrame(
        [("x", at(1), at(3))] * 3 + [("x", at(3), None), (None, at(1), None)],
        "name string, since timestamp, until timestamp")
    assert sorted(r["overlaps"] for r in count_overlaps(spans, "name").collect()
                  ) == [0, 0, 2, 2, 2]
