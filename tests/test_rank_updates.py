"""Ranks that follow a growing graph, and vertex states that store changes only."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from graphloom.operators.graph import Graph
from graphloom.operators.propagation import propagate_max_rounds
from graphloom.session import cut_lineage

TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def exact_ranks(ids, links):
    """Solve the rank equations of the links between known ids."""
    place = {v: i for i, v in enumerate(sorted(ids))}
    share = np.zeros((len(place), len(place)))
    for src, dst in links:
        if src in place and dst in place:
            share[place[dst], place[src]] += 1
    share /= np.maximum(share.sum(axis=0), 1)
    ranks = np.linalg.solve(np.eye(len(place)) - 0.85 * share,
                            np.full(len(place), 0.15))
    return {v: ranks[i] for v, i in place.items()}


def line_batches(rng, articles, links, batches):
    """Article and link lines in random order, cut into batches."""
    lines = [("a", f"{v} Title {v}") for v in articles]
    lines += [("l", f"{src} {dst}") for src, dst in links]
    lines += [("l", "broken"), ("a", "id-only"), ("l", "")]
    rng.shuffle(lines)
    cuts = sorted(rng.sample(range(1, len(lines)), batches - 1))
    return [lines[i:j] for i, j in zip([0, *cuts], [*cuts, len(lines)])]


def test_a_round_writes_what_it_changes(spark):
    # The largest value walks down a chain of 15 in a graph of 2,000 vertices.
    vertices = spark.createDataFrame(
        [(i, 9 if i == 0 else None) for i in range(2000)], "id bigint, value int")
    edges = spark.createDataFrame([(i, i + 1) for i in range(15)],
                                  "src bigint, dst bigint")
    result = propagate_max_rounds(Graph(vertices, edges))
    assert result.rounds == 15
    assert result.written < 100
    assert result.state.where("value = 9").count() == 16
