"""Toxicity scores learned from many weak voters.

Voters are small patterns: "some word begins with these bytes" or "some word
is exactly this one".  They are found on labelled training rows, where each
must be far more common in toxic texts than in clean ones.  A voter alone is
incomplete and sometimes wrong, and many say the same thing (a word, its
prefixes, its inflections).

A generative label model weighs them.  From the voters' correlations it finds
families that fire together and lets each family vote once; by expectation
maximisation it then estimates how often each family fires in toxic and in clean
texts.  Its posterior labels train a linear classifier over the patterns, which
scores every document.

Only the fit uses samples, of at most ``max_rows`` labelled rows; scoring reads
every whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.linear import LinearModel, fit_logistic, logit, sigmoid
from graphloom.llm.text_bytes import (
    eight_bytes, mix, span_hashes, utf8_slices, words)

PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
WHOLE_WORD = 0
MAX_ROWS = 20_000
MAX_VOTERS = 600
MIN_EVIDENCE = 12.0

# ASCII characters that are no letter or digit, trimmed off the ends of words.
_IS_EDGE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _patterns(offsets: np.ndarray, data: np.ndarray
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(width, row, value)``: the patterns of every word, width by width."""
    start, end, row = words(offsets, data)
    for _ in range(3):
        start = start + ((start < end) & _IS_EDGE[data[np.minimum(
            start, len(data) - 1)]]) if len(data) else start
        end = end - ((start < end) & _IS_EDGE[data[end - 1]]
                     ) if len(data) else end
    some = start < end
    start, end, row = start[some], end[some], row[some]
    eights = eight_bytes(data)[start] if len(start) else np.zeros(0, np.uint64)
    for width in PREFIX_BYTES:
        long = end - start >= width
        mask = np.uint64((1 << (8 * width)) - 1)
        yield width, row[long], mix(eights[long] & mask)
    yield WHOLE_WORD, row, span_hashes(data, start, end)


def _distinct(row: np.ndarray, value: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[fresh], value[fresh]


def _count_patterns(batches: Iterator[pa.RecordBatch]
                    ) -> Iterator[pa.RecordBatch]:
    """Per batch: in how many toxic and clean texts each pattern occurs."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, offsets, data in utf8_slices(batch.column(0)):
            for width, row, value in _patterns(offsets, data):
                row, value = _distinct(row, value)
                keys, at = np.unique(value, return_inverse=True)
                bad = np.bincount(at, toxic[first + row], len(keys))
                every = np.bincount(at, minlength=len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), width, np.int32)),
                     pa.array(keys.view(np.int64)),
                     pa.array(bad.astype(np.int64)),
                     pa.array((every - bad).astype(np.int64))],
                    names=["width", "value", "toxic", "clean"])


@dataclass(frozen=True)
class Voters:
    """Chosen patterns; ``column[width]`` maps sorted values to positions."""

    count: int
    column: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[int, int]]) -> Voters:
        column = {}
        for width in {w for w, _ in rows}:
            pairs = sorted((v % (1 << 64), i) for i, (w, v) in enumerate(rows)
                           if w == width)
            column[width] = (np.array([p[0] for p in pairs], np.uint64),
                             np.array([p[1] for p in pairs]))
        return cls(len(rows), column)

    def fired(self, offsets: np.ndarray, data: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ``(row, voter)`` pairs of a slice of texts."""
        rows, voters = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width, row, value in _patterns(offsets, data):
            if width not in self.column or not len(value):
                continue
            keys, places = self.column[width]
            at = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
            hit = keys[at] == value
            rows.append(row[hit])
            voters.append(places[at[hit]])
        return _distinct(np.concatenate(rows), np.concatenate(voters))


def find_voters(labelled: DataFrame, max_voters: int = MAX_VOTERS) -> Voters:
    """The patterns most tied to toxic texts among ``labelled(text, toxic)``.

    A voter's texts are toxic far more often than others: the log-likelihood
    ratio must exceed ``MIN_EVIDENCE``, beyond what the luckiest of a hundred
    thousand unrelated patterns would reach, and at least three in four of them
    must be toxic.
    """
    toxic, every = labelled.agg(F.sum("toxic"), F.count("toxic")).first()
    if not toxic or toxic == every:
        return Voters.of([])
    counts = labelled.select("text", "toxic").mapInArrow(
        _count_patterns, "width int, value bigint, toxic bigint, clean bigint"
    ).groupBy("width", "value").agg(F.sum("toxic").alias("toxic"),
                                    F.sum("clean").alias("clean"))
    seen = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / seen * every / toxic)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(
                    F.col("clean") / seen * every / (every - toxic)))
                .otherwise(0.0))
    best = (counts.where(F.col("toxic") * every > seen * toxic)
            .where(F.col("toxic") >= 3 * F.col("clean"))
            .withColumn("evidence", evidence)
            .where(F.col("evidence") > MIN_EVIDENCE)
            .orderBy(F.col("evidence").desc(), "width", "value")
            .limit(max_voters))
    return Voters.of([(r["width"], r["value"]) for r in best.collect()])


def voter_families(votes: np.ndarray, overlap: float = 0.6) -> np.ndarray:
    """Family number of each voter, from which voters fire together.

    Starting with the most frequent voter, each joins the first family whose
    founder fires in at least ``overlap`` of the texts in which it fires
    itself, or founds a new one.
    """
    together = votes.T @ votes
    fired = np.maximum(np.diag(together), 1.0)
    family = np.zeros(votes.shape[1], np.int64)
    founders: list[int] = []
    for voter in np.argsort(-fired, kind="stable"):
        shared = together[voter, founders] / fired[voter]
        near = np.flatnonzero(shared >= overlap)
        if len(near):
            family[voter] = near[0]
        else:
            family[voter] = len(founders)
            founders.append(int(voter))
    return family


def label_posteriors(votes: np.ndarray, given: np.ndarray,
                     trust: float = 0.95, rounds: int = 25) -> np.ndarray:
    """Posterior probability of "toxic" per row from correlated voters.

    ``votes`` is a 0/1 matrix of rows by voters.  The ``given`` labels (0 or 1)
    are one more voter, right in the share ``trust`` of rows.  Correlated voters form families that vote once: a family
    fires when any member does and abstains otherwise.  Texts in which every
    family abstains are evidence of their own.  Each round re-estimates the
    share of toxic rows and how often each family fires in either class.
    """
    family = voter_families(votes)
    joint = np.zeros((len(votes), family.max() + 2), np.float32)
    for voter, column in enumerate(family):
        np.maximum(joint[:, column], votes[:, voter], out=joint[:, column])
    joint[:, -1] = joint.sum(axis=1) == 0
    posterior = given.astype(np.float64)
    label_vote = (2 * posterior - 1) * logit(np.array(trust))
    for _ in range(rounds):
        share = (posterior.sum() + 1.0) / (len(posterior) + 2.0)
        toxic = (posterior @ joint + 0.5) / (posterior.sum() + 1.0)
        clean = ((1 - posterior) @ joint + 0.5) / (
            (1 - posterior).sum() + 1.0)
        now = sigmoid(logit(np.array(share)) + label_vote
                      + joint @ (np.log(toxic) - np.log(clean)))
        if np.abs(now - posterior).max() < 1e-4:
            return now
        posterior = now
    return posterior


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    linear: LinearModel


def _vote_rows(labelled: DataFrame, voters: Voters) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in utf8_slices(batch.column(0)):
                row, voter = voters.fired(offsets, data)
                lists = np.split(voter, np.searchsorted(
                    row, np.arange(1, len(offsets) - 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(offsets) - 1),
                     pa.array([x.tolist() for x in lists],
                              pa.list_(pa.int32()))],
                    names=["toxic", "fired"])
    return labelled.select("text", "toxic").mapInArrow(
        run, "toxic int, fired array<int>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS,
                 max_voters: int = MAX_VOTERS) -> ToxicityModel:
    """Learn voters, label model and classifier from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL are
    ignored and repeated ids count once.  At most ``max_rows`` of them are used,
    chosen by a hash of the id.
    """
    chosen = (labels.select(F.col("doc_id").cast("bigint"),
                            F.col("toxic").cast("int"))
              .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    labelled = docs.select(F.col("doc_id").cast("bigint"),
                           F.lower("text").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic")
    voters = find_voters(labelled, max_voters)
    rows = _vote_rows(labelled, voters).collect()
    votes = np.zeros((len(rows), voters.count), np.float32)
    for i, row in enumerate(rows):
        votes[i, row["fired"]] = 1.0
    toxic = np.array([row["toxic"] for row in rows], np.float64)
    if not len(rows) or not voters.count:
        share = (toxic.sum() + 0.5) / (len(rows) + 1.0)
        return ToxicityModel(voters, LinearModel(
            np.zeros(voters.count), float(logit(np.array(share)))))
    return ToxicityModel(voters, fit_logistic(
        votes, label_posteriors(votes, toxic)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row, from 0 (clean) to 1 (toxic).

    A NULL or empty text gets the score of a text in which no voter fires.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.linear.weights, model.linear.bias
        for batch in batches:
            scores = np.full(batch.num_rows, bias)
            for first, offsets, data in utf8_slices(batch.column(1)):
                row, voter = model.voters.fired(offsets, data)
                np.add.at(scores, first + row, weights[voter])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sigmoid(scores))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.lower("text")
                       .alias("text")).mapInArrow(
        run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no fit may see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
