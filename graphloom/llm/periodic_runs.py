"""Stretches of text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that holds at least four periods and at least six words,
and that no neighbouring word extends.  Looping generators, stuck scrapers and
copied table rows leave such runs behind.

Runs are found per document at doubling scales.  At scale ``B`` the words are
cut into blocks of ``B``, and every block is held against all ``B`` places that
lie ``B`` to ``2 B - 1`` words further on.  The sum of squared differences is
zero exactly where the block occurs again.  All places are compared at once by
a convolution over a prime field (a number-theoretic transform), so nothing is
rounded.  A run of period ``q`` from ``B`` to ``2 B - 1`` holds two neighbouring
blocks or more that recur at distance ``q``; such distances are the seeds, and
each is extended as far as the words themselves agree.  Periods below ``32`` are
compared directly, which is cheaper than a transform of that size.

Documents are judged where they lie: nothing is shuffled.  The work grows with
``n log^2 n`` for a document of ``n`` words, the memory with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text_bytes import span_hashes, utf8_slices, words

LEAST_WORDS = 6
LEAST_PERIODS = 4
_DIRECT = 32                # periods below are compared without a transform
_MATRIX = 1 << 16           # words that are transformed at a time
_PRIME = 15 * 2**27 + 1     # has roots of unity of every order up to 2**27
_GENERATOR = 31
_P = np.uint64(_PRIME)
_32 = np.uint64(32)


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values below twice the prime, brought below the prime."""
    return np.minimum(x, x - _P)        # a negative difference wraps to a large one


@cache
def _twiddles(half: int, inverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a root of order ``2 * half``, and each times 2**32 / prime."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    root = pow(root, -1, _PRIME) if inverse else root
    power = np.ones(half, np.uint64)
    step = 1
    while step < half:
        power[step:2 * step] = power[:step] * np.uint64(
            pow(root, step, _PRIME)) % _P
        step *= 2
    return power, (power << _32) // _P


def _times(x: np.ndarray, factors: tuple[np.ndarray, np.ndarray]
           ) -> np.ndarray:
    factor, quotient = factors
    return _reduced(x * factor - ((x * quotient) >> _32) * _P)


def _transform(blocks: np.ndarray) -> np.ndarray:
    """Spectrum of each block padded to twice its length, in bit-reversed order."""
    rows, half = blocks.shape
    x = np.concatenate([blocks, _times(blocks, _twiddles(half, False))], axis=1)
    while half > 1:
        half //= 2
        pairs = x.reshape(rows, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turned = _times(_reduced(low + (_P - high)), _twiddles(half, False))
        pairs[:, :, 0] = _reduced(low + high)
        pairs[:, :, 1] = turned
    return x


def _first_half(spectrum: np.ndarray) -> np.ndarray:
    """The first half of the values whose bit-reversed spectrum is given."""
    rows, size = spectrum.shape
    half = 1
    while half < size // 2:
        pairs = spectrum.reshape(rows, -1, 2, half)
        low = pairs[:, :, 0].copy()
        high = _times(pairs[:, :, 1], _twiddles(half, True))
        pairs[:, :, 0] = _reduced(low + high)
        pairs[:, :, 1] = _reduced(low + (_P - high))
        half *= 2
    x = _reduced(spectrum[:, :half]
                 + _times(spectrum[:, half:], _twiddles(half, True)))
    return x * np.uint64(pow(size, -1, _PRIME)) % _P


@cache
def _mirror(size: int) -> np.ndarray:
    """Where each frequency's negative lies in bit-reversed order."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    return place[-order % size]


def _recurrences(blocks: np.ndarray) -> np.ndarray:
    """For each block but the last two: at which distances it occurs again.

    Entry ``[j, k]`` tells whether block ``j`` equals the values that start
    ``size + k`` further on, reading the blocks end to end.  Values must be so
    small that a sum of squared differences stays below the prime.
    """
    rows, size = blocks.shape
    spectrum = _transform(blocks)
    near, far = spectrum[1:-1], spectrum[2:]
    following = np.concatenate([
        _reduced(near[:, :size] + far[:, :size]),
        _reduced(near[:, size:] + (_P - far[:, size:]))], axis=1)
    product = _first_half(
        spectrum[:-2][:, _mirror(2 * size)] * following % _P)
    squares = np.zeros(rows * size + 1, np.uint64)
    np.cumsum(blocks.ravel() ** np.uint64(2), out=squares[1:])
    at = np.arange(rows - 2)[:, None] * size + np.arange(size)
    own = squares[size:-2 * size:size] - squares[:-3 * size:size]
    there = squares[at + 2 * size] - squares[at + size]
    return (own[:, None] + there) % _P == np.uint64(2) * product % _P


def _stretches(word: np.ndarray, doc: np.ndarray, period: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """``(start, length)`` of the maximal stretches with ``period`` that count."""
    same = np.flatnonzero(word[:-period] == word[period:])
    same = same[doc[same] == doc[same + period]]
    if not len(same):
        return same, same
    # Equal words on both sides of a border between documents don't join.
    border = np.flatnonzero((np.diff(same) != 1) | (np.diff(doc[same]) != 0))
    first = np.append(0, border + 1)
    length = np.append(border + 1, len(same)) - first + period
    enough = length >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return same[first[enough]], length[enough]


def _seeds(word: np.ndarray, first: np.ndarray, size: int,
           covered: np.ndarray) -> set[tuple[int, int]]:
    """``(document, period)`` of possible runs with periods of one scale.

    ``covered[i]`` is the end of the furthest run of a smaller period around
    word ``i``; recurrences inside it are multiples of that period.
    """
    counts = np.diff(first)
    found = set()
    bits = (30 - size.bit_length()) // 2
    small = (word >> _32) & np.uint64((1 << bits) - 1)
    docs = np.flatnonzero(counts >= LEAST_PERIODS * size)
    rows_of = -(-counts[docs] // size)
    doc = np.repeat(docs, rows_of)
    start = first[doc] + size * (np.arange(len(doc)) - np.repeat(
        np.cumsum(rows_of) - rows_of, rows_of))
    step = max(4, _MATRIX // size)
    for begin in range(0, len(doc), step):
        # A run holds two neighbouring blocks, so chunks overlap by one.
        part = slice(begin, begin + step + 3)
        at = start[part, None] + np.arange(size)
        blocks = small[np.minimum(at, len(word) - 1)]
        blocks = np.concatenate([blocks, np.zeros((2, size), np.uint64)])
        again = _recurrences(blocks)
        row, extra = np.nonzero(again[1:] & again[:-1])
        where, period = start[part][row], size + extra
        end = where + size + period
        inside = ((end <= first[doc[part][row] + 1])
                  & (end > covered[where]))
        found.update(zip(doc[part][row][inside].tolist(),
                         period[inside].tolist()))
    return found


def find_runs(word: np.ndarray, first: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs, by start, then period.

    ``word`` holds the word ids of several documents end to end, document ``i``
    from ``first[i]`` to ``first[i + 1]``; starts count from the first word of all.
    """
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = [(np.zeros(0, np.int64),) * 3]
    covered = np.zeros(len(word), np.int64)

    def add(start: np.ndarray, length: np.ndarray, period: int) -> None:
        runs.append((start, length, np.full(len(start), period)))
        for lo, n in zip(start.tolist(), length.tolist()):
            covered[lo:lo + n] = np.maximum(covered[lo:lo + n], lo + n)

    longest = int(np.diff(first).max(initial=0))
    for period in range(1, min(_DIRECT, longest // LEAST_PERIODS + 1)):
        add(*_stretches(word, doc, period), period)
    size = _DIRECT
    while LEAST_PERIODS * size <= longest:
        for which, period in sorted(_seeds(word, first, size, covered)):
            lo, hi = first[which], first[which + 1]
            start, length = _stretches(word[lo:hi], doc[lo:hi], period)
            add(lo + start, length, period)
        size *= 2
    start, length, period = (np.concatenate(x) for x in zip(*runs))
    # A stretch that also has a smaller period was found with that one too.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.lexsort((period[fresh], start[fresh]))
    return start[fresh][order], length[fresh][order], period[fresh][order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()),
                  ("period", pa.int64())])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in utf8_slices(batch.column(1)):
            begin, end, doc = words(offsets, data)
            first = np.searchsorted(doc, np.arange(len(offsets)))
            start, length, period = find_runs(
                span_hashes(data, begin, end), first)
            change = np.zeros(len(begin) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            dropped = np.cumsum(change[:-1]) > 0
            border = np.searchsorted(start, first)
            raw, collapsed = data.tobytes(), []
            for lo, hi, a, b in zip(offsets[:-1], offsets[1:], first[:-1],
                                    first[1:]):
                kept = raw[lo:hi].split()       # at ASCII white space
                if dropped[a:b].any():
                    kept = [kept[i] for i in np.flatnonzero(~dropped[a:b])]
                collapsed.append(b" ".join(kept))
            runs = pa.StructArray.from_arrays(
                [pa.array(start - first[np.searchsorted(first, start, "right")
                                        - 1]),
                 pa.array(length), pa.array(period)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1),
                 pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(pa.array(border, pa.int32()), runs),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` in words, numbered from 0, by
    start, then period.  ``collapsed`` is the text with every run cut down to its
    first period and single spaces between words, which are what ASCII white space
    separates.  NULL and empty texts have no words.  Rows are judged one by one, so
    repeated rows and NULL ids come back as they are; further columns play no part.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _judge, "doc_id bigint, n_words bigint, runs array<struct<"
                "start:bigint,length:bigint,period:bigint>>, collapsed string")


def _strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first."""
    return F.aggregate(
        F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"],
            run).otherwise(best))


def run_summary(found: DataFrame) -> DataFrame:
    """Counts, the strongest run and digests of :func:`periodic_runs`."""
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        _strongest(F.col("runs")).alias("most"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
