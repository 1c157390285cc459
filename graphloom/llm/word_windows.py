"""Removal of word sequences that occur earlier in a corpus.

Every sequence of ``width`` consecutive words (a window) that also starts
earlier, in a document with a smaller id or further up in the same one, has its
words removed.

Most windows occur once, so shuffling all of them to find the others would be
waste.  A first pass over the texts fills a count-min sketch instead: a table of
counters, two per entry, that can only overestimate.  Every task sketches its own
documents, and the sketches are merged counter by counter.  A second pass groups
exactly those windows that the sketch lets occur twice; none that repeats is lost.

What the sketch counts are landmarks.  The landmark of a window is the smallest
hash among its shorter sequences of half the width.  Equal windows have equal
landmarks at equal places, so a repeated window has a repeated landmark, and as
neighbouring windows mostly share theirs there are about six times fewer landmarks
than windows to count.

The sketch grows with the corpus up to ``max_counters``, which bounds what is
broadcast.  A corpus beyond that sends more windows through the second pass, at
the cost of time, never of results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text_bytes import mix, span_hashes, utf8_slices, words
from graphloom.session import materialize, shuffle_partitions

MAX_COUNTERS = 1 << 30      # 128 MB: one bit each is broadcast
_BYTES_PER_COUNTER = 4      # of text; a landmark takes about forty
_PART = 1 << 22             # counters that are merged together
_HELD = 1 << 21             # landmarks or windows that a task compares at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)
_32 = np.uint64(32)


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[:max(len(values) - by, 0)] = values[by:]
    return out


def _sequence_hashes(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word, in order."""
    out, done, power, span = None, 0, word, 1
    while True:
        if size & span:
            out = power if out is None else mix(out * _ODD + _ahead(power, done))
            done += span
        if 2 * span > size:
            return out
        power = mix(power * _ODD + _ahead(power, span))
        span *= 2


def _sliding(values: np.ndarray, span: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over the ``span`` values from each position on."""
    out, reach = values.copy(), 1
    while reach < span:
        step = min(reach, span - reach)
        if step < len(out):
            out[:-step] = choose(out[:-step], out[step:])
        reach += step
    return out


def _landmarks(word: np.ndarray, left: np.ndarray, width: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """``(windows, landmark)``: where windows start, and the landmark of each.

    ``left`` counts the words from each word to the end of its document.
    """
    short = width // 2
    least = _sliding(_sequence_hashes(word, short), width - short + 1, np.minimum)
    windows = np.flatnonzero(left >= width)
    return windows, least[windows]


def _landmark_places(word: np.ndarray, left: np.ndarray, width: int
                     ) -> np.ndarray:
    """Hash of every place that is the landmark of some window, each place once."""
    short = width // 2
    span = width - short + 1
    hashes = _sequence_hashes(word, short)
    least = np.where(left >= width, _sliding(hashes, span, np.minimum), 0)
    # The place is the least of a window that holds it, and so of the window
    # whose least is largest.
    largest = _sliding(least[::-1], span, np.maximum)[::-1]
    return hashes[(hashes == largest) & (left >= short)]


def _document_words(batch: pa.RecordBatch, column: int) -> Iterator[
        tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first_row, word, row, left)`` for each slice of a text column."""
    for first, offsets, data in utf8_slices(batch.column(column)):
        start, end, row = words(offsets, data)
        if len(start):
            stop = np.searchsorted(row, row, "right")
            yield (first, span_hashes(data, start, end), row,
                   stop - np.arange(len(row)))


def _counters(hashes: np.ndarray, per_row: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each hash in the first and in the second row of the sketch."""
    low = np.uint64(per_row - 1)
    return (hashes & low).astype(np.int64), ((hashes >> _32) & low).astype(
        np.int64) + per_row


def _sketch_documents(width: int, per_row: int):
    """Sketch the documents of a task: which counters are at one, and above."""
    def sketched(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells = np.concatenate(_counters(np.concatenate(held), per_row))
        cells, counts = np.unique(cells, return_counts=True)
        border = np.flatnonzero(np.diff(cells // _PART)) + 1
        for part, more in zip(np.split(cells, border),
                              np.split(counts > 1, border)):
            within = (part % _PART).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[0]) // _PART], pa.int32()),
                 pa.array([within[~more].tobytes()], pa.binary()),
                 pa.array([within[more].tobytes()], pa.binary())],
                names=["part", "once", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for _, word, _, left in _document_words(batch, 0):
                held.append(_landmark_places(word, left, width))
                count += len(held[-1])
                if count >= _HELD:
                    yield from sketched(held)
                    held, count = [], 0
        if count:
            yield from sketched(held)
    return run


def _merge_sketches(batches: Iterator[pa.RecordBatch]
                    ) -> Iterator[pa.RecordBatch]:
    """Add up sketches; returns, as bits, which counters exceed one."""
    parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, once, more in zip(*(c.to_pylist() for c in batch.columns)):
            if part not in parts:
                parts[part] = np.zeros(_PART, bool), np.zeros(_PART, bool)
            seen, repeated = parts[part]
            once = np.frombuffer(once, np.uint32)
            repeated[once] |= seen[once]
            seen[once] = True
            more = np.frombuffer(more, np.uint32)
            seen[more] = repeated[more] = True
    for part, (_, repeated) in parts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()),
             pa.array([np.packbits(repeated).tobytes()], pa.binary())],
            names=["part", "repeated"])


def _repeated_counters(texts: DataFrame, width: int, per_row: int) -> np.ndarray:
    merged = (texts.select("text").mapInArrow(
        _sketch_documents(width, per_row), "part int, once binary, more binary")
        .repartition(shuffle_partitions(texts.sparkSession), "part")
        .mapInArrow(_merge_sketches, "part int, repeated binary"))
    bits = np.zeros(max(2 * per_row, _PART) // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row["part"] * (_PART // 8)
        bits[at:at + _PART // 8] = np.frombuffer(row["repeated"], np.uint8)
    return bits


_PLACE = "doc_id bigint, version int, start int"
_WINDOW = f"key bigint, proof int, {_PLACE}, words int"


def _not_first(window: list[np.ndarray], before: list | None = None
               ) -> tuple[np.ndarray, list]:
    """Which of the sorted windows start later than the first one that is equal.

    ``window`` holds key, proof and place; ``before`` is the first window of the
    group in which the rows before these ended.  That of the last group is returned
    too.  Rows that repeat a document have the same place.
    """
    fresh = np.ones(len(window[0]), bool)
    fresh[1:] = ((window[0][1:] != window[0][:-1])
                 | (window[1][1:] != window[1][:-1]))
    lead = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
    first = [column[lead] for column in window]
    if before is not None and before[:2] == [c[0] for c in window[:2]]:
        for column, value in zip(first, before):
            column[lead == 0] = value
    later = np.any([a != b for a, b in zip(window[2:], first[2:])], axis=0)
    return later, [column[-1] for column in first]


def _settled(key, proof, doc, version, start, width) -> Iterator[pa.RecordBatch]:
    """Of equal windows of one task only the first has to meet those of others.

    The rest is repeated for certain; neighbouring ones leave as one stretch.
    """
    order = np.lexsort((start, version, doc, proof, key))
    again = np.zeros(len(key), bool)
    again[order] = _not_first([c[order] for c in
                               (key, proof, doc, version, start)])[0]
    first = ~again
    stretches = _stretches(doc[again], version[again], start[again], width)
    columns = [
        (key[first].view(np.int64), stretches[0]),  # settled: spread by document
        (proof[first], np.zeros(len(stretches[0]), np.int32)),
        (doc[first], stretches[0]), (version[first], stretches[1]),
        (start[first], stretches[2]),
        (np.zeros(first.sum(), np.int32), stretches[3])]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c)) for c in columns],
        names=["key", "proof", "doc_id", "version", "start", "words"])


def _stretches(doc: np.ndarray, version: np.ndarray, start: np.ndarray,
               width: int) -> tuple[np.ndarray, ...]:
    """Windows that overlap or touch, as stretches of words."""
    order = np.lexsort((start, version, doc))
    doc, version, start = doc[order], version[order], start[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = ((doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
                 | (start[1:] > start[:-1] + width))
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return (doc[first], version[first], start[first],
            start[last] - start[first] + np.int32(width))


def _possible_repeats(width: int, per_row: int, sketch):
    """The windows whose landmark the merged sketch saw twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value

        def above_one(cells: np.ndarray) -> np.ndarray:
            return bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 > 0

        held, count = [], 0
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            for first, word, row, left in _document_words(batch, 2):
                windows, landmark = _landmarks(word, left, width)
                near, far = _counters(landmark, per_row)
                windows = windows[above_one(near)]
                windows = windows[above_one(far[above_one(near)])]
                if not len(windows):
                    continue
                key = _sequence_hashes(word, width)[windows]
                proof = _sequence_hashes(word[::-1], width)[::-1]
                begin = np.searchsorted(row, row[windows])
                held.append((
                    key, (proof[windows + width - 1] >> _32).astype(np.uint32)
                    .view(np.int32), ids[first + row[windows]],
                    versions[first + row[windows]],
                    (windows - begin).astype(np.int32)))
                count += len(windows)
                if count >= _HELD:
                    yield from _settled(*map(np.concatenate, zip(*held)), width)
                    held, count = [], 0
        if count:
            yield from _settled(*map(np.concatenate, zip(*held)), width)
    return run


def _later_windows(width: int):
    """Of sorted windows, all but the first of each group of equal ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in filter(len, batches):
            *window, count = (c.to_numpy() for c in batch.columns)
            doc, version, start = window[2:]
            done = count > 0                    # settled stretches pass
            again = np.zeros(len(done), bool)
            if not done.all():
                again[~done], before = _not_first(
                    [c[~done] for c in window], before)
            found = _stretches(doc[again], version[again], start[again], width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(
                    found, (doc[done], version[done], start[done], count[done]))],
                names=["doc_id", "version", "start", "words"])
    return run


def _versioned(docs: DataFrame) -> DataFrame:
    """Documents with a hash of the text, which tells rows of one id apart."""
    return docs.select(F.col("doc_id").cast("bigint"),
                       F.hash("text").alias("version"), "text")


def repeated_stretches(docs: DataFrame, width: int = 20,
                       max_counters: int = MAX_COUNTERS) -> DataFrame:
    """``(doc_id, version, start, words)``: stretches that occur earlier.

    ``start`` counts words from 0.  Stretches of a document may overlap.
    ``version`` is a hash of the text.
    """
    spark = docs.sparkSession
    texts = _versioned(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    per_row = 1 << 16
    while per_row < min(size // _BYTES_PER_COUNTER, max_counters) // 2:
        per_row *= 2
    sketch = spark.sparkContext.broadcast(
        _repeated_counters(texts, width, per_row))
    windows = texts.mapInArrow(_possible_repeats(width, per_row, sketch), _WINDOW)
    return (windows.repartition(shuffle_partitions(spark), "key")
            .sortWithinPartitions("key", "proof", "doc_id", "version", "start")
            .mapInArrow(_later_windows(width), f"{_PLACE}, words int"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            held = text.as_py().encode().split() if text.is_valid else []
            counts.append(len(held))
            if found.is_valid:
                start = found.values.field("start").to_numpy()
                stop = start + found.values.field("words").to_numpy()
                change = np.zeros(len(held) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, stop, -1)
                held = [held[i] for i in
                        np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(counts[-1] - len(held))
            kept.append(b" ".join(held))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    Words are what ASCII white space separates; ``kept`` joins the remaining ones
    by single spaces.  Windows are judged on the input, not on what is left of it,
    and never run across two documents.  NULL and empty texts have no words.  Rows
    without a ``doc_id`` come back whole and take nothing from others.  Rows with
    one ``doc_id`` and equal texts count as one document; with different texts they
    count as several, in the order of a hash of the text.  Further columns play no
    part.
    """
    found = materialize(repeated_stretches(docs, width), "repeated-windows")
    listed = found.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "words")).alias("found"))
    return _versioned(docs).join(listed, ["doc_id", "version"], "left").select(
        "doc_id", "text", "found").mapInArrow(
        _cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
