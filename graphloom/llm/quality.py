"""Document quality by co-training two views of a document.

The content view sees the text: how words begin and end, how varied they are, how
often one follows itself, and which kinds of characters it is made of.  The metadata
view sees only what describes the document: its source, language and length.  Each
view trains a classifier on the labelled rows.  In every round both score all
unlabelled documents, and each learns from the ones that the other is sure about, with
its answer as a pseudo-label: evidence it would not have found itself.  At the end both
are calibrated on labelled rows held back from training and combined into one score.

Every unlabelled document is scored in every round.  What a classifier is trained on is
bounded: ``max_rows`` labelled rows, and as many of the documents that the other view
is sure about, drawn evenly by a hash.  All choices go by hashes of the rows, so the
result does not depend on how the tables are stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.linear import LinearModel, fit_logistic, sigmoid
from graphloom.llm.text_bytes import mix, span_hashes, utf8_slices, words
from graphloom.session import materialize

MAX_ROWS = 12_000
ROUNDS = 3
SURE = 0.97
_BUCKETS = 128          # hashed word beginnings, and as many word ends
_CATEGORY_BUCKETS = 32  # hashed sources, and as many languages
_CONTENT = 2 * _BUCKETS + 9
_METADATA = 2 * _CATEGORY_BUCKETS + 2

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def _per_row(offsets: np.ndarray, flags: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return (total[offsets[1:]] - total[offsets[:-1]]).astype(np.float64)


def _content(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Shares of word beginnings and ends and of characters; variety, repetition."""
    rows = len(offsets) - 1
    start, end, row = words(offsets, data)
    out = np.zeros((rows, _CONTENT), np.float32)
    size = np.maximum(np.diff(offsets), 1)
    letters = _per_row(offsets, _LETTER[data])
    upper = _per_row(offsets, _UPPER[data]) / np.maximum(letters, 1)
    spaces = _per_row(offsets, (data == 32) | (data == 10))
    marks = np.clip(1.0 - (letters + spaces) / size, 0, 1)
    lines = _per_row(offsets, data == 10) + 1
    out[:, 2 * _BUCKETS + 3:] = np.stack(
        [upper, np.sqrt(upper), marks, np.sqrt(marks), np.log1p(size / lines),
         _per_row(offsets, _DIGIT[data]) / size], axis=1)
    count = np.maximum(np.bincount(row, minlength=rows), 1)
    if len(start):
        head = span_hashes(data, start, np.minimum(start + 2, end))
        tail = span_hashes(data, np.maximum(end - 2, start), end)
        for i, part in enumerate((head, tail)):
            bucket = (part % np.uint64(_BUCKETS)).astype(np.int64)
            out[:, i * _BUCKETS:(i + 1) * _BUCKETS] = np.bincount(
                row * _BUCKETS + bucket, minlength=rows * _BUCKETS).reshape(
                rows, _BUCKETS) / count[:, None]
        word = span_hashes(data, start, end)
        keys = np.unique(mix(word + row.astype(np.uint64)
                             * np.uint64(0x9E3779B97F4A7C15)),
                         return_index=True)[1]
        distinct = np.bincount(row[keys], minlength=rows) / count
        again = np.zeros(len(word), bool)
        again[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
        out[:, 2 * _BUCKETS] = distinct
        out[:, 2 * _BUCKETS + 1] = np.bincount(row[again], minlength=rows) / count
        out[:, 2 * _BUCKETS + 2] = np.sqrt(distinct * np.log1p(count))
    # Half precision is what the stored features keep.
    return out.astype(np.float16)


def _metadata(offsets: np.ndarray, source: list, lang: list) -> np.ndarray:
    """Hashed source and language, and the length."""
    out = np.zeros((len(source), _METADATA), np.float16)
    for i, values in enumerate((source, lang)):
        for row, value in enumerate(values):
            bucket = zlib.crc32((value or "").encode()) % _CATEGORY_BUCKETS
            out[row, i * _CATEGORY_BUCKETS + bucket] = 1.0
    length = np.log1p(np.diff(offsets))
    out[:, -2:] = np.stack([length, length ** 2 / 10], axis=1)
    return out


def _views(batch: pa.RecordBatch) -> Iterator[
        tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, content, metadata)`` of a (text, source, lang) batch."""
    source, lang = batch.column(1).to_pylist(), batch.column(2).to_pylist()
    for first, offsets, data in utf8_slices(batch.column(0)):
        stop = first + len(offsets) - 1
        yield (first, _content(offsets, data),
               _metadata(offsets, source[first:stop], lang[first:stop]))


def _logits(model: LinearModel, view: np.ndarray) -> np.ndarray:
    """Summed row by row, so that no row's answer depends on its neighbours."""
    return np.clip((view * model.weights).sum(axis=1) + model.bias, -12, 12)


@dataclass(frozen=True)
class QualityModel:
    content: LinearModel
    metadata: LinearModel
    combine: LinearModel

    def evidence(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.stack([_logits(self.content, content),
                         _logits(self.metadata, metadata)], axis=1)

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return sigmoid(_logits(self.combine, self.evidence(content, metadata)))


def _described(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.col("source").cast("string"),
                       F.col("lang").cast("string"),
                       F.col("doc_id").cast("bigint"))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, content, metadata in _views(batch):
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(first, len(content)) for c in batch.columns[3:]),
                 pa.array([x.tobytes() for x in content], pa.binary()),
                 pa.array([x.tobytes() for x in metadata], pa.binary())],
                names=["doc_id", "draw", "content", "metadata"])


def _unpacked(column: pa.Array | list, width: int) -> np.ndarray:
    rows = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float16).reshape(
        -1, width).astype(np.float64)


_Sample = tuple[np.ndarray, np.ndarray, np.ndarray]     # content, metadata, good


def _collected(rows: DataFrame) -> _Sample:
    """A bounded sample with its labels, in an order of its own."""
    found = sorted(map(tuple, rows.select(
        "draw", "content", "metadata", "good").collect()))
    return (_unpacked([r[1] for r in found], _CONTENT),
            _unpacked([r[2] for r in found], _METADATA),
            np.array([r[3] for r in found], np.float64))


def _sure_documents(table: DataFrame, labelled: DataFrame, model: QualityModel,
                    sure: float, quota: tuple[float, float]
                    ) -> tuple[_Sample, _Sample]:
    """What each view is sure about: about ``quota`` bad and good documents.

    All documents are scored twice.  The first pass counts the sure ones; the second
    returns an even share of them by their ``draw``, so that nothing is shuffled.
    Documents with a label of their own are left out.
    """
    def answers(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        evidence = model.evidence(_unpacked(batch.column(2), _CONTENT),
                                  _unpacked(batch.column(3), _METADATA))
        for view in (0, 1):
            for good in (0, 1):
                yield view, good, sigmoid(
                    evidence[:, view] * (1 if good else -1)) >= sure

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            view, good, found = zip(*answers(batch))
            yield pa.RecordBatch.from_arrays(
                [pa.array(view), pa.array(good), pa.array([x.sum() for x in found])],
                names=["view", "good", "n"])

    totals = {(r["view"], r["good"]): r["n"] for r in table.mapInArrow(
        count, "view bigint, good bigint, n bigint").groupBy("view", "good").agg(
        F.sum("n").alias("n")).collect()}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # The draws are spread evenly over all 64-bit numbers.
            place = batch.column(1).to_numpy() / 2.0**64 + 0.5
            for view, good, found in answers(batch):
                share = quota[good] / max(totals[view, good], 1)
                rows = batch.take(pa.array(np.flatnonzero(found & (place < share))))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.full(len(rows), good)),
                     pa.array(np.full(len(rows), view))],
                    names=["doc_id", "draw", "content", "metadata", "good", "view"])

    drawn = materialize(table.mapInArrow(
        draw, "doc_id bigint, draw bigint, content binary, metadata binary, "
              "good bigint, view bigint"), "sure-documents")
    taught = drawn.join(F.broadcast(drawn.select("doc_id").join(
        labelled, "doc_id", "left_semi").distinct()), "doc_id", "left_anti")
    return tuple(_collected(taught.where(F.col("view") == view)) for view in (0, 1))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS,
                rounds: int = ROUNDS, sure: float = SURE) -> QualityModel:
    """Co-train on ``labels(doc_id, quality)``, where 1 is good and 0 bad.

    Labels with a NULL are ignored and repeated ids count once.  A fifth of the
    labelled rows, by a hash of the id, is held back for calibration.  Without labels
    every document scores one half.
    """
    labelled = (labels.select(F.col("doc_id").cast("bigint"),
                              F.col("quality").cast("int").alias("good"))
                .where("doc_id IS NOT NULL AND good IN (0, 1)")
                .groupBy("doc_id").agg(F.min("good").alias("good")))
    table = materialize(
        _described(docs).withColumn("draw", F.xxhash64("doc_id", "text"))
        .mapInArrow(_features, "doc_id bigint, draw bigint, content binary, "
                               "metadata binary"), "document-features")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    known = table.join(F.broadcast(chosen), "doc_id")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(5)) == 0
    *train, good = _collected(known.where(~held))
    *test, test_good = _collected(known.where(held))

    def fitted(taught: tuple[_Sample, _Sample] | None) -> QualityModel:
        models = []
        for view in (0, 1):
            x, y = train[view], good
            if taught:      # by the other view
                x = np.concatenate([x, taught[1 - view][view]])
                y = np.concatenate([y, taught[1 - view][2]])
            models.append(fit_logistic(x, y))
        raw = QualityModel(*models, models[0])
        return QualityModel(*models, fit_logistic(raw.evidence(*test), test_good))

    model = fitted(None)
    # Taught rows keep the proportion of the labels.
    share = np.clip(good.mean(), 0.02, 0.98) if len(good) else 0.5
    for _ in range(rounds if len(good) else 0):
        taught = _sure_documents(table, labelled.select("doc_id"), model, sure,
                                 (max_rows * (1 - share), max_rows * share))
        model = fitted(tuple(_in_proportion(t, float(share), max_rows)
                             for t in taught))
    return model


def _in_proportion(taught: _Sample, share: float, most: int) -> _Sample:
    """At most ``most`` rows, of which ``share`` are good."""
    good = taught[2] == 1
    total = min(most, good.sum() / share, (~good).sum() / (1 - share))
    kept = np.sort(np.concatenate([
        np.flatnonzero(good)[:int(total * share)],
        np.flatnonzero(~good)[:int(total * (1 - share))]]))
    return tuple(part[kept] for part in taught)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, quality)`` of every row: the probability of a good document.

    NULL texts count as empty and NULL sources or languages as a value of
    their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(content, metadata)
                     for _, content, metadata in _views(batch)]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3), pa.array(np.concatenate(parts)
                                               .astype(np.float64))],
                    names=["doc_id", "quality"])

    return _described(docs).mapInArrow(run, "doc_id bigint, quality double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5
              ) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, columns as they are.

    Rows are judged one by one where they lie: nothing is shuffled.  Further
    columns of ``docs`` are kept, whatever their names.
    """
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            viewed = pa.RecordBatch.from_arrays(
                [batch.column(columns.index("text")),
                 batch.column(columns.index("source")).cast(pa.string()),
                 batch.column(columns.index("lang")).cast(pa.string())],
                names=["text", "source", "lang"])
            keep = [model.score(content, metadata) >= least
                    for _, content, metadata in _views(viewed)]
            if keep:
                yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(run, docs.schema)
