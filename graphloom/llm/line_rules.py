"""Quality rules for documents, within a text and across a host.

Base rules look at one text: too few words, or too many words inside repeated
eight-word passages.  The cross-document rule finds boilerplate: a line that
stands in many different documents of one host (menus, licences, footers) is
removed, and a document left with too little text of its own is rejected.

Lines are compared by a hash of their lower-cased words.  A host's documents are
counted by distinct text, so copies of one document do not turn its lines into
boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text_bytes import mix, span_hashes, utf8_slices, words
from graphloom.session import materialize

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LINE_SHARE = 0.01       # of a host's distinct documents
LINE_DOCUMENTS = 20     # and at least so many
LEAST_OWN_SHARE = 0.5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_STATS = ("doc_id bigint, host string, content bigint, n_words bigint, "
          "word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, lines array<struct<hash:bigint,words:int>>")


def _row_key(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mix(value + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _repeated_words(row: np.ndarray, word: np.ndarray, rows: int
                    ) -> np.ndarray:
    """Words per row inside word windows that occur twice or more in the row."""
    count = len(word) - WINDOW_WORDS + 1
    if count < 2:
        return np.zeros(rows, np.int64)
    value = np.zeros(count, np.uint64)
    for i in range(WINDOW_WORDS):
        value = value * np.uint64(0x9FB21C651E98DF25) + word[i:i + count]
    inside = np.flatnonzero(row[:count] == row[WINDOW_WORDS - 1:])
    key = _row_key(row[inside], value[inside])
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    repeated = inside[order[np.append(same, False) | np.append(False, same)]]
    cover = np.zeros(len(word) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW_WORDS, -1)
    return np.bincount(row[np.cumsum(cover[:-1]) > 0], minlength=rows)


def _measure(offsets: np.ndarray, data: np.ndarray) -> tuple:
    rows = len(offsets) - 1
    start, end, row = words(offsets, data)
    word = span_hashes(data, start, end)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    word_chars = np.bincount(row, characters[end] - characters[start], rows)
    symbols = np.append(0, np.cumsum(_IS_SYMBOL[data]))
    # Lines: each text is cut at line feeds.
    feeds = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    stop = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    line_of = np.searchsorted(begin, start, "right") - 1
    used, first, size = np.unique(line_of, return_index=True,
                                  return_counts=True)
    line_row = row[first]
    exact = _row_key(line_row, span_hashes(data, begin[used], stop[used]))
    duplicates = np.ones(len(used), bool)
    duplicates[np.unique(exact, return_index=True)[1]] = False
    lowered = span_hashes(_LOWER[data], start, end)
    normal = np.zeros(len(used), np.uint64)
    if len(used):
        place = (np.arange(len(start)) - np.repeat(first, size) + 1)
        normal = mix(np.add.reduceat(mix(lowered + place.astype(np.uint64)),
                                     first))
    return (np.bincount(row, minlength=rows), word_chars.astype(np.int64),
            symbols[offsets[1:]] - symbols[offsets[:-1]],
            np.bincount(line_row[duplicates], minlength=rows),
            _repeated_words(row, word, rows),
            span_hashes(data, offsets[:-1], offsets[1:]),
            line_row, normal, size)


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line = pa.struct([("hash", pa.int64()), ("words", pa.int32())])
    for batch in batches:
        for first, offsets, data in utf8_slices(batch.column(2)):
            rows = len(offsets) - 1
            *counts, content, line_row, normal, size = _measure(offsets, data)
            lines = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(line_row, np.arange(rows + 1))
                         .astype(np.int32)),
                pa.StructArray.from_arrays(
                    [pa.array(normal.view(np.int64)),
                     pa.array(size.astype(np.int32))], fields=list(line)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, rows),
                 batch.column(1).slice(first, rows),
                 pa.array(content.view(np.int64)),
                 *(pa.array(c.astype(np.int64)) for c in counts), lines],
                names=["doc_id", "host", "content", "n_words", "word_chars",
                       "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])


def boilerplate_lines(measured: DataFrame, share: float = LINE_SHARE,
                      documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``(host, hash)`` of lines in too many different texts of a host."""
    sizes = measured.select("host", "content").distinct().groupBy("host").agg(
        F.count(F.lit(1)).alias("texts"))
    lines = (measured.select("host", "content", F.explode("lines").alias("l"))
             .select("host", "content", "l.hash").distinct()
             .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= documents))
    return lines.join(sizes, "host").where(
        F.col("n") > share * F.col("texts")).select("host", "hash")


def judge_documents(docs: DataFrame, share: float = LINE_SHARE,
                    documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Measures and verdict of every row of ``docs(doc_id, text, source)``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one of the text),
    ``n_repeat_words``, ``own_words`` (words left without boilerplate lines),
    ``base_failed`` and ``kept``.  Words end at ASCII white space.  A NULL text
    has no words; documents without a source form a host of their own; rows
    without a ``doc_id`` are left out.  Each row is judged by its own lines, also
    where rows repeat a ``doc_id``.
    """
    measured = materialize(docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(
            F.col("source").cast("string"), F.lit("")).alias("host"), "text")
        .where("doc_id IS NOT NULL").mapInArrow(_run, _STATS)
        .withColumn("row", F.monotonically_increasing_id()), "measured-docs")
    removed = (measured.select("row", "host", F.explode("lines").alias("l"))
               .select("row", "host", "l.hash", "l.words")
               .join(boilerplate_lines(measured, share, documents),
                     ["host", "hash"])
               .groupBy("row").agg(F.sum("words").alias("removed")))
    own = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words")
                 > MOST_REPEATED_PERCENT * F.col("n_words")))
    return measured.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", own.alias("own_words"),
        failed.alias("base_failed"),
        (~failed & (own >= LEAST_OWN_SHARE * F.col("n_words"))).alias("kept"))
