"""Documents that contain items of a benchmark.

An item counts as contained when at least a given share of its distinct word
shingles occurs in a document, however long the document is.

Candidates come from MinHash sketches of the items.  If a document holds at
least ``threshold`` of an item's ``n`` shingles, it misses at most
``n - ceil(threshold * n)`` of them, so it holds at least one of the item's
``n - ceil(threshold * n) + 1`` smallest hashes.  Those hashes are the item's
sketch; looking up every shingle of a document in the sketches finds all
contained items.  Items are partitioned by size: a document with few shingles
skips the partitions whose items could not fit into it.  Candidates are then
verified on the shingles themselves.

Documents are read in one pass and never shuffled.  The benchmark is the query
set: it is taken in blocks of bounded size, and each block visits all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text_bytes import span_hashes, utf8_slices, words

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_CHARS = 16_000_000


def _shingle_set(tokens: list[bytes], size: int) -> set[bytes]:
    return {b" ".join(tokens[i:i + size])
            for i in range(len(tokens) - size + 1)}


def _hashes(offsets: np.ndarray, data: np.ndarray, size: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle of ``size`` words in a slice of texts.

    A shingle's hash combines those of its words, so the white space between
    them does not matter.
    """
    start, end, row = words(offsets, data)
    if len(start) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    each = span_hashes(data, start, end)
    count = len(each) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9FB21C651E98DF25) + each[i:i + count]
    inside = row[:count] == row[size - 1:]
    return total[inside], row[:count][inside]


class ItemIndex:
    """Sketches and shingles of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], threshold: float,
                 shingle_words: int):
        self.threshold = threshold
        self.shingles: list[set[bytes]] = []
        self.ids: list[int] = []
        # Shingle length -> size partition -> sketch hash -> items.
        sketches: dict = defaultdict(lambda: defaultdict(
            lambda: defaultdict(set)))
        for item, text in items:
            raw = text.encode()
            tokens = raw.split()
            if not tokens:
                continue
            size = min(shingle_words, len(tokens))
            shingles = _shingle_set(tokens, size)
            offsets = np.array([0, len(raw)])
            hashes = np.unique(_hashes(
                offsets, np.frombuffer(raw, np.uint8), size)[0])
            need = math.ceil(threshold * len(shingles) - 1e-9)
            position = len(self.ids)
            for value in hashes[:len(hashes) - need + 1].tolist():
                sketches[size][need.bit_length()][value].add(position)
            self.ids.append(item)
            self.shingles.append(shingles)
        self.partitions = [
            (size, 1 << (partition - 1),
             np.array(sorted(table), np.uint64), dict(table))
            for size, tables in sketches.items()
            for partition, table in sorted(tables.items())]

    def matches(self, offsets: np.ndarray, data: np.ndarray
                ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item_id, shared, of)`` for each contained item."""
        candidates = defaultdict(set)
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size, least, keys, table in self.partitions:
            if size not in found:
                found[size] = _hashes(offsets, data, size)
            hashes, row = found[size]
            if not len(hashes):
                continue
            large = np.bincount(row, minlength=len(offsets) - 1) >= least
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            for i in np.flatnonzero((keys[at] == hashes) & large[row]):
                candidates[int(row[i])] |= table[int(hashes[i])]
        for row, items in candidates.items():
            tokens = data[offsets[row]:offsets[row + 1]].tobytes().split()
            shingles: dict[int, set[bytes]] = {}
            for position in sorted(items):
                wanted = self.shingles[position]
                size = next(iter(wanted)).count(b" ") + 1
                if size not in shingles:
                    shingles[size] = _shingle_set(tokens, size)
                shared = len(wanted & shingles[size])
                if shared >= self.threshold * len(wanted) - 1e-9:
                    yield row, self.ids[position], shared, len(wanted)


def _blocks(benchmark: DataFrame, threshold: float, shingle_words: int,
            block_chars: int) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("bigint"),
                             F.lower("text").alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"),
                                  F.lit(blocks)) == block)
        yield ItemIndex([tuple(r) for r in part.collect()], threshold,
                        shingle_words)


def _lowered(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"),
                       F.lower("text").alias("text"))


def contained_items(docs: DataFrame, benchmark: DataFrame,
                    threshold: float = THRESHOLD,
                    shingle_words: int = SHINGLE_WORDS,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, item_id, shared, of)`` for each item a document contains.

    ``shared`` of the item's ``of`` distinct shingles occur in the document.
    Texts are lower-cased and split at ASCII white space.  An item of fewer
    than ``shingle_words`` words is a single shingle of all its words; items
    and documents without words match nothing, nor do NULL texts or ids.
    Items that share an id are matched one by one.
    """
    def search(index: ItemIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[first + row], item, shared, of)
                        for first, offsets, data in utf8_slices(batch.column(1))
                        for row, item, shared, of in index.matches(offsets,
                                                                   data)]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    names=["doc_id", "item_id", "shared", "of"])
        return run

    schema = "doc_id bigint, item_id bigint, shared bigint, of bigint"
    texts = _lowered(docs).where("doc_id IS NOT NULL")
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, threshold, shingle_words, block_chars):
        out = out.unionByName(texts.mapInArrow(search(index), schema))
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame,
                         threshold: float = THRESHOLD,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents that contain an item of ``benchmark``.

    All columns are kept as they are; documents without an id stay.
    """
    hits = contained_items(docs, benchmark, threshold, shingle_words).select(
        "doc_id").distinct()
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"]),
                     "left_anti")
