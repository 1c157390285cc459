"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per position of a 64-bit hash: 1 where
over half of the hashes of its word shingles have a 1.  Documents are linked
when their fingerprints differ in at most two bits.

Candidate pairs come from a grid over bit counts.  The fingerprint is cut into
sixteen segments of four bits; the vector of their bit counts moves by at most
one unit per changed bit, so the Manhattan distance of two vectors is a lower
bound of the number of differing bits.  Vectors at distance two or less share
a grid cell that is at most one step away from each, so every fingerprint
enters its own cell and those one step away, and an equality join on cells
finds every pair the bound allows.  The exact distance then decides.

Only distinct fingerprints enter the grid: copies share one row whatever their
number, and components are computed on one representative per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import connected_components
from graphloom.llm.text_bytes import utf8_slices
from graphloom.session import materialize, measured_broadcasts

HASH_SEED = 42
SEGMENTS = 16
_BYTE_LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its ``counts`` hashes.

    Bits are summed in byte-wide lanes of 64-bit words, in blocks of at most
    255 hashes so no lane overflows; the block sums are then added up.
    """
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled) == 0:
        return out
    sizes = counts[filled]
    first = np.cumsum(sizes) - sizes
    blocks = -(-sizes // 255)
    first_block = np.cumsum(blocks) - blocks
    step = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    begin = np.repeat(first, blocks) + step * 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES,
                                begin).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(lanes, first_block, axis=0, dtype=np.int64)
        for byte in range(8):
            over = 2 * totals[:, byte] > sizes
            out[filled] |= over.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    tokens = text.lower().split()           # ASCII letters and white space
    if not tokens:
        return []
    digest = xxhash.xxh64_intdigest
    if len(tokens) <= size:
        return [digest(b" ".join(tokens), HASH_SEED)]
    runs = zip(*(tokens[i:] for i in range(size)))
    return [digest(shingle, HASH_SEED) for shingle in map(b" ".join, runs)]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed long.

    Texts are lower-cased in A-Z and split at ASCII white space.  A text of
    fewer than ``shingle_words`` words is one shingle; a text without words,
    or NULL, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, offsets, data in utf8_slices(batch.column(1)):
                raw = data.tobytes()
                hashes = [_shingle_hashes(raw[lo:hi], shingle_words)
                          for lo, hi in zip(offsets[:-1], offsets[1:])]
                counts = np.array([len(h) for h in hashes], np.int64)
                flat = np.fromiter((x for h in hashes for x in h), np.uint64,
                                   int(counts.sum()))
                parts.append(_majority_bits(flat, counts))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(parts)
                                               .view(np.int64))],
                    names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def _bit_counts(fingerprint: Column) -> Column:
    """Bit counts of the sixteen 4-bit segments, packed like the segments."""
    lowest = F.lit(0x1111111111111111)
    out = fingerprint.bitwiseAND(lowest)
    for shift in (1, 2, 3):
        out = out + F.shiftrightunsigned(fingerprint, shift).bitwiseAND(lowest)
    return out


def _cells(counts: Column) -> Column:
    """The vector itself and every vector one step away from it."""
    cells = [counts]
    for segment in range(SEGMENTS):
        here = F.shiftrightunsigned(counts, 4 * segment).bitwiseAND(F.lit(15))
        step = 1 << (4 * segment)
        cells.append(F.when(here < 4, counts + F.lit(step)))
        cells.append(F.when(here > 0, counts - F.lit(step)))
    return F.array_compact(F.array(*cells))


def near_pairs(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints that differ in 1 to ``max_bits`` bits.

    ``distinct`` holds each ``fingerprint`` once.  ``max_bits`` is 1 or 2: two
    vectors further apart need not share a cell one step away from both.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    counts = _bit_counts(F.col("fingerprint"))
    grid = distinct.select("fingerprint", counts.alias("counts")).select(
        "fingerprint", "counts", F.explode(_cells(F.col("counts")))
        .alias("cell"))
    left, right = grid.alias("l"), grid.alias("r")
    distance = F.bit_count(F.col("l.fingerprint").bitwiseXOR(
        F.col("r.fingerprint")))
    # Equal vectors meet in all their cells; their own cell is enough.
    once = ((F.col("l.counts") != F.col("r.counts"))
            | (F.col("l.cell") == F.col("l.counts")))
    # Never broadcast: Spark's estimate leaves out that each row enters many cells.
    return (left.join(right.hint("merge"), F.col("l.cell") == F.col("r.cell"))
            .where((F.col("l.fingerprint") < F.col("r.fingerprint"))
                   & once & (distance <= max_bits))
            .select(F.col("l.fingerprint").alias("a"),
                    F.col("r.fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id, links)`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links,
    including the document's own; ``links`` counts the other fingerprints
    within ``max_bits`` of the document's.  Rows that repeat a ``doc_id`` are
    returned as often as they occur; rows without one are left out.  Other
    columns of ``docs`` play no part, whatever their names.
    """
    with measured_broadcasts(docs.sparkSession):
        prints = materialize(fingerprints(docs.where("doc_id IS NOT NULL"),
                                          shingle_words), "fingerprints")
        labels = materialize(_classes(prints, max_bits), "fingerprint-labels")
    # A hint, as the join runs later: many copies of one text are split between
    # tasks, and the labels, one per fingerprint, never pass the Spark driver.
    return prints.join(labels.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "links")


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, component_id, links)`` of every distinct fingerprint."""
    classes = materialize(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least")), "fingerprint-classes")
    pairs = materialize(near_pairs(classes.select("fingerprint"), max_bits),
                        "fingerprint-pairs")
    # Fingerprints with a neighbour are few; everything else is alone.
    least_a = classes.select(F.col("fingerprint").alias("a"),
                             F.col("least").alias("least_a"))
    least_b = classes.select(F.col("fingerprint").alias("b"),
                             F.col("least").alias("least_b"))
    links = materialize(pairs.join(least_a, "a").join(least_b, "b"), "links")
    components = connected_components(links.select(
        F.col("least_a").alias("a"), F.col("least_b").alias("b")))
    degree = (links.select(F.explode(F.array("least_a", "least_b"))
                           .alias("least")).groupBy("least")
              .agg(F.count(F.lit(1)).alias("links")))
    found = (classes.join(components.withColumnRenamed("node", "least"),
                          "least").join(degree, "least")
             .select("fingerprint", "component", "links"))
    return (classes.join(found, "fingerprint", "left")
            .select("fingerprint",
                    F.coalesce("component", "least").alias("component_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def fingerprint_hex(fingerprint: Column) -> Column:
    """Sixteen lower-case hex digits of a signed 64-bit fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
