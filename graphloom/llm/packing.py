"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are placed in bulk rounds, longest first.  A round takes all pieces
of one length and all open sequences ordered by their gap, matches the pieces
to the successor gap (the smallest one that holds them), ranks pieces that
compete for the same gap, updates the gaps and repeats until every piece of the
length has a place.  New sequences are opened only when no gap fits.

Lengths and gaps are whole numbers up to the capacity, so a round needs only
how many pieces and gaps of each size there are: the sweep over gaps works on
counts, whatever the size of the corpus.  Its outcome is a short list of moves
("pieces ranked 0 to 999 of this length go two to a sequence, from sequence 40
on"), and Spark applies the moves to the pieces by their rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.tokens import encoder
from graphloom.session import materialize

CAPACITY = 1024
END_OF_TEXT = 2
_SALTS = 64

_PIECES = ("doc_id bigint, piece int, start bigint, length bigint, "
           "ids_crc32 bigint")


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Cut ``total`` tokens: full pieces, with the remainder in front."""
    rest = total % capacity
    return ([rest] if rest else []) + [capacity] * (total // capacity)


def tokenised_pieces(docs: DataFrame, rank_file: bytes,
                     capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                     with_ids: bool = False) -> DataFrame:
    """One row per piece of every document's token ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` (the checksum of the
    ids as little-endian 32-bit numbers) and, if asked for, the ``ids``
    themselves.  ``end_id`` closes every document; a NULL or empty text is that
    single id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(),
                                 batch.column(1)):
                ids = encode(text.as_py() or "") + end
                start = 0
                for n, size in enumerate(piece_lengths(len(ids) // 4,
                                                       capacity)):
                    part = ids[4 * start:4 * (start + size)]
                    rows.append((doc, n, start, size, zlib.crc32(part),
                                 part if with_ids else None))
                    start += size
            columns = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, _PIECES + (", ids binary" if with_ids else ""))


@dataclass(frozen=True)
class Move:
    """Pieces of one length, by rank, and the places they go to."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_moves(counts: dict[int, int], capacity: int = CAPACITY
               ) -> list[Move]:
    """Best-fit-decreasing placement of ``counts[length]`` pieces in bulk."""
    gaps: dict[int, list[tuple[int, int]]] = {}    # gap -> (sequence, how many)
    moves: list[Move] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            left = total - rank
            gap = next((g for g in range(length, capacity) if gaps.get(g)),
                       capacity)
            fit = gap // length
            if gap == capacity:
                first, many = sequences, math.ceil(left / fit)
                sequences += many
            else:
                first, many = gaps[gap].pop()
            full = min(many, left // fit)
            here = [(first, full, fit)] if full else []
            if full < many and left > full * fit:
                here.append((first + full, 1, left - full * fit))
            used = 0
            for sequence, how_many, each in here:
                placed = how_many * each
                moves.append(Move(length, rank, rank + placed, sequence, each,
                                  capacity - gap))
                gaps.setdefault(gap - each * length, []).append(
                    (sequence, how_many))
                rank += placed
                used += how_many
            if used < many:
                gaps[gap].append((first + used, many - used))
    return moves


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    further columns are kept.  Places within a sequence are gapless from 0 and
    sequences are numbered from 0.  Equal lengths take places in the order of a
    hash of ``(doc_id, piece)``, so the result does not depend on partitions.
    An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SALTS)))
    # At most capacity x salts rows, whatever the size of the corpus.
    groups = sorted((r["length"], r["_salt"], r["count"]) for r in
                    salted.groupBy("length", "_salt").count().collect())
    counts: dict[int, int] = {}
    before = []
    for length, salt, count in groups:
        before.append((length, salt, counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + count
    moves = spark.createDataFrame(
        [astuple(m) for m in plan_moves(counts, capacity)],
        "length bigint, _first bigint, _end bigint, _sequence bigint, "
        "_each bigint, _offset bigint")
    offsets = spark.createDataFrame(
        before, "length bigint, _salt bigint, _before bigint")
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("_row", F.row_number().over(within)).join(
        F.broadcast(offsets), ["length", "_salt"]).withColumn(
        "_rank", F.col("_row") - 1 + F.col("_before"))
    step = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(moves), "length")
            .where("_rank >= _first AND _rank < _end")
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(step / F.col("_each")))
                    .cast("bigint").alias("sequence_id"),
                    (F.col("_offset") + step % F.col("_each")
                     * F.col("length")).cast("bigint").alias("offset")))


def pack_documents(docs: DataFrame, rank_file: bytes,
                   capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise and pack all ``docs``; one row per piece with its place."""
    return pack(materialize(
        tokenised_pieces(docs, rank_file, capacity, end_id, with_ids),
        "token-pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed ids of each sequence, in place.

    ``packed`` comes from :func:`pack_documents` with ``with_ids``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (a, p) -> a || p.ids)")
        .alias("ids"))
