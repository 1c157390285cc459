"""Removal of long byte strings that an earlier document already has.

A byte is removed when some string of ``width`` bytes that covers it also
starts in a document with a smaller id.  All positions where such a string
could start ("windows") are judged against all documents.

Windows are dealt out by content.  Each has an anchor: the smallest hash among
the sixteen-byte strings inside it.  Equal windows have equal anchors, so one
index shard per group of anchors sees every copy of the windows it holds, and
consecutive windows with one anchor (a run, about eighteen windows in prose)
travel as a single row.  That happens in two passes:

1. Runs whose whole content occurs in an earlier document are settled at once;
   this covers the inside of every repeated passage.
2. What is left are runs that share an anchor but differ somewhere: the borders
   of repeated passages.  Their text goes to the shard of the anchor, which
   indexes all windows of it in content order, keeps equal windows as one run
   of the index with the smallest document id as its sample, and marks each
   window whose sample is smaller than its own document.

The first pass packs the runs of a block into one row per shard, which takes about
half the disk of a row per run.  The second joins the borders to the documents in a
few portions, so that only a part of the texts is on disk for the shuffle at once.
The documents are read once more at the end to cut the removed bytes out.

Two things keep popular content from piling up in one shard.  Copies are first
settled where they are read: of equal runs in one block of input only the one
with the smallest document id travels on, so a shard gets at most one row per
block for each content.  And an anchor with very many different runs around it
(the border of a passage that countless documents quote) is not used as a key:
its windows travel one by one, each under its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphloom.llm.text_bytes import eight_bytes, mix, utf8_slices
from graphloom.session import materialize, shuffle_partitions

ANCHOR_BYTES = 16
_FACTORS = [np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
    0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]

_RUNS = ("anchor bigint, content bigint, doc_id bigint, start int, windows int, "
         "repeated boolean")
BLOCK_RUNS = 1 << 20    # runs that are compared before they are shuffled
# Runs as they are shuffled: anchor, content, step from the last doc_id, start, windows.
_PACKED = [np.dtype(t) for t in ("u4", "u8", "i8", "i4", "i4")]
PORTIONS = 4            # shares of the documents whose borders are cut out in turn
_SAMPLE = 1 / 32        # share of the documents searched for crowded anchors
_NO_ANCHORS = np.zeros(0, np.uint64)


def _anchors(eights: np.ndarray, width: int) -> np.ndarray:
    """Smallest hash of the sixteen-byte strings in the window at each byte."""
    second = np.zeros_like(eights)
    second[:-8] = eights[8:]
    least = mix(eights * _FACTORS[0] + (second ^ (second >> np.uint64(31)))
                * _FACTORS[1])
    reach, span = 1, width - ANCHOR_BYTES + 1
    while reach < span:
        step = min(reach, span - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _window_hashes(eights: np.ndarray, width: int) -> np.ndarray:
    """A hash of all ``width`` bytes that start at each position."""
    total = np.zeros_like(eights)
    places = [*range(0, width - 8, 8), width - 8]
    for i, at in enumerate(places):
        part = np.zeros_like(eights)
        part[:len(eights) - at] = eights[at:]
        total = (total ^ (total >> np.uint64(29))) * _FACTORS[i % 5] + part
    return mix(total)


def _runs(offsets: np.ndarray, data: np.ndarray, width: int,
          crowded: np.ndarray):
    """``(row, start, windows, anchor, content)`` of each run of windows.

    Windows of a ``crowded`` anchor are runs of their own, with their content
    in place of the anchor.
    """
    eights = eight_bytes(data)
    anchor = _anchors(eights, width)
    hashes = _window_hashes(eights, width)
    # The last windows of a row would reach into the next one.
    sizes = np.diff(offsets)
    whole = np.zeros(len(data) + 1, np.int32)
    long = sizes >= width
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - width + 1, -1)
    whole = np.cumsum(whole[:-1]) > 0
    border = np.ones(len(data), bool)
    border[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    border[offsets[:-1][sizes > 0]] = True
    begin = np.flatnonzero(border)
    single = np.isin(anchor[begin], crowded)
    if single.any():
        border |= np.repeat(single, np.diff(np.append(begin, len(data))))
        begin = np.flatnonzero(border)
    stop = np.append(begin[1:], len(data))
    begin, stop = begin[whole[begin]], stop[whole[begin]]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hashes, out=total[1:])
    content = mix(hashes[begin] * _FACTORS[2] + hashes[stop - 1] * _FACTORS[3]
                  + (total[stop] - total[begin]) * _FACTORS[4]
                  + (stop - begin).astype(np.uint64))
    row = np.searchsorted(offsets, begin, "right") - 1
    key = anchor[begin]
    if single.any():
        key = np.where(np.isin(key, crowded), content, key)
    return (row, (begin - offsets[row]).astype(np.int32),
            (stop - begin).astype(np.int32), key, content)


def _joined(doc: np.ndarray, start: np.ndarray, windows: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same positions with neighbouring runs of a document made one."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + windows[:-1])
    first = np.flatnonzero(fresh)
    if len(first):
        windows = np.add.reduceat(windows, first, dtype=np.int32)
    return doc[first], start[first], windows


def _settle_block(parts: list[tuple]) -> pa.RecordBatch:
    """Settle the runs that a smaller document of the same block has too."""
    anchor, content, doc, start, windows = (
        np.concatenate(column) for column in zip(*parts))
    order = np.argsort(content)
    fresh = np.append(True, content[order[1:]] != content[order[:-1]])
    repeated = np.zeros(len(doc), bool)
    repeated[order] = doc[order] > _least_per_group(order, fresh, doc)
    left = ~repeated
    done = _joined(doc[repeated], start[repeated], windows[repeated])
    # Settled rows need no shard; their document spreads them.
    columns = [(anchor[left].view(np.int64), done[0]),
               (content[left].view(np.int64), np.zeros(len(done[0]), np.int64)),
               *zip((doc[left], start[left], windows[left]), done),
               (np.zeros(left.sum(), bool), np.ones(len(done[0]), bool))]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(pair)) for pair in columns],
        names=["anchor", "content", "doc_id", "start", "windows", "repeated"])


def _read_runs(width: int, crowded: np.ndarray = _NO_ANCHORS,
               block_runs: int = BLOCK_RUNS):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in utf8_slices(batch.column(1)):
                if len(data) < width:
                    continue
                row, start, windows, anchor, content = _runs(
                    offsets, data, width, crowded)
                if not len(row):
                    continue
                parts.append((anchor, content, ids[first + row], start,
                              windows))
                held += len(row)
                if held >= block_runs:
                    yield _settle_block(parts)
                    parts, held = [], 0
        if parts:
            yield _settle_block(parts)
    return run


def _pack(columns: list[np.ndarray]) -> bytes:
    """The columns' bytes by weight, so that equal high bytes compress well."""
    return b"".join(
        np.ascontiguousarray(column.astype(dtype).view(np.uint8)
                             .reshape(-1, dtype.itemsize).T)
        for column, dtype in zip(columns, _PACKED))


def _unpack(data: np.ndarray) -> list[np.ndarray]:
    count = len(data) // sum(dtype.itemsize for dtype in _PACKED)
    columns, at = [], 0
    for dtype in _PACKED:
        stop = at + count * dtype.itemsize
        columns.append(np.ascontiguousarray(
            data[at:stop].reshape(dtype.itemsize, count).T).view(dtype).ravel())
        at = stop
    columns[2] = np.cumsum(columns[2])
    return columns


def _deal_runs(read, shards: int):
    """Pack the runs that ``read`` yields into one row per block and shard.

    Within its shard an anchor is told by 32 bits.  Two anchors that share them
    only have more borders looked at in the second pass.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            anchor, content, doc, start, windows = (
                batch.column(i).to_numpy() for i in range(5))
            repeated = batch.column(5).to_numpy(zero_copy_only=False)
            spread = mix(anchor.view(np.uint64))
            shard = (spread >> np.uint64(32)).astype(np.int64) % shards
            key = np.where(repeated, 0, spread & np.uint64(0xFFFFFFFF))
            group = 2 * shard + repeated
            order = np.lexsort((start, doc, group))
            parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard[p[0]] for p in parts], pa.int32()),
                 pa.array([bool(repeated[p[0]]) for p in parts]),
                 pa.array([_pack([key[p], content[p].view(np.uint64),
                                  np.diff(doc[p], prepend=0), start[p], windows[p]])
                           for p in parts], pa.binary())],
                names=["shard", "repeated", "runs"])
    return run


def _crowded_anchors(texts: DataFrame, width: int, shards: int) -> np.ndarray:
    """Anchors whose different runs would fill a good part of a shard.

    Judged on a sample of the documents.  The answer decides only how windows
    are dealt out, never which of them count as repeats.  There are at most
    ``4 * shards``: each has at least that share of the sampled runs.
    """
    runs = Observation()
    most = (texts.sample(_SAMPLE, seed=1).mapInArrow(_read_runs(width), _RUNS)
            .where("NOT repeated").select("anchor", "content").distinct()
            .groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
            .observe(runs, F.sum("n").alias("total"))
            .where("n >= 8").orderBy(F.desc("n")).limit(4 * shards).collect())
    return np.array([row["anchor"] for row in most
                     if row["n"] * 4 * shards >= runs.get["total"]],
                    np.int64).view(np.uint64)


def _least_per_group(order: np.ndarray, fresh: np.ndarray,
                     doc: np.ndarray) -> np.ndarray:
    """For each sorted row, the smallest document of its group."""
    return np.minimum.reduceat(doc[order], np.flatnonzero(fresh))[
        np.cumsum(fresh) - 1]


def _settle_runs(batches: Iterator[pa.RecordBatch]
                 ) -> Iterator[pa.RecordBatch]:
    """First pass over a shard: whole runs seen earlier, and open borders.

    ``open`` rows are those of the smallest document that has their content,
    where other documents have the anchor in other contents.  Each of its
    occurrences is open if an even smaller document has the anchor, as that
    document may have some of the windows; otherwise one stands for all.  Rows
    that were settled before the shuffle pass through.
    """
    parts = []
    for batch in batches:
        done = []
        for repeated, runs in zip(batch.column(1), batch.column(2)):
            (done if repeated.as_py() else parts).append(
                _unpack(np.frombuffer(runs.as_buffer(), np.uint8)))
        if done:
            _, _, *place = (np.concatenate(column) for column in zip(*done))
            count = len(place[0])
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, place), pa.array(np.zeros(count, np.int64)),
                 pa.array(np.zeros(count, bool))],
                names=["doc_id", "start", "windows", "anchor", "open"])
    if not parts:
        return
    anchor, content, doc, start, windows = (
        np.concatenate(column) for column in zip(*parts))
    parts.clear()
    order = np.lexsort((start, doc, content, anchor))
    a, c = anchor[order], content[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_content = new_anchor | np.append(True, c[1:] != c[:-1])
    repeated = doc[order] > _least_per_group(order, new_content, doc)
    contents = np.add.reduceat(new_content.astype(np.int64),
                               np.flatnonzero(new_anchor))
    # Rows that repeat a document have the same runs again.
    new_place = new_content | np.append(True, start[order][1:]
                                        != start[order][:-1])
    later = doc[order] > _least_per_group(order, new_anchor, doc)
    is_open = (~repeated & (new_content | (new_place & later))
               & (contents[np.cumsum(new_anchor) - 1] > 1))
    # Contents that differ within one document only need no second look.
    several = np.logical_or.reduceat(later, np.flatnonzero(new_anchor))
    is_open &= several[np.cumsum(new_anchor) - 1]
    keep = order[repeated | is_open]
    if len(keep):
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[keep]), pa.array(start[keep]),
             pa.array(windows[keep]), pa.array(anchor[keep].astype(np.int64)),
             pa.array(is_open[repeated | is_open])],
            names=["doc_id", "start", "windows", "anchor", "open"])


def _border_texts(width: int):
    """Cut the text of each open run out of its document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, texts, runs = batch.columns
            runs = runs.combine_chunks() if isinstance(
                runs, pa.ChunkedArray) else runs
            for row in range(batch.num_rows):
                text = texts[row].as_buffer()
                view = memoryview(text)
                spans = runs[row].values
                start = spans.field("start").to_numpy()
                windows = spans.field("windows").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [spans.field("anchor"),
                     pa.array(np.full(len(start), doc[row].as_py())),
                     spans.field("start"),
                     pa.array([bytes(view[s:s + n + width - 1])
                               for s, n in zip(start.tolist(),
                                               windows.tolist())],
                              pa.binary())],
                    names=["anchor", "doc_id", "start", "piece"])
    return run


def _settle_windows(width: int):
    """Second pass over a shard: windows of open runs seen in an earlier one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            anchor, doc = (batch.column(i).to_numpy() for i in (0, 1))
            start = batch.column(2).to_numpy()
            pieces = batch.column(3).cast(pa.large_binary())
            sizes = np.diff(np.frombuffer(pieces.buffers()[1], np.int64)[
                pieces.offset:pieces.offset + len(pieces) + 1])
            data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
            ends = np.cumsum(sizes)
            count = sizes - width + 1
            row = np.repeat(np.arange(len(sizes)), count)
            within = np.arange(count.sum()) - np.repeat(
                np.cumsum(count) - count, count)
            at = (ends - sizes)[row] + within
            hashes = _window_hashes(eight_bytes(data), width)[at]
            parts.append((mix(hashes ^ anchor.view(np.uint64)[row]), doc[row],
                          start[row] + within.astype(np.int32)))
        if not parts:
            return
        key, doc, start = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(key)
        sorted_key = key[order]
        fresh = np.append(True, sorted_key[1:] != sorted_key[:-1])
        found = order[doc[order] > _least_per_group(order, fresh, doc)]
        if not len(found):
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in _joined(
                doc[found], start[found], np.ones(len(found), np.int32))],
            names=["doc_id", "start", "windows"])
    return run


def repeated_windows(docs: DataFrame, width: int = 50) -> DataFrame:
    """``(doc_id, start, windows)``: byte positions where repeats start.

    ``windows`` consecutive positions from ``start`` on each begin a string of
    ``width`` bytes that also starts in a document with a smaller id.
    """
    if width < ANCHOR_BYTES + 8:
        raise ValueError(f"width must be at least {ANCHOR_BYTES + 8}")
    shards = shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        f"doc_id IS NOT NULL AND octet_length(text) >= {width}")
    read = _read_runs(width, _crowded_anchors(texts, width, shards))
    settled = materialize(
        texts.mapInArrow(_deal_runs(read, shards),
                         "shard int, repeated boolean, runs binary")
        .repartitionById(shards, "shard")
        .mapInArrow(_settle_runs, "doc_id bigint, start int, windows int, "
                                  "anchor bigint, open boolean"),
        "repeated-runs")
    pieces = [materialize(_borders(texts, settled, width, portion), "border-texts")
              for portion in range(PORTIONS)]
    open_windows = (
        reduce(DataFrame.unionByName, pieces).repartition(shards, "anchor")
        .mapInArrow(_settle_windows(width),
                    "doc_id bigint, start int, windows int"))
    return settled.where("NOT open").select(
        "doc_id", "start", "windows").unionByName(
        materialize(open_windows, "repeated-borders"))


def _borders(texts: DataFrame, settled: DataFrame, width: int, portion: int
             ) -> DataFrame:
    """The text of every open run, for one portion of the documents."""
    mine = F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS)) == portion
    runs = settled.where("open").where(mine).groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "windows", "anchor")).alias("runs"))
    return texts.where(mine).join(runs, "doc_id").select(
        "doc_id", "text", "runs").mapInArrow(
        _border_texts(width),
        "anchor bigint, doc_id bigint, start int, piece binary")


def _spans(runs: pa.Scalar, width: int) -> list[tuple[int, int]]:
    """Maximal removed byte spans of one document."""
    if not runs.is_valid:
        return []
    start = runs.values.field("start").to_numpy()
    windows = runs.values.field("windows").to_numpy()
    order = np.argsort(start, kind="stable")
    start = start[order]
    stop = np.maximum.accumulate(start + windows[order] + width - 1)
    fresh = np.append(True, start[1:] > stop[:-1])
    return list(zip(start[fresh].tolist(),
                    stop[np.append(fresh[1:], True)].tolist()))


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[lo:hi] for lo, hi in zip(edges[::2], edges[1::2]))


def _cut(width: int):
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, runs in zip(batch.column(1), batch.column(2)):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                spans = _spans(runs, width)
                sizes.append(len(text))
                removed.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(_without(text, spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(span)),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])
    return run


def _grouped_runs(docs: DataFrame, width: int) -> DataFrame:
    return repeated_windows(docs, width).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("_runs"))


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut every repeated string of ``width`` bytes or more out of the texts.

    Returns ``(doc_id, n_bytes, removed, kept)`` for every row: the text's
    length in UTF-8 bytes, the maximal removed spans ``(start, stop)`` in byte
    positions, and the remaining bytes, concatenated.  Of several documents
    with the same string the one with the smallest id keeps it.  Strings are
    judged on the input, not on what is left of it, and never run across two
    documents.  A repeat inside a single document stays.  NULL texts count as
    empty; rows with a NULL ``doc_id`` are left out; rows that repeat a
    ``doc_id`` count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL")
    return texts.join(_grouped_runs(docs, width), "doc_id", "left").select(
        "doc_id", "text", "_runs").mapInArrow(
        _cut(width), "doc_id bigint, n_bytes bigint, "
        "removed array<struct<start:int,stop:int>>, kept binary")


def cut_summary(cut: DataFrame) -> DataFrame:
    """Counts and a digest of what :func:`remove_repeats` kept, per document."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"),
                          lambda total, s: total + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def _whole_characters(text: bytes, spans: list[tuple[int, int]]
                      ) -> list[tuple[int, int]]:
    """Narrow the spans so that no character is split."""
    out = []
    for start, stop in spans:
        while start < stop and text[start] & 0xC0 == 0x80:
            start += 1
        while stop > start and stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop -= 1
        out.append((start, stop))
    return out


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` with the repeated strings cut out of their texts.

    All columns are kept; ``n_chars``, if there is one, is counted anew where
    the text changed.  A character that is only partly inside a repeat stays.
    Documents that the cut leaves with nothing but white space are dropped; all
    others stay, rows without a ``doc_id`` among them.
    """
    columns = docs.columns
    runs = _grouped_runs(docs, width).withColumnRenamed("doc_id", "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            texts = batch.column(columns.index("text")).to_pylist()
            counts = (batch.column(columns.index("n_chars")).to_pylist()
                      if "n_chars" in columns else None)
            for row, found in enumerate(batch.column(len(columns))):
                if not found.is_valid:
                    continue
                text = texts[row].encode()
                left = _without(text, _whole_characters(
                    text, _spans(found, width))).decode()
                texts[row] = left
                keep[row] = bool(left.strip())
                if counts:
                    counts[row] = len(left)
            changed = {"text": texts} | ({"n_chars": counts} if counts else {})
            yield pa.RecordBatch.from_arrays(
                [pa.array(changed[c], batch.schema.field(i).type)
                 if c in changed else batch.column(i)
                 for i, c in enumerate(columns)], names=columns
            ).filter(pa.array(keep))

    joined = docs.join(runs, docs["doc_id"] == runs["_id"], "left")
    return joined.select(*[docs[c] for c in columns], runs["_runs"]).mapInArrow(
        run, docs.schema)
