"""Vectorised access to the UTF-8 bytes of a text column.

Arrow hands a string column to Python as one byte buffer plus row offsets.
The helpers here cut that buffer into slices of bounded size, always at row
borders, so NumPy works on whole slices instead of one Python string per row.
Memory per task is proportional to the slice limit, or to the longest single
text where one exceeds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)

# ASCII white space: the space and the control characters tab to return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def utf8_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, offsets, data)``; NULL texts count as empty.

    ``offsets`` has one entry more than the slice has rows and starts at 0;
    row ``i`` of the slice is ``data[offsets[i]:offsets[i + 1]]``.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(data_buffer, np.uint8) if data_buffer
            else np.zeros(0, np.uint8))
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield (row, offsets[row:stop + 1] - offsets[row],
               data[offsets[row]:offsets[stop]])
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches the high bits."""
    values = (values ^ (values >> np.uint64(32))) * _ODD_1
    values = (values ^ (values >> np.uint64(29))) * _ODD_2
    return values ^ (values >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one 64-bit value.

    Positions near the end are padded with zero bytes.
    """
    x = np.zeros(len(data) + 8, np.uint64)
    x[:len(data)] = data
    x = x[:-1] | (x[1:] << np.uint64(8))
    x = x[:-2] | (x[2:] << np.uint64(16))
    x = x[:-4] | (x[4:] << np.uint64(32))
    return x[:len(data)]


def words(offsets: np.ndarray, data: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, row)`` of every run of bytes that are no white space."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = ~_IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)       # a row begins here
    fresh[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | fresh[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | fresh[1:-1]
    start = np.flatnonzero(starts)
    return (start, np.flatnonzero(ends) + 1,
            np.searchsorted(offsets, start, "right") - 1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_power_cache: dict[str, np.ndarray] = {}


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray
                ) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes.

    Spans may overlap.  One prefix sum of ``byte * base**position`` serves
    all of them; multiplying by the inverse power makes the value independent
    of where the span lies.
    """
    size = len(data) + 1
    if len(_power_cache.get("up", ())) < size:
        _power_cache["up"] = _powers(_BASE, size)
        _power_cache["down"] = _powers(_BASE_INVERSE, size)
    prefix = np.zeros(size, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1))
              * _power_cache["up"][:size - 1], out=prefix[1:])
    value = (prefix[end] - prefix[start]) * _power_cache["down"][start]
    return mix(value + (end - start).astype(np.uint64) * _ODD_2)
