"""Word scanning over Arrow string columns, vectorised with numpy.

A word is a longest run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage return.
All of these are single bytes in UTF-8, so words are found in the encoded text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same word as a Java or Python regular expression.
WORD = r"[^\x20\x09-\x0D]+"

BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_runs(column: pa.Array, run_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``run_bytes``; a null text counts as empty.

    Yields (first row, row after the last, the texts' bytes, the offset of each text in them and their end).
    """
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1] if rows else None
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (with the total at the end)."""
    solid = ~BLANK[data]
    begins = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[begins] = solid[begins]
    last[begins[1:] - 1] = solid[begins[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64))
    hashes = mix(hashes ^ (eights[starts] & _LOW_BYTES[np.minimum(left, 8)]))
    rows = np.flatnonzero(left > 8)
    step = 8
    while len(rows):
        chunk = eights[starts[rows] + step] & _LOW_BYTES[np.minimum(left[rows] - step, 8)]
        hashes[rows] = mix(hashes[rows] ^ chunk)
        step += 8
        rows = rows[left[rows] > step]
    return hashes
