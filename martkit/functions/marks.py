"""Marks: a few numbers for each text, by which texts that share a passage find each other.

Every window of ``width`` bytes is marked by the smallest hash among its short pieces.  The mark
depends on the window alone, so a text has all marks of every passage of ``width`` bytes or more
that it contains, wherever the passage starts.  Neighbouring windows mostly have the same mark.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

#: Bytes that are hashed at a time, in whole texts.
SLICE = 1 << 20


def _window_marks(data: np.ndarray, width: int) -> np.ndarray:
    """The mark of the window at each byte of ``data``."""
    piece = width // 2
    marks = np.zeros(len(data) - piece + 1, np.uint64)
    for k in range(piece):
        marks *= np.uint64(0x9E3779B97F4A7C15)
        marks += data[k:k + len(marks)]
    marks ^= marks >> np.uint64(32)
    marks *= np.uint64(0xD6E8FEB86659FD93)
    marks ^= marks >> np.uint64(32)
    left, step = width - piece, 1  # pieces of a window that its minimum doesn't cover yet
    while left:
        step = min(step, left)
        marks = np.minimum(marks[:-step], marks[step:])
        left, step = left - step, 2 * step
    return marks.view(np.int64)


def marks_of(texts: pa.Array, width: int) -> pa.Array:
    """The marks of each text, without repeats of the one before; none if it is shorter than ``width`` bytes."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    found, counts, row = [], [np.zeros(1, np.int64)], 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE, "right")) - 1)
        bounds = ends[row:last + 1] - ends[row]
        if bounds[-1] < width:
            counts.append(np.zeros(last - row, np.int64))
        else:
            marks = _window_marks(data[ends[row]:ends[last]], width)
            kept = np.append(True, marks[1:] != marks[:-1])
            kept[bounds[bounds < len(kept)]] = True
            across = (bounds[1:-1, None] - np.arange(1, width)).ravel()  # windows that reach into the next text
            kept[across[(across >= 0) & (across < len(kept))]] = False
            places = np.flatnonzero(kept)
            found.append(marks[places])
            counts.append(np.diff(np.searchsorted(places, bounds)))
        row = last
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *found])))


def text_marks(width: int) -> Callable:
    """A column function: the marks of a text column as an array of longs."""
    @F.arrow_udf("array<long>")
    def marks(texts: pa.Array) -> pa.Array:
        return marks_of(texts, width)

    return marks
