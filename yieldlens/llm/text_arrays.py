"""Words and lines of Arrow string columns as numpy arrays.

The helpers look at the UTF-8 bytes of many texts at once.  A word is a run of bytes
other than ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return); it never spans two texts.  Words and lines are compared by 64-bit hashes, so two
different ones are taken for equal with a chance of about 5e-20 a pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
WEIGHTS = mixed(np.arange(1 << 12, dtype=np.uint64) + GOLDEN) | np.uint64(1)


class Texts(NamedTuple):
    """Some texts of a column: rows ``first`` to ``last``, their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole texts of about ``slice_bytes`` bytes.

    A longer text makes a run of its own.  A null counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    _, starts, body = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.zeros(1, np.int64)
    if len(column):
        bounds = np.frombuffer(starts, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        yield Texts(row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop


def spans_between(is_gap: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs outside gaps; a run ends where its text ends."""
    if not is_gap.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = np.ones(is_gap.size, bool), np.ones(is_gap.size, bool)
    opens[1:], closes[:-1] = is_gap[:-1], is_gap[1:]
    opens[bounds[:-1][bounds[:-1] < is_gap.size]] = True
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    return np.flatnonzero(opens & ~is_gap), np.flatnonzero(closes & ~is_gap) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are not empty and do not overlap."""
    if not starts.size:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters = codes[data[np.repeat(starts, lengths) + place]]
    longest = int(lengths.max())
    weights = WEIGHTS[place] if longest <= WEIGHTS.size else mixed(place.astype(np.uint64) + GOLDEN) | np.uint64(1)
    return mixed(np.add.reduceat(letters * weights, begins) + lengths.astype(np.uint64) * GOLDEN)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring hashes, in order."""
    count = hashes.size - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * WEIGHTS[k + 1]
    return mixed(total)
