"""Words, lines and hashes of whole text batches as numpy arrays.

Spark hands a task its texts in Arrow batches; the functions here work on the UTF-8 bytes of many
texts at once, so no Python code runs per word. A word is a run of bytes other than tab, line
feed, vertical tab, form feed, carriage return and space. Hashes are 64-bit, equal on every
machine, and depend on the bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all input bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts and the last ends.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` bytes each (a longer text is alone)."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First text, last text (exclusive), bytes and bounds of each slice of a text column."""
    data, bounds = text_bytes(column)
    for i, j in slices(bounds, limit):
        yield i, j, data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each range of ``bounds``."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes that lies within one text."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text where its words begin in those arrays."""
    starts, ends = runs(~_SPACE[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def span_column(data: np.ndarray, inside: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The runs of true bytes of ``inside``, ``lengths`` bytes long, as an Arrow text column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets),
                                       pa.py_buffer(np.ascontiguousarray(data[inside])))


def word_column(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words as an Arrow text column, and where each text's words begin in it."""
    starts, ends, first = words(data, bounds)
    return span_column(data, ~_SPACE[data], ends - starts), first


def join_words(column: pa.Array, first: np.ndarray) -> pa.Array:
    """The words of each range of ``first``, joined by single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), column), " ")


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (texts split at line feeds) and where each text's lines begin.

    An empty text has one empty line.
    """
    feeds = np.flatnonzero(data == 10)
    count = np.searchsorted(feeds, bounds[1:]) - np.searchsorted(feeds, bounds[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(count)])
    starts = np.empty(first[-1], np.int64)
    ends = np.empty(first[-1], np.int64)
    is_first = np.zeros(first[-1], bool)
    is_first[first[:-1]] = True
    is_last = np.zeros(first[-1], bool)
    is_last[first[1:] - 1] = True
    starts[is_first], starts[~is_first] = bounds[:-1], feeds + 1
    ends[is_last], ends[~is_last] = bounds[1:], feeds
    return starts, ends, first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from running sums over all bytes."""
    powers = _powers(_BASE, len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.cumsum(_BYTE_VALUES[data] * powers[:-1], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def word_ngrams(hashes: np.ndarray, first: np.ndarray, n: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and where each text's runs begin."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[at + k]
    return mix(out), begin


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of hashes, in their order."""
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.cumsum(hashes * _powers(_BASE, len(hashes)), dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(hashes) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def distinct(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each range of ``begin``, and where each range now begins."""
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(begin)))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n-1 of ``base``, kept for slices of the usual size."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 2)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 2 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]
