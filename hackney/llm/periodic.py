"""Stretches of words that repeat with a period, found by catching squares in dyadic blocks.

A square is a stretch of words followed at once by the same stretch. As a text is read, every
completed block of ``2**k`` words gets a catcher, which compares the words that follow with its
block and so catches the squares whose first half holds the block and is less than four blocks long.
Every square has such a block. A catch is extended word by word in both directions as far as its
period holds, and catches of one stretch merge into one run.

All catchers of one block size advance together, over many texts at once, as array operations on
identifiers of word strings: a string of ``2**k`` words is named by the pair of its halves' names. For
n words that takes time and memory in proportion to n log n, however repetitive the text is; a text
of ten million words needs about 2 GB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.llm import words as W

MIN_LENGTH = 12

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def block_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each k, a 64-bit name of the ``2**k`` words from every position on; a text of ``longest``
    words needs no larger blocks."""
    names = [W.mix(words.astype(np.uint64) + np.uint64(1))]
    width = 1
    while 2 * (4 * width - 1) <= longest:
        low = names[-1]
        names.append(W.mix(low[:-width] * np.uint64(0x9E3779B97F4A7C15) + low[width:]))
        width *= 2
    return names


def catches(names: np.ndarray, width: int, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Starts of blocks that come again, and how many words later."""
    first, count = 2 * width - 1, 2 * width
    for some in np.array_split(blocks, max(1, len(blocks) * count >> 20)):
        later = some[:, None] + np.arange(first, first + count)
        same = names[np.minimum(later, len(names) - 1)] == names[some][:, None]
        at, shift = np.nonzero(same & (later < len(names)))
        yield some[at], shift + first


def extend(names: list[np.ndarray], start: np.ndarray, end: np.ndarray, period: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Widen ranges whose words equal those ``period`` later, by less than a block on each side."""
    for k in range(len(names) - 1, -1, -1):
        known, width = names[k], 1 << k
        at = np.maximum(start - width, 0)
        start = np.where((start >= width) & (known[at] == known[at + period]), at, start)
        last = len(known) - 1
        at = np.minimum(end, last)
        later = np.minimum(end + period, last)
        end = np.where((end + period <= last) & (known[at] == known[later]), end + width, end)
    return start, end


def find_runs(words: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``min_length`` words and two periods.

    ``words`` has a number for each word of texts laid end to end; ``first`` says where each begins.
    Runs come in order of start, then period.
    """
    # One number that occurs nowhere else ends each text, so that nothing matches across texts.
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    line = -1 - np.arange(len(words) + len(size), dtype=np.int64)
    place = np.arange(len(words)) + text
    line[place] = words
    names = block_names(line, int(size.max(initial=0)))
    room = np.repeat(size, size + 1)
    found = [np.zeros((3, 0), np.int64)]
    for k, known in enumerate(names):
        width = 1 << k
        blocks = np.arange(0, len(known), width)
        blocks = blocks[room[blocks] >= 2 * (2 * width - 1)]
        caught = list(catches(known, width, blocks))
        start = np.concatenate([np.zeros(0, np.int64), *[a for a, _ in caught]])
        period = np.concatenate([np.zeros(0, np.int64), *[p for _, p in caught]])
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        joins = np.zeros(len(start) + 1, bool)
        joins[1:-1] = (period[1:] == period[:-1]) & (start[1:] == start[:-1] + width)
        start, end = start[~joins[:-1]], start[~joins[1:]] + width
        period = period[~joins[:-1]]
        start, end = extend(names[:k], start, end, period)
        keep = end - start >= period
        found.append(np.stack([start, end + period, period])[:, keep])
    start, end, period = np.concatenate(found, axis=1)
    # A run is also caught with multiples of its period; the smallest stays.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    keep = np.ones(len(start), bool)
    keep[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep &= end - start >= min_length
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    shift = np.repeat(np.arange(len(size)), size + 1)[start]
    return start - shift, end - shift, period


def collapse_texts(texts: pa.Array) -> pa.Array:
    """``runs`` and ``collapsed`` of every text, as :func:`mark_runs` describes them."""
    runs, collapsed = [], []
    for _, _, data, bounds in W.text_slices(texts):
        words, first = W.word_column(data, bounds)
        start, end, period = find_runs(words.dictionary_encode().indices.to_numpy(), first)
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, end, -1)
        keep = np.cumsum(edge)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(keep)])[first]
        collapsed.append(W.join_words(words.filter(pa.array(keep)), left))
        begin = np.searchsorted(start, first)
        text = np.searchsorted(first, start, "right") - 1
        rows = pa.StructArray.from_arrays(
            [pa.array(start - first[text]), pa.array(end - start), pa.array(period)],
            fields=list(RUN))
        runs.append(pa.ListArray.from_arrays(pa.array(begin, pa.int32()), rows))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays([pa.array([], pa.list_(RUN)), *runs]),
         pa.concat_arrays([pa.array([], pa.string()), *collapsed])], ["runs", "collapsed"])


def mark_runs(text: Column) -> Column:
    """The runs of a text and the text without their repetitions, as a struct.

    ``runs``: each run of at least 12 words and two periods, as the number of its first word, its
    length in words and its smallest period, in order of start and period. ``collapsed``: the words
    that lie in no run after its first period, joined by single spaces. A null text is empty: no
    runs and an empty text.
    """
    return F.arrow_udf(collapse_texts, RESULT)(text)
