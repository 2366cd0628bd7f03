"""Removal of long byte strings that an earlier document also has.

Suffixes of all texts are sorted into ever finer buckets until those that share LENGTH bytes are
together. The first buckets hold suffixes with the same GRAM bytes; a suffix is filed under the
smallest such bucket in its string, so equal strings are filed alike and few buckets are needed.
Suffixes alone in their bucket leave. A bucket identifier for a longer string is the pair of the
identifiers at its start and at a later offset, found in the same way down to the first buckets. The
remaining suffixes are refined first to LONG bytes at sparse positions, which settles the inside
of copied passages, and then to LENGTH bytes everywhere else.

Bucket identifiers are 64-bit hashes of the strings, so buckets need no common numbering.

Defined results: a null text is empty; documents with equal ids do not count as earlier than each
other; a null id comes after all others; texts shorter than LENGTH bytes are left as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.llm import words as W
from hackney.llm.components import save
from hackney.llm.shards import ASKED, LAST_ID, Deal, deal_documents, resolve, text_groups, visit

LENGTH, GRAM, LONG = 50, 20, 128
SPARSE = 16

RESULT = T.StructType([T.StructField("kept", T.BinaryType()), *(
    T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))])


class Suffixes:
    """Bucket identifiers of all suffixes of a group of texts."""

    def __init__(self, rows: pa.Table, data: np.ndarray, bounds: np.ndarray):
        n = len(data)
        size = np.diff(bounds)
        self.data = data
        # Bytes left in the text from each position on: a string must end within its text.
        self.left = np.repeat(bounds[1:], size) - np.arange(n)
        self.doc = _documents(rows, bounds)
        starts = np.arange(max(n - GRAM + 1, 0))
        self.gram = W.span_hashes(data, starts, starts + GRAM)

    def at_length(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all strings of LENGTH bytes, and the smallest bucket within each."""
        low, width, span = self.gram, 1, LENGTH - GRAM + 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
            width *= 2
        rest = span - width
        if rest:
            low = np.minimum(low[:-rest], low[rest:]) if len(low) > rest else low[:0]
        at = np.flatnonzero(self.left[:len(low)] >= LENGTH)
        return at, low[at]

    def refine(self, at: np.ndarray, length: int) -> np.ndarray:
        """Identifiers of the strings of ``length`` bytes at some positions: the pair of those of
        a string's first and last half, down to the first buckets."""
        if length == GRAM:
            return self.gram[at]
        half = max(GRAM, -(-length // 2))
        return W.mix(self.refine(at, half) * np.uint64(0x9E3779B97F4A7C15)
                     + self.refine(at + length - half, half))

    def sparse(self, where: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Some positions, chosen by content, that start LONG bytes of shared strings."""
        at = np.flatnonzero((self.gram % np.uint64(SPARSE) == 0)
                            & (self.left[:len(self.gram)] >= LONG))
        good = np.zeros(len(self.data), bool)
        good[where[shared]] = True
        missing = np.concatenate([[0], np.cumsum(~good)])
        at = at[missing[at + LONG - LENGTH + 1] == missing[at]]
        return at, self.refine(at, LONG)


class Searcher:
    """One shard's documents, with what earlier rounds found about their strings."""

    def __init__(self, table: pa.Table, parts: int, answers: pa.Table | None):
        self.table, self.parts = table, parts
        self.buckets = np.zeros(0, np.uint64)
        self.long = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.short = None
        if answers is None:
            return
        rounds = {r: answers.filter(pc.equal(answers["round"], r)) for r in (1, 2, 3)}
        self.short = rounds[3]
        found = [np.frombuffer(names, "<u4").astype(np.uint64) | np.uint64(part << 32) for part, names
                 in zip(rounds[1]["part"].to_pylist(), rounds[1]["names"].to_pylist())]
        self.buckets = np.sort(np.concatenate([self.buckets, *found]))
        keys = np.frombuffer(b"".join(rounds[2]["names"].to_pylist()), np.uint64)
        order = np.argsort(keys, kind="stable")
        first = np.frombuffer(b"".join(rounds[2]["answer"].to_pylist()), np.int64)
        self.long = keys[order], first[order]

    def groups(self) -> Iterator[Suffixes]:
        for rows, data, bounds in text_groups(self.table):
            yield Suffixes(rows, data, bounds)

    def bucket_keys(self) -> np.ndarray:
        """Every bucket that strings are filed under, twice if two documents have it."""
        return _ends((low, group.doc[at]) for group in self.groups()
                     for at, low in [group.at_length()])[0]

    def shared_strings(self, group: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Positions of strings, and whether more than one document uses their bucket."""
        at, low = group.at_length()
        new = np.ones(len(low), bool)
        new[1:] = low[1:] != low[:-1]
        value, parts = low[new], np.uint64(self.parts)
        name = (value // parts & np.uint64(0xFFFFFFFF)) | (value % parts) << np.uint64(32)
        return at, _found(self.buckets, name)[0][np.cumsum(new) - 1] if len(at) else new

    def long_strings(self, group: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        return group.sparse(*self.shared_strings(group))

    def open_strings(self, group: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings that no long string settles, and the positions of those that one does."""
        at, shared = self.shared_strings(group)
        where, ids = group.sparse(at, shared)
        known, place = _found(self.long[0], ids)
        earlier = known.copy()
        earlier[known] = self.long[1][place[known]] < group.doc[where[known]]
        settled = _covered(where[earlier], LONG - LENGTH + 1, len(group.data))
        at = at[shared & ~settled[at]]
        return at, group.refine(at, LENGTH), settled

    def all_open(self) -> tuple[np.ndarray, np.ndarray]:
        """The shard's distinct open strings and the smallest document id of each."""
        return _first((ids, group.doc[at]) for group in self.groups()
                      for at, ids, _ in [self.open_strings(group)])

    def removed(self) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, bytes and bounds of each group of texts, with a mark on every byte of a string
        that an earlier document has."""
        found = [(at.astype(np.int32), ids, settled) for group in self.groups()
                 for at, ids, settled in [self.open_strings(group)]]
        keys, first = _first((ids, _documents(rows, bounds)[at]) for (rows, _, bounds), (at, ids, _)
                             in zip(text_groups(self.table), found))
        earlier = Deal(keys, self.parts, first).read(self.short, "bits")
        for (rows, data, bounds), (at, ids, start) in zip(text_groups(self.table), found):
            place = np.searchsorted(keys, ids)
            start[at[earlier[place] | (_documents(rows, bounds)[at] > first[place])]] = True
            yield rows, data, bounds, _covered(np.flatnonzero(start), LENGTH, len(data))


def _documents(rows: pa.Table, bounds: np.ndarray) -> np.ndarray:
    """The document id of every byte; a null id comes last."""
    ids = pc.fill_null(rows["doc_id"], LAST_ID).to_numpy()
    return np.repeat(ids.astype(np.int64), np.diff(bounds))


def _ordered(found: Iterable[tuple[np.ndarray, np.ndarray]], pick: Callable
             ) -> tuple[np.ndarray, np.ndarray]:
    """Keys and document ids in order, as far as ``pick`` keeps them.

    It gets sorted keys, their ids and marks where a new key begins. Keys are sorted one range of values
    after the other, which needs much less memory than sorting all at once.
    """
    found = [_distinct(keys, docs) for keys, docs in found]
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for top in range(8):
        some = [(keys[here], docs[here]) for keys, docs in found for here in [keys >> np.uint64(61) == top]]
        keys = np.concatenate([out[0][0], *[k for k, _ in some]])
        docs = np.concatenate([out[0][1], *[d for _, d in some]])
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keep = pick(keys, docs, new)
        out.append((keys[keep], docs[keep]))
    return np.concatenate([k for k, _ in out]), np.concatenate([d for _, d in out])


def _first(found: Iterable) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their smallest document ids."""
    return _ordered(found, lambda keys, docs, new: new)


def _ends(found: Iterable) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their smallest and, if it is another, their largest document id."""
    def pick(keys: np.ndarray, docs: np.ndarray, new: np.ndarray) -> np.ndarray:
        last = np.ones(len(keys), bool)
        last[:-1] = new[1:]
        start = np.flatnonzero(new)[np.cumsum(new) - 1]
        return new | last & (docs != docs[start])

    return _ordered(found, pick)


def _distinct(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats of a key and document that follow each other."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    return keys[new], docs[new]


def _found(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in an ordered array, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Marks the ``length`` positions from each start on."""
    edge = np.zeros(n + length + 1, np.int32)
    edge[starts] += 1
    edge[starts + length] -= 1
    return np.cumsum(edge)[:n] > 0


def _groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how often it was sent and the smallest id sent with it."""
    order = np.lexsort((ids, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    times, first = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    times[order] = np.bincount(group)[group]
    first[order] = ids[order][new][group]
    return times, first


def _shared(keys, ids, counts):
    """Name the buckets that were sent more than once."""
    times, _ = _groups(keys, np.zeros(len(keys), np.int8))
    return np.zeros(len(keys), np.uint8), times > 1, 0, 0


def _first_documents(keys, ids, counts):
    """Name the strings of more than one document, with the smallest id of each."""
    times, first = _groups(keys, ids)
    return first, times > 1, 0, 0


def _earlier(keys, ids, counts):
    """Flag the strings that a document with a smaller id than the one sent has."""
    return _groups(keys, ids)[1] < ids, None, 0, 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc``, a struct of the columns of ``docs`` but ``text``; the bytes ``kept`` of the text;
    ``n_bytes``, ``n_removed`` and ``n_spans``."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    docs = docs.select("doc_id", "text", others.alias("doc"))
    shards = deal_documents(docs)
    result_type = T.StructType([docs.schema["doc"], *RESULT.fields])
    parts = shards.parts

    def buckets(shard, table, _):
        yield from Deal(Searcher(table, parts, None).bucket_keys(), parts).ask(shard, "<u4")

    def long_strings(shard, table, answers):
        search = Searcher(table, parts, answers)
        keys, ids = _ends((ids, group.doc[at]) for group in search.groups()
                          for at, ids in [search.long_strings(group)])
        yield from Deal(keys, parts, ids).ask(shard)

    def open_strings(shard, table, answers):
        keys, ids = Searcher(table, parts, answers).all_open()
        yield from Deal(keys, parts, ids).ask(shard)

    def cut(shard, table, answers):
        for rows, data, bounds, gone in Searcher(table, parts, answers).removed():
            starts, _ = W.runs(gone, bounds)
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows["doc"].combine_chunks(), pa.array(kept, pa.binary()),
                 pa.array(np.diff(bounds)), pa.array(W.sums(gone, bounds)),
                 pa.array(np.diff(np.searchsorted(starts, bounds)))],
                ["doc", *RESULT.names])

    answers = None
    for round_, (ask, answer, width) in enumerate([
            (buckets, _shared, "<u4"), (long_strings, _first_documents, "<u8"),
            (open_strings, _earlier, "<u8")], 1):
        found = resolve(visit(shards, answers, ask, ASKED), answer, width)
        found = save(found.withColumn("round", F.lit(round_)), "answers")
        answers = found if answers is None else answers.union(found)
    result = save(visit(shards, answers, cut, result_type), "kept-texts", "zstd")
    shards.rows.unpersist()
    return result


@F.arrow_udf(T.StringType())
def _as_text(kept: pa.Array) -> pa.Array:
    """UTF-8 bytes as text; characters that a cut left incomplete are dropped."""
    return pa.array([b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; null texts become empty."""
    text = _as_text("kept").alias("text")
    return remove_repeats(docs).select(
        *[text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
