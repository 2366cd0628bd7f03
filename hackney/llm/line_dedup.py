"""Removing lines that another document, or an earlier line, has in nearly the same words.

Lines are compared without case and punctuation, with one space between words. Lines that are then
equal are one line text. Two texts are linked if at most a fifth of the longer one's characters must
be edited to get the other, and of each connected group the first occurrence, by document id and
line, stays.

Only texts that share a block key have their edit distance taken. Short texts have a key for
themselves and for every way to leave out a fifth of their characters, which finds all their links.
Longer ones have keys made of the smallest hashes of their byte runs (MinHash), which one changed
word leaves mostly as they are; long texts use a share of their runs, chosen by hash.

Defined results: lines of nothing but ASCII punctuation and white space are left alone; a null
text stays null; null ids count as first; rows that repeat an id and its text are one document and
keep the same lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.llm import words as W
from hackney.llm.components import connected_groups, is_marked, likely_among, marks, save

# Linked texts have at most one edit in so many characters of the longer: a similarity of 0.8.
CHARS_PER_EDIT = 5
# Texts of up to so many characters have at most two edits, few enough to leave out in every way.
SHORT = 14


class Blocks(NamedTuple):
    """How texts of ``least`` to ``most`` characters get their keys.

    Ranges overlap by a fifth, so that any two texts that may be linked are in one range together.
    """

    least: int
    most: int
    run_bytes: int
    one_in: int
    keys: int


# Block keys that one task looks through at once.
PART_KEYS = 1 << 19
# Lines that one task compares at once with as many others.
TILE = 1_000
ROWS = 3
BLOCKS = [Blocks(12, 80, 6, 1, 24), Blocks(64, 320, 8, 2, 12), Blocks(256, 1 << 62, 8, 8, 12)]

_SEEDS = np.random.default_rng(4327).integers(
    1, 1 << 63, (2, ROWS * max(b.keys for b in BLOCKS)), dtype=np.uint64) * 2 + 1
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[65:91] = _PLAIN[97:123] = np.arange(97, 123)
_PLAIN[10] = 10


class Lines(NamedTuple):
    """The lines of a slice of texts that take part, in the form in which they are compared."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    size: np.ndarray
    key: np.ndarray
    number: np.ndarray
    first: np.ndarray


def plain_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Bytes, spans, characters, keys and numbers of lines, and where each text's lines begin."""
    start, end, first = W.lines(data, bounds)
    number = np.arange(len(start)) - np.repeat(first[:-1], np.diff(first))
    data = _PLAIN[data]
    word, stop, _ = W.words(data, bounds)
    begin, until = np.searchsorted(word, start), np.searchsorted(word, end)
    use = np.flatnonzero(until > begin)
    start, end = word[begin[use]], stop[until[use] - 1]
    # Of each run of spaces the first stays.
    stays = np.ones(len(data), bool)
    stays[1:] = (data[1:] != 32) | (data[:-1] != 32)
    place = np.concatenate([[0], np.cumsum(stays)])
    data, start, end = data[stays], place[start], place[end]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return Lines(data, start, end, chars[end] - chars[start], W.span_hashes(data, start, end),
                 number[use], np.searchsorted(use, first))


def _lists(ends: list[np.ndarray], columns: dict[str, list[np.ndarray]]) -> pa.Array:
    """A list of structs for each text; ``ends`` has the number of structs of each."""
    values = [pa.array(np.concatenate([np.zeros(0, np.int64), *[v.view(np.int64) for v in c]]))
              for c in columns.values()]
    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *ends]))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays(values, list(columns)))


def line_prints(texts: pa.Array) -> pa.Array:
    """For each text, the number and key of each of its lines that take part."""
    counts, number, key = [], [], []
    for _, _, data, bounds in W.text_slices(texts):
        lines = plain_lines(data, bounds)
        counts.append(np.diff(lines.first))
        number.append(lines.number)
        key.append(lines.key)
    return _lists(counts, {"line": number, "key": key})


def line_texts(texts: pa.Array, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``key`` and ``text`` of the lines whose keys are marked in ``wanted``, in the form in which they
    are compared. Of equal lines in the same slice of texts only one is given."""
    for _, _, data, bounds in W.text_slices(texts):
        lines = plain_lines(data, bounds)
        use = np.sort(np.unique(lines.key, return_index=True)[1])
        use = use[is_marked(wanted, lines.key[use])]
        edge = np.zeros(len(lines.data) + 1, np.int8)
        edge[lines.start[use]] += 1
        edge[lines.end[use]] -= 1
        text = W.span_column(lines.data, np.cumsum(edge[:-1], dtype=np.int8) > 0,
                             lines.end[use] - lines.start[use])
        yield pa.record_batch({"key": pa.array(lines.key[use].view(np.int64)), "text": text})


def line_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The block keys of the lines of all texts, and the key of the line that has each.

    Of equal lines in the same slice of texts only one gets block keys.
    """
    block, key = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for _, _, data, bounds in W.text_slices(texts):
        lines = plain_lines(data, bounds)
        once = np.sort(np.unique(lines.key, return_index=True)[1])
        parts = [_short_blocks(lines, once[lines.size[once] <= SHORT])]
        parts += [_run_blocks(lines, once[(lines.size[once] >= kind.least)
                                          & (lines.size[once] <= kind.most)], kind)
                  for kind in BLOCKS]
        block += [found for _, found in parts]
        key += [lines.key[at] for at, _ in parts]
    return np.concatenate(block), np.concatenate(key)


def _short_blocks(lines: Lines, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and key for every way to leave out up to a fifth of a line's characters."""
    at, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size in np.unique(lines.size[use]):
        same = use[lines.size[use] == size]
        text = b"".join(lines.data[a:b].tobytes() for a, b in zip(lines.start[same], lines.end[same]))
        chars = np.frombuffer(text.decode().encode("utf-32-le"), "<u4").reshape(-1, size)
        chars = W.mix(chars.astype(np.uint64) + np.uint64(1))
        for gone in range(size // CHARS_PER_EDIT + 1):
            for left in combinations(range(size), int(size - gone)):
                key = np.full(len(same), len(left), np.uint64)
                for i in left:
                    key = key * _SEEDS[1, 0] + chars[:, i]
                at.append(same)
                keys.append(W.mix(key))
    return np.concatenate(at), np.concatenate(keys)


def _run_blocks(lines: Lines, use: np.ndarray, kind: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Line and key for each of the ``kind.keys`` groups of ROWS smallest hashes of byte runs."""
    if not len(use):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = np.concatenate([lines.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(lines.data), "<u8", data, strides=(1,))
    count = lines.end[use] - lines.start[use] - kind.run_bytes + 1
    begin = np.cumsum(count) - count
    at = np.arange(count.sum()) + np.repeat(lines.start[use] - begin, count)
    runs = W.mix(eight[at] & np.uint64((1 << 8 * kind.run_bytes) - 1))
    if kind.one_in > 1:
        chosen = runs < np.uint64((1 << 64) // kind.one_in)
        # A text of which no run is chosen uses them all.
        none = np.add.reduceat(chosen, begin, dtype=np.int64) == 0
        chosen |= np.repeat(none, count)
        count = np.add.reduceat(chosen, begin, dtype=np.int64)
        runs, begin = W.mix(runs[chosen]), np.cumsum(count) - count
    keys = np.empty((len(use), kind.keys), np.uint64)
    for k in range(kind.keys):
        key = np.full(len(use), kind.least * 64 + k, np.uint64)
        for seed, factor in _SEEDS[:, k * ROWS:(k + 1) * ROWS].T:
            key = W.mix(key + np.minimum.reduceat((runs ^ seed) * factor, begin))
        keys[:, k] = key
    return np.repeat(use, kind.keys), keys.ravel()


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance, a whole column of the table at a time in one integer's bits.

    Once it is sure to be over ``most``, some number above that is returned.
    """
    start = 0
    shorter = min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    mask, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    more, less, distance = mask, 0, len(a)
    # Each character of b that is left can lower the distance by one.
    limit = len(a) + 2 * len(b) if most is None else most + len(b)
    for char in b:
        if distance > limit:
            return distance
        limit -= 1
        same = places.get(char, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | (mask & ~(diagonal | more)), more & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & mask, down << 1 & mask
        more, less = down | (mask & ~(diagonal | up)), up & diagonal
    return distance


def alike(a: str, b: str) -> bool:
    """Whether at most a fifth of the longer text's characters must be edited to get the other."""
    most = max(len(a), len(b)) // CHARS_PER_EDIT
    return abs(len(a) - len(b)) <= most and edit_distance(a, b, most) <= most


@F.arrow_udf(T.BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(alike, a.to_pylist(), b.to_pylist()), pa.bool_())


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    out = []
    for text, lines in zip(texts.to_pylist(), gone.to_pylist()):
        if text is not None and lines:
            drop = set(lines)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)
        out.append(text)
    return pa.array(out, pa.string())


def _blocks_met(docs: DataFrame, n_lines: int) -> DataFrame:
    """``block`` and ``key`` of the lines in blocks with more than one line text, and ``first``, the
    smallest key of the block.

    Nearly all blocks have a single line. To find the others, keys travel packed: one row for each
    batch of texts and part of the blocks, with 12 bytes for each line in a block.
    """
    parts = 1 + n_lines * max(b.keys for b in BLOCKS) // PART_KEYS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, key = line_blocks(batch["text"])
            part = ((block >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            packed = [pa.Array.from_buffers(pa.binary(), parts, [
                None, pa.py_buffer((ends * v.itemsize).astype(np.int32)), pa.py_buffer(v[order])])
                for v in (block.astype(np.uint32), key)]
            yield pa.record_batch([pa.array(np.arange(parts, dtype=np.int32)), *packed],
                                  ["part", "blocks", "keys"])

    def meet(rows: pa.Table) -> pa.Table:
        block = np.frombuffer(b"".join(rows["blocks"].to_pylist()), np.uint32)
        key = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.int64)
        order = np.lexsort((key, block))
        block, key = block[order], key[order]
        begin = np.flatnonzero(np.diff(block, prepend=~block[:1]))
        count = np.diff(begin, append=len(block))
        first, last = np.repeat(key[begin], count), np.repeat(key[begin + count - 1], count)
        again = np.zeros(len(key), bool)
        again[1:] = (key[1:] == key[:-1]) & (block[1:] == block[:-1])
        use = (first != last) & ~again
        block = block[use].astype(np.int64) | rows["part"][0].as_py() << 32
        return pa.table({"block": block, "key": key[use], "first": first[use]})

    return (docs.select("text").mapInArrow(deal, "part int, blocks binary, keys binary")
            .groupBy("part").applyInArrow(meet, "block bigint, key bigint, first bigint"))


def _texts(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the lines whose keys are in ``keys``, and of a few others."""
    wanted = marks(keys)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from line_texts(batch["text"], wanted)

    return docs.select("text").mapInArrow(find, "key bigint, text string").dropDuplicates(["key"])


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of line keys whose texts have a high enough edit similarity."""
    near = f"{CHARS_PER_EDIT} * abs(length(ta) - length(tb)) <= greatest(length(ta), length(tb))"
    return save(pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
                .where(near).where(_alike("ta", "tb")).select("a", "b"), "line-links")


class Member(NamedTuple):
    """A line text in a block. Those that ask are compared with those that do not."""

    block: int
    key: int
    group: int
    main: int
    asks: bool
    text: str
    blocks: list[int]


def bridges(members: Iterable[Member]) -> Iterator[tuple[int, int]]:
    """Links between groups, as pairs of line keys, enough to connect all groups that have any.

    Two texts are compared in the first block that they share, and only while nothing found so far
    connects their groups. Those that share most blocks come first.
    """
    joined: dict[int, int] = {}

    def top(group: int) -> int:
        while group in joined:
            group = joined[group]
        return group

    for block, found in groupby(sorted(members, key=attrgetter("block")), attrgetter("block")):
        sides: tuple[list, list] = [], []
        for m in found:
            sides[m.asks].append((m, m.text, frozenset(m.blocks)))
        for a, text, blocks in sides[True]:
            near = []
            for b, other, theirs in sides[False]:
                longer = max(len(text), len(other))
                if ((b.group == b.main or b.key < a.key) and b.group != a.group
                        and CHARS_PER_EDIT * abs(len(text) - len(other)) <= longer):
                    shared = blocks & theirs
                    if min(shared) == block:
                        near.append((-len(shared), b.key, b.group, other))
            for _, key, group, other in sorted(near):
                mine, its = top(a.group), top(group)
                if mine != its and alike(text, other):
                    joined[mine] = its
                    yield a.key, key


def _links_between_groups(member: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) of line keys that connect groups which meet in a block.

    ``member`` has ``block``, ``key`` and ``group``. In each block the lines outside its largest group
    are compared with all others. Texts travel once for every ``TILE`` lines that they are compared
    with, not once for each pair; small blocks share a task.
    """
    sizes = (member.groupBy("block", "group").agg(F.count("*").alias("n"))
             .groupBy("block").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"),
                                   F.count("*").alias("groups")).where("groups > 1"))
    met = save(member.join(sizes, "block").select(
        "block", "key", "group", F.col("main.group").alias("main"),
        F.ceil(F.col("n") / TILE).cast("int").alias("parts"),
        F.ceil((F.col("n") - F.col("main.n")) / TILE).cast("int").alias("asking")), "open-blocks")
    blocks = met.groupBy("key").agg(F.collect_list("block").alias("blocks"))
    texts = texts.join(blocks, "key")
    shared = max(1, met.count() // TILE)

    def dealt(asks: bool) -> DataFrame:
        """One side of the comparisons, each line with all the parts of the other side."""
        own, other = ("asking", "parts") if asks else ("parts", "asking")
        return (met.where("group != main" if asks else "true")
                .withColumn(f"{own}_part", F.pmod(F.xxhash64("key"), F.col(own)).cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(F.when(F.col("parts") > 1, F.col("block"))
                        .otherwise(F.pmod("block", F.lit(shared))).alias("task"), "parts_part", "asking_part",
                        "block", "key", "group", "main", F.lit(asks).alias("asks")))

    def compare(rows: pa.Table) -> pa.Table:
        found = list(bridges(map(Member._make, zip(*[rows[c].to_pylist() for c in Member._fields]))))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return save(dealt(True).union(dealt(False)).join(texts, "key")
                .groupBy("task", "parts_part", "asking_part").applyInArrow(compare, "a bigint, b bigint"),
                "line-links")


def line_groups(docs: DataFrame, n_lines: int) -> DataFrame:
    """``id`` (a line key) and ``group`` for every line text that is like another.

    ``n_lines`` is about the number of different line texts in ``docs``. Texts that share blocks are
    compared with the first of them; only those that this leaves in different groups are compared with
    each other.
    """
    met = save(_blocks_met(docs, n_lines), "met-blocks")
    texts = save(_texts(met.select("key"), docs), "line-texts")
    pairs = met.where("first != key").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct()
    links = _similar(pairs, texts)
    groups = save(connected_groups(links), "line-groups")
    member = met.join(groups, F.col("key") == F.col("id"), "left").select(
        "block", "key", F.coalesce("group", "key").alias("group"))
    return save(connected_groups(links.union(_links_between_groups(member, texts))), "line-groups")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``lines_removed``, which replaces a column of
    that name."""
    kept = [F.col(c) for c in _columns(docs.columns) if c != "doc.`lines_removed`"]
    return _cut_lines(docs).select(*kept, "lines_removed")


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text`` and all other columns as they were."""
    return _cut_lines(docs).select(*_columns(docs.columns))


def _columns(names: list[str]) -> list[str]:
    """Where :func:`_cut_lines` has each column."""
    return [name if name == "text" else f"doc.`{name}`" for name in names]


def _cut_lines(docs: DataFrame) -> DataFrame:
    """``doc``, a struct of the columns of ``docs``; the remaining ``text``; and ``lines_removed``."""
    @F.arrow_udf("array<struct<line:bigint,key:bigint>>")
    def prints(texts: pa.Array) -> pa.Array:
        return line_prints(texts)

    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text",
                       F.xxhash64("doc_id", "text").alias("row"))
    lines = save(docs.select(F.col("doc.doc_id"), "row", F.explode(prints("text")).alias("l"))
                 .select("doc_id", "row", "l.*"), "lines")
    place = F.struct("doc_id", "row", "line")
    first = save(lines.groupBy("key").agg(F.min(place).alias("place"), F.count("*").alias("n")), "line-keys")
    groups = line_groups(docs, first.count())
    # Linked texts share the first place of their group.
    linked = groups.join(first, F.col("id") == F.col("key")).select("key", "group", "place")
    shared = linked.groupBy("group").agg(F.min("place").alias("start"))
    start = save(first.join(linked.join(shared, "group").select("key", "start"), "key", "left")
                 .where("n > 1 or start is not null")
                 .select("key", F.coalesce("start", "place").alias("start")), "line-starts")
    gone = save(lines.where(likely_among(F.col("key"), start.select("key")))
                .select("key", "row", "line", place.alias("place")).join(start, "key")
                .where(~F.col("place").eqNullSafe(F.col("start")))
                .select("row", "line").distinct()
                .groupBy("row").agg(F.collect_list("line").alias("gone")), "lines-gone")
    # Only documents that may lose lines are exchanged.
    touched = likely_among(F.col("row"), gone.select("row"))
    cut = docs.where(touched).join(gone, "row", "left").select(
        "doc", _without_lines("text", "gone").alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("lines_removed"))
    return cut.union(docs.where(~touched).select("doc", "text", F.lit(0).cast("bigint")))
