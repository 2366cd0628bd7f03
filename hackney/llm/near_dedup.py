"""Near-duplicate documents by compressed MinHash registers, verified on full shingle sets.

A document's set holds the hashes of its distinct runs of five lower-cased words. Each of 100
buckets has its own permutation of the hashes; the smallest value in a bucket is stored as its
number of leading zeros plus the ten bits that follow (16 bits in all). Documents with equal sets
are first reduced to one representative. Representatives that agree on all registers of a
band meet, each with the first of its band bucket; the estimated similarity, corrected for
registers that agree by chance, drops clear misses, and full sets decide the rest. Bucket members
that are then still in different groups are compared with each other, so a link is not lost
because the first member of a bucket is unlike two others. Groups are the connected components.

Defined results: null and empty texts, and texts of white space, have an empty set and are alone;
a text with one to four words has one shingle, its whole word sequence. Rows that repeat a
``doc_id`` count as one document when the texts are equal and are linked through the id if not.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.llm import words as W
from hackney.llm.components import connected_groups, likely_among, save

SHINGLE_WORDS = 5
BUCKETS = 100
MANTISSA_BITS = 10
SIMILAR_PERCENT = 85
# At most this share of the pairs exactly at the threshold agree on no band.
MISSED = 1e-5

_SEEDS = np.random.default_rng(7919).integers(1, 1 << 63, (2, BUCKETS), dtype=np.uint64) * 2 + 1


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a slice, and where each set begins."""
    data = W.lower(data)
    starts, ends, first = W.words(data, bounds)
    hashes = W.span_hashes(data, starts, ends)
    grams, begin = W.word_ngrams(hashes, first, SHINGLE_WORDS)
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    if len(few):
        whole = np.array([W.word_ngrams(hashes[first[i]:first[i + 1]],
                                        np.array([0, first[i + 1] - first[i]]),
                                        int(first[i + 1] - first[i]))[0][0] for i in few], np.uint64)
        grams = np.insert(grams, begin[few], whole)
        extra = np.zeros(len(bounds), np.int64)
        extra[few + 1] = 1
        begin = begin + np.cumsum(extra)
    return W.distinct(grams, begin)


def registers(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of BUCKETS compressed minima per non-empty set; ``begin`` marks those sets."""
    out = np.empty((len(begin), BUCKETS), np.uint16)
    for k in range(BUCKETS):
        low = np.minimum.reduceat((sets ^ _SEEDS[0, k]) * _SEEDS[1, k], begin)
        _, exponent = np.frexp(low.astype(np.float64))
        zeros = 64 - np.clip(exponent, MANTISSA_BITS + 1, 64)
        mantissa = (low << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
        out[:, k] = (zeros.astype(np.uint16) << MANTISSA_BITS) | mantissa.astype(np.uint16)
    return out


def band_rows(percent: int) -> int:
    """Registers in a band: as many as still let pairs with this similarity meet."""
    return max((n for n in range(1, 11)
                if (1 - (percent / 100) ** n) ** (BUCKETS // n) <= MISSED), default=1)


def least_estimate(percent: int) -> float:
    """The estimate under which a pair is dropped without a look at its full sets.

    A pair with this similarity has fewer equal registers than that with a probability of at most
    ``MISSED``, by the binomial distribution.
    """
    share, equal, below = percent / 100, 0, 0.0
    while equal < BUCKETS:
        below += comb(BUCKETS, equal) * share ** equal * (1 - share) ** (BUCKETS - equal)
        if below > MISSED:
            break
        equal += 1
    return (equal - 0.5) / BUCKETS


def similarity_estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity from the share of equal registers, less the share equal by chance.

    Two minima of unlike sets of similar size share the leading zeros with probability 1/3 and
    then the mantissa with 1/2**MANTISSA_BITS.
    """
    chance = 1 / 3 / 2 ** MANTISSA_BITS
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return (equal / F.lit(float(BUCKETS)) - chance) / (1 - chance)


def sketch(text: Column, percent: int = SIMILAR_PERCENT) -> Column:
    """Struct of set size, set fingerprint, registers and band keys of a text column."""
    in_band = band_rows(percent)
    n_bands = BUCKETS // in_band
    kind = "struct<n_shingles:bigint,print:binary,registers:array<smallint>,bands:array<bigint>>"

    @F.arrow_udf(kind)
    def compute(texts: pa.Array) -> pa.Array:
        sizes, prints, regs, bands = [], [], [], []
        for _, _, data, bounds in W.text_slices(texts):
            sets, begin = shingle_sets(data, bounds)
            size = np.diff(begin)
            full = np.flatnonzero(size)
            sizes.append(size)
            prints += [None] * len(size)
            regs += [None] * len(size)
            bands += [None] * len(size)
            if not len(full):
                continue
            rows = registers(sets, begin[full])
            mark = np.stack([np.add.reduceat(W.mix(sets), begin[full]),
                             np.add.reduceat(W.mix(~sets), begin[full])], axis=1)
            keys = np.zeros((len(full), n_bands), np.uint64)
            for r in range(in_band):
                keys = (keys * np.uint64(0x100000001B3) + rows[:, r:n_bands * in_band:in_band]
                        + np.uint64(1))
            keys = W.mix(keys + np.arange(n_bands, dtype=np.uint64) * _SEEDS[0, :n_bands])
            at = len(prints) - len(size)
            for k, i in enumerate(full):
                prints[at + i] = mark[k].tobytes()
                regs[at + i] = rows[k].view(np.int16)
                bands[at + i] = keys[k].view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
             pa.array(prints, pa.binary()), pa.array(regs, pa.list_(pa.int16())),
             pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "print", "registers", "bands"])
    return compute(text)


def _similar_texts(a: Column, b: Column, percent: int) -> Column:
    """Whether two texts' full shingle sets have this similarity or more."""
    @F.arrow_udf(T.BooleanType())
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(a), 256):
            sets = [[s[lo:hi] for _, _, data, bounds in W.text_slices(x.slice(i, 256))
                     for s, begin in [shingle_sets(data, bounds)]
                     for lo, hi in zip(begin[:-1], begin[1:])] for x in (a, b)]
            for x, y in zip(*sets):
                both = np.intersect1d(x, y, assume_unique=True).size
                out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())
    return compare(a, b)


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    return (pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
            .where(_similar_texts(F.col("ta"), F.col("tb"), percent)).select("a", "b"))


def _own_shingles(texts: DataFrame) -> DataFrame:
    """For each text, how many of its shingles no other of the texts has."""
    @F.arrow_udf("array<bigint>")
    def shingles(column: pa.Array) -> pa.Array:
        parts = [(sets.view(np.int64), np.diff(begin)) for _, _, data, bounds
                 in W.text_slices(column) for sets, begin in [shingle_sets(data, bounds)]]
        ends = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in parts] or [[]]))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        np.concatenate([v for v, _ in parts] or [[]]))
    own = (texts.select("rep", F.explode(shingles("text")).alias("h"))
           .groupBy("h").agg(F.min("rep").alias("rep"), F.count("*").alias("times"))
           .where("times = 1").groupBy("rep").agg(F.count("*").alias("own")))
    return (texts.select("rep").join(own, "rep", "left")
            .select("rep", F.coalesce("own", F.lit(0)).alias("own")))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document row.

    Documents are linked if their sets have a Jaccard similarity of ``percent`` or more.
    """
    base = save(docs.select("doc_id", sketch(F.col("text"), percent).alias("s"))
                .select("doc_id", "s.n_shingles", "s.print", "s.registers", "s.bands"), "sketches")
    sets = save(base.where("print is not null and doc_id is not null").groupBy("print")
                .agg(F.min("doc_id").alias("rep")), "sets")
    sketches = (base.where("print is not null").join(sets, "print")
                .where("doc_id = rep").dropDuplicates(["print"]))
    bands = save(sketches.select("rep", F.explode("bands").alias("key")), "bands")
    first = (bands.groupBy("key").agg(F.min("rep").alias("a"), F.max("rep").alias("last"))
             .where("a != last").select("key", "a"))
    member = save(bands.join(first, "key").select("key", "rep", "a"), "buckets")
    # Only texts that meet another are needed again; most others are passed over unshuffled.
    wanted = save(member.select("rep").distinct(), "met")
    texts = docs.select(F.col("doc_id").alias("rep"), "text")
    texts = save(texts.where(likely_among(F.col("rep"), wanted)).join(wanted, "rep", "left_semi")
                 .dropDuplicates(["rep"]), "texts")
    sketches = save(sketches.join(_own_shingles(texts), "rep").select(
        "rep", "n_shingles", "own", "registers", "bands"), "met-sketches")

    regs = sketches.select("rep", "registers")
    pairs = (member.where("a != rep").select("a", F.col("rep").alias("b")).distinct()
             .join(regs.toDF("a", "ra"), "a").join(regs.toDF("b", "rb"), "b")
             .where(similarity_estimate(F.col("ra"), F.col("rb")) >= least_estimate(percent)))
    links = save(_links(pairs.select("a", "b"), texts, percent), "links")

    groups = save(connected_groups(links), "groups")
    member = member.join(groups, F.col("rep") == F.col("id"), "left").select(
        "key", "rep", F.coalesce("group", "rep").alias("group"))
    split = (member.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi"))
             .where("lo != hi").select("key"))
    member = save(member.join(split, "key").join(sketches, "rep").select(
        "key", "rep", "group", "n_shingles", "own", "registers", "bands"), "split-buckets")
    x, y = (member.select([F.col(c).alias(f"{side}_{c}") for c in member.columns]) for side in "xy")
    # Shingles that no other text here has bound the overlap, and so the similarity, from above.
    shared = F.expr("least(x_n_shingles - x_own, y_n_shingles - y_own)")
    rest = x.join(y, F.expr(
        "x_key = y_key and x_rep < y_rep and x_group != y_group"
        # two texts may share several buckets; they are compared in the first
        " and array_intersect(x_bands, y_bands)[0] = x_key")
        & (100 * shared >= percent * (F.expr("x_n_shingles + y_n_shingles") - shared))
        & (similarity_estimate(F.col("x_registers"), F.col("y_registers")) >= least_estimate(percent)))
    more = _links(rest.select(F.col("x_rep").alias("a"), F.col("y_rep").alias("b")), texts, percent)
    same_set = (base.where("print is not null").join(sets, "print")
                .select(F.col("doc_id").alias("a"), F.col("rep").alias("b")).where("a != b"))
    groups = connected_groups(links.union(more).union(same_set))
    return (base.select("doc_id", "n_shingles")
            .join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_per_group(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents less near copies of one with a smaller id; columns are unchanged.

    Groups are made of texts, whatever their ids: unlike texts under one id both stay, copies with a
    null id give way to one that has an id, and of rows that repeat an id and its text one stays.
    """
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.xxhash64("doc_id", "text").alias("row"))
    groups = near_duplicate_groups(docs.select(F.col("row").alias("doc_id"), "doc.text"), percent)
    rows = save(docs.groupBy("row").agg(F.min("doc.doc_id").alias("id"), F.count("*").alias("times"))
                .join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row"),
                "grouped-rows")
    kept = rows.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    ).select("first.row")
    gone = rows.select("row").join(kept, "row", "left_anti")
    repeated = save(rows.where("times > 1").select("row").join(kept, "row", "left_semi"),
                    "repeated-rows")
    once = docs.join(gone.union(repeated), "row", "left_anti")
    one_of_each = (docs.where(likely_among(F.col("row"), repeated))
                   .join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return once.union(one_of_each).select("doc.*")
