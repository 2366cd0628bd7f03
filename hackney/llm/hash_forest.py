"""Nearest neighbours by cosine with a forest of sorted hash strings.

Vectors are dealt into blocks. In each tree of a block every vector has a 64-bit string, one bit
per random direction, and the strings are kept sorted. A query first looks at the strings next to its
own in every tree. How near these are tells how far it has to ascend: up to the longest prefix at
which a vector as near as the last of them shares the prefix in some tree with a chance of at least
``1 - MISSED``. All vectors under these prefixes are then compared. So recall does not depend on how
vectors are spread: where the nearest are hardly nearer than the rest, more of the block is compared,
up to all of it. Queries visit every block and the best of all blocks remain.

Defined results: vectors that are null, zero, or hold a null or non-finite component take no part.
Rows that repeat an id with the same vector count once; neighbours that are equally near are
ordered by id; a query with fewer neighbours than asked for returns all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
# Strings next to a query's own, over all trees, that it looks at first.
CANDIDATES = 1_024
# More than single precision can be off in a cosine.
ROUNDING = 1e-5
# Chance to miss a vector that is only just among the nearest of its block; nearer ones are safer.
MISSED = 0.02
BLOCK_ROWS = 8_192
QUERIES_AT_ONCE = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: finite throughout and not zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


class HashForest:
    """Sorted hash strings of one block of unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        directions = np.random.default_rng(5).standard_normal((trees, vectors.shape[1], 64))
        self.directions = directions
        self.middle = vectors.mean(axis=0)
        sizes = np.linalg.norm(vectors - self.middle, axis=1)
        self.sizes = sizes.min(), sizes.max()
        strings = [self.strings(vectors, t) for t in range(trees)]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = (vectors - self.middle) @ self.directions[tree] > 0
        return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)

    def _under(self, low: np.ndarray, high: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the vectors in its range of sorted strings of any tree."""
        for q in range(low.shape[1]):
            found = np.zeros(len(self.order[0]), bool)
            for t, order in enumerate(self.order):
                found[order[low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(found)

    def beside(self, keys: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the vectors whose strings are next to its own, ``wanted`` over all trees."""
        place = np.stack([np.searchsorted(s, k) for s, k in zip(self.sorted, keys)])
        reach = -(-wanted // (2 * len(self.sorted)))
        return self._under(np.maximum(place - reach, 0), place + reach)

    def within(self, keys: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the vectors that share a prefix of its length with it in any tree."""
        rest = np.array([(1 << (64 - n)) - 1 for n in range(65)], np.uint64)[lengths]
        return self._under(
            np.stack([np.searchsorted(s, k & ~rest, "left") for s, k in zip(self.sorted, keys)]),
            np.stack([np.searchsorted(s, k | rest, "right") for s, k in zip(self.sorted, keys)]))

    def prefix_lengths(self, queries: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """The longest prefixes that find vectors of at least these cosines often enough.

        Strings are taken from the middle of the block, so the cosine is first turned into the widest
        angle that such a vector can have with the query as seen from there.
        """
        size = np.maximum(np.linalg.norm(queries - self.middle, axis=1), 1e-12)
        apart = 2 - 2 * cosines
        other = np.clip(np.sqrt(np.maximum(size ** 2 - apart, 0)), *np.maximum(self.sizes, 1e-12))
        seen = (size ** 2 + other ** 2 - apart) / (2 * size * other)
        same_bit = 1 - np.arccos(np.clip(seen, -1, 1)) / np.pi
        shared = 1 - MISSED ** (1 / len(self.sorted))
        lengths = np.log(shared) / np.log(np.clip(same_bit, 1e-12, 1 - 1e-12))
        return np.clip(lengths, 0, 64).astype(np.int64)


def search_block(ids: np.ndarray, known: np.ndarray, query_ids: np.ndarray, wanted: np.ndarray,
                 count: int, candidates: int = CANDIDATES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places of its nearest vectors in one block, and their cosines."""
    norms, sizes = (np.sqrt((v * v).sum(axis=1)) for v in (known, wanted))
    unit, asked = known / norms[:, None], wanted / sizes[:, None]
    forest = HashForest(unit)
    keys = np.stack([forest.strings(asked, t) for t in range(TREES)])
    rough, rough_asked = unit.astype(np.float32), asked.astype(np.float32)

    def look(q: int, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Vectors other than the query's own, their cosines, and the last one among the nearest."""
        near = near[ids[near] != query_ids[q]]
        score = rough[near] @ rough_asked[q]
        last = np.partition(score, -count)[-count] if len(score) >= count else -1.0
        return near, score, float(last) - ROUNDING

    last = np.array([look(q, near)[2] for q, near in enumerate(forest.beside(keys, candidates))])
    for q, near in enumerate(forest.within(keys, forest.prefix_lengths(asked, last))):
        near, score, last_score = look(q, near)
        near = near[score >= last_score - ROUNDING]
        score = (known[near] * wanted[q]).sum(axis=1) / (norms[near] * sizes[q])
        best = np.lexsort((ids[near], -score))[:count]
        yield near[best], score[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5,
                       candidates: int = CANDIDATES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    Both inputs have ``vec_id`` and ``embedding``; a query's own id is not among its neighbours.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return (df.where("vec_id is not null").where(usable(vector))
                .select("vec_id", vector.alias("embedding")).distinct())

    vectors, queries = clean(vectors), clean(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    # Each pair of a vector block and a query block is one group of bounded size. Both sides need the
    # same types in these columns: equal numbers of different types go to different tasks.
    vectors = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (queries.withColumn("part", F.pmod(F.hash("vec_id"), F.lit(query_blocks)))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        query, near, score = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(rows) and len(asked):
            ids, query_ids = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            known, wanted = (np.stack(df["embedding"].to_list()).astype(np.float64) for df in (rows, asked))
            for q, (best, cosines) in enumerate(
                    search_block(ids, known, query_ids, wanted, count, candidates)):
                query.append(np.repeat(query_ids[q], len(best)))
                near.append(ids[best])
                score.append(cosines)
        return pd.DataFrame({"query_id": np.concatenate(query), "vec_id": np.concatenate(near),
                             "score": np.concatenate(score)})

    found = (vectors.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
