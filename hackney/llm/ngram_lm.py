"""Scoring texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes its share after the word before it, its share among all words, and a
uniform share. The weights depend on how often the word before was seen, in buckets that double in
width. Expectation-maximisation learns them from every training token with that token's own
occurrence deleted from the counts, which makes each token its own held-out count. Counts cover the
whole training corpus; each shard of documents asks for the counts of its own words and pairs.

Words and pairs are told apart by 64 hashed bits, and counts have no upper limit.

Defined results: a null or empty text is its end token alone; without training tokens every word is
unknown and scores follow from the uniform share; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm import words as W
from hackney.llm.components import save
from hackney.llm.shards import ASKED, Deal, deal_documents, resolve, text_groups, visit

END, START = np.uint64(0x5D1F3A7C9B2E4601), np.uint64(0x2C6E9A41F7D80B35)
BUCKETS = 32
STEPS = 50
# Shares are counted in steps of half a power of two, down to 2**-40; step 0 is a share of zero.
GRID = 81

SCORE_TYPES = ("doc_id bigint, training boolean, n_tokens bigint, train_tokens bigint, "
               "n_known bigint, base_score double, score double")
SCORES = [column.split()[0] for column in SCORE_TYPES.split(", ")]


class Tokens:
    """Word and pair keys of a group of texts; every text ends with an end token."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, training: np.ndarray):
        data = W.lower(data)
        starts, ends, first = W.words(data, bounds)
        self.begin = first + np.arange(len(first))
        self.word = np.insert(W.span_hashes(data, starts, ends), first[1:], END)
        self.before = np.concatenate([[START], self.word[:-1]])
        self.before[self.begin[:-1]] = START
        self.pair = W.mix(self.before * np.uint64(0x9E3779B97F4A7C15) + self.word)
        self.training = np.repeat(training, np.diff(self.begin))


def _counted(keys: list[np.ndarray], training: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training texts."""
    keys, back = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(back, np.concatenate(training), len(keys)).astype(np.int64)


def _totals(keys, ids, counts):
    """The corpus count of every key; the part's tokens and distinct trained keys."""
    known, back = np.unique(keys, return_inverse=True)
    total = np.bincount(back, counts, len(known)).astype(np.int64)
    return total.astype(np.uint64)[back], None, int(total.sum()), int((total > 0).sum())


def _groups(table: pa.Table) -> Iterator[tuple[pa.Table, Tokens]]:
    for rows, data, bounds in text_groups(table):
        yield rows, Tokens(data, bounds, rows["training"].to_numpy())


class Counts:
    """Corpus counts for every token of a shard, in the order of its texts."""

    def __init__(self, table: pa.Table, parts: int, answers: pa.Table, tokens: int, starts: int):
        self.groups = list(_groups(table))
        joined = {name: np.concatenate([getattr(g, name) for _, g in self.groups])
                  for name in ("word", "pair", "before", "training")}
        count = {}
        for kind in ("word", "pair"):
            keys, back = np.unique(joined[kind], return_inverse=True)
            found = answers.filter(pc.equal(answers["kind"], kind))
            count[kind] = Deal(keys, parts).read(found, np.float64)[back]
        self.word, self.pair, self.tokens = count["word"], count["pair"], tokens
        self.before = np.where(joined["before"] == START, starts, np.roll(self.word, 1))
        self.training = joined["training"]

    def shares(self, deleted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket of the word before, share after it and share among all words, per token."""
        own = self.training.astype(np.float64) if deleted else 0.0
        before = np.maximum(self.before - own, 0)
        pair = np.clip(self.pair - own, 0, before) / np.maximum(before, 1)
        word = np.maximum(self.word - own, 0) / max(self.tokens - deleted, 1)
        bucket = np.ceil(np.log2(before + 1)).astype(np.int64)
        return np.minimum(bucket, BUCKETS - 1), pair, word


def fit_weights(table: pd.DataFrame, uniform: float) -> np.ndarray:
    """Weights of (pair, word, uniform) for each bucket, by expectation-maximisation.

    ``table`` counts tokens by bucket and by the grid steps of their two shares.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy(np.float64)
    parts = np.stack([_value(table["pair"].to_numpy()), _value(table["word"].to_numpy()),
                      np.full(len(table), uniform)], axis=1)
    for _ in range(STEPS):
        mixed = weights[bucket] * parts
        mixed *= (n / np.maximum(mixed.sum(axis=1), 1e-300))[:, None]
        total = np.stack([np.bincount(bucket, m, BUCKETS) for m in mixed.T], axis=1)
        # One token's worth of even weights keeps unseen buckets and the uniform share alive.
        weights = (total + 1 / 3) / (total.sum(axis=1, keepdims=True) + 1)
    return weights


def _step(share: np.ndarray) -> np.ndarray:
    steps = np.rint(-2 * np.log2(np.maximum(share, 1e-300))).astype(np.int64)
    return np.where(share > 0, np.clip(steps, 0, GRID - 2) + 1, 0)


def _value(step: np.ndarray) -> np.ndarray:
    return np.where(step > 0, 2.0 ** (-(step - 1) / 2), 0.0)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows of ``docs``.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both log10 probabilities.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    shards = deal_documents(docs)
    parts = shards.parts

    def ask(kind: str):
        def work(shard, table, _):
            groups = [g for _, g in _groups(table)]
            keys, counts = _counted([getattr(g, kind) for g in groups],
                                    [g.training for g in groups])
            yield from Deal(keys, parts).ask(shard, counts=counts)
        return work

    answers = None
    for kind in ("word", "pair"):
        found = resolve(visit(shards, None, ask(kind), ASKED), _totals)
        found = save(found.withColumn("kind", F.lit(kind)), "counts")
        answers = found if answers is None else answers.union(found)
    tokens, words = answers.where("kind = 'word'").agg(
        F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("present"), F.lit(0))).first()
    starts = docs.where("training").count()

    def tally(shard, table, answered):
        counts = Counts(table, parts, answered, tokens, starts)
        bucket, pair, word = counts.shares(deleted=True)
        cell = (bucket * GRID + _step(pair)) * GRID + _step(word)
        total = np.bincount(cell[counts.training])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    cells = (visit(shards, answers, tally, "cell bigint, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    table = pd.DataFrame({"bucket": cells["cell"] // GRID ** 2, "pair": cells["cell"] // GRID % GRID,
                          "word": cells["cell"] % GRID, "n": cells["n"]})
    uniform = 1 / (words + 1)
    weights = fit_weights(table, uniform)

    def score(shard, table, answered):
        counts = Counts(table, parts, answered, tokens, starts)
        bucket, pair, word = counts.shares(deleted=False)
        weight = weights[bucket]
        # One more element lets the last text's sum end at the end of the arrays.
        mixed = np.log10(weight[:, 0] * pair + weight[:, 1] * word + weight[:, 2] * uniform)
        base = np.log10((counts.word + 1) / (tokens + words + 1))
        mixed, base = np.append(mixed, 0.0), np.append(base, 0.0)
        first = 0
        for rows, group in counts.groups:
            begin = group.begin + first
            first = begin[-1]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].combine_chunks(), rows["training"].combine_chunks(),
                 pa.array(np.diff(group.begin)), pa.array(np.full(len(rows), tokens)),
                 pa.array(W.sums(counts.word > 0, begin)),
                 pa.array(np.add.reduceat(base, begin)[:-1]),
                 pa.array(np.add.reduceat(mixed, begin)[:-1])],
                SCORES)

    result = save(visit(shards, answers, score, SCORE_TYPES), "scores")
    shards.rows.unpersist()
    return result.select("doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
