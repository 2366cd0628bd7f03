"""Quality rules: fixed limits first, then boosted trees over document statistics.

``text_statistics`` measures whole texts inside an Arrow function, so the other columns of a
document never leave the JVM. ``fit_quality_trees`` learns small regression trees from labelled
documents; the split search only accepts splits that respect the direction asked of a feature
(more symbols can never raise a score). The trees are complete binary trees stored as three numpy
arrays, so scoring a batch is a few array look-ups per level.

Defined results: a null text has no words and fails the fixed limits, as does an empty one; rows
repeat in the result as they do in the input; other columns, whatever their names, are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm import words as W

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_digits", "n_distinct_words", "n_marks"]
# Features of the trees and the direction each may move the score: -1 only down, 0 free.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeated_share": -1, "upper_share": -1, "digit_share": 0, "distinct_share": 0,
            "marks_per_word": 0}


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL = _table(SYMBOLS)
_UPPER = _table(bytes(range(65, 91)))
_DIGIT = _table(bytes(range(48, 58)))
_MARK = _table(b".,;:!?")


def _slice_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The columns of COUNTS for each text of one slice."""
    starts, ends, first = W.words(data, bounds)
    n_words = np.diff(first)
    hashes = W.span_hashes(data, starts, ends)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = W.sums(chars[ends] - chars[starts], first)

    line_start, line_end, line_first = W.lines(data, bounds)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(line_first))[has_word]
    kept = np.searchsorted(owner, np.arange(len(bounds)))
    line_hash = W.span_hashes(data, line_start[has_word], line_end[has_word])
    n_dup_lines = np.diff(kept) - np.diff(W.distinct(line_hash, kept)[1])

    windows, begin = W.word_ngrams(hashes, first, 3)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(begin))
    order = np.lexsort((windows, owner))
    same = ((windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(starts), bool)
    at = np.flatnonzero(again) + np.repeat(first[:-1] - begin[:-1], np.diff(begin))[again]
    for k in range(3):
        covered[at + k] = True

    return np.stack([
        n_words, word_chars, W.sums(_SYMBOL[data], bounds), n_dup_lines, W.sums(covered, first),
        np.diff(line_first), W.sums(_UPPER[data], bounds), W.sums(_DIGIT[data], bounds),
        np.diff(W.distinct(hashes, first)[1]), W.sums(_MARK[data], bounds)], axis=1)


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of COUNTS per text, over whole texts."""
    parts = [_slice_counts(data, bounds) for _, _, data, bounds in W.text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """The tree features of rows of COUNTS."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64)))
    per_word = np.maximum(c["n_words"], 1)
    per_char = np.maximum(c["word_chars"], 1)
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / per_word, c["n_symbols"] / per_word,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / per_word,
        c["n_upper"] / per_char, c["n_digits"] / per_char, c["n_distinct_words"] / per_word,
        c["n_marks"] / per_word], axis=1)


@dataclass(frozen=True)
class TreeScorer:
    """Complete trees of equal depth: inner nodes by level, then leaves, one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, penalty: float = 5.0
              ) -> TreeScorer:
    """Boost complete trees on the logistic loss with per-feature monotonic constraints.

    A split is refused if its leaf values would run against the feature's direction, and the
    values allowed below each side are bounded by their midpoint, so a whole tree, and with it
    the sum of trees, is monotonic. With labels of one kind, or none, every score is that kind's
    smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return TreeScorer(feature, threshold, leaf, base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
            here = np.flatnonzero(node == i)
            best = 1e-6
            for f, direction in enumerate(directions):
                size = len(edges[f]) + 1
                g = np.cumsum(np.bincount(binned[here, f], grad[here], size))
                h = np.cumsum(np.bincount(binned[here, f], hess[here], size))
                left = np.clip(g / (h + penalty), low[i], high[i])[:-1]
                right = np.clip((g[-1] - g) / (h[-1] - h + penalty), low[i], high[i])[:-1]
                gain = (_gain(g[:-1], h[:-1], left, penalty)
                        + _gain((g[-1] - g)[:-1], (h[-1] - h)[:-1], right, penalty)
                        - _gain(g[-1], h[-1], g[-1] / (h[-1] + penalty), penalty))
                gain[(right - left) * direction < 0] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, feature[t, i], threshold[t, i] = gain[k], f, edges[f][k]
                    middle = (left[k] + right[k]) / 2
                    low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
                    if direction < 0:
                        low[2 * i + 1], high[2 * i + 2] = middle, middle
                    elif direction > 0:
                        high[2 * i + 1], low[2 * i + 2] = middle, middle
            node[here] = 2 * i + 1 + (x[here, feature[t, i]] > threshold[t, i])
        at = node - inner
        g, h = np.bincount(at, grad, inner + 1), np.bincount(at, hess, inner + 1)
        leaf[t] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        total += leaf[t][at]
    return TreeScorer(feature, threshold, leaf, base)


def _gain(g, h, value, penalty):
    return g * value - 0.5 * (h + penalty) * value ** 2


_COUNT_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS)


def text_statistics(text: Column) -> Column:
    """A struct with the COUNTS of a text column."""
    @F.arrow_udf(_COUNT_TYPE + ">")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in count_texts(texts).T], COUNTS)
    return measure(text)


def fit_quality_trees(docs: DataFrame, labels: DataFrame,
                      max_rows: int = MAX_TRAINING_ROWS) -> TreeScorer:
    """Fit the trees on labelled documents, on about ``max_rows`` of them at most.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no label). The sample is
    drawn by a hash of the document id, and only its statistics reach the driver.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, max_rows / max(labels.count(), 1))
    sample = labels.where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= share)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("quality", text_statistics(F.col("text")).alias("s"))
            .select("quality", "s.*").toPandas())
    return fit_trees(features(rows[COUNTS].to_numpy()), rows["quality"].to_numpy(np.float64),
                     list(FEATURES.values()))


def judge_quality(text: Column, model: TreeScorer, min_quality: float = 0.3) -> Column:
    """A struct of COUNTS, ``base_failed``, ``quality`` and ``kept`` for a text column.

    The fixed limits refuse texts under 50 words and texts of which more than half the words lie
    in three-word windows that occur twice; the trees refuse the rest below ``min_quality``.
    """
    kind = _COUNT_TYPE + ",base_failed:boolean,quality:double,kept:boolean>"

    @F.arrow_udf(kind)
    def judge(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts)
        n_words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        quality = model.probability(features(counts))
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in [*counts.T, failed, quality, ~failed & (quality >= min_quality)]],
            [*COUNTS, "base_failed", "quality", "kept"])
    return judge(text)


def keep_good_documents(docs: DataFrame, model: TreeScorer) -> DataFrame:
    """The documents that pass the fixed limits and the trees, with their columns unchanged."""
    return docs.where(judge_quality(F.col("text"), model)["kept"])
