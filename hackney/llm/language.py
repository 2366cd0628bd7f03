"""Language identification in two steps: the family, then the language within it.

Texts are vectors of hashed byte trigrams. One linear support vector machine per pair of families
decides the family by votes; within a family, one per pair of languages decides the language. The
machines are fitted by descending the squared hinge loss on a bounded sample of labelled texts.

Defined results: a null text and one without any letter is ``und`` with score 0; a table without
labels gives ``und`` throughout. Languages outside FAMILIES form a family of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm import words as W

MAX_TRAINING_ROWS = 6_000
PLACES = 4096
TEXTS_AT_ONCE = 256
UNDETERMINED = "und"

# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def trigram_vectors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Unit vectors of damped trigram counts, one per text."""
    n = len(bounds) - 1
    data = W.lower(data).astype(np.uint32)
    if len(data) < 3:
        return np.zeros((n, PLACES), np.float32)
    code = data[:-2] | (data[1:-1] << 8) | (data[2:] << 16)
    place = (code * np.uint32(2654435761)) >> np.uint32(20)
    owner = np.repeat(np.arange(n), np.diff(bounds))[:-2]
    inside = np.arange(len(code)) + 3 <= bounds[1:][owner]
    counts = np.bincount(owner[inside] * PLACES + place[inside], minlength=n * PLACES)
    rows = np.sqrt(counts.reshape(n, PLACES).astype(np.float32))
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def _batches(texts: pa.Array):
    """Vectors of a text column, for slices of at most TEXTS_AT_ONCE texts."""
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        for _, _, data, bounds in W.text_slices(texts.slice(i, TEXTS_AT_ONCE)):
            yield trigram_vectors(data, bounds)


def fit_machine(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 150
                ) -> np.ndarray:
    """Weights of one linear machine by accelerated gradient descent; classes weigh the same."""
    weight = np.where(sign > 0, 0.5 / (sign > 0).sum(), 0.5 / (sign < 0).sum()).astype(np.float32)
    w = before = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - before)
        short = np.maximum(0, 1 - sign * (x @ ahead))
        before, w = w, ahead - 0.5 * (2 * penalty * ahead - 2 * x.T @ (weight * sign * short))
    return w


@dataclass(frozen=True)
class Vote:
    """One-versus-one machines between classes; ``weights`` has a row per pair."""

    classes: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> Vote:
        classes = sorted(set(y))
        rows = []
        for a, b in combinations(classes, 2):
            use = (y == a) | (y == b)
            rows.append(fit_machine(x[use], np.where(y[use] == a, 1, -1).astype(np.float32)))
        return Vote(classes, np.array(rows, np.float32).reshape(-1, x.shape[1]))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class and its mean support between 0 and 1."""
        support = np.zeros((len(x), len(self.classes)))
        for row, (a, b) in zip(self.weights, combinations(range(len(self.classes)), 2)):
            p = 1 / (1 + np.exp(-4 * (x @ row).astype(np.float64)))
            support[:, a] += p
            support[:, b] += 1 - p
        best = support.argmax(axis=1)
        rivals = max(len(self.classes) - 1, 1)
        sure = support[np.arange(len(x)), best] / rivals if len(self.classes) > 1 else 1.0
        return best, np.broadcast_to(sure, len(x))


@dataclass(frozen=True)
class LanguageModel:
    families: Vote | None
    languages: dict[str, Vote]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = np.full(len(x), UNDETERMINED, object)
        scores = np.zeros(len(x))
        if self.families is None:
            return names, scores
        family, sure = self.families.decide(x)
        for i in np.unique(family):
            here = family == i
            vote = self.languages[self.families.classes[i]]
            best, within = vote.decide(x[here])
            names[here] = np.array(vote.classes, object)[best]
            scores[here] = sure[here] * within
        return names, scores


def fit_languages(docs: DataFrame, label: str = "lang", max_rows: int = MAX_TRAINING_ROWS
                  ) -> LanguageModel:
    """Fit on about ``max_rows`` labelled texts at most, drawn by a hash of their ids."""
    known = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([(row * 255).round().astype(np.uint8).tobytes()
                         for rows in _batches(texts) for row in rows], pa.binary())

    sample = (known.where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= share)
              .select(F.col(label).alias("y"), vectors("text").alias("x")).collect())
    if not sample:
        return LanguageModel(None, {})
    x = np.stack([np.frombuffer(row["x"], np.uint8) for row in sample]).astype(np.float32) / 255
    y = np.array([row["y"] for row in sample], object)
    family = np.array([_FAMILY_OF.get(name, name) for name in y], object)
    return LanguageModel(Vote.fit(x, family),
                         {name: Vote.fit(x[family == name], y[family == name])
                          for name in set(family)})


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language and a score from 0 to 1 for a text column."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.predict(rows) for rows in _batches(texts)]
        names = np.concatenate([n for n, _ in found] or [np.zeros(0, object)])
        scores = np.concatenate([s for _, s in found] or [np.zeros(0)])
        mute = np.array([not any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        names[mute], scores[mute] = UNDETERMINED, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                          ["lang", "score"])
    return identify(text)
