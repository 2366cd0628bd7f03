"""Spelling variants against a comparison of all pairs of words. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from hackney.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short
                                               for i in range(len(long)))


def plain_groups(counts: dict[str, int]) -> list[tuple]:
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(out)


def changed(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "é", "x", word[at] + "x"]) + word[at + 1:]


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices(["tion", "que", "a", "b", "é", "ment"], k=rng.randint(3, 6)))
             for _ in range(150)]
    words += [changed(rng, w) for w in words for _ in range(3)] + ["aaaaaaa", "aaaaaaaa", "a" * 500]
    words += [changed(rng, w) for w in words[-200:]]
    counts = {w: rng.choice([1, 2, 3, 30, 400]) for w in set(words)}
    # A chain of forms: each word is ten times as frequent as the one before it.
    counts |= {"kettlers": 2, "kettlerz": 20, "kettlezz": 200, "kettlzzz": 2000}
    texts = [f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items()] + [None, "", "12 - 3"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, word string").repartition(3)
    found = spelling.variant_groups(table).collect()
    wanted = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert sorted(map(tuple, found)) == plain_groups(wanted)
    assert spelling.variant_groups(table.limit(0)).count() == 0


def test_common_grams_are_made_longer():
    assert spelling.decompose("abcdefgh", {}, 4) == (
        ["abc", "bcd", "cde", "def", "efg", "fgh"], 3)
    assert spelling.decompose("abcdefgh", {"abc": 90, "efg": 90, "fgh": 90}, 4) == (
        ["abcd", "bcd", "cde", "def", "efgh", "fgh"], 4)
