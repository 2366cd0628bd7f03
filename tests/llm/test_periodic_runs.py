"""Periodic runs against a search that tries every period. All texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa

from hackney.llm.periodic import collapse_texts, mark_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start >= period and i - start + period >= 12:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def random_words(rng: random.Random) -> list[str]:
    words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.choice([0, 1, 11, 12, 40, 130]))
    if words and rng.random() < 0.5:
        at, period = rng.randrange(len(words)), rng.randint(1, 30)
        words = (words[:at] + words[at:at + period] * 40)[:len(words)]
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(1500)]
    # The Thue-Morse sequence is full of squares, and none of them goes on.
    texts.append(["xy"[bin(i).count("1") % 2] for i in range(700)])
    found = collapse_texts(pa.array([" ".join(words) for words in texts])).to_pylist()
    for words, got in zip(texts, found, strict=True):
        runs = plain_runs(words)
        assert [tuple(run.values()) for run in got["runs"]] == sorted(runs, key=lambda r: (r[0], r[2]))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_null_empty_and_long_texts(spark):
    texts = [None, "", " \n", "a b " * 12, "one  two\tthree", "x y z " * 200_000]
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    found = {r.doc_id: r.f for r in table.select("doc_id", mark_runs(table.text).alias("f")).collect()}
    assert [[tuple(run) for run in found[i].runs] for i in range(6)] == [
        [], [], [], [(0, 12, 1)], [], [(0, 600_000, 3)]]
    assert [found[i].collapsed for i in range(6)] == ["", "", "", "a b", "one two three", "x y z"]
    assert table.limit(0).select(mark_runs(table.text)).count() == 0
