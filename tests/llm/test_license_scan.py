"""License scan against a count over every block. All texts but the notices are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from hackney.llm import licenses


@pytest.fixture(scope="module")
def notices():
    return [("ab", "a b c d e f g h i j"), ("ab", "a b a c q"), ("long", " ".join(
        f"w{i % 23}" for i in range(40)))]


def best_block(words: list[str], notice: list[str]) -> float:
    """Largest share of a notice's distinct words in any block, if it is enough for a match."""
    distinct = set(notice)
    best = max((len(distinct & set(words[i:i + len(notice)])) for i in range(len(words))), default=0)
    return best / len(distinct) if best >= math.ceil(0.8 * len(distinct)) else 0


def test_matches_are_those_of_a_count_over_every_block(spark, notices):
    rng = random.Random(8)
    letters = list("abcdefghijqxyz") + [f"w{i}" for i in range(23)]
    texts = [" ".join(rng.choices(letters[:k], k=n)) for k in (11, 14, 37) for n in (3, 9, 40, 90)
             for _ in range(12)]
    for _ in range(40):
        words = notices[2][1].split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = rng.choice(letters)
        texts.append("x " * rng.randint(0, 9) + "\n".join(words) + " y" * rng.randint(0, 9))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    index = licenses.index_notices(table, notices, {"b c": "bc"}, contained=0.8)
    rows = table.select("doc_id", licenses.find_licenses(F.col("text"), index).alias("f")).collect()
    matched = 0
    for row in rows:
        words = texts[row.doc_id].split()
        assert row.f.n_words == len(words)
        assert [p.word for p in row.f.phrases] == [
            i for i in range(len(words)) if words[i:i + 2] == ["b", "c"]]
        for label in ("ab", "long"):
            wanted = max(best_block(words, text.split()) for name, text in notices if name == label)
            found = max([n.contained for n in row.f.notices if n.label == label], default=0)
            assert found == pytest.approx(wanted)
            matched += wanted > 0
    assert 40 < matched < 250


def test_known_notices_and_odd_texts(spark):
    mit = licenses.NOTICES[1][1]
    texts = [None, "", "no license at all", "The MIT\nLICENSE, (mit-license)", mit,
             mit.replace("hereby", "now").replace("copy", "COPY"), "Licensed under CC BY-NC 4.0.",
             "see https://x.org/general_public license", "mit license " * 50_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, notices string").repartition(2)
    index = licenses.index_notices(table)
    found = dict(table.select("doc_id", licenses.find_licenses(table.text, index)).collect())
    labels = [({p.label for p in found[i].phrases}, {n.label for n in found[i].notices})
              for i in range(len(texts))]
    none = set()
    assert labels == [(none, none), (none, none), (none, none), ({"mit"}, none), (none, {"mit"}),
                      (none, {"mit"}), (none, {"cc-by-nc"}), ({"gpl"}, none), ({"mit"}, none)]
    assert [p.word for p in found[3].phrases] == [1, 3]
    assert len(found[8].phrases) == 50_000
    assert table.limit(0).select(licenses.find_licenses(table.text, index)).count() == 0
