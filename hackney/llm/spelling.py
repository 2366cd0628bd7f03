"""Groups of spelling variants: words one character apart, led by the much more frequent one.

Near words are found with an index of grams of variable length. The gram dictionary holds the grams
that many words share; a word is decomposed into one gram per position, which grows while it is in the
dictionary, so that common letter runs end up in longer, rarer grams. An inserted, deleted or replaced
character can change only the grams that it touches. A word's bound is the largest number of grams
that one change affects; of any ``bound + 1`` grams, two near words share at least one. So
only the lists of a word's rarest ``bound + 1`` grams are merged. A pair in them is verified, unless its
sets of letters already differ by more than one change allows.

Gram lists are keyed by position and word length as well. Words of ``c`` characters are compared with
each other and with those of ``c + 1``, whose grams count at two positions, before and after the
extra character. Grams reach over at most half of a word, so a near word always shares one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm import words as W
from hackney.llm.components import save

# Shorter words may share no gram of three characters with a near word.
MIN_LENGTH = 7
SHORTEST, LONGEST = 3, 8
# A gram that more words than this have is made longer.
COMMON = 64
# The dictionary travels to every task; it never has more grams than this.
DICTIONARY_LIMIT = 1 << 20
SLICE_BYTES = 1 << 22


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of a-z and of the letters from U+00C0 to U+00FF, which are 0xC3 and another byte."""
    inside = (data >= 97) & (data <= 122) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return inside


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``min_length`` letters occurs in ``text``.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z count as lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in W.text_slices(batch["text"], SLICE_BYTES):
                data = W.lower(data)
                inside = _letters(data)
                starts, ends = W.runs(inside, bounds)
                found = W.span_column(data, inside, ends - starts)
                found = found.filter(pc.greater_equal(pc.utf8_length(found), min_length))
                counted = found.value_counts()
                yield pa.RecordBatch.from_arrays(list(counted.flatten()), ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def common_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: grams that more than COMMON words have, and how often they occur.

    Where there are very many, only grams with more than their DICTIONARY_LIMIT-th part of all
    occurrences are kept, which cannot be more than that. Some lists are longer then; no pair is lost.
    """
    grams = words.select(F.explode(F.expr(
        f"flatten(transform(sequence({SHORTEST}, {LONGEST - 1}), q -> transform(sequence(1, "
        "greatest(char_length(word) - q + 1, 1)), i -> substring(word, i, q))))")).alias("gram"))
    counts = save(grams.groupBy("gram").count().where(F.col("count") > COMMON), "grams")
    total = counts.agg(F.sum("count")).first()[0] or 0
    kept = counts.where(F.col("count") > total / DICTIONARY_LIMIT)
    kept = kept.toPandas()
    return dict(zip(kept["gram"], kept["count"]))


def decompose(word: str, common: dict[str, int], longest: int) -> tuple[list[str], int]:
    """One gram from each position on, and how many of them one changed character can affect."""
    n = len(word)
    grams, touched = [], [0] * (n + 1)
    for at in range(n - SHORTEST + 1):
        end = at + SHORTEST
        while end < n and end - at < longest and word[at:end] in common:
            end += 1
        grams.append(word[at:end])
        touched[at] += 1
        touched[end] -= 1
    bound = most = 0
    for change in touched:
        bound += change
        most = max(most, bound)
    return grams, most


def gram_keys(word: str, common: dict[str, int]) -> Iterator[str]:
    """Keys of the lists that a word belongs to; a "+" in front says that it is there as the longer
    one of a pair."""
    n, reach = len(word), 0
    for size in (n, n - 1):
        if size < MIN_LENGTH:
            continue
        if reach != min(LONGEST, (size + 1) // 2):
            reach = min(LONGEST, (size + 1) // 2)
            grams, bound = decompose(word, common, reach)
            rarest = sorted([(common.get(gram, 0), gram, i) for i, gram in enumerate(grams)])[:bound + 1]
        for _, gram, i in rarest:
            if size == n:
                yield f" {size} {i} {gram}"
            else:
                yield f"+{size} {i} {gram}"
                yield f"+{size} {i - 1} {gram}"


def letter_set(word: str) -> int:
    """The letters of a word as a 64-bit map; one changed character changes at most two bits."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 64
    return bits - (bits >> 63 << 64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``word`` values that differ by exactly one inserted, deleted
    or replaced character, each pair in both directions. Words have at least 7 characters."""
    common = common_grams(words)

    @F.arrow_udf("bigint")
    def letters(column: pa.Array) -> pa.Array:
        return pa.array(map(letter_set, column.to_pylist()), pa.int64())

    @F.arrow_udf("array<string>")
    def keys(column: pa.Array) -> pa.Array:
        found = [list(gram_keys(word, common)) for word in column.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    lists = words.select("word", letters("word").alias("letters"), F.explode(keys("word")).alias("key"))
    lists = save(lists.select("word", "letters", F.col("key").startswith("+").alias("longer"),
                              F.xxhash64(F.substring("key", 2, 1 << 30)).alias("key")), "gram-lists")
    a = lists.where("not longer").select("key", F.col("word").alias("a"), F.col("letters").alias("la"))
    b = lists.select("key", "longer", F.col("word").alias("b"), F.col("letters").alias("lb"))
    pairs = a.join(b, "key").where(
        (F.bit_count(F.col("la").bitwiseXOR(F.col("lb"))) <= 2)
        & (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = pairs.select("a", "b").distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")


def follow_forms(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``word`` and ``root``: the last word reached from one form to the next.

    Every form is at least ``ratio`` times as frequent as its word and none occurs more than ``most``
    times, so the chains are short; each pass doubles the steps taken.
    """
    links = forms.select("word", F.col("form").alias("root"))
    steps = 1
    while ratio ** steps <= most:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = save(links.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return links


def variant_groups(docs: DataFrame, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of at least 7 letters and ``min_count`` occurrences in ``text``, with its group.

    ``n``: occurrences; ``n_near``: how many other such words are one character apart; ``form``: the
    most frequent of these (ties: the first in code-point order) if it occurs at least ``ratio`` times
    as often, and ``form_n`` its occurrences, else null; ``root``: the word reached by going from form
    to form, which names the group. Null texts have no words.
    """
    words = save(count_words(docs).where(F.col("n") >= min_count), "words")
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("m"))
    best = near_words(words.select("word")).join(counts, "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "b")).alias("best"))
    leads = -F.col("best.m") >= ratio * F.col("n")
    found = save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.b")).alias("form"), F.when(leads, -F.col("best.m")).alias("form_n")),
        "variants")
    most = found.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(found.where("form is not null"), most, ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
