"""License notices in texts: set phrases, and blocks of words that contain a known notice.

A text block matches a notice if it holds at least a given share of the notice's distinct words. A
block is any stretch of as many words as the notice has, so a notice is found wherever it stands, across
line breaks and with small changes. The search is a set-similarity join with exact results:

* words are ordered by how many documents of the whole corpus have them, rarest first;
* length: a text with fewer words than a match needs is left out;
* prefix: a matching block holds one of the notice's rarest words, ``size - needed + 1`` of them;
* position: such a word counts only if enough of the notice's words stand within a block of it;
* the blocks around the words that are left are counted exactly.

The notices are few and fixed, so each task holds them all and the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.llm import words as W

# Phrases that name a license by themselves.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Common license notices, by the label that a text containing them gets.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions"""),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied."""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either version
        3 of the License, or (at your option) any later version."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at"""),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0
        International License."""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0
        International License."""),
]

# Share of a notice's distinct words that a block has to hold.
CONTAINED = 0.9

# Bytes between words: ASCII other than digits and lower-case letters.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = True
_BETWEEN[48:58] = _BETWEEN[97:123] = False

RESULT = ("n_words bigint, phrases array<struct<label:string,word:bigint>>, "
          "notices array<struct<label:string,word:bigint,contained:double>>")
PHRASE = pa.struct([("label", pa.string()), ("word", pa.int64())])
NOTICE = pa.struct([("label", pa.string()), ("word", pa.int64()), ("contained", pa.float64())])


def split_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Lower-case words of a slice of texts end to end, and where each text's words begin."""
    for _, _, data, bounds in W.text_slices(texts):
        data = W.lower(data)
        inside = ~_BETWEEN[data]
        starts, ends = W.runs(inside, bounds)
        yield W.span_column(data, inside, ends - starts), np.searchsorted(starts, bounds)


def plain_words(text: str) -> list[str]:
    return next(split_words(pa.array([text])))[0].to_pylist()


@dataclass(frozen=True)
class Notice:
    """A notice as the numbers of its words; its distinct words come rarest first."""

    label: str
    length: int
    words: np.ndarray
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.needed + 1]


@dataclass(frozen=True)
class LicenseIndex:
    """Numbered words of all phrases and notices, and these as numbers."""

    vocabulary: pa.Array
    phrases: list[tuple[str, np.ndarray]]
    notices: list[Notice]


def document_counts(texts: Column, docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """In how many documents each word of a small vocabulary occurs, over the whole table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words, first in split_words(batch[0]):
                known = _numbers(words, vocabulary)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                seen = np.unique(owner[known >= 0] * len(vocabulary) + known[known >= 0])
                total += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                         ["number", "n"])

    found = docs.select(texts).mapInArrow(count, "number bigint, n bigint").groupBy("number").agg(
        F.sum("n").alias("n"))
    out = np.zeros(len(vocabulary), np.int64)
    for row in found.collect():
        out[row.number] = row.n
    return out


def index_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES, contained: float = CONTAINED) -> LicenseIndex:
    """Prepare notices and phrases for :func:`find_licenses`, with word counts from ``text``."""
    split = [(label, plain_words(text)) for label, text in notices]
    named = [(label, plain_words(text)) for text, label in phrases.items()]
    vocabulary = pa.array(sorted({w for _, words in split + named for w in words}), pa.string())
    counts = document_counts(F.col("text"), docs, vocabulary)
    number = {w: i for i, w in enumerate(vocabulary.to_pylist())}
    found = []
    for label, words in split:
        order = np.array(sorted({number[w] for w in words}, key=lambda i: (counts[i], i)))
        found.append(Notice(label, len(words), order, math.ceil(contained * len(order) - 1e-9)))
    return LicenseIndex(vocabulary, [(label, np.array([number[w] for w in words]))
                                     for label, words in named], found)


def _numbers(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()


def phrase_places(known: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand one after the other within one text."""
    count = max(len(known) - len(phrase) + 1, 0)
    same = text[:count] == text[len(text) - count:]
    for i, word in enumerate(phrase):
        same &= known[i:i + count] == word
    return np.flatnonzero(same)


def notice_blocks(known: np.ndarray, first: np.ndarray, text: np.ndarray, notice: Notice
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks that hold enough of a notice, and the share that each holds.

    Blocks that overlap count as one place, with the largest share.
    """
    member = np.isin(known, notice.words)
    anchors = np.flatnonzero(np.isin(known, notice.prefix))
    size = np.diff(first)
    anchors = anchors[size[text[anchors]] >= notice.needed]
    reach = np.concatenate([[0], np.cumsum(member)])
    low = np.maximum(anchors - notice.length + 1, first[text[anchors]])
    high = np.minimum(anchors + notice.length, first[text[anchors] + 1])
    near = reach[high] - reach[low] >= notice.needed
    low, high = low[near], high[near]
    if not len(low):
        return low, low.astype(float)
    # All member words within reach of an anchor, and for each the block starts that it adds to: those
    # that it follows by less than a block and that do not hold the same word before it.
    edge = np.zeros(len(known) + 1, np.int64)
    np.add.at(edge, low, 1)
    np.add.at(edge, high, -1)
    at = np.flatnonzero(member & (np.cumsum(edge)[:-1] > 0))
    order = np.lexsort((at, known[at], text[at]))
    word, where = known[at][order], at[order]
    again = (word[1:] == word[:-1]) & (text[where[1:]] == text[where[:-1]])
    begin = np.maximum(where - notice.length + 1, first[text[where]])
    begin[1:] = np.where(again, np.maximum(begin[1:], where[:-1] + 1), begin[1:])
    edge = np.zeros(len(known) + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, where + 1, -1)
    held = np.cumsum(edge)[:-1]
    start = np.flatnonzero(held >= notice.needed)
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) >= notice.length) | (text[start[1:]] != text[start[:-1]])
    best = np.maximum.reduceat(held[start], np.flatnonzero(new)) if len(start) else held[:0]
    return start[new], best / len(notice.words)


def find_licenses(text: Column, index: LicenseIndex) -> Column:
    """A struct of what a text says about licenses; a null text is empty.

    ``n_words``; ``phrases``: every place of a phrase, with its label and first word; ``notices``: every
    block that contains a notice, with its label, first word and the share of the notice's distinct
    words in it. Words are runs of digits, letters and all characters beyond ASCII; A-Z count as lower
    case.
    """
    def find(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(PHRASE)),
                                       ("notices", pa.list_(NOTICE))]))]
        for words, first in split_words(texts):
            known = _numbers(words, index.vocabulary)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            named = [(label, phrase_places(known, owner, phrase)) for label, phrase in index.phrases]
            blocks = [(notice.label, *notice_blocks(known, first, owner, notice))
                      for notice in index.notices]
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), _by_text(named, first, owner, PHRASE),
                 _by_text(blocks, first, owner, NOTICE)], ["n_words", "phrases", "notices"]))
        return pa.concat_arrays(out)

    return F.arrow_udf(find, RESULT)(text)


def _by_text(found: list[tuple], first: np.ndarray, owner: np.ndarray, kind: pa.StructType
             ) -> pa.Array:
    """Places found for each label, as one list per text in the order of their words."""
    at = np.concatenate([places for _, places, *_ in found])
    label = np.repeat([label for label, *_ in found], [len(places) for _, places, *_ in found])
    order = np.lexsort((label, at))
    at, label = at[order], label[order]
    values = [np.concatenate(column)[order] for column in zip(*[rest for _, _, *rest in found])]
    rows = pa.StructArray.from_arrays(
        [pa.array(label, pa.string()), pa.array(at - first[owner[at]], pa.int64()),
         *[pa.array(v) for v in values]], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first), pa.int32()), rows)
