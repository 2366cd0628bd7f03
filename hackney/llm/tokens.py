"""Token ids of whole texts, encoding each distinct word of a task once.

Byte-pair encodings never merge across certain places in a text, such as the start of a word, so a
text's ids are those of its words end to end. Words repeat far more often than texts do; a worker
keeps the ids of words it has met, within a bound, and asks the tokenizer only for new ones.

Files of plain byte-level encodings need no such memory: their ids also follow from the order of
their vocabulary, which a faster library reads. So do those of lower-case encodings that mark the end
of each word, for texts of Latin letters; there a zero byte stands for the mark.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

KNOWN_WORDS = 200_000
LONGEST_KNOWN = 64
TEXTS_AT_ONCE = 512

# Unicode white space, which tokenizers split at.
_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028,
                           0x2029, 0x202F, 0x205F, 0x3000]))
# A word takes one space before it along; of other white space the last character stands alone.
WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# The pattern by which byte-level tokenizer files split texts.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The steps of lower-case tokenizer files that mark the end of each word.
LOWER_STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
               {"type": "Lowercase"}]
WORD_END = "</w>"
# Outside these characters libraries may differ in what they compose, lower or count as letters.
_NOT_LATIN = re.compile("[^\t\n\r -~\xa0-\u02ff]")


class WordwiseEncoder:
    """Ids, as little-endian unsigned 32-bit integers, of texts cut by ``pattern``."""

    def __init__(self, pattern: re.Pattern, encode: Callable[[list[str]], list[list[int]]]):
        self.cut = pattern.findall
        self.encode_words = encode
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            cut = [self.cut(text) for text in texts[i:i + TEXTS_AT_ONCE]]
            full = len(self.known) > KNOWN_WORDS
            new = list(set().union(*cut).difference(self.known))
            ids = {word: np.array(found, "<u4").tobytes()
                   for word, found in zip(new, self.encode_words(new))}
            self.known.update(ids)
            out += [b"".join(map(self.known.__getitem__, words)) for words in cut]
            # Frequent words come early; once there are enough, rare ones are not kept.
            for word in new:
                if full or len(word) > LONGEST_KNOWN:
                    del self.known[word]
        return out


def ranked_encoding(path: str) -> tiktoken.Encoding | None:
    """An encoding with the ids of a tokenizer file, if that is plain byte-level pair encoding.

    The file must split by BYTE_LEVEL, change no characters, and number its tokens in the order of
    its merges.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"] or {}
    if (content["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split.get("use_regex", True)):
        return None
    return _by_rank(path, content, BYTE_LEVEL)


def _by_rank(path: str, content: dict, pattern: str, word_end: str = "") -> tiktoken.Encoding | None:
    """The encoding of a file's content if its tokens are numbered in the order of its merges.

    ``word_end`` at the end of a token becomes a zero byte.
    """
    model = content["model"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        return None
    # Such files show printable bytes as themselves and the others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [value for value in range(256) if value not in shown]
    value_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {}
    for token, i in model["vocab"].items():
        if token not in special:
            ends = bool(word_end) and token.endswith(word_end)
            ranks[bytes(value_of[c] for c in token[:len(token) - ends * len(word_end)]) + b"\0" * ends] = i
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def word_end_encoding(path: str) -> tuple[regex.Pattern, tiktoken.Encoding] | None:
    """How to cut lower-case text into words, and an encoding of words that each end in a zero byte, if a
    tokenizer file works in that way."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    steps = (content["pre_tokenizer"] or {}).get("pretokenizers", [])
    if ((content["normalizer"] or {}).get("normalizers") != LOWER_STEPS or model["type"] != "BPE"
            or model.get("end_of_word_suffix") != WORD_END or [s["type"] for s in steps] != ["Split", "ByteLevel"]
            or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True) or "Regex" not in steps[0]["pattern"]
            or steps[1]["add_prefix_space"] or steps[1].get("use_regex", True)):
        return None
    # Single characters with the mark are joined first, so they must come before all merges.
    merged = {"".join(p.split(" ") if isinstance(p, str) else p) for p in model["merges"]}
    single = [i for token, i in model["vocab"].items() if len(token.removesuffix(WORD_END)) == 1]
    if merged and max(single) > min(model["vocab"][token] for token in merged):
        return None
    encoding = _by_rank(path, content, "[^\0]+\0", WORD_END)
    return encoding and (regex.compile(steps[0]["pattern"]["Regex"]), encoding)


class FileEncoder(WordwiseEncoder):
    """The ids that a tokenizer file gives, without special tokens added around a text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ranked = ranked_encoding(path)
        self.word_end = word_end_encoding(path)
        self.special = [t.content.lower() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        super().__init__(WORDS, self._ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [one.ids for one in found]

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        if self.ranked:
            return [self._ranked_ids(text) for text in texts]
        if self.word_end is None:
            return super().encode(texts)
        cut, encoding = self.word_end
        other = [i for i, text in enumerate(texts) if _NOT_LATIN.search(text)]
        found = dict(zip(other, super().encode([texts[i] for i in other])))
        for i, text in enumerate(texts):
            if i not in found:
                words = "\0".join([*cut.findall(text.lower()), ""])
                found[i] = encoding.encode_to_numpy(words, disallowed_special=()).astype("<u4").tobytes()
        return [found[i] for i in range(len(texts))]

    def _ranked_ids(self, text: str) -> bytes:
        try:
            ids = self.ranked.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The pattern runs out of stack on very long white space.
            ids = np.array(self._ids([text])[0])
        return ids.astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Texts that spell out a special token are encoded whole: it changes the cuts."""
        whole = {i for i, text in enumerate(texts) if any(s in text.lower() for s in self.special)}
        out = self._plain(["" if i in whole else text for i, text in enumerate(texts)])
        for i in whole:
            out[i] = np.array(self._ids([texts[i]])[0], "<u4").tobytes()
        return out


@lru_cache(maxsize=4)
def file_encoder(path: str) -> FileEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return FileEncoder(path)


def encode_texts(texts: pa.Array, path: str, end_id: int) -> list[bytes]:
    """Ids of each text (null is empty) and then ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()
    return [ids + end for ids in file_encoder(path).encode([t or "" for t in texts.to_pylist()])]
