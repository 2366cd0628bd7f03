"""SentencePiece byte-pair encoding by a table of last tokens, and decoding.

Characters that stand side by side in no token are never merged, so texts are first cut between them.
The encoding of every prefix of such a part ends in one certain token: the longest one that ends there
and may follow the last token of the prefix before it. Whether two tokens may stand side by side is
settled once per pair. A worker keeps the ids of the prefixes it has met, within a bound, so a new part
only costs the characters after its longest known prefix.

The method needs a model with identity normalisation, a space put before each text, byte fallback,
and no token with a space after another character; ``PieceCodec`` checks the last two.

Defined results: a null or empty text has its end id alone, and decodes to an empty text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Prefixes that a worker keeps, and the longest part whose prefixes are kept.
KNOWN_PREFIXES = 500_000
# Once there are enough, new parts are kept whole, and only until there are so many.
RARE_PARTS = 100_000
LONGEST_KNOWN = 64
KNOWN_PAIRS = 1_000_000


class PieceCodec:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.end_id = model.eos_id()
        self.byte_id = {int(self.text[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i)
                                                or model.is_unknown(i) or model.is_unused(i))]
        if len(self.byte_id) != 256 or any(" " in self.text[i].lstrip(" ") for i in plain):
            raise ValueError("the model lacks byte fallback or has tokens that span words")
        self.bytes_only = set(self.byte_id.values())
        self.id_of = {self.text[i]: i for i in plain}
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        # Ids are kept as little-endian bytes, a pair of tokens as those of both.
        self.follows: dict[bytes, bool] = {}
        self.tokens: dict[str, bytes] = {}
        # The two tokens that each longer one is merged from.
        self.halves: dict[str, tuple[str, str]] = {}
        for piece, i in self.id_of.items():
            parts = self.merge(piece, stop=2)
            if len(piece) == 1 or len(parts) == 2:
                self.tokens[piece] = _as_bytes([i])
                if len(piece) > 1:
                    self.halves[piece] = parts[0], parts[1]
        # How long tokens of three or more characters are, by their last three, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self.halves:
            sizes.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.sizes = {tail: sorted(found, reverse=True) for tail, found in sizes.items()}
        self.joined = np.zeros(1 << 21, bool)
        for piece in self.halves:
            self.joined[_neighbours(piece)] = True
        self.known = _Known(self.part_ids)
        out = [b""] * size
        for i in plain:
            out[i] = self.text[i].encode()
        for value, i in self.byte_id.items():
            out[i] = bytes([value])
        self.out = pa.array(out, pa.binary())

    def merge(self, text: str, stop: int = 1) -> list[str]:
        """Join the best-scored pair of neighbours, leftmost first, until none is a token or ``stop`` parts
        are left."""
        parts = list(text)
        while len(parts) > stop:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is merged.

        Going back from the last merge to the first, no token may join the texts that meet at the border
        before the next merge there would take one of them away.
        """
        a, b = self.text[left], self.text[right]
        before, from_left = -math.inf, True
        while True:
            joined = self.score.get(a + b, -math.inf)
            # Of equal scores the leftmost pair is merged first.
            if joined > before or (joined == before > -math.inf and not from_left):
                return False
            of_a = self.score[a] if a in self.halves else math.inf
            of_b = self.score[b] if b in self.halves else math.inf
            if of_a == of_b == math.inf:
                return True
            # The later of the two merges is undone.
            from_left = of_a < of_b
            before = min(of_a, of_b)
            if from_left:
                a = self.halves[a][1]
            else:
                b = self.halves[b][0]

    def _fits(self, pair: bytes) -> bool:
        """Whether the second of two ids may come after the first; the answer is kept."""
        if len(self.follows) > KNOWN_PAIRS:
            self.follows.clear()
        left, right = np.frombuffer(pair, "<u4").tolist()
        # A character without a token never merges.
        self.follows[pair] = found = left in self.bytes_only or self.may_follow(left, right)
        return found

    def last_token(self, part: str, end: int, before: list[bytes]) -> tuple[int, bytes]:
        """Where the last token of the first ``end`` characters begins, and its id.

        ``before`` has the ids, or at least the last one, of every shorter prefix.
        """
        for size in self.sizes.get(part[end - 3:end], (2, 1)) if end > 2 else range(end, 0, -1):
            begin = end - size
            if begin >= 0 and (token := self.tokens.get(part[begin:end])):
                if begin == 0:
                    return begin, token
                pair = before[begin][-4:] + token
                fits = self.follows.get(pair)
                if fits or fits is None and self._fits(pair):
                    return begin, token
        return end - 1, _as_bytes([self.byte_id[b] for b in part[end - 1].encode()])

    def part_ids(self, part: str) -> bytes:
        """Ids of a part that is not known yet."""
        if len(part) > LONGEST_KNOWN:
            return self._long_part_ids(part)
        before, known = [b""], self.known
        keep = len(known) <= KNOWN_PREFIXES
        for end in range(1, len(part) + 1):
            prefix = part[:end]
            ids = known.get(prefix)
            if ids is None:
                begin, token = self.last_token(part, end, before)
                ids = before[begin] + token
                if keep:
                    known[prefix] = ids
            before.append(ids)
        return before[-1]

    def _long_part_ids(self, part: str) -> bytes:
        begins, last = [0], [b""]
        for end in range(1, len(part) + 1):
            begin, token = self.last_token(part, end, last)
            begins.append(begin)
            last.append(token)
        ids, end = [], len(part)
        while end:
            ids.append(last[end])
            end = begins[end]
        return b"".join(reversed(ids))

    def encode_text(self, text: str) -> bytes:
        """Ids of a text that starts with the space put before it."""
        cuts = (np.flatnonzero(~self.joined[_neighbours(text)]) + 1).tolist()
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        return b"".join(map(self.known.__getitem__, parts))

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text and the end id."""
        end = _as_bytes([self.end_id])
        return [np.frombuffer((self.encode_text(" " + t.replace(SPACE, " ")) if t else b"") + end, "<i4")
                for t in texts.to_pylist()]

    def decode(self, rows: pa.ListArray) -> list[str]:
        """The text of each row of ids; the space put before the text is taken off again."""
        tokens = pa.ListArray.from_arrays(rows.offsets, self.out.take(rows.values))
        joined = pc.if_else(rows.is_valid(), pc.binary_join(tokens, b""), b"")
        return [text.removeprefix(b" ").decode("utf-8", "replace") for text in joined.to_pylist()]


class _Known(dict):
    """Ids by part of a text; those of a new part are asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find
        self.rare: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.rare.get(part)
        if ids is None:
            ids = self.find(part)
            if len(self) > KNOWN_PREFIXES:
                if len(self.rare) > RARE_PARTS:
                    self.rare.clear()
                if len(part) <= LONGEST_KNOWN:
                    self.rare[part] = ids
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _neighbours(text: str) -> np.ndarray:
    """A number below 2**21 for each two characters side by side. Other pairs may have the same."""
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (chars[:-1] * np.uint32(0x9E3779B1) ^ chars[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(11)


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per worker."""
    return PieceCodec(path)


def encode_pieces(text: Column, model_path: str) -> Column:
    """Array of the ids of a text column, the end id last."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = codec(model_path).encode_texts(texts)
        ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(rows or [np.zeros(0, np.int32)]))
    return encode(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of an array of ids."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(codec(model_path).decode(rows), pa.string())
    return decode(ids)
