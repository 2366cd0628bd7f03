"""Packing documents into token sequences along a space-filling curve.

Each document's token counts, hashed to 1,024 places, form a vector that is projected to three
dimensions. The position along a Hilbert curve through that space sorts documents so that
neighbours are alike; range partitions of that order are packed end to end and cut every
``SEQUENCE_TOKENS`` ids. Only the last sequence of a partition is short.

Defined results: a null or empty text is a document of its end id alone; repeated rows are packed
once each; an empty table gives no pieces. Equal positions are ordered by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm import words as W
from hackney.llm.components import save
from hackney.llm.tokens import encode_texts

SEQUENCE_TOKENS = 1024
END_ID = 0
PLACES, DIMENSIONS, BITS = 1024, 3, 10

_PROJECTION = np.random.default_rng(31).standard_normal((PLACES, DIMENSIONS))


def hilbert_position(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of rows of integer coordinates below ``2**bits``.

    Coordinates are first turned level by level into the curve's own axes, then their bits are
    interleaved, highest first.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def curve_keys(documents: list[bytes]) -> np.ndarray:
    """Hilbert position of each document from its token ids."""
    vectors = np.zeros((len(documents), DIMENSIONS))
    for i, ids in enumerate(documents):
        hashed = W.mix(np.frombuffer(ids, "<u4").astype(np.uint64)) & np.uint64(PLACES - 1)
        weight = np.sqrt(np.bincount(hashed.astype(np.int64), minlength=PLACES))
        vectors[i] = weight @ _PROJECTION / np.sqrt(weight @ weight)
    cells = np.clip((vectors + 3) / 6, 0, 1) * (2 ** BITS - 1)
    return hilbert_position(cells.astype(np.int64))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence."""
    @F.arrow_udf("struct<ids:binary,position:bigint>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, tokenizer_path, END_ID)
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(curve_keys(ids), pa.int64())],
            ["ids", "position"])

    encoded = save(docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*"),
                   "token-ids")
    order = ["position", "doc_id"]
    along = encoded.repartitionByRange(*order).sortWithinPartitions(*order, "ids")
    return along.select("doc_id", "ids").mapInArrow(
        _cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay one partition's documents end to end and cut at every full sequence."""
    at = TaskContext.get().partitionId() * (SEQUENCE_TOKENS << 40)
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            total, start = len(ids) // 4, 0
            while start < total:
                sequence, offset = divmod(at, SEQUENCE_TOKENS)
                length = min(total - start, SEQUENCE_TOKENS - offset)
                rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total,
                             sequence, offset))
                start += length
                at += length
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "ids" else pa.int64())
             for n, c in zip(names, columns)], names)
