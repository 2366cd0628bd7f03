"""Asking the whole corpus about strings of a shard of documents.

Some steps need to know, for very many short strings of a document, how often or where else the
corpus has them. A row per string would cost far more than the texts. Here documents are dealt into
shards of bounded size; a shard sends each of its distinct keys once, as packed arrays split by key
over ``parts`` groups; each group sees a key's rows from all shards and sends back one packed array
of answers to each. A string that very many documents share costs one key per
shard, so no group grows with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SHARD_BYTES = 1 << 24
LAST_ID = np.iinfo(np.int64).max

ASKED = "part int, shard int, keys binary, counts binary, ids array<bigint>, id_counts array<int>"
ANSWERED = "shard int, part int, names binary, answer binary, total bigint, present bigint"


@dataclass(frozen=True)
class Shards:
    """Documents dealt into ``parts`` shards; texts are kept compressed."""

    rows: DataFrame
    parts: int


def deal_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
    """Deal ``docs`` (``doc_id``, ``text`` and any other columns) into shards.

    The result stays on the executors' disks, and is made again from ``docs`` where an executor is
    lost. Release it with ``rows.unpersist()``.
    """
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        return pa.array([packer.compress((t or "").encode()) for t in texts.to_pylist()],
                        pa.binary())

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(max(1, -(-size // shard_bytes)))
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in docs.columns if c != "text"]
    rows = (docs.select(*others, F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
                        .alias("shard"), pack("text").alias("data"))
            .repartition(width, "shard").persist(StorageLevel.DISK_ONLY))
    return Shards(rows, parts)


def visit(shards: Shards, answers: DataFrame | None, work: Callable, schema: T.StructType | str) -> DataFrame:
    """Run ``work(shard, documents, answers)`` on every shard; it returns record batches.

    ``documents`` and ``answers`` are Arrow tables; there are no answers in the first round. A shard
    may have nothing to return.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    nothing = to_arrow_schema(schema).empty_table()

    def joined(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        batches = list(batches)
        return pa.Table.from_batches(batches) if batches else nothing

    def one(table: pa.Table) -> pa.Table:
        return joined(work(table["shard"][0].as_py(), table, None))

    def both(table: pa.Table, answered: pa.Table) -> pa.Table:
        return joined(work(table["shard"][0].as_py() if len(table) else -1, table, answered))

    grouped = shards.rows.groupBy("shard")
    if answers is None:
        return grouped.applyInArrow(one, schema)
    return grouped.cogroup(answers.groupBy("shard")).applyInArrow(both, schema)


def text_groups(table: pa.Table, limit: int = 1 << 18
                ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows, text bytes and bounds of a shard's documents, about ``limit`` bytes at a time."""
    opener = zstandard.ZstdDecompressor()
    first, texts, size = 0, [], 0
    for i, data in enumerate(table["data"]):
        texts.append(opener.decompress(data.as_py()))
        size += len(texts[-1])
        if size >= limit or i == len(table) - 1:
            yield table.slice(first, len(texts)), *_joined(texts)
            first, texts, size = i + 1, [], 0


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(texts), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


def packed(numbers: np.ndarray) -> bytes:
    """Counts as unsigned integers of the smallest width that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def unpacked(raw: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`packed` wrote."""
    return np.frombuffer(raw, f"<u{max(len(raw) // max(count, 1), 1)}")


class Deal:
    """How an array of keys splits into parts; ``ids`` orders the keys within a part."""

    def __init__(self, keys: np.ndarray, parts: int, ids: np.ndarray | None = None):
        part = (keys % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable") if ids is None else np.lexsort((ids, part))
        self.begin = np.searchsorted(part[self.order], np.arange(parts + 1))
        self.keys, self.ids, self.parts = keys, ids, parts

    def ask(self, shard: int, width: str = "<u8", counts: np.ndarray | None = None
            ) -> Iterator[pa.RecordBatch]:
        """One row for each part that has keys, with their document ids or counts.

        Keys sent as "<u4" are the 32 bits above those that chose the part.
        """
        for part in np.flatnonzero(np.diff(self.begin)):
            at = self.order[self.begin[part]:self.begin[part + 1]]
            ids = repeats = None
            if self.ids is not None:
                ids, repeats = np.unique(self.ids[at], return_counts=True)
            sent = self.keys[at] if width == "<u8" else self.keys[at] // np.uint64(self.parts)
            numbers = None if counts is None else packed(counts[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
                 pa.array([sent.astype(width).tobytes()], pa.binary()),
                 pa.array([numbers], pa.binary()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([repeats], pa.list_(pa.int32()))],
                ["part", "shard", "keys", "counts", "ids", "id_counts"])

    def read(self, answers: pa.Table, kind: str) -> np.ndarray:
        """One value for each key: flags ("bits") or counts, as a numpy type."""
        out = np.zeros(len(self.keys), bool if kind == "bits" else kind)
        for part, raw in zip(answers["part"].to_pylist(), answers["answer"].to_pylist()):
            at = self.order[self.begin[part]:self.begin[part + 1]]
            out[at] = (np.unpackbits(np.frombuffer(raw, np.uint8))[:len(at)] if kind == "bits"
                       else unpacked(raw, len(at)))
        return out


def resolve(asked: DataFrame, answer: Callable, width: str = "<u8") -> DataFrame:
    """Answer each part's questions with the keys of all shards in sight.

    ``answer(keys, ids, counts)`` gets parallel arrays and returns a value for each key, which keys
    to name in the answer (None: no names, all values), and two totals that belong to the part. Flags
    are sent as bits and unsigned values, which are counts, as :func:`packed` writes them.
    """
    def one(table: pa.Table) -> pa.Table:
        raw = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(raw), width)
        sizes = [len(k) // np.dtype(width).itemsize for k in raw]
        ends = np.cumsum(sizes)
        ids = counts = None
        if table["ids"].null_count == 0:
            ids = np.repeat(table["ids"].combine_chunks().flatten().to_numpy(),
                            table["id_counts"].combine_chunks().flatten().to_numpy())
        if table["counts"].null_count == 0:
            counts = np.concatenate([*map(unpacked, table["counts"].to_pylist(), sizes)])
        values, named, total, present = answer(keys, ids, counts)
        names, answers = [], []
        for a, b in zip(np.concatenate([[0], ends[:-1]]), ends):
            value, use = values[a:b], slice(None) if named is None else named[a:b]
            names.append(b"" if named is None else keys[a:b][use].tobytes())
            value = value[use]
            answers.append(np.packbits(value).tobytes() if value.dtype == bool else
                           packed(value) if value.dtype == np.uint64 else value.tobytes())
        rest = [0] * (len(raw) - 1)
        return pa.table({"shard": table["shard"], "part": table["part"],
                         "names": pa.array(names, pa.binary()),
                         "answer": pa.array(answers, pa.binary()),
                         "total": pa.array([total, *rest], pa.int64()),
                         "present": pa.array([present, *rest], pa.int64())})
    return asked.groupBy("part").applyInArrow(one, ANSWERED)
