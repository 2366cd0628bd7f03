"""A store of token ids: every document compressed alone with one shared dictionary.

A store is a folder with two Parquet tables, so it can live wherever Spark writes. ``blocks`` holds
runs of documents in ascending ``doc_id`` order: their ids and token counts, the offset of each
compressed document in ``data``, and the hash of the dictionary they need. ``dictionary`` holds
that Zstandard dictionary, trained on serialized id arrays. To read one document, Parquet's
statistics find its block and the offsets its bytes.

Defined results: null and empty texts are stored as their end id alone; rows with the same
``doc_id`` are all stored, next to each other; null ids come first; an empty table gives an empty
store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.tokens import encode_texts

END_ID = 1
SAMPLE_DOCUMENTS = 1_000
SAMPLE_BYTES = 1 << 16
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 21

_BLOCK = ("part int, start bigint, n_tokens bigint, first_doc bigint, last_doc bigint, "
          "dictionary string, doc_ids array<bigint>, tokens array<bigint>, "
          "offsets array<bigint>, data binary")
_IDS = "doc_id bigint, part int, start bigint, n_tokens bigint, ids binary"


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """Train on about SAMPLE_DOCUMENTS documents, at most SAMPLE_BYTES of ids of each.

    The dictionary changes only how small the store is, never what is read from it. Where the
    sample is too small to train on, its ids themselves serve as dictionary.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([ids[:SAMPLE_BYTES] for ids in encode_texts(texts, tokenizer_path, END_ID)],
                        pa.binary())

    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    drawn = docs.where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= share)
    sample = [bytes(row[0]) for row in
              drawn.select(encode("text")).limit(2 * SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[:DICTIONARY_BYTES]


def write_store(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Encode every document and write the store to a new ``folder``."""
    trained = train_dictionary(docs, tokenizer_path)
    name = hashlib.sha256(trained).hexdigest()
    schema = pa.schema([
        ("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
        ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("dictionary", pa.string()),
        ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())), ("data", pa.binary())])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(trained), write_content_size=True)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, tokens, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            present = [d for d in doc_ids if d is not None]
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            row = {"part": part, "start": start, "n_tokens": sum(tokens),
                   "first_doc": min(present, default=None), "last_doc": max(present, default=None),
                   "dictionary": name, "doc_ids": doc_ids, "tokens": tokens,
                   "offsets": offsets.tolist(), "data": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            encoded = encode_texts(batch["text"], tokenizer_path, END_ID)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                frames.append(packer.compress(ids))
                doc_ids.append(doc_id)
                tokens.append(len(ids) // 4)
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start += sum(tokens)
                    doc_ids, tokens, frames, size = [], [], [], 0
        if doc_ids:
            yield block()

    # The hash splits rows that share an id over partitions, should there be very many.
    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(compress, _BLOCK).write.option("compression", "none")
     .parquet(f"{folder}/blocks"))
    (docs.sparkSession.createDataFrame([(name, bytearray(trained))], "name string, data binary")
     .write.parquet(f"{folder}/dictionary"))


def _decompress(blocks: DataFrame, folder: str, doc_id: int | None = None) -> DataFrame:
    """The documents of blocks, or only those with ``doc_id``; others stay compressed."""
    saved = blocks.sparkSession.read.parquet(f"{folder}/dictionary").collect()
    known = {row["name"]: bytes(row["data"]) for row in saved}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
                  for name, data in known.items()}
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                starts = row["start"] + np.concatenate([[0], np.cumsum(row["tokens"])])
                wanted = [k for k, d in enumerate(row["doc_ids"]) if doc_id is None or d == doc_id]
                at, data = row["offsets"], row["data"]
                ids = [opener[row["dictionary"]].decompress(data[at[k]:at[k + 1]]) for k in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][k] for k in wanted], pa.int64()),
                     pa.array([row["part"]] * len(wanted), pa.int32()),
                     pa.array([int(starts[k]) for k in wanted], pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(read, _IDS)


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each partition written, so both the window and the broadcast stay small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                          .alias("before"))
    return (_decompress(blocks, folder).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def read_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of one document, without opening the others."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    return _decompress(blocks, folder, doc_id).select("doc_id", "n_tokens", "ids")
