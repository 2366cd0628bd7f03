"""Connected groups of a link table, computed as joins and aggregations over the links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.session import new_work_dir


def save(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared work folder and read it back, so later steps start from it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (smallest id reachable) for every id that has a link.

    ``links`` has two bigint columns, ``a`` and ``b``; their order, repeats and links of an id to
    itself do not matter, and links with a null are ignored. Every pass points each id to the
    smallest id among its neighbours and joins neighbours to that id instead, in two
    alternating steps, until nothing changes; the number of passes grows with the logarithm of
    the longest chain. No step gathers a group: minima are aggregated before the shuffle.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and u != v").distinct())
    edges = save(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("k"), F.least("u", "m").alias("m"))
        edges = (both.where("v > u").join(low, F.col("u") == F.col("k"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = save(edges.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("group"))
            .union(edges.select(F.col("v"), F.col("v"))).distinct())


def marks(hashes: DataFrame, bits: int = 25) -> np.ndarray:
    """A map of ``2**bits`` bits (4 MB) that marks the first bits of the hashes in a bigint column."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - bits)
    words = (hashes.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("flags")).toPandas())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["flags"].to_numpy(np.int64)
    return table


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash is marked in a map of :func:`marks`."""
    at = (hashes.view(np.uint64) >> np.uint64(65 - len(table).bit_length() - 6)).astype(np.int64)
    return (table[at >> 6] >> (at & 63) & 1).astype(bool)


def likely_among(column: Column, wanted: DataFrame, bits: int = 25) -> Column:
    """Whether a bigint value is likely in the one bigint column of ``wanted``.

    True for every value that is, and for a few others. It thins out a large table before an exact
    join. The map sent to the tasks has ``2**bits`` bits (4 MB) however many values there are; as
    they grow, it lets more pass.
    """
    table = marks(wanted.select(F.xxhash64(wanted.columns[0]).alias("hash")), bits)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(is_marked(table, hashes.to_numpy(zero_copy_only=False)))

    return test(F.xxhash64(column))
