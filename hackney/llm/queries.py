"""Corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import (hash_forest, id_store, language, licenses, line_dedup, near_dedup, ngram_lm,
                         packing, pieces, quality_rules, repeats)
from hackney.session import new_work_dir
from hackney.sources.tables import read_table


def rate_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality_rules.fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    judged = docs.select("doc_id", quality_rules.judge_quality(F.col("text"), model).alias("j"))
    return judged.select("doc_id", *[f"j.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "quality")])


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one kept."""
    return near_dedup.near_duplicate_groups(read_table(spark, sf_dir, "documents"), percent=85)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
                   ) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"),
                                    _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def piece_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
                     ) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    ids = read_table(spark, sf_dir, "documents").select(
        "doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"))


def store_token_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
                    ) -> DataFrame:
    """Write every document's token ids to a compressed store and read them back."""
    folder = new_work_dir(spark, "id-store")
    id_store.write_store(read_table(spark, sf_dir, "documents"), folder,
                         _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return id_store.read_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the third of four folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.identify_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def search_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document less the 50-byte strings of earlier documents, as digest and sizes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs)
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model learned outside the third of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    found = ngram_lm.score_texts(docs, F.coalesce(_fold(7) != 2, F.lit(True)))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line nearly repeats."""
    docs = read_table(spark, sf_dir, "documents")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, from set phrases and from notices that it contains."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", licenses.find_licenses(F.col("text"), licenses.index_notices(docs))
                        .alias("f"))
    phrases, notices = F.col("f.phrases"), F.col("f.notices")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "f.n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases.word).alias("first_word"), F.array_max(phrases.word).alias("last_word"),
        joined(phrases.label).alias("base_labels"),
        joined(F.concat(phrases.label, notices.label)).alias("labels"),
        F.coalesce(F.array_max(notices.contained), F.lit(0.0)).alias("score"))
