"""Whole jobs over a folder of tables: each takes (spark, folder) and reads ``documents.parquet`` there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    collocations,
    fingerprints,
    lines,
    near_duplicates,
    packing,
    passages,
    personal_data,
    pieces,
    quality,
    related_packing,
    sharding,
    toxicity,
    whitening,
)
from quarry.llm.tables import documents
from quarry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised, cut and packed into sequences of 4096 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by text statistics and by its distance from the corpus's languages."""
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge_quality(documents(spark, folder))
    return judged.select(*counts, "base_failed", "kept", "class_distance", "word_distance")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, and how near they are."""
    return fingerprints.compare_edited(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored for toxicity by a model trained on the labelled ones."""
    return toxicity.score_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 random shards of equal counts, with the size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_rows(documents(spark, folder), 16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has."""
    kept = passages.remove_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates (0.85 or more alike) that it belongs to."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that equal or resemble an earlier one."""
    kept = lines.remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _of_kind(name: str):
    return lambda span: span["kind"] == personal_data.KINDS.index(name)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data."""
    found = personal_data.find_personal_data(documents(spark, folder))
    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    base = F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.written(F.col("spans")).alias("spans"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, folder)
    encoded = pieces.encode_documents(docs.select("doc_id", "text"), model)
    decoded = pieces.decode_documents(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that are most typical of each language."""
    return collocations.find_collocations(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading components of all, scaled to a variance of one."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def related_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens beside related ones."""
    return related_packing.pack_related(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
