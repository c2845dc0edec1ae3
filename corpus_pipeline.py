"""From raw documents to training sequences, in five stages.

``run(spark, folder)`` reads ``documents.parquet`` in the folder and applies the stages in
order.  Every stage's result is written to the work folder before the next one reads it, so
a lost executor never costs more than the stage at hand.  All stages but the last take and
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import lines, near_duplicates, packing, personal_data, quality
from quarry.llm.jobs import tokenizer_file
from quarry.llm.tables import documents
from quarry.sources.tables import stored


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars (if there is one) as the texts now are."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


def keep_running_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or aren't running text."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that equal or resemble an earlier one; no document is dropped."""
    return _measured(lines.remove_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates (0.8 or more alike)."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(personal_data.mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_running_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
