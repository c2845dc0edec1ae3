"""Word-frequency jobs over the text corpus (table ``corpus_lines``).

``corpus_lines`` holds one row per line of each text file (``source_id,
file_name, line_no, line``); ``text_sources`` registers where each source is
published and its declared language.  Repeated rows are counted each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import unquote_pair_count, unquote_pair_token
from quarry.operators import sketches
from quarry.operators import text as ops
from quarry.operators.fetch import availability_by_key
from quarry.session import scratch_path
from quarry.sinks.files import (
    read_csv_report,
    write_pairs_text,
    write_parquet,
    write_partitioned_parquet,
    write_sorted_csv,
)
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines


def by_count_then_word() -> list:
    """Most frequent first, ties by word in binary order."""
    return [F.desc("count"), F.asc("word")]


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus lines table."""
    return read_table(spark, folder, "corpus_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often each cleaned word occurs in the corpus, case kept."""
    return ops.word_counts(corpus(spark, folder))


def word_counts_of_files(spark: SparkSession, text_folder: str) -> DataFrame:
    """Cleaned word counts of every text file under ``text_folder`` (read once, in splits)."""
    return ops.word_counts(read_lines(spark, text_folder))


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent cleaned words, ranked; ties by word in binary order."""
    return ops.top_n(word_count(spark, folder), n, by_count_then_word()).select(
        "rank", "word", "count"
    )


def word_frequency_report(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Write the word counts as one sorted CSV report with a header; return it read back."""
    sink = sink or scratch_path(spark, "word_frequency_report")
    write_sorted_csv(word_count(spark, folder), sink, by_count_then_word())
    return read_csv_report(spark, sink, "word STRING, count BIGINT")


def raw_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw space-separated tokens counted unchanged, empty tokens included."""
    return ops.token_counts(corpus(spark, folder))


def source_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered source: whether its file can be fetched, as a status row.

    The corpus plays the publishing server: a source answers 200 when the
    corpus holds at least one line of it, else 404.
    """
    sources = read_table(spark, folder, "text_sources").select("source_id", "url")
    return availability_by_key(sources, corpus(spark, folder), "source_id").select(
        "source_id", "url", "status", "available", "error"
    )


def checked_token_count(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Count raw tokens of the available sources only and record each source's status.

    Writes ``status/`` (one Parquet row per registered source) and
    ``counts/`` (text lines ``('token', n)``), then returns the counts read
    back from the text output.  An unavailable source is a status row, never
    a job failure.
    """
    sink = sink or scratch_path(spark, "checked_token_count")
    lines = corpus(spark, folder)
    status = source_availability(spark, folder)
    write_parquet(status.select("source_id", "url", "status", "available", "error"), f"{sink}/status")
    stored = spark.read.parquet(f"{sink}/status")
    available = stored.where("available").select("source_id")
    counts = ops.token_counts(lines.join(available, "source_id", "left_semi"))
    write_pairs_text(counts, f"{sink}/counts", "token")
    text = spark.read.option("lineSep", "\n").text(f"{sink}/counts")
    return text.select(
        unquote_pair_token("value").alias("token"), unquote_pair_count("value").alias("count")
    )


def delimited_value_counts(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """Lenient space-delimited read keeping field ``width``; value counts, most frequent first."""
    return ops.field_value_counts(corpus(spark, folder), width)


def word_initials(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty raw tokens counted, with the Unicode initial bucket of each."""
    return ops.token_initials(corpus(spark, folder), "unicode")


def word_initials_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty raw tokens counted, bucketed A-Z by an ASCII initial or ``other``."""
    return ops.token_initials(corpus(spark, folder), "ascii")


def word_index_parquet(
    spark: SparkSession, folder: str, sink: str | None = None, compression: str = "none"
) -> DataFrame:
    """Alphabetical word index: Parquet partitioned by initial bucket, read back."""
    sink = sink or scratch_path(spark, "word_index_parquet")
    write_partitioned_parquet(word_initials(spark, folder), sink, "capital", ["word"], compression)
    return spark.read.schema("word STRING, count BIGINT, capital STRING").parquet(sink)


def top_words_per_initial(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-empty raw tokens within each initial bucket."""
    ranked = ops.top_n_per_group(word_initials(spark, folder), ["capital"], n, by_count_then_word())
    return ranked.select("capital", "rank", "word", "count")


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word counts per source file."""
    return ops.word_counts_by(corpus(spark, folder), "file_name")


def word_weights_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each file apart: its words weighed by how few files share them."""
    return ops.word_weights(corpus(spark, folder))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that follow each other, and how much more often than chance would have it."""
    return ops.word_pairs(corpus(spark, folder))


def file_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, raw tokens, cleaned words and distinct words."""
    return ops.file_profile(corpus(spark, folder))


def words_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word counts per declared language of each line's source."""
    sources = read_table(spark, folder, "text_sources")
    return ops.word_counts_by_attribute(corpus(spark, folder), sources, "source_id", "lang").select(
        "lang", "word", "count"
    )


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct cleaned words (HyperLogLog++, 1% standard error)."""
    return ops.words(corpus(spark, folder)).agg(
        sketches.approx_distinct("word").alias("distinct_words")
    )


def approx_top_words(
    spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Words whose frequency may reach ``support`` of all words, with estimated counts."""
    return sketches.heavy_hitters(ops.words(corpus(spark, folder)), "word", support, error)
