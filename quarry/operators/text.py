"""Word and token statistics over a DataFrame of text lines.

Every function takes a DataFrame with a string ``line`` column (one row per
line, repeated rows counted each time) and returns an aggregate.  Counting is
a ``groupBy`` whose partial aggregation runs before the shuffle, so a word or
file that dominates the corpus is combined on the map side instead of landing
whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    initial_bucket,
    line_words,
    raw_tokens,
    strip_cr,
)
from quarry.sources.tables import stored


def _cols(keep: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in keep]


def tokens(lines: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """One row per raw token (``token``), with the ``keep`` columns of its line."""
    return lines.select(*_cols(keep), F.explode(raw_tokens(strip_cr(line))).alias("token"))


def words(lines: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """One row per cleaned word (``word``), at most one per token."""
    return lines.select(*_cols(keep), F.explode(line_words(strip_cr(line))).alias("word"))


def count_rows(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key, as BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, count``: how often each cleaned word occurs, case kept."""
    return count_rows(words(lines), "word")


def token_counts(lines: DataFrame) -> DataFrame:
    """``token, count``: raw tokens unchanged, empty ones included."""
    return count_rows(tokens(lines), "token")


def word_counts_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Cleaned word counts per value of ``keys`` (for example per file)."""
    return count_rows(words(lines, keep=keys), *keys, "word")


def token_initials(lines: DataFrame, alphabet: str = "unicode") -> DataFrame:
    """``word, count, capital`` for every distinct non-empty raw token.

    The bucket is computed after counting, once per distinct token.
    """
    counts = count_rows(tokens(lines).where(F.col("token") != ""), "token")
    return counts.select(
        F.col("token").alias("word"),
        "count",
        initial_bucket("token", alphabet).alias("capital"),
    )


def field_value_counts(lines: DataFrame, width: int = 2, line: str = "line") -> DataFrame:
    """Lenient space-delimited read keeping field ``width`` of each line.

    Lines with more than ``width`` fields are skipped, lines with fewer yield
    nothing, empty values are not counted.  Result ``value, count``, most
    frequent first.
    """
    fields = raw_tokens(strip_cr(line))
    value = F.when(F.size(fields) == width, F.element_at(fields, width))
    picked = lines.select(value.alias("value")).where(F.col("value") != "")
    return count_rows(picked, "value").orderBy(F.desc("count"), F.asc("value"))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in column ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one small
    merge; the numbering then runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    The rank filter lets Spark insert a partial group limit before the shuffle,
    so each map task sends at most ``n`` rows per group even for a huge group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def file_profile(lines: DataFrame, file: str = "file_name") -> DataFrame:
    """Per file: ``lines``, raw ``tokens``, ``words`` and ``distinct_words``.

    One pass: each line is tokenised once and expanded to one row per word
    (one row for a line without words); the first row of a line carries the
    line's own counts.  The distinct count is Spark's two-level distinct
    aggregation, so a file with a large share of the corpus is not gathered
    in one task.
    """
    per_line = lines.select(
        F.col(file),
        F.size(raw_tokens(strip_cr("line"))).alias("n_tokens"),
        line_words(strip_cr("line")).alias("ws"),
    )
    rows = per_line.select(file, "n_tokens", F.posexplode_outer("ws").alias("pos", "word"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy(file).agg(
        F.count_if(first_of_line).alias("lines"),
        F.sum(F.when(first_of_line, F.col("n_tokens")).otherwise(F.lit(0))).cast("bigint").alias("tokens"),
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"),
    )


def word_weights(lines: DataFrame, file: str = "file_name", line_no: str = "line_no") -> DataFrame:
    """How much each word sets its file apart: its count there, weighed by how few files have it.

    ``weight`` is ``count * ln(files in all / files with the word)``, so a word of every file
    weighs nothing.  Lines with equal file and number are copies and count once.  Result:
    the file, ``word, count, first_line, files, weight``.
    """
    once = lines.groupBy(file, line_no).agg(F.min("line").alias("line"))
    per_file = words(once, keep=[file, line_no]).groupBy(file, "word")
    # Read twice below, and much smaller than the text.
    counts = stored(per_file.agg(F.count("*").alias("count"), F.min(line_no).alias("first_line")), "word-weights")
    all_files = lines.select(file).distinct().count()
    joined = counts.join(count_rows(counts, "word", name="files"), "word")
    weight = F.col("count") * F.log(F.lit(all_files) / F.col("files"))
    return joined.select(file, "word", "count", "first_line", "files", weight.alias("weight"))


def word_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """How often each word is followed by another in its line, and how much that exceeds chance.

    ``first_word, second_word, count, first_count, second_count, strength``; the middle two count
    all pairs with that first or second word.  Tokens without a word are skipped.
    """
    found = lines.select(line_words(strip_cr(line)).alias("ws")).where(F.size("ws") > 1)
    follows = F.slice("ws", F.lit(2), F.size("ws") - 1)
    pairs = found.select(F.inline(F.arrays_zip(F.slice("ws", F.lit(1), F.size("ws") - 1).alias("first_word"), follows.alias("second_word"))))
    # Read four times below, and much smaller than the text.
    counts = stored(count_rows(pairs, "first_word", "second_word"), "word-pairs")
    first = counts.groupBy("first_word").agg(F.sum("count").alias("first_count"))
    second = counts.groupBy("second_word").agg(F.sum("count").alias("second_count"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    chance = F.col("first_count").cast("double") * F.col("second_count") / F.lit(total)
    joined = counts.join(first, "first_word").join(second, "second_word")
    return joined.select("first_word", "second_word", "count", "first_count", "second_count", (F.col("count") / chance).alias("strength"))


def word_counts_by_attribute(
    lines: DataFrame, catalogue: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Cleaned word counts per ``attribute`` of each line's catalogue row.

    Counts are first reduced per ``(key, word)``, so the join with the
    catalogue moves one row per distinct word of each key, not one per token.
    Lines whose key is missing from the catalogue are left out; a null
    attribute is its own group.
    """
    per_key = count_rows(words(lines, keep=[key]), key, "word")
    joined = per_key.join(catalogue.select(key, attribute), key)
    return joined.groupBy(attribute, "word").agg(F.sum("count").cast("bigint").alias("count"))
