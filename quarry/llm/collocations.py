"""Collocations: phrases that occur more often than their parts explain, per language.

Phrases are counted by Rabin-Karp fingerprints.  Prefix polynomials over a block of texts
give the hash of every phrase, and only fingerprints and counts are shuffled.  Phrases grow
word by word: a longer one is counted only where both phrases of one word less may be
frequent.  In the end every task follows the fingerprints that may be frequent to their
occurrences in its texts, and the phrases themselves are counted.  So two phrases with one
fingerprint cost some work, but change no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.textblocks import Block, hash_spans, mix, runs, text_blocks
from quarry.sources.tables import WorkTables, stored

LEAST_COUNT = 10
MOST_WORDS = 3
#: A phrase goes if a longer one has this share of its occurrences.
COVERED_PERCENT = 50
BEST = 2000
NO_LANGUAGE = "und"
#: Size of the table of marks that tells tasks which fingerprints may be frequent: 16 MB, whatever the input.
MARK_BITS = 27
#: The best phrases of a language are first chosen in so many groups.
RANKING_GROUPS = 64
BLOCK_BYTES = 1 << 22

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_BREAKS
_IN_WORD[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Phrases:
    """The words of a block, each followed by one space, and where phrases end."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    language: np.ndarray

    @classmethod
    def of(cls, block: Block, language: np.ndarray) -> Phrases:
        inside = _IN_WORD[block.data]
        start, end = runs(inside, block.offsets)
        lengths = end - start
        until = np.cumsum(lengths + 1)
        text = np.full(until[-1] if len(until) else 0, 32, np.uint8)
        text[np.arange(lengths.sum()) + np.repeat(np.arange(len(start)), lengths)] = _LOWER[block.data[inside]]
        row = np.searchsorted(block.offsets, start, "right") - 1
        breaks = np.cumsum(_BREAKS[block.data])[start] if len(start) else start
        return cls(text, until - lengths - 1, until - 1, row, breaks + row, language)

    def first_words(self, n: int) -> np.ndarray:
        """The words that start a phrase of ``n`` words inside one piece."""
        last = len(self.piece) - n + 1
        return np.flatnonzero(self.piece[n - 1 :] == self.piece[:last]) if last > 0 else np.zeros(0, np.int64)

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        hashes = hash_spans(self.text, self.start[first], self.end[first + n - 1])
        return mix(hashes + self.language[self.row[first]])

    def growing(self, shortest: int, longest: int, marks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: where its phrases start, and their fingerprints.

        From the second length on, only phrases whose two parts of one word less are marked.
        """
        good = np.ones(len(self.start) + 1, bool)
        for n in range(shortest, longest + 1):
            first = self.first_words(n)
            first = first[good[first] & good[first + 1]]
            fingerprints = self.fingerprints(first, n)
            yield n, first, fingerprints
            if n < longest:
                good[:] = False
                good[first[marked(marks, fingerprints)]] = True

    @cached_property
    def word(self) -> np.ndarray:
        """A number for each word; equal words have equal ones."""
        ends = pa.array(np.append(self.start, len(self.text)).astype(np.int64))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.start), [None, ends.buffers()[1], pa.py_buffer(self.text)])
        return words.dictionary_encode().indices.to_numpy()


def marked(marks: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint's bit is set in ``marks`` (64-bit words, their number a power of two)."""
    slot = fingerprints >> np.uint64(65 - (len(marks) * 64).bit_length())
    return (marks[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def count_phrases(phrases: Phrases, first: np.ndarray, fingerprints: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence (its first word) of each different phrase, and the phrase's count.

    Occurrences with one fingerprint are compared, word by word, with the first of them; those
    that differ in a word or in the language are returned one by one.
    """
    if not len(first):
        return first, first
    word = phrases.word
    _, example, group = np.unique(fingerprints, return_index=True, return_inverse=True)
    pointer = first[example][group]
    same = phrases.language[phrases.row[pointer]] == phrases.language[phrases.row[first]]
    for i in range(n):
        same &= word[pointer + i] == word[first + i]
    counts = np.bincount(group[same], minlength=len(example))
    others = first[~same]
    return np.concatenate([first[example], others]), np.concatenate([counts, np.ones(len(others), np.int64)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Phrases]]:
    """Each block's languages and phrases."""
    for batch in batches:
        hashes = batch.column(2).to_numpy().view(np.uint64)
        for block in text_blocks(batch.column(0), BLOCK_BYTES):
            yield batch.column(1).slice(block.low, block.rows), Phrases.of(block, hashes[block.low : block.high])


def _frequent_marks(texts: DataFrame, n: int, known: Broadcast, least_count: int, bits: int) -> np.ndarray:
    """Marks of the fingerprints that phrases of ``n`` words have ``least_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _blocks(batches):
            for _, _, fingerprints in phrases.growing(max(1, n - 1), n, known.value):
                pass
            found, counts = np.unique(fingerprints, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["fingerprint", "n"])

    counts = texts.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    slot = F.shiftrightunsigned("fingerprint", 64 - bits)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = counts.filter(F.col("n") >= least_count).select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marks = np.zeros(1 << (bits - 6), np.uint64)
    # Storing the marks deletes the shuffled fingerprints before those of the next length are written.
    with WorkTables(texts.sparkSession) as tables:
        words = tables.store(words, "phrase-marks").toArrow()
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marks


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, mark_bits: int = MARK_BITS) -> DataFrame:
    """lang, phrase (words joined by one space), words and n of all phrases found ``least_count`` times or more.

    A-Z count as a-z.  Words end at spaces and tabs, phrases also at ``.,;:!?`` and line ends.
    Overlapping occurrences count each.  Each language also has a row with an empty phrase,
    0 words and the number of all its words.  Null texts are empty; a null language is ``und``.
    """
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("hash"))
    context = docs.sparkSession.sparkContext
    marks = np.zeros(1 << (mark_bits - 6), np.uint64)
    known = context.broadcast(marks)
    for n in range(1, most_words + 1):
        marks |= _frequent_marks(texts, n, known, least_count, mark_bits)
        known = context.broadcast(marks)

    def counted(languages: pa.Array, rows: np.ndarray, found: list[str], n: int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [languages.take(pa.array(rows)), pa.array(found, pa.string()), pa.array(np.full(len(rows), n, np.int32)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])

    def materialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, phrases in _blocks(batches):
            raw = phrases.text.tobytes()
            total = np.bincount(phrases.row, minlength=len(languages))
            yield counted(languages, np.arange(len(languages)), [""] * len(languages), 0, total)
            # Each length is sent on before the next is counted, so a task holds the phrases of one only.
            for n, first, fingerprints in phrases.growing(1, most_words, known.value):
                frequent = marked(known.value, fingerprints)
                at, counts = count_phrases(phrases, first[frequent], fingerprints[frequent], n)
                found = [raw[a:b].decode("utf-8", "replace") for a, b in zip(phrases.start[at].tolist(), phrases.end[at + n - 1].tolist(), strict=True)]
                yield counted(languages, phrases.row[at], found, n, counts)

    found = texts.mapInArrow(materialise, "lang string, phrase string, words int, n long")
    counts = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("words") == 0) | (F.col("n") >= least_count))


def _part(first: Column | int, words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def _inner_phrases(longer: DataFrame) -> DataFrame:
    """lang and phrase of all parts of two words or more, and the count of the most frequent phrase around each."""
    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    sized = longer.filter("words > 2").select("lang", "phrase", "words", "n", sizes)
    placed = sized.select("*", F.explode(F.sequence(F.lit(1), F.expr("words - size + 1"))).alias("at"))
    parts = placed.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "n")
    return parts.groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def find_collocations(
    docs: DataFrame,
    best: int = BEST,
    least_count: int = LEAST_COUNT,
    most_words: int = MOST_WORDS,
    covered_percent: int = COVERED_PERCENT,
    mark_bits: int = MARK_BITS,
) -> DataFrame:
    """The ``best`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is the phrase's count and ``n`` all words of the language.  A phrase is cut in two
    where the score, floor(1000000 * a * a / (l * r)) with the counts of both parts, is lowest
    (the first such place on ties).  Phrases inside a longer one that has ``covered_percent``
    of their occurrences are left out.  Equal scores are ordered by count, then by phrase.
    ``docs`` needs text and lang; repeated rows count each time, other columns are not read,
    and a table without frequent phrases gives none.
    """
    counts = stored(phrase_counts(docs, least_count, most_words, mark_bits), "phrase-counts")
    phrases = counts.filter("words > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * 1_000_000, exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.join(_inner_phrases(phrases), ["lang", "phrase"], "left")
    scored = scored.filter(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).filter(F.col("place") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    totals = counts.filter("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
