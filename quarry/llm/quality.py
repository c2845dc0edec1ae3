"""Quality rules: plain text statistics, and how far a text's make-up lies from known languages.

Each document gets a histogram of character classes and one of common words.  Summed over
the corpus, they give a reference for every language whose common words are known; a document
in such a language whose histograms diverge from all references (Jensen-Shannon distance) is
not running text.  In other languages the plain statistics decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import stored
from quarry.llm.textblocks import (
    Block,
    count_chars,
    distinct_per_row,
    find_words,
    hash_spans,
    row_keys,
    runs,
    text_blocks,
    window_hashes,
)

LEAST_WORDS = 50
MOST_REPEATED = 0.5
SYMBOLS = b"#*$%&|<>"
MOST_CLASS_DISTANCE = 0.3
#: As a share of the distance that a text without any common word has from the same language.
MOST_WORD_DISTANCE = 0.75
LEAST_WORDS_FOR_COMMON = 100

# Frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on are this or an at".split(),
    "de": "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus ce".split(),
    "es": "de la que el en y los del se las por un para con no una su al lo como".split(),
}
_words = sorted({w for words in COMMON_WORDS.values() for w in words})

# Classes of characters: lower case, upper case, digits, sentence marks, other ASCII, non-ASCII.
_CLASS = np.full(256, 4, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[list(b".,;:'\"?()-")] = 3
_CLASS[128:] = 6  # continuation bytes don't count
_CLASS[192:] = 5
CLASSES = 6

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sum_rows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer("".join(_words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in _words])
    hashes = hash_spans(data, np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    return hashes[order], order


_COMMON, _COMMON_ORDER = _common_hashes()


def repeated_words(block: Block, words, size: int = 3) -> np.ndarray:
    """Per text: the words inside windows of ``size`` words that occur twice or more in it."""
    hashes, at = window_hashes(words, size)
    keys, _ = row_keys(hashes, words.row[at], block.rows)
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(block.rows, np.int64)
    found = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    starts = at[again[found] == keys]
    change = np.zeros(len(words.start) + size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return _sum_rows(np.cumsum(change)[: len(words.start)] > 0, words.first)


def measure(block: Block) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The five counts of each text, its character classes and its common words (last: others)."""
    words = find_words(block)
    row, rows = words.row, block.rows
    symbols = np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8))
    start, end = runs(block.data != 10, block.offsets)
    with_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[with_word], end[with_word]
    line_row = np.searchsorted(block.offsets, start, "right") - 1
    lines = np.bincount(line_row, minlength=rows)
    distinct = distinct_per_row(hash_spans(block.data, start, end), line_row, rows)
    chars = count_chars(block.data, block.offsets)
    spaces = np.isin(block.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    counts = [
        words.per_row,
        chars - _sum_rows(spaces, block.offsets),
        _sum_rows(symbols, block.offsets),
        lines - distinct,
        repeated_words(block, words),
    ]
    kind = np.where(spaces, 6, _CLASS[block.data])
    text = np.repeat(np.arange(rows), np.diff(block.offsets))
    classes = np.bincount(text * 7 + kind, minlength=rows * 7).reshape(rows, 7)[:, :CLASSES]
    folded = hash_spans(block.data, words.start, words.end, fold_case=True)
    at = np.minimum(np.searchsorted(_COMMON, folded), len(_COMMON) - 1)
    word = np.where(_COMMON[at] == folded, _COMMON_ORDER[at], len(_COMMON))
    width = len(_COMMON) + 1
    common = np.bincount(row * width + word, minlength=rows * width).reshape(rows, width)
    return counts, classes, common


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel().astype(np.int32)))


def profiles(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the five counts, and the two histograms of every whole text (null: empty)."""
    fields = [docs.schema["doc_id"], T.StructField("lang", T.StringType())]
    fields += [T.StructField(c, T.LongType()) for c in COUNTS]
    fields += [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("classes", "common")]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                counts, classes, common = measure(block)
                columns = [batch.column(i).slice(block.low, block.rows) for i in (0, 1)]
                columns += [pa.array(c.astype(np.int64)) for c in counts] + [_lists(classes), _lists(common)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(profile, T.StructType(fields))


def failed_rules():
    """Too few words, or more than half of them inside repeated three-word windows."""
    n = F.col("n_words")
    return (n < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * n)


def language_references(measured: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Histograms of each known language, summed over all its documents that pass the rules.

    Every task sums its own documents, so a few hundred numbers per task are shuffled and
    a few hundred in all reach the driver, whatever the size of the corpus.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {lang: 0 for lang in COMMON_WORDS}
        width = CLASSES + len(_words) + 1
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            both = [batch.column(i).flatten().to_numpy().reshape(batch.num_rows, -1) for i in (1, 2)] if batch.num_rows else []
            for lang in total:
                if both and (own := langs == lang).any():
                    total[lang] = total[lang] + np.concatenate([x[own].sum(0, dtype=np.int64) for x in both])
        for lang, sums in total.items():
            if isinstance(sums, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * width), pa.array(range(width), pa.int32()), pa.array(sums)], names=["lang", "place", "total"])

    known = measured.filter(~failed_rules() & F.col("lang").isin(*COMMON_WORDS)).select("lang", "classes", "common")
    sums = known.mapInArrow(add, "lang string, place int, total long").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row.lang, np.zeros(CLASSES + len(_words) + 1))[row.place] = row.total
    return {lang: (sums[:CLASSES], sums[CLASSES:]) for lang, sums in found.items()}


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from a reference; an empty row has 0."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        x = np.broadcast_to(x, middle.shape)
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.where(counts.sum(1) > 0, np.sqrt(np.maximum(0, (part(p) + part(q)) / 2)), 0)


def _nearest(known: dict, language: pa.Array, classes: np.ndarray, common: np.ndarray) -> list[np.ndarray]:
    """Distances of each text's two histograms from the nearest reference (0 if its language has none).

    Third comes whether the common words are too far from every reference.  One that has no
    common words itself can't tell, so no text is too far from it.
    """
    references = list(known.values())
    if not references:
        return [np.zeros(len(classes)), np.zeros(len(common)), np.zeros(len(common), bool)]
    judged = np.array([lang in known for lang in language.to_pylist()], bool)
    by_class = np.min([js_distance(classes, r[0]) for r in references], axis=0)
    by_word = np.array([js_distance(common, r[1]) for r in references])
    without = np.zeros((1, common.shape[1]))
    without[0, -1] = 1
    farthest = np.array([js_distance(without, r[1]) for r in references])
    too_far = (by_word > MOST_WORD_DISTANCE * farthest) & (farthest > 0)
    return [by_class * judged, by_word.min(axis=0) * judged, too_far.all(axis=0) & judged]


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns, without a shuffle."""
    references = language_references(profiles(docs))
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                counts, classes, common = measure(block)
                n_words, repeated = counts[0], counts[4]
                by_class, _, too_far = _nearest(references, batch.column(lang).slice(block.low, block.rows), classes, common)
                good = (n_words >= LEAST_WORDS) & (repeated <= MOST_REPEATED * n_words) & (by_class <= MOST_CLASS_DISTANCE)
                good &= (n_words < LEAST_WORDS_FOR_COMMON) | ~too_far
                yield batch.slice(block.low, block.rows).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by the rules and by its distance from the languages of the corpus.

    Needs doc_id, text and lang.  Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, class_distance, word_distance and kept.  The
    distances are those from the nearest language reference; how far common words may be
    depends on how common they are in the language (``MOST_WORD_DISTANCE``).  Character classes count for
    every text that passes the rules, common words only from ``LEAST_WORDS_FOR_COMMON``
    words on.  A null or empty text has no words and fails.  Texts in a null language, or one
    without a reference, are judged by the rules alone, and their distances are 0.
    """
    measured = stored(profiles(docs), "quality-profiles")
    references = language_references(measured)
    schema = T.StructType([f for f in measured.schema if f.name in ("doc_id", *COUNTS)] + [T.StructField("base_failed", T.BooleanType()), T.StructField("class_distance", T.DoubleType()), T.StructField("word_distance", T.DoubleType()), T.StructField("too_far", T.BooleanType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            histograms = (batch.column(i).flatten().to_numpy().reshape(batch.num_rows, -1) for i in (-2, -1))
            nearest = _nearest(references, batch.column(-3), *histograms)
            yield pa.RecordBatch.from_arrays(batch.columns[:-3] + [pa.array(x) for x in nearest], names=schema.names)

    judged = measured.select("doc_id", *COUNTS, failed_rules().alias("base_failed"), "lang", "classes", "common").mapInArrow(compare, schema)
    diverges = (F.col("class_distance") > MOST_CLASS_DISTANCE) | ((F.col("n_words") >= LEAST_WORDS_FOR_COMMON) & F.col("too_far"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~diverges).drop("too_far")
