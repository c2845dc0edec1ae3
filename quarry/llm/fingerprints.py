"""Document fingerprints: the smallest hashes of a text's five-word shingles (bottom-k sketches).

Fingerprints of parts merge into that of the whole, and two of them estimate how alike two
texts are, how far one contains the other, and how many distinct shingles a text has.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.textblocks import find_words, text_blocks, window_hashes

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch_texts(texts: pa.Array, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """Each text's sketch: its ``size`` smallest distinct shingle hashes, ascending (fewer if it has fewer)."""
    found: list[np.ndarray] = []
    for block in text_blocks(texts):
        words = find_words(block, fold_case=True)
        hashes, at = window_hashes(words, SHINGLE_WORDS, whole_if_shorter=True)
        row = words.row[at]
        counts = np.bincount(row, minlength=block.rows)
        first = np.concatenate([[0], np.cumsum(counts)])
        # Few hashes can be among the smallest; texts where repeats leave too few look at all.
        share = np.minimum(1.0, (size + 6 * sqrt(size)) / np.maximum(counts, 1))
        small = np.flatnonzero(hashes <= (share * float(2**64 - 4096)).astype(np.uint64)[row])
        ends = np.searchsorted(small, first)
        for i in range(block.rows):
            kept = np.unique(hashes[small[ends[i] : ends[i + 1]]])
            if len(kept) < size and share[i] < 1:
                kept = np.unique(hashes[first[i] : first[i + 1]])
            found.append(kept[:size])
    return found


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity of the shingle sets; two empty sets are alike."""
    both = np.sort(np.concatenate([a, b]))
    repeated = both[1:] == both[:-1]
    distinct = len(both) - int(repeated.sum())
    if not distinct:
        return 1.0
    if distinct > size:
        limit = both[np.concatenate([[True], ~repeated])][size - 1]
        return float((repeated & (both[1:] <= limit)).sum()) / size
    return float(repeated.sum()) / distinct


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact while a sketch isn't full."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8").astype(np.uint64)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every whole text; a null or empty text has an empty one."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [to_text(x) for x in sketch_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _places_below(value: Column, bounds: Column, n: int) -> Column:
    """How many of the ``n`` ascending ``bounds`` are at most ``value`` (binary search)."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))]) if n else F.array().cast("array<int>")

    def step(at: Column, width: Column) -> Column:
        ahead = at + width
        return F.when((ahead <= n) & (F.get(bounds, ahead - 1) <= value), ahead).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def next_to_each_other(docs: DataFrame) -> DataFrame:
    """Documents dealt to tasks in runs of descending doc_id, each run followed by the next one's first.

    Adds ``run`` and ``ahead`` (true for the copies that close a run; after the last
    document comes the first again).  Null ids come last.  The texts are shuffled once; the
    ends of the runs, one per task, are the only thing that the driver sees.
    """
    spark = docs.sparkSession
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lowest = F.lit(-(2**63)).cast("long")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    at = [i / tasks for i in range(1, tasks)]
    quantiles = keyed.agg(F.percentile_approx("place", at, 100 * tasks)).first()[0] if at else []
    bounds = sorted(set(quantiles or []))
    literal = F.lit(",".join(map(str, bounds)))
    run = _places_below(F.col("place"), F.split(literal, ",").cast("array<bigint>"), len(bounds))
    keyed = keyed.withColumn("run", run)
    tops = {r.run: r.top for r in keyed.groupBy("run").agg(F.max("place").alias("top")).collect()}
    order = sorted(tops)
    before = dict(zip(order, order[1:] + order[:1], strict=True))  # whose last document is followed by this run's first
    ends = F.from_json(F.lit(str([[tops.get(i), before.get(i)] for i in range(len(bounds) + 1)]).replace("None", "null")), "array<array<bigint>>")
    end = F.get(ends, F.col("run"))
    own = F.struct(F.col("run").cast("long").alias("run"), F.lit(False).alias("ahead"))
    copy = F.struct(F.get(end, F.lit(1)).alias("run"), F.lit(True).alias("ahead"))
    placed = keyed.withColumn("to", F.explode(F.when(F.col("place") == F.get(end, F.lit(0)), F.array(own, copy)).otherwise(F.array(own))))
    return (
        placed.select("doc_id", "text", "place", "to.run", "to.ahead")
        .repartition(tasks, "run")
        .sortWithinPartitions("run", "ahead", F.desc("place"), "text")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: the last half of each text replaced by the next document's start.

    The next document is the one with the next smaller doc_id (after the last, the first);
    rows with equal ids follow each other by text.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.  A null text is empty; a
    table of one row is its own next.
    """
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("n_chars", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [T.StructField(c, T.DoubleType()) for c in ("near_edited", "near_next")]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row seen, until its next one comes
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = [*([waiting] if waiting else []), *zip(*(part.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True)]
                waiting = rows[-1]
                texts = [r[1] for r in rows]
                pairs = [i for i in range(len(rows) - 1) if rows[i][2] == rows[i + 1][2] and not rows[i][3]]
                edited = []
                for i in pairs:
                    half = len(texts[i]) // 2
                    edited.append(texts[i][: len(texts[i]) - half] + texts[i + 1][:half])
                own, changed = sketch_texts(pa.array(texts, pa.large_string())), sketch_texts(pa.array(edited, pa.large_string()))
                columns = [
                    [rows[i][0] for i in pairs],
                    [len(texts[i]) for i in pairs],
                    [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    [to_text(own[i]) for i in pairs],
                    [to_text(x) for x in changed],
                    [resemblance(own[i], x) for i, x in zip(pairs, changed, strict=True)],
                    [resemblance(own[i], own[i + 1]) for i in pairs],
                ]
                kinds = [batch.schema.field(0).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=schema.names)

    return next_to_each_other(docs).select("doc_id", "text", "place", "run", "ahead").mapInArrow(compare, schema)
