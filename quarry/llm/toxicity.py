"""Toxicity scores: logistic regression over hashed words, word pairs and skip-grams.

Training is FTRL-proximal: every weight has its own learning rate, and L1 regularisation
leaves most weights at zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.textblocks import Block, hash_spans, mix, runs, text_blocks

FEATURE_BITS = 20
TRAINING_ROWS = 20_000
PASSES = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 10.0, 1.0
FOLDS = 5

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, with the text's row: words, neighbours, and words two apart.

    Words are runs of letters and digits here, with A-Z folded.
    """
    start, end = runs(_IN_WORD[block.data], block.offsets)
    word = hash_spans(block.data, start, end, fold_case=True)
    row = np.searchsorted(block.offsets, start, "right") - 1
    kinds, rows = [word], [row]
    for apart, salt in ((1, np.uint64(0x1F83D9ABFB41BD6B)), (2, np.uint64(0x5BE0CD19137E2179))):
        same = row[apart:] == row[:-apart]
        kinds.append(mix(word[:-apart] * salt + word[apart:])[same])
        rows.append(row[apart:][same])
    return (np.concatenate(kinds) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)


def train_ftrl(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights after ``PASSES`` passes over the texts (each its distinct features); the last is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        found = shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) <= L1, 0.0, found)

    random = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in random.permutation(len(texts)):
            at = np.append(texts[i], size - 1)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    return weights(slice(None))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts outside the held-out fold, chosen by a hash of their id.

    Conflicting labels of one id count as toxic if any does; null labels and ids are left out.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.filter(~is_held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("text", "toxic")


def is_held_out():
    """True for the fifth of the documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Train on a bounded sample in one task; returns the places and values of the non-zero weights."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            labels += batch.column(1).to_pylist()
            for block in text_blocks(batch.column(0)):
                found, row = features(block)
                keys = np.unique((row << FEATURE_BITS) | found)
                ends = np.searchsorted(keys, np.arange(block.rows + 1) << FEATURE_BITS)
                found = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                texts += [found[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        if texts:
            weights = train_ftrl(texts, np.array(labels))
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["place", "weight"])

    rows = sample.coalesce(1).mapInArrow(learn, "place long, weight double").collect()
    return np.array([r.place for r in rows], np.int64), np.array([r.weight for r in rows])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text from 0 to 1; ``labels`` has doc_id and toxic (0 or 1) for some of them.

    Only texts enter a score.  Returns doc_id, held_out, score and predicted.  Null and
    empty texts get the score of a text without features; without labels, all get 0.5.
    """
    places, values = fit(training_sample(docs, labels))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[places] = values
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found, row = features(block)
                used = weights[found] != 0
                keys = np.unique((row[used] << FEATURE_BITS) | found[used])
                total = np.bincount(keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], block.rows) + weights[-1]
                columns = [batch.column(i).slice(block.low, block.rows) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=schema.names)

    scored = docs.select("doc_id", is_held_out().alias("held_out"), "text").mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
