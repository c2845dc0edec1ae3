"""Remove passages that an earlier document has already.

Candidates grow level by level.  First come short windows: of each long window only the one
with the smallest hash stands for it, so equal long windows always share a short one.  The
long windows around short ones that other documents have too are compared in turn; all
others are known to be unique and never leave their task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.textblocks import find_words, mix, text_blocks, window_hashes

WINDOW_WORDS = 13
NO_ID = 2**63 - 1
_NAMES = ["route", "key", "place", "known"]
_ROWS = "route long, key long, place long, known boolean"


def _windows(block, length: int):
    """Words, hashes of all windows with their first words, and each window's smallest half-length hash."""
    words = find_words(block)
    hashes, at = window_hashes(words, length)
    short = length // 2
    part, part_at = window_hashes(words, short)
    by_word = np.full(len(words.start) + length, 2**64 - 1, np.uint64)
    by_word[part_at] = part
    smallest = by_word[at]
    for i in range(1, length - short + 1):
        smallest = np.minimum(smallest, by_word[at + i])
    return words, hashes, at, smallest


def _in_row(row: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which (row, hash) pairs are in the row's list."""
    offsets = lists.offsets.to_numpy()
    wanted = lists.flatten().to_numpy().astype(np.int64).view(np.uint64)
    of = np.repeat(np.arange(len(lists)), np.diff(offsets))
    if not len(wanted):
        return np.zeros(len(hashes), bool)

    def join(h: np.ndarray, r: np.ndarray) -> np.ndarray:
        return mix(h ^ mix(r.astype(np.uint64) + np.uint64(1)))

    sought = np.sort(join(wanted, of))
    own = join(hashes, row)
    return sought[np.minimum(np.searchsorted(sought, own), len(sought) - 1)] == own


def _announce(keys: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
    """The distinct (key, document) pairs of a batch.

    Only the smallest document of each key has to meet those of other batches; the others
    are known to repeat a key, so a key that very many documents share stays a few rows.
    """
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.lexsort((place, key))
    key, place = key[order], place[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (place[1:] != place[:-1])
    key, place = key[new], place[new]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    shared = ~first
    shared[:-1] |= ~first[1:]
    signed = key.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.where(first, signed, place)), pa.array(signed), pa.array(place), pa.array(shared)], names=_NAMES)


def _meet(rows: DataFrame, later_only: bool) -> DataFrame:
    """The keys that each document shares with others (``later_only``: with an earlier one), as a list."""

    def judge(t: pa.Table) -> pa.RecordBatch:
        route, key, place = (t.column(i).to_numpy() for i in range(3))
        known = t.column(3).to_numpy()
        start = np.flatnonzero(np.concatenate([[True], (route[1:] != route[:-1]) | (key[1:] != key[:-1])]))
        sizes = np.diff(np.append(start, len(key)))
        least = np.repeat(np.minimum.reduceat(place, start), sizes)
        if later_only:
            keep = (place > least) | (known & (route != key))
        else:
            keep = known | (np.repeat(np.maximum.reduceat(place, start), sizes) > least)
        return pa.RecordBatch.from_arrays([pa.array(place[keep]), pa.array(key[keep])], names=["place", "key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # a key's rows may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            key, route = table.column(1).to_numpy(), table.column(0).to_numpy()
            ends = np.flatnonzero((key != key[-1]) | (route != route[-1]))
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if cut:
                yield judge(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield judge(rest)

    met = rows.repartition("route").sortWithinPartitions("route", "key", "place").mapInArrow(meet, "place long, key long")
    return met.groupBy("place").agg(F.collect_list("key").alias("keys"))


def _emit(find: Callable) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [], []
            place = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                key, row = find(block, batch)
                keys.append(key)
                places.append(place[block.low : block.high][row])
            if keys:
                yield _announce(keys, places)

    return rows


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also occur in an earlier document.

    Earlier means a smaller doc_id; a null id counts as the last.  Windows are judged on the
    texts as given.  Returns doc_id, n_words, n_removed and text, the kept words joined by
    one space.  Null and empty texts and those shorter than a window lose nothing; rows with
    the same id don't remove each other's words.
    """
    # Both joins below use the same two columns, so the texts are shuffled once for both.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"), "text")

    def short_windows(block, batch):
        words, _, at, smallest = _windows(block, length)
        row = words.row[at]
        new = np.ones(len(at), bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])
        return smallest[new], row[new]

    def long_windows(block, batch):
        words, hashes, at, smallest = _windows(block, length)
        row = words.row[at]
        candidate = _in_row(row, smallest, batch.column(2).slice(block.low, block.rows))
        return hashes[candidate], row[candidate]

    shared = _meet(texts.mapInArrow(_emit(short_windows), _ROWS), later_only=False)
    candidates = texts.join(shared, "place").select("place", "text", "keys")
    repeated = _meet(candidates.mapInArrow(_emit(long_windows), _ROWS), later_only=True)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = find_words(block)
                hashes, at = window_hashes(words, length)
                found = at[_in_row(words.row[at], hashes, batch.column(2).slice(block.low, block.rows))]
                change = np.zeros(len(words.start) + length + 1, np.int64)
                np.add.at(change, found, 1)
                np.add.at(change, found + length, -1)
                kept = np.cumsum(change)[: len(words.start)] == 0
                total = np.concatenate([[0], np.cumsum(~kept)])
                removed = total[words.first[1:]] - total[words.first[:-1]]
                raw, out = block.data.tobytes(), []
                for i in range(block.rows):
                    own = raw[block.offsets[i] : block.offsets[i + 1]].split()
                    if removed[i]:
                        own = [w for w, k in zip(own, kept[words.first[i] : words.first[i + 1]].tolist(), strict=True) if k]
                    out.append(b" ".join(own).decode())
                ids = batch.column(0).slice(block.low, block.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.per_row), pa.array(removed), pa.array(out, pa.string())], names=schema.names)

    none = F.array().cast("array<bigint>")
    doc_id = F.when(F.col("place") != NO_ID, F.col("place")).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    joined = texts.join(repeated, "place", "left").select(doc_id, "text", F.coalesce("keys", none).alias("keys"))
    return joined.mapInArrow(remove, schema)
