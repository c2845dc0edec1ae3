"""Tokenise documents and pack them into training sequences of a fixed length.

Packing is hierarchical.  Each task best-fits its own pieces into bins.  Bins that are
nearly full are done; the underfull ones become items themselves and meet, in fewer
tasks, in the next round, until a round no longer helps.  Only piece descriptions
travel, never texts.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.textblocks import text_blocks
from quarry.llm.wordids import WordIds
from quarry.sources.tables import stored

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
ITEMS_PER_TASK = 200_000
ENCODED_AT_ONCE = 20_000

# A run of precomposed Latin letters, and one of punctuation after it, pass these steps as one
# unit each, lower-cased, so they can go straight to the merges.
PARTS = {"normalizer": "normalizers", "pre_tokenizer": "pretokenizers"}
LETTER_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
LETTERS = re.compile("([a-zß-öø-ÿ]+)([.,;:!?$%&*#]*)")
# Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}


class WordTokenizer(WordIds):
    """Token ids of white-space separated words by a Hugging Face tokenizer file.

    The tokenizers this serves never join characters across white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())
        kinds = [x["type"] for part in ("normalizer", "pre_tokenizer") for x in (steps[part] or {}).get(PARTS[part], [])]
        self.letters_stay_whole = kinds == LETTER_STEPS and r"[\p{L}]+" in steps["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex", "")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        found: list[list[int] | None] = [None] * len(words)
        rest = range(len(words))
        if self.letters_stay_whole:
            merge = self.tokenizer.model.tokenize
            rest = []
            for i, word in enumerate(map(str.lower, words)):
                if match := LETTERS.fullmatch(word):
                    letters, marks = match.groups()
                    if not letters.isascii():
                        letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                    found[i] = [x.id for x in merge(letters)]
                    if marks:
                        found[i] += [x.id for x in merge(marks)]
                else:
                    rest.append(i)
        for a in range(0, len(rest), ENCODED_AT_ONCE):
            part = rest[a : a + ENCODED_AT_ONCE]
            for i, x in zip(part, self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False), strict=True):
                found[i] = x.ids
        return found


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(
    docs: DataFrame, tokenizer: str, most_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``most_tokens`` into pieces.

    Each text's ids are followed by the end-of-text id 1, so a null or empty text is one
    piece of one token.  Returns doc_id, piece (from 0), start (ids of the document before
    the piece), length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, with
    ``with_ids``, the ids themselves.  Repeated rows give repeated pieces; columns other
    than doc_id and text are not read.
    """
    fields = [
        docs.schema["doc_id"],
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, counts = encoder.encode(block)
                ids = np.insert(ids, np.cumsum(counts), END_OF_TEXT).astype("<u4")
                lengths = counts + 1
                pieces = -(-lengths // most_tokens)
                row = np.repeat(np.arange(block.rows), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * most_tokens
                length = np.minimum(lengths[row] - start, most_tokens)
                begin = (np.cumsum(lengths) - lengths)[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                columns = [
                    batch.column(0).slice(block.low, block.rows).take(pa.array(row)),
                    pa.array(number.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(begin, len(ids)).astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(cut, T.StructType(fields))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the fullest bin that still takes it.

    Open bins are kept by their free space, and a bit set of the free spaces in use finds
    the tightest one.
    """
    bins = np.empty(len(lengths), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, made = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = in_use >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                in_use ^= 1 << free
        else:
            free, chosen, made = capacity, made, made + 1
        bins[item] = chosen
        by_free[free - length].append(chosen)
        in_use |= 1 << (free - length)
    return bins


def _merge(fill: np.ndarray, parts: pa.ListArray, capacity: int) -> tuple[np.ndarray, pa.ListArray]:
    """Best-fit items (each a list of pieces) into bins; a bin's list joins those of its items."""
    bins = best_fit(fill, capacity)
    order = np.argsort(bins, kind="stable")
    merged = parts.take(pa.array(order))
    ends = np.concatenate([[0], np.cumsum(np.diff(merged.offsets.to_numpy()))])
    last = np.append(np.flatnonzero(np.diff(bins[order])) + 1, len(order)) if len(order) else np.zeros(0, np.int64)
    offsets = np.concatenate([[0], ends[last]]).astype(np.int32)
    return np.bincount(bins, weights=fill).astype(np.int64), pa.ListArray.from_arrays(offsets, merged.flatten())


def _packed(items: DataFrame, capacity: int, schema: T.StructType) -> DataFrame:
    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            fill = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in waiting])
            parts = pa.concat_arrays([b.column(1) for b in waiting])
            waiting.clear()
            return pa.RecordBatch.from_arrays(list(_merge(fill, parts, capacity)), names=schema.names)

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= ITEMS_PER_TASK:
                yield flush()
        if waiting:
            yield flush()

    return items.mapInArrow(pack_task, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, slack: int | None = None) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into as few sequences as best-fit rounds find.

    ``pieces`` needs a non-null ``length``; its other columns are carried along, and columns
    named sequence_id or offset are replaced.  Adds sequence_id (any distinct numbers) and
    offset (the tokens before the piece in its sequence).  Bins with at most ``slack`` free
    tokens (default: one in 512) are final at once; the others meet again in later rounds,
    which end when one task has seen all of them or a round closes less than a tenth.
    Every piece is placed exactly once.  An empty table gives an empty table.
    """
    slack = capacity // 512 if slack is None else slack
    pieces = pieces.drop("sequence_id", "offset")
    items = pieces.select(F.col("length").cast("long").alias("fill"), F.array(F.struct("*")).alias("parts"))
    done: list[DataFrame] = []
    tasks = waiting = None
    while True:
        bins = stored(_packed(items, capacity, items.schema), "packed-bins")
        is_open = F.col("fill") < capacity - slack
        left = bins.filter(is_open).count()
        if left == 0 or tasks == 1 or (waiting is not None and left > 0.9 * waiting):
            done.append(bins)
            break
        done.append(bins.filter(~is_open))
        waiting, tasks = left, -(-left // ITEMS_PER_TASK)
        items = bins.filter(is_open).repartition(tasks)
    sequences = reduce(DataFrame.union, done).select(F.monotonically_increasing_id().alias("sequence_id"), "parts")

    def place(state, part):
        return F.struct(
            (state["before"] + part["length"]).cast("long").alias("before"),
            F.concat(state["offsets"], F.array(state["before"])).alias("offsets"),
        )

    empty = F.struct(F.lit(0).cast("long").alias("before"), F.array().cast("array<bigint>").alias("offsets"))
    offsets = F.aggregate("parts", empty, place)["offsets"]
    placed = sequences.select("sequence_id", F.inline(F.arrays_zip(F.col("parts").alias("part"), offsets.alias("offset"))))
    return placed.select("part.*", "sequence_id", "offset")
