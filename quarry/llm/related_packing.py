"""Pack documents into training sequences next to related ones.

The index is sharded as the table is: each task indexes a few million tokens at a time by
BM25, with token ids as terms.  A window starts with a seed document; its best unused
neighbours fill it, and the one that reaches over its end is the next window's seed.  So
each shard becomes one row of documents, cut at every window's end, without padding.  No
text, token or index leaves its task.  To bring related documents of a large corpus into
one shard, sort the table by site, topic or time beforehand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.llm.packing import END_OF_TEXT, WordTokenizer
from quarry.llm.textblocks import text_blocks

SEQUENCE_TOKENS = 2048
SHARD_TOKENS = 4_000_000
#: A seed is looked up by so many of its terms, those that tell most.
QUERY_TERMS = 16
SATURATION, LENGTH_SHARE = 1.2, 0.75

_tokenizers: dict[str, WordTokenizer] = {}


class Neighbours:
    """A BM25 index over the token ids of a shard's documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents = len(lengths)
        terms = int(ids.max()) + 1
        found, often = np.unique(np.repeat(np.arange(self.documents), lengths) * terms + ids, return_counts=True)
        document, self.term = np.divmod(found, terms)
        self.first = np.searchsorted(document, np.arange(self.documents + 1))
        holders = np.bincount(self.term, minlength=terms)
        rarity = np.log1p((self.documents - holders + 0.5) / (holders + 0.5))
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / lengths.mean())
        self.weight = rarity[self.term] * often * (SATURATION + 1) / (often + norm[document])
        by_term = np.argsort(self.term, kind="stable")
        self.holder, self.holder_weight = document[by_term], self.weight[by_term]
        self.list_end = np.cumsum(holders)
        self.list_start = self.list_end - holders
        self.weight[holders[self.term] == 1] = 0  # such terms lead to no other document

    def of(self, document: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share telling terms with this one, the most related first."""
        part = slice(self.first[document], self.first[document + 1])
        terms, weight = self.term[part], self.weight[part]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(weight, -QUERY_TERMS)[-QUERY_TERMS:]]
        lists = [slice(a, b) for a, b in zip(self.list_start[terms].tolist(), self.list_end[terms].tolist(), strict=True)]
        holders = np.concatenate([self.holder[x] for x in lists])
        score = np.bincount(holders, np.concatenate([self.holder_weight[x] for x in lists]), self.documents) * unused
        near = np.flatnonzero(score)
        return near[np.argsort(-score[near], kind="stable")]


def related_order(ids: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The documents of a shard in the order in which windows of ``capacity`` tokens take them."""
    index = Neighbours(ids, lengths)
    unused = np.ones(len(lengths), bool)
    order: list[int] = []
    placed = following = 0

    def take(documents: np.ndarray) -> int:
        unused[documents] = False
        order.extend(documents.tolist())
        return int(lengths[documents].sum())

    while len(order) < len(lengths):
        room = -placed % capacity
        near = index.of(order[-1], unused) if room else ()
        if len(near):
            placed += take(near[: np.searchsorted(np.cumsum(lengths[near]), room) + 1])
        else:
            while not unused[following]:
                following += 1
            placed += take(np.array([following]))
    return np.array(order, np.int64)


def sequence_starts(tokens: int, capacity: int) -> np.ndarray:
    """Where sequences start, and the end: full ones, then powers of two for the rest."""
    full = tokens // capacity * capacity
    rest = [1 << bit for bit in reversed(range(capacity.bit_length())) if (tokens - full) >> bit & 1]
    return np.concatenate([np.arange(0, full + 1, capacity), full + np.cumsum(rest, dtype=np.int64)])


def pack_related(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, shard_tokens: int = SHARD_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts and place them in sequences of ``capacity`` tokens beside related ones.

    Each text's ids are followed by the end-of-text id 1, so a null or empty text is one token.
    Every sequence is full, except that the last tokens of a shard form sequences whose lengths
    are powers of two.  Returns one row per piece of a document: doc_id, start (its document's
    ids before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id (any distinct numbers), offset (its place there) and, with ``with_ids``, the
    ids.  Repeated rows are packed each time; columns other than doc_id and text are not read.
    """
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    fields = [docs.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in names)]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def pack_shard(keys: list[pa.Array], ids: np.ndarray, lengths: np.ndarray, sequence: int) -> tuple[pa.RecordBatch, int]:
        order = related_order(ids, lengths, capacity)
        ends = np.cumsum(lengths[order])
        windows = sequence_starts(int(ends[-1]), capacity)
        cuts = np.union1d(ends, windows)
        start, length = cuts[:-1], np.diff(cuts)
        place = np.searchsorted(ends, start, "right")
        window = np.searchsorted(windows, start, "right") - 1
        document = order[place]
        inside = start - (ends - lengths[order])[place]
        begin = (np.cumsum(lengths) - lengths)[document] + inside
        parts = [ids[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
        crc = np.fromiter(map(zlib.crc32, parts), np.int64, len(parts))
        columns = [pa.concat_arrays(keys).take(pa.array(document))]
        columns += map(pa.array, [inside, length, crc, lengths[document], sequence + window, start - windows[window]])
        if with_ids:
            columns.append(pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(np.concatenate(parts).astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields]), sequence + len(windows) - 1

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        keys, ids, lengths = [], [], []
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found, counts = _tokenizers[tokenizer].encode(block)
                keys.append(batch.column(0).slice(block.low, block.rows))
                ids.append(np.insert(found, np.cumsum(counts), END_OF_TEXT).astype("<u4"))
                lengths.append(counts + 1)
                if sum(map(len, ids)) >= shard_tokens:
                    packed, sequence = pack_shard(keys, np.concatenate(ids), np.concatenate(lengths), sequence)
                    yield packed
                    keys, ids, lengths = [], [], []
        if keys:
            yield pack_shard(keys, np.concatenate(ids), np.concatenate(lengths), sequence)[0]

    return docs.select("doc_id", "text").mapInArrow(pack_task, T.StructType(fields))
