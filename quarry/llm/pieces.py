"""SentencePiece encoding and decoding in vectorised batches.

Distinct words of like length advance together as one matrix.  Rolling hashes of their
substrings are looked up in the sorted hashes of all pieces.  Unigram models take the best
path (Viterbi, with the best last piece of every prefix as backpointer).  Byte-pair models
define their ids by merge order, which no sum of scores reproduces; for them the best
merge of each word is applied, all words at a time, until none is left.  Words of several hundred
characters, such as texts without spaces, are merged one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.llm.textblocks import Block, mix, text_blocks
from quarry.llm.wordids import WordIds

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNKNOWN_PENALTY = 10.0
WORDS_AT_ONCE = 1 << 21  # characters in a matrix
LONG_WORD = 200  # characters from which a word is merged alone
LENGTH_STEP = 8  # words up to the same multiple of it are merged together
FILLER = 0x110000  # fills up shorter words; beyond the last character, so in no piece
SLOT_BITS = 18
DECODED_ROWS = 300
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Hash of every prefix of each line of character codes."""
    out = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
    codes = mix(chars.astype(np.uint64) + np.uint64(1))
    for i in range(chars.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i]
    return out


class PieceTokenizer(WordIds):
    """Encodes and decodes by a SentencePiece model file with the identity normaliser."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are and add a leading space are supported")
        self.kind = model.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        pieces = [(p.piece, p.score, i) for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)]
        self.longest = max(len(p) for p, _, _ in pieces)
        hashes = np.array([_prefix_hashes(np.array([[ord(c) for c in p]]))[0, -1] for p, _, _ in pieces], np.uint64)
        order = np.argsort(hashes)
        self.keys = hashes[order]
        self.piece_ids = np.array([i for _, _, i in pieces])[order]
        self.scores = np.array([s for _, s, _ in pieces])[order]
        slots = np.searchsorted(self.keys, np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS))
        self.slots = np.minimum(slots, len(self.keys) - 1)  # the first key with these leading bits, or a later one
        self.most_in_slot = int(np.bincount((self.keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)).max())
        self.score_of = dict(zip(self.keys.tolist(), self.scores.tolist(), strict=True))
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        texts = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_ends = np.cumsum([len(t) for t in texts])

    def split(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A word is a run of spaces with the characters up to the next space: no piece goes beyond it."""
        space = block.data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        edges = block.offsets[:-1]
        begins[edges[np.diff(block.offsets) > 0]] = True
        start = np.flatnonzero(begins)
        return start, np.append(start[1:], len(block.data))[: len(start)], np.searchsorted(start, block.offsets)

    def look_up(self, hashes: np.ndarray, line: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score (minus infinity if none) and place among the keys of substrings of the given lines."""
        sought = hashes[line, end] - hashes[line, start] * self.powers[end - start]
        at = self.slots[sought >> np.uint64(64 - SLOT_BITS)]
        for _ in range(self.most_in_slot - 1):
            at = np.minimum(at + (self.keys[at] < sought), len(self.keys) - 1)
        return np.where(self.keys[at] == sought, self.scores[at], -np.inf), at

    def encode_words(self, words: list[str]) -> list[list[int]]:
        ids, counts = self.encode_together(words)
        ends = np.cumsum(counts)
        return [ids[a:b].tolist() for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]

    def encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(lengths) - lengths
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        exact = (lengths > LONG_WORD) | (self.kind == UNIGRAM)
        widths = np.where(exact, lengths, -(-lengths // LENGTH_STEP) * LENGTH_STEP)
        found = []
        for width in np.unique(widths).tolist():
            places = np.flatnonzero(widths == width)
            step = max(1, WORDS_AT_ONCE // (width * 8))
            for own in (places[a : a + step] for a in range(0, len(places), step)):
                inside = np.arange(width) < lengths[own, None]
                codes = np.full(inside.shape, FILLER, np.uint32)
                codes[inside] = chars[(first[own, None] + np.arange(width))[inside]]
                hashes = _prefix_hashes(codes)
                self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(width, _BASE)]))
                if self.kind == UNIGRAM:
                    ends = self.best_paths(hashes)
                elif width <= LONG_WORD:
                    ends = self.merged(hashes)
                else:
                    ends = np.stack([self.merged_alone(h) for h in hashes])
                line, start = np.nonzero(ends * inside)
                score, at = self.look_up(hashes, line, start, ends[line, start])
                found.append((own[line], np.where(score > -np.inf, self.piece_ids[at], -1), codes[line, start]))
        if not found:
            return np.zeros(0, np.int64), lengths
        word, ids, codes = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(word, kind="stable")
        word, ids = self.with_unknown(word[order], ids[order], codes[order])
        return ids, np.bincount(word, minlength=len(words))

    def with_unknown(self, word: np.ndarray, ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and ids, with characters of no piece (-1) as their bytes, or else as one unknown piece for each run."""
        lost = ids < 0
        if not self.byte_ids:
            again = np.zeros(len(ids), bool)
            again[1:] = lost[1:] & lost[:-1] & (word[1:] == word[:-1])
            return word[~again], np.where(lost, self.unknown, ids)[~again]
        kinds, which = np.unique(codes[lost], return_inverse=True)
        spelled = [[self.byte_ids[b] for b in chr(c).encode("utf-8", "replace")] for c in kinds.tolist()]
        sizes = np.array([len(x) for x in spelled], np.int64)
        counts = np.ones(len(ids), np.int64)
        counts[lost] = sizes[which]
        out = np.repeat(ids, counts)
        out[out < 0] = [i for k in which.tolist() for i in spelled[k]]
        return np.repeat(word, counts), out

    def best_paths(self, hashes: np.ndarray) -> np.ndarray:
        """Viterbi: for every word, the end of the piece that starts at each character (0: none does)."""
        n, length = hashes.shape[0], hashes.shape[1] - 1
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((n, length + 1), np.int64)
        unknown = self.scores.min() - UNKNOWN_PENALTY
        every = np.arange(n)[:, None]
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            options = self.look_up(hashes, every, starts, end)[0]
            options[:, -1] = np.where(options[:, -1] == -np.inf, unknown, options[:, -1])
            options += best[:, starts]
            chosen = options.argmax(axis=1)
            best[:, end], back[:, end] = options[np.arange(n), chosen], starts[chosen]
        ends = np.zeros((n, length), np.int64)
        line, at = np.arange(n), np.full(n, length)
        while len(line):
            start = back[line, at]
            ends[line, start] = at
            line, at = line[start > 0], start[start > 0]
        return ends

    def merged(self, hashes: np.ndarray) -> np.ndarray:
        """Byte-pair merges, best score first and leftmost among equals; returns like ``best_paths``."""
        n, length = hashes.shape[0], hashes.shape[1] - 1
        ends = np.tile(np.arange(1, length + 1), (n, 1))
        before = np.tile(np.arange(-1, length - 1), (n, 1))
        gain = np.full((n, length), -np.inf)
        for s in range(length - 1):
            gain[:, s] = self.look_up(hashes, np.arange(n), s, s + 2)[0]
        line = np.arange(n)
        while len(line):
            at = gain[line].argmax(axis=1)
            more = gain[line, at] > -np.inf
            line, at = line[more], at[more]
            if not len(line):
                break
            gone = ends[line, at]
            end = ends[line, gone]
            ends[line, at], ends[line, gone], gain[line, gone] = end, 0, -np.inf
            inner = end < length
            before[line[inner], end[inner]] = at[inner]
            for start, has in ((at, inner), (before[line, at], before[line, at] >= 0)):
                own, s = line[has], start[has]
                middle = ends[own, s]
                gain[own, s] = self.look_up(hashes, own, s, ends[own, middle])[0]
            gain[line[~inner], at[~inner]] = -np.inf
        return ends

    def merged_alone(self, hashes: np.ndarray) -> np.ndarray:
        """The merges of one long word, taken from a heap: time and memory grow with its length, not the square."""
        length = len(hashes) - 1
        prefix, powers = hashes.tolist(), self.powers[: 2 * self.longest + 1].tolist()
        ends = list(range(1, length + 1))
        before = list(range(-1, length - 1))
        heap: list[tuple[float, int, int, int]] = []

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < length:
                end = ends[middle]
                score = self.score_of.get((prefix[end] - prefix[start] * powers[end - start]) % 2**64)
                if score is not None:
                    heapq.heappush(heap, (-score, start, middle, end))

        for start in range(length):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[start], ends[middle] = end, 0
            if end < length:
                before[end] = start
            offer(start)
            if start:
                offer(before[start])
        return np.array(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and their lengths, without the leading space each text got."""
        lengths = np.diff(np.concatenate([[0], self.text_ends]))[ids]
        ends = np.cumsum(lengths)
        data = self.text[np.repeat(self.text_ends[ids] - ends, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        total = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        sizes = np.diff(total)
        return np.delete(data, total[:-1][sizes > 0]), sizes - (sizes > 0)


_tokenizers: dict[str, PieceTokenizer] = {}


def _tokenizer(path: str) -> PieceTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = PieceTokenizer(path)
    return _tokenizers[path]


def _with_leading_space(column: pa.Array) -> pa.Array:
    text = pc.fill_null(column, "")
    return pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids (the SentencePiece ids of the whole text); null and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            for block in text_blocks(_with_leading_space(batch.column(1))):
                ids, counts = tokenizer.encode(block)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.low, block.rows), lists], names=["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The columns of ``encoded`` and text, decoded from ``ids`` (null: an empty text).

    A text with the character U+2581 comes back with a space in its place, as the model
    writes spaces so.
    """
    encoded = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        # Few rows at a time: gathering the bytes takes many times their size.
        for batch in (b.slice(low, DECODED_ROWS) for b in batches for low in range(0, b.num_rows, DECODED_ROWS)):
            lists = batch.column(batch.schema.get_field_index("ids"))
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            data, sizes = tokenizer.decode(lists.flatten().to_numpy(), counts)
            raw, ends = data.tobytes(), np.cumsum(sizes)
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))
