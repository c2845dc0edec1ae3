"""Vectorised access to the words of Arrow string columns.

Tasks see texts as Arrow batches.  The helpers here work on the UTF-8 bytes of many
texts at once with numpy, so no Python loop runs per word.  A word is a maximal run
of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
HASH_WORDS = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _random_words(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, n, dtype=np.uint64)


_BYTE_VALUES = _random_words(256, 7)
_LOWER_BYTE_VALUES = _BYTE_VALUES.copy()
_LOWER_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = int(_random_words(1, 11)[0]) | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64, grown on demand."""
    if len(_powers[0]) < n:
        size = 1 << max(20, (n - 1).bit_length())
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (every output bit depends on every input bit)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``low`` to ``high``, their bytes and byte offsets."""

    low: int
    high: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.high - self.low


def text_blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``most_bytes`` bytes; a null is an empty text.

    A text is never split, so a longer text makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1
        high = min(n, max(high, low + 1))
        yield Block(low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


@dataclass
class Words:
    """All words of a block: byte spans, the first word of each row (and the total), and hashes."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_row)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, which end at text boundaries too."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans given in order; equal bytes give equal hashes.

    ``fold_case`` hashes A-Z as a-z.
    """
    values = _LOWER_BYTE_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(start), np.uint64)
    for a in range(0, len(start), HASH_WORDS):
        s, e = start[a : a + HASH_WORDS], end[a : a + HASH_WORDS]
        low, high = int(s[0]), int(e[-1])
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        out[a : a + HASH_WORDS] = (sums[e - low] - sums[s - low]) * inverse[s - low] + (e - s).astype(np.uint64) * _ODD
    return mix(out)


def find_words(block: Block, fold_case: bool = False, hashed: bool = True) -> Words:
    start, end = runs(~_IS_SPACE[block.data], block.offsets)
    first = np.searchsorted(start, block.offsets)
    hashes = hash_spans(block.data, start, end, fold_case) if hashed else np.zeros(0, np.uint64)
    return Words(start, end, first, hashes)


def window_hashes(words: Words, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one row, and the index of each window's first word.

    With ``whole_if_shorter``, a row with fewer words (but at least one) has its whole
    sequence as its only window; else it has none.
    """
    n = len(words.hashes)
    factors = _random_words(size, 13) | np.uint64(1)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += padded[i : i + n] * factors[i]
    counts = words.per_row
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the end of the row
    at = np.flatnonzero(left >= size)
    hashes = total[at]
    if whole_if_shorter and (short := np.flatnonzero((counts > 0) & (counts < size))).size:
        extra_at = words.first[short]
        extra = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            extra += np.where(counts[short] > i, padded[extra_at + i] * factors[i], np.uint64(0))
        at = np.concatenate([at, extra_at])
        hashes = np.concatenate([hashes, extra + counts[short].astype(np.uint64)])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    return mix(hashes), at


def row_keys(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, int]:
    """One sortable number per (row, hash): the row in the top bits, the hash's top bits below.

    Returns the numbers and how many bits the row takes.  A block with long texts has few
    rows, so the longer the text, the more bits are left to tell its hashes apart.
    """
    bits = max(1, int(rows - 1).bit_length())
    return (row.astype(np.uint64) << np.uint64(64 - bits)) | (hashes >> np.uint64(bits)), bits


def distinct_per_row(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many distinct hashes each row has."""
    keys, bits = row_keys(hashes, row, rows)
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(64 - bits)).astype(np.int64), minlength=rows)


def count_chars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code points of each text."""
    leading = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return leading[offsets[1:]] - leading[offsets[:-1]]
