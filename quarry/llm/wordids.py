"""Token ids of texts put together from the ids of their words, which are remembered."""

from __future__ import annotations

from itertools import chain

import numpy as np

from quarry.llm.textblocks import Block, find_words, hash_spans

CACHED_WORDS = 1_500_000


class WordIds:
    """Encodes texts word by word; subclasses say what a word is and what its ids are.

    Each distinct word is encoded once while it is remembered.  When more than
    ``CACHED_WORDS`` words would be, all are forgotten, so memory stays bounded.
    """

    def __init__(self) -> None:
        self.forget()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and each word's number of ids."""
        found = self.encode_words(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    def split(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte spans of all words (starts, ends), and each row's first word."""
        words = find_words(block, hashed=False)
        return words.start, words.end, words.first

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, counts = self.encode_together(words)
        n = len(self.first) - 1
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, np.arange(n, n + len(hashes)))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block one after another, and each text's number of ids."""
        start, end, first = self.split(block)
        hashes, example, inverse = np.unique(hash_spans(block.data, start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            raw = block.data.tobytes()
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)
            self.learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, hashes)
        place = self.place[at][inverse]
        begin, count = self.first[place], self.first[place + 1] - self.first[place]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        before = np.concatenate([[0], ends])
        return ids, np.diff(before[first])
