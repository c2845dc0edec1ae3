"""Piece ids of long texts without spaces, and best paths, equal the sentencepiece library's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from quarry.llm.jobs import tokenizer_file
from quarry.llm.pieces import BPE, UNIGRAM, PieceTokenizer


def small_model(path: str, kind: int) -> str:
    """A model file made up for the test: letters a to c and random strings of them, with distinct scores."""
    rng = random.Random(3)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = kind
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    pieces = ["▁", "a", "b", "c"] + sorted({"".join(rng.choices("▁abc", k=1) + rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)})
    scores = rng.sample(range(10, 1000), len(pieces))
    for piece, score in zip(pieces, scores, strict=True):
        model.pieces.add(piece=piece, score=-score / 64, type=1)
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    return path


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_words_of_any_length_equal_the_library(tmp_path, kind):
    path = small_model(str(tmp_path / "small.model"), kind)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcx", [9, 9, 9, 1], k=n)) for n in [1, 2, 3, 5, 5, 5, 8, 8, 30, 199, 200, 201, 900]]
    got = PieceTokenizer(path).encode_words([" " + w for w in words])
    assert got == [library.encode(w) for w in words]


def test_words_of_like_length_are_merged_together(tmp_path):
    tokenizer = PieceTokenizer(small_model(str(tmp_path / "small.model"), BPE))
    merged, shapes = tokenizer.merged, []
    tokenizer.merged = lambda hashes: shapes.append(hashes.shape) or merged(hashes)
    tokenizer.encode_words([" " + "abc"[n % 3] * n for n in range(1, 64)])
    assert len(shapes) <= 8


def test_a_long_text_without_spaces_equals_the_library():
    path = tokenizer_file(next(f for f in sorted(os.listdir(os.environ["TOKENIZER_DIR"])) if f.endswith(".model")))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    letters = np.array(list("etaoinshrdlu中文字符0123456789é"))
    text = "".join(np.random.default_rng(1).choice(letters, 300_000))
    assert PieceTokenizer(path).encode_words([" " + text]) == [library.encode(text)]
