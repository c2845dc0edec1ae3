"""A small documents table with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place int, keys string, component string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and very long texts, copies, near copies, repeated rows, and clashing column names."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(900)] + ["the", "of", "and"] * 60

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    base, long = prose(120), prose(30_000)
    near = base.split()
    near[60] = "changed"
    texts = [base, " ".join(near), base, None, "", "  \n\t ", "one two", "ONE two", long, "x" * 40_000, base + "\n" + prose(80), prose(60) + "\n" + base]
    texts += [prose(rng.randint(1, 200)) + "\n" + prose(15) for _ in range(30)]
    rows = [(i, t, "en", "s", None if t is None else len(t), 1, "k", "c") for i, t in enumerate(texts)]
    rows += [rows[7], (None, base, None, None, None, None, None, None), (None, "é " * 30, "xx", "s", 60, 1, "k", "c")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
