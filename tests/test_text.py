"""Word and token statistics: edge cases, brute-force equality and sink layout."""

from __future__ import annotations

import glob
import os

import brute
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import initial_bucket, line_words, token_word
from quarry.operators import sketches
from quarry.operators import text as ops
from quarry.plans import text as plans
from quarry.sources.tables import stored

TOKENS = ["don't", "well-known", "'tis", "(The)", "3.14", "a_b", "café", "été-long", "ßen", "--", "x\ty", "A1b2"]


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_token_words(spark):
    df = spark.createDataFrame([(t,) for t in TOKENS], "t string")
    got = {r.t: r.w for r in df.select("t", token_word("t").alias("w")).collect()}
    assert got == {
        "don't": "don", "well-known": "well", "'tis": "tis", "(The)": "The", "3.14": "3",
        "a_b": "", "café": "", "été-long": "long", "ßen": "", "--": "", "x\ty": "x", "A1b2": "A1b2",
    }


def test_line_words_equal_per_token_words(spark):
    line = " ".join(TOKENS) + "  trailing "
    got = spark.createDataFrame([(line,)], "line string").select(line_words("line")).first()[0]
    assert got == [w for w in (brute.token_word(t) for t in line.split(" ")) if w is not None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab_1 é\tß'-.Zñ́\r", max_size=30), min_size=1, max_size=8))
def test_word_and_token_counts_match_brute_force(spark, lines):
    df = lines_df(spark, lines)
    assert {r.word: r["count"] for r in ops.word_counts(df).collect()} == dict(brute.word_counts(lines))
    assert {r.token: r["count"] for r in ops.token_counts(df).collect()} == dict(brute.token_counts(lines))


def test_line_cases(spark):
    # two spaces give an empty token; a tab does not split; an empty line is one empty token
    df = lines_df(spark, ["a  b", "c\td", "", "x\r"])
    got = {r.token: r["count"] for r in ops.token_counts(df).collect()}
    assert got == {"a": 1, "": 2, "b": 1, "c\td": 1, "x": 1}


def test_initial_buckets(spark):
    words = ["don't", "'tis", "café", "été-long", "ßen", "ﬁne", "3.14", "Zed", "ωμέγα"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: (r.u, r.a) for r in df.select("w", initial_bucket("w").alias("u"), initial_bucket("w", "ascii").alias("a")).collect()}
    assert got == {
        "don't": ("D", "D"), "'tis": ("other", "other"), "café": ("C", "C"), "été-long": ("É", "other"),
        "ßen": ("SS", "other"), "ﬁne": ("FI", "other"), "3.14": ("other", "other"), "Zed": ("Z", "Z"),
        "ωμέγα": ("Ω", "other"),
    }


def test_field_value_counts(spark):
    df = lines_df(spark, ["a b", "c", "d e f", "x b", "y ", "NA null"])
    got = ops.field_value_counts(df, 2).collect()
    assert [(r.value, r["count"]) for r in got] == [("b", 2), ("null", 1)]


def test_text_queries_match_brute_force(spark, odd):
    lines = [r.line for r in spark.read.parquet(f"{odd}/corpus_lines.parquet").select("line").collect()]
    tokens = brute.token_counts(lines)
    got = {r.word: (r["count"], r.capital) for r in plans.word_initials(spark, odd).collect()}
    assert got == {t: (n, brute.initial(t)) for t, n in tokens.items() if t != ""}
    got = {r.word: (r["count"], r.capital) for r in plans.word_initials_ascii(spark, odd).collect()}
    assert got == {t: (n, brute.initial(t, "ascii")) for t, n in tokens.items() if t != ""}


def test_top_words_per_initial_against_brute_force(spark, odd):
    lines = [r.line for r in spark.read.parquet(f"{odd}/corpus_lines.parquet").select("line").collect()]
    buckets: dict[str, list] = {}
    for t, n in brute.token_counts(lines).items():
        if t:
            buckets.setdefault(brute.initial(t), []).append((-n, t))
    expected = sorted(
        (cap, rank + 1, t, -negn)
        for cap, items in buckets.items()
        for rank, (negn, t) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode("utf-8")))[:5])
    )
    assert sorted(tuple(r) for r in plans.top_words_per_initial(spark, odd).collect()) == expected


def test_approx_distinct_words_within_bound(spark, sf001):
    exact = plans.word_count(spark, sf001).count()
    approx = plans.approx_distinct_words(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_heavy_hitters_guarantees(spark, sf001):
    counts = {r.word: r["count"] for r in plans.word_count(spark, sf001).collect()}
    n = sum(counts.values())
    got = {r.word: r["count"] for r in plans.approx_top_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert counts[w] - 0.0005 * n <= est <= counts[w] + 0.0005 * n


def test_heavy_hitters_with_tiny_summary(spark):
    # A small input on skewed data stays within the bound.
    values = ["a"] * 50 + ["b"] * 30 + [f"u{i}" for i in range(40)]
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(3)
    got = {r.word: r["count"] for r in sketches.heavy_hitters(df, "word", support=0.2, error=0.25).collect()}
    n = len(values)
    assert "a" in got and "b" in got
    assert 50 - n / 4 <= got["a"] <= 50 and 30 - n / 4 <= got["b"] <= 30


def test_checked_token_count_counts_available_sources_only(spark, odd):
    got = {r.token: r["count"] for r in plans.checked_token_count(spark, odd).collect()}
    registered = {r.source_id for r in spark.read.parquet(f"{odd}/text_sources.parquet").collect()}
    lines = [r.line for r in spark.read.parquet(f"{odd}/corpus_lines.parquet").collect() if r.source_id in registered]
    assert got == dict(brute.token_counts(lines))
    status = plans.source_availability(spark, odd)
    assert status.count() == spark.read.parquet(f"{odd}/text_sources.parquet").count()
    assert status.where(~F.col("available") & F.col("error").isNull()).count() == 0


def test_heavy_hitters_merge_keeps_the_bound(spark):
    import random
    from collections import Counter

    rng = random.Random(11)
    values = [f"hot{rng.randrange(5)}" for _ in range(3000)] + [f"v{rng.randrange(4000)}" for _ in range(7000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(23)
    support, error = 0.02, 0.01
    got = {r.word: r["count"] for r in sketches.heavy_hitters(df, "word", support, error).collect()}
    exact = Counter(values)
    n = len(values)
    for w, c in exact.items():
        if c >= support * n:
            assert w in got
        if c < (support - 2 * error) * n:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - error * n <= est <= exact[w]


def test_heavy_hitters_with_more_values_than_tracked(spark):
    n, support, error = 400_000, 0.01, 0.004
    # Twenty words share 30 % of the rows unevenly; the others are all different.
    word = F.when(F.rand(3) < 0.3, F.floor(F.pow(F.rand(4), 2) * 20).cast("string")).otherwise(F.concat(F.lit("u"), "id"))
    df = stored(spark.range(n, numPartitions=7).select(word.alias("word")), "words")
    exact = {r.word: r["count"] for r in df.groupBy("word").count().where("count > 1").collect()}
    assert df.select("word").distinct().count() > 10 * sketches.LEAST_TRACKED
    got = {r.word: r["count"] for r in sketches.heavy_hitters(df, "word", support, error).collect()}
    assert {w for w, c in exact.items() if c >= support * n} <= got.keys() <= {w for w, c in exact.items() if c >= (support - error) * n}
    assert all(abs(exact[w] - c) <= error * n for w, c in got.items())
