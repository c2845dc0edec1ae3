"""Collocations against plain counting of word tuples."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from quarry.llm.collocations import Phrases, count_phrases, find_collocations, phrase_counts
from quarry.llm.textblocks import text_blocks


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, best, least, most_words):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, most_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 50 * a for b in inside):
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def random_texts(seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "New York City", "é", "Straße", "東京", "a", "b", "c d", "don't"]
    glue = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", "\r\n"]
    return [(rng.choice(["en", "de", None, "en"]), "".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randint(0, 80)))) for _ in range(150)]


def test_collocations_equal_plain_counts(spark):
    rows = [*random_texts(1), ("en", None), ("en", ""), (None, " .,"), ("xx", "only once here"), ("en", "x" * 50_000 + " y")]
    docs = spark.createDataFrame([(i, lang, text, 7) for i, (lang, text) in enumerate(rows)], "rank int, lang string, text string, n int").repartition(3)
    for longest in (3, 4):
        want = expected(rows, 40, 5, longest)
        assert len(want) > 60
        # Few marks let many rare phrases pass; the result is the same.
        for bits in (27, 7):
            assert sorted(tuple(r) for r in find_collocations(docs, 40, 5, longest, mark_bits=bits).collect()) == want


def test_no_collocations_in_empty_tables_and_texts(spark):
    schema = "text string, lang string"
    assert find_collocations(spark.createDataFrame([], schema)).count() == 0
    assert find_collocations(spark.createDataFrame([(None, None), ("", "en")], schema)).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart():
    texts = [text or "" for _, text in random_texts(2)]
    (block,) = text_blocks(pa.array(texts))
    phrases = Phrases.of(block, np.arange(len(texts), dtype=np.uint64) % 2)
    raw = phrases.text.tobytes()
    for n in (1, 2, 3):
        first = phrases.first_words(n)

        def of(at):
            return int(phrases.language[phrases.row[at]]), raw[phrases.start[at] : phrases.end[at + n - 1]]

        found = Counter()
        for at, count in zip(*count_phrases(phrases, first, phrases.fingerprints(first, n) % np.uint64(5), n), strict=True):
            found[of(at)] += int(count)
        assert found == Counter(of(at) for at in first)


def test_counting_leaves_no_shuffled_fingerprints(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = [files.apply(i).getName() for i in range(files.size())]
        return {name.split("_")[1] for name in names if name.startswith("shuffle_") and name.endswith(".data")}

    docs = spark.createDataFrame([("en", text) for _, text in random_texts(2)], "lang string, text string")
    before = shuffles()
    phrase_counts(docs, 5)
    for _ in range(50):
        if not (left := shuffles() - before):
            break
        time.sleep(0.1)
    assert not left
