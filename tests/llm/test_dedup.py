"""Near duplicates, repeated passages and repeated lines against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from corpus_pipeline import drop_near_duplicates
from quarry.llm.components import bucket_classes, components, rare_keys
from quarry.llm.lines import SPOT, _buckets, _lines, _texts_at, remove_repeated_lines
from quarry.llm.near_duplicates import near_duplicate_classes
from quarry.llm.passages import remove_repeated_passages
from quarry.sources.tables import WorkTables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Recorded(WorkTables):
    """Keeps what was stored, in order."""

    def __init__(self, spark):
        super().__init__(spark)
        self.rows = []

    def store(self, df, name):
        table = super().store(df, name)
        self.rows.append(table.collect())
        return table


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, 200 + i) for i in range(20)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: found[k] for k in range(2, 31)} == dict.fromkeys(range(2, 31), 1)
    assert all(found[200 + i] == 100 for i in range(20))


def test_links_to_a_common_node_need_no_further_round(spark):
    tables = Recorded(spark)
    links = spark.createDataFrame([(1, i) for i in range(2, 9)], "a long, b long")
    assert {tuple(r) for r in components(links, tables).collect()} == {(i, 1) for i in range(2, 9)}
    assert len(tables.rows) == 1


def test_a_group_of_half_alike_copies_is_not_compared_pair_by_pair(spark):
    """Copies of one text, each with a few changes of its own: most are near the threshold, on either side."""
    random = np.random.default_rng(3)
    sets = []
    for i in range(400):
        own = set(range(100))
        for at in random.choice(90, random.integers(0, 5), replace=False).tolist():
            own = own - set(range(at, at + 5)) | {1000 + 50_000 * i + 10 * at + k for k in range(5)}
        sets.append((i, sorted(own)))
    table = spark.createDataFrame(sets, "place long, shingles array<long>")
    members = {i: set(own) for i, own in sets}
    compared = []

    def alike(a, b):
        both = len(members[a] & members[b])
        return 100 * both >= 80 * (len(members[a]) + len(members[b]) - both)

    def confirm(pairs):
        found = [(r.hub, r.place) for r in pairs.collect()]
        compared.extend(found)
        return spark.createDataFrame([p for p in found if alike(*p)], "a long, b long")

    buckets = table.selectExpr("7L as key", "place", "400L as places")
    found = bucket_classes(buckets, 80, confirm, lambda places: rare_keys(table.join(places, "place"), 80))
    classes = {r.node: r.component for r in found.collect()}
    root = {i: i for i in members}
    for a in members:
        for b in range(a):
            if alike(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {i: classes.get(i, i) for i in members} == root
    assert len(set(root.values())) > 50
    assert len(compared) < 5 * len(members)


def test_near_duplicates_equal_all_pairs(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect() if r.doc_id is not None]
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicate_classes(odd_documents).collect()
    assert len(found) == odd_documents.count()
    for r in found:
        if r.doc_id is not None and r.doc_id != 0:
            assert (r.component_id, r.n_shingles, r.kept) == (root[r.doc_id], len(sets[r.doc_id]), root[r.doc_id] == r.doc_id)
    assert near_duplicate_classes(no_documents).count() == 0


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    near = ["other" if i in (30, 60) else w for i, w in enumerate(words)]  # 90 of 110 shingles in common
    far = ["other" if i in (20, 40, 60) else w for i, w in enumerate(words)]  # 85 of 115
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_rows_without_an_id_of_their_own_link_nothing_else(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(3, a), (7, b), (None, a), (None, b), (None, c), (None, c), (9, c + " end"), (9, "alone in this table"), (3, a), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.kept and r.doc_id is not None) == [(3, 3), (7, 7), (9, 9), (9, 9)]
    left = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(3, a), (7, b), (9, c + " end"), (9, "alone in this table"), (None, None), (None, None)], key=str)


def test_passages_equal_a_scan_in_order(odd_documents, no_documents):
    rows = sorted({(r.doc_id, r.text or "") for r in odd_documents.collect() if r.doc_id is not None})
    seen, expected = set(), {}
    for i, text in rows:
        words = WORD.findall(text)
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 13)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
        seen.update(windows)
    found = remove_repeated_passages(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all((r.n_words, r.n_removed, r.text) == expected[r.doc_id] for r in found if r.doc_id is not None)
    assert remove_repeated_passages(no_documents).count() == 0


def test_lines_keep_the_first_of_like_ones(spark, odd_documents, no_documents):
    line = "a line of some twenty words that will come again with one small change near to its very end for sure"
    texts = [line + "\nshort", "short\n" + line.replace("sure", "surf"), None, line, "unlike all others in this little corpus\n\n"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, numbers int")
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert [found[i].text for i in range(5)] == [texts[0], "", None, "", texts[4]]
    assert [found[i].n_removed for i in range(5)] == [0, 2, 0, 1, 0]
    assert found[0].numbers == 9
    assert remove_repeated_lines(odd_documents).count() == odd_documents.count()
    assert remove_repeated_lines(no_documents).count() == 0


def test_lines_that_differ_inside_long_words_stay(spark):
    texts = [
        "https://example.com/first-article\n/usr/share/doc/readme/first.txt\nid=a81f0c22-77aa-4be1-9d0e-0123456789ab",
        "https://elsewhere.org/contact-us/today\n/usr/share/locale/de/other.txt\nid=a81f0c22-9911-4cd2-8f3f-ba9876543210",
        "You can read more about this at https://example.com/first-article",
        "You can read more about this at https://example.org/contact-us/today",
        "You can read more about this at https://example.org/contact-us/today!",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == dict(enumerate([*texts[:4], ""]))


def line_shingles(line):
    """Nine characters from every word's start, and from every eighth character of longer words."""
    found, at = set(), 0
    line = line.lower()
    while at < len(line):
        if line[at] <= " ":
            at += 1
            continue
        found.add(line[at : at + 9])
        end = at
        while end < len(line) and end < at + 7 and "!" <= line[end] <= "\u303f":
            end += 1
        at = end + 1
    return found


def test_lines_equal_all_pairs(spark, odd_documents):
    texts = [r.text for r in odd_documents.collect()]
    lines = [x for t in texts if t for x in t.split("\n") if len(x) > 30][:40]
    texts += [x.replace(x.split()[len(x.split()) // 2], "changed", 1) + "\nOwn line" for x in lines]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    places = [(i, n, x) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if re.search(r"[^\x00- ]", x)]
    sets = {x: line_shingles(x) for _, _, x in places}
    root = {x: x for x in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    distinct = list(sets)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if min(len(a.strip()), len(b.strip())) >= 20 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
    seen, kept = set(), {i: [] for i in range(len(texts))}
    for i, t in enumerate(texts):
        for x in (t or "").split("\n"):
            component = top(x) if x in sets else None
            if component is None or component not in seen:
                kept[i].append(x)
            seen.add(component)
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {i: None if t is None else "\n".join(kept[i]) for i, t in enumerate(texts)}


def test_only_the_texts_of_wanted_lines_are_shuffled(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        return {f.getName(): f.length() for f in files if f.getName().startswith("shuffle_") and f.getName().endswith(".data")}

    docs = spark.range(5000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 10), i -> sha2(concat(id, '-', i), 256))) as text")
    lines = _lines(docs.union(docs.filter("doc_id = 500")))
    at = lines.filter("doc_id % 500 = 0").selectExpr(SPOT, "place").distinct()
    before, limit = shuffled(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        found = [r.line for r in _texts_at(lines, at).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(found) == sorted(r.text for r in docs.filter("doc_id % 500 = 0").collect())
    assert sum(size for name, size in shuffled().items() if name not in before) < 100_000  # all texts: 3 million


def test_lines_meet_if_alike_and_seldom_for_a_few_common_words(spark):
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abcdefgh"), 4)) for _ in range(40)]
    unlike = [" ".join(random.choice(words, 12)) for _ in range(3000)]
    near = [x[:-4] + "last" for x in unlike[:300]]  # 10 of 14 shingles in common
    equal = [x.upper() for x in unlike[:300]]

    def places(lines):
        table = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("xxhash64(line) as place", "line")
        return _buckets(table).select("place").distinct().count()

    assert places(unlike) < 600
    assert places(unlike[:300] + equal) == 600
    assert places(unlike[:300] + near) > 500


def test_keys_of_lines_are_dealt_out_in_parts(spark):
    line = "a line of some words that comes twice, in other letters"
    lines = spark.createDataFrame([(1, line), (2, line.upper())], "place long, line string")
    tables = Recorded(spark)
    assert _buckets(lines, tables).count() == 2 * 20
    assert [len(rows) for rows in tables.rows] == [2] + [2 * 4] * 5


def test_short_lines_go_only_if_equal(spark):
    texts = ["Privacy Policy\n\nIntroduction", "Privacy Policy\n\n \t\nIntroductory"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "\n \t\nIntroductory"}


def test_lines_of_documents_without_id_are_compared_too(spark):
    line = "a line of some twenty words that will come again with one small change near to its very end for sure"
    docs = spark.createDataFrame([(None, line), (1, line.replace("sure", "surf"))], "doc_id int, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {None: line, 1: ""}


def test_odd_sketches_follow_similarity():
    from quarry.llm.near_duplicates import _min_hashes, _odd_sketches

    random = np.random.default_rng(1)
    common, a, b = (random.integers(0, 2**64, n, dtype=np.uint64) for n in (850, 75, 75))
    hashes = np.concatenate([common, a, common, b])
    sketches = _odd_sketches(_min_hashes(hashes, np.repeat([0, 1], 925)))
    bits = Counter(np.unpackbits((sketches[0] ^ sketches[1]).view(np.uint8)).tolist())[1]
    assert 20 < bits < 92


def test_sketch_limit_keeps_its_margin_at_every_similarity():
    from quarry.llm.near_duplicates import BAND_ROWS, BANDS, _most_different_bits, _odd_sketches

    assert _most_different_bits(85) == 92
    random = np.random.default_rng(4)
    for percent in (60, 80, 85, 95):
        a = random.integers(0, 2**64, (4000, BANDS * BAND_ROWS), dtype=np.uint64)
        b = np.where(random.random(a.shape) < percent / 100, a, random.integers(0, 2**64, a.shape, dtype=np.uint64))
        bits = np.unpackbits((_odd_sketches(a) ^ _odd_sketches(b)).view(np.uint8), axis=1).sum(1)
        assert abs((_most_different_bits(percent) - bits.mean()) / bits.std() - 4.75) < 0.3
