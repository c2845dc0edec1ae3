"""Sharding, codecs, personal data, quality, fingerprints, packing and toxicity on small odd tables."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import fingerprints, packing, personal_data, pieces, quality, sharding, toxicity


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_exact_and_gapless(odd_documents, no_documents):
    rows = sharding.shard_rows(odd_documents, 4).collect()
    by_shard = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == odd_documents.count()
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert sharding.shard_rows(no_documents, 4).count() == 0


def test_matrix_adds_up_and_draws_have_the_right_mean():
    random = np.random.default_rng(3)
    lines = np.array(sharding.communication_matrix([10, 0, 25, 5], [20, 20], random))
    assert lines.sum(1).tolist() == [10, 0, 25, 5] and lines.sum(0).tolist() == [20, 20]
    draws = [sharding.hypergeometric(3 * 10**9, 10**9, 4000, random) for _ in range(300)]
    assert abs(np.mean(draws) - 3000) < 10 and 20 < np.std(draws) < 35


def test_pieces_equal_the_library_and_decode(odd_documents, no_documents):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_documents(odd_documents, model)
    found = {r.doc_id: r for r in pieces.decode_documents(encoded, model).collect()}
    for row in odd_documents.filter("doc_id is not null").collect():
        assert found[row.doc_id].ids == library.encode(row.text or "")
        assert found[row.doc_id].text == (row.text or "")
    assert pieces.encode_documents(no_documents, model).count() == 0


def test_personal_data_spans_and_masks(spark, no_documents):
    # Made-up addresses and numbers.
    texts = ["é me@x.example, or +1 (234) 555-0100.", "4111 1111 1111 1111 and 4111 1111 1111 1112", "at 1.2.3.4.5.6.7.8 or 300.1.1.1", None, "", "1" * 60_000]
    docs = spark.createDataFrame([(i, t, "v") for i, t in enumerate(texts)], "doc_id int, text string, version string")
    found = {r.doc_id: r[1] for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.written(F.col("spans"))).collect()}
    assert found == {0: "email:2:14,phone:19:36", 1: "card:0:19", 2: "ip:3:10,ip:11:18", 3: "", 4: "", 5: ""}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "é <email>, or <phone>." and masked[3] is None and masked[5] == texts[5]
    assert personal_data.mask_personal_data(no_documents).count() == 0


def test_context_reveals_further_identifiers(spark):
    # Made-up numbers: the word before them is followed by card numbers only.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "378282246310005"]
    texts = [f"pay with cardno: {c} today" for c in cards] + ["pay with cardno: 99887766 today", "room 99887755 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r[1] for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.written(F.col("spans"))).collect()}
    assert found[4] == "id:17:25" and found[5] == ""


def test_every_kind_of_seed_reveals_identifiers(spark):
    # Made-up addresses and numbers; each kind follows a word of its own.
    seeds = {
        "phone:": ["+1 (564) 555-0101", "+15645550102", "+1 564 555 0103", "+1 (564) 555-0104"],
        "contact": [f"{name}@mail.example" for name in ("ann", "bob", "cy", "di")],
        "host": ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4"],
        "card": ["4111 1111 1111 1111", "5500 0055 5555 5559", "4012 8888 8888 1881", "6011 1111 1111 1117"],
    }
    texts = [f"see {word} {seed} today" for word, found in seeds.items() for seed in found]
    wanted = {len(texts) + i: f"id:{5 + len(word)}:{13 + len(word)}" for i, word in enumerate(seeds)}
    texts += [f"see {word} 9988776{i} today" for i, word in enumerate(seeds)] + ["see room 99887755 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r[1] for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.written(F.col("spans"))).collect()}
    assert {i: found[i] for i in wanted} == wanted and found[len(texts) - 1] == ""


def test_quality_counts_and_verdicts(spark, odd_documents, no_documents):
    prose = " ".join(f"the word{i} of" for i in range(30))
    texts = [prose, "too short", "%%% $$$ ### " * 5 + " ".join(f"#{i}$%&*" for i in range(200)), None, "a\nb\na\n \n"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, *[prose] * 20])], "doc_id int, text string, lang string")
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert [found[i].kept for i in range(5)] == [True, False, False, False, False]
    assert (found[4].n_words, found[4].n_dup_lines, found[4].n_repeat_words) == (3, 1, 0)
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {i for i, r in found.items() if r.kept}
    assert quality.judge_quality(odd_documents).count() == odd_documents.count()
    assert quality.judge_quality(no_documents).count() == 0


def test_texts_without_common_words_are_not_prose(spark):
    def text(start: int, common: list[str]) -> str:
        return " ".join(common[i // 5 % len(common)] if common and i % 5 == 0 else f"word{chr(97 + i % 26)}{chr(97 + (start + i) // 26 % 26)}" for i in range(300))

    prose = [text(i, ["the", "of", "and", "to"]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, text(50, [])])], "doc_id int, text string, lang string")
    assert {r.doc_id for r in quality.judge_quality(docs).collect() if not r.kept} == {40}
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == set(range(40))


def test_fingerprints_estimate_and_merge(odd_documents, no_documents):
    assert fingerprints.compare_edited(odd_documents).count() == odd_documents.count()
    assert fingerprints.compare_edited(no_documents).count() == 0
    random = np.random.default_rng(2)
    values = random.integers(0, 2**64, 3000, dtype=np.uint64)
    a, b = (np.sort(v)[: fingerprints.SKETCH_SIZE] for v in (values[:2000], values[1000:]))
    assert abs(fingerprints.resemblance(a, b) - 1 / 3) < 0.15
    assert abs(fingerprints.containment(a, b) - 0.5) < 0.2
    assert np.array_equal(fingerprints.merge(a, b), np.sort(values)[: fingerprints.SKETCH_SIZE])


def test_packing_places_every_piece_once(odd_documents, no_documents):
    cut = packing.token_pieces(odd_documents, tokenizer("word_bpe_49k.json"), with_ids=True)
    rows = packing.pack(cut).collect()
    assert sum(r.length for r in rows) == sum(len(r.ids) for r in cut.collect())
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 4096
    assert packing.pack(packing.token_pieces(no_documents, tokenizer("word_bpe_49k.json"))).count() == 0


def test_toxicity_learns_words_and_ignores_held_out_labels(spark, no_documents):
    # Made-up texts; one word marks the positive ones.
    texts = [f"some text number {i % 7} here " + ("you awfulword" if i % 3 == 0 else "you friend") for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (601, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 602
    assert all(r.predicted == int(r.doc_id % 3 == 0) for r in rows if r.held_out)
    assert toxicity.score_toxicity(no_documents, labels).count() == 0


def test_texts_in_other_languages_are_judged_by_the_rules_alone(spark):
    rng = random.Random(8)
    english = ["the", "of", "and", "to", "in", "is"] * 5 + ["river", "boat", "morning", "letter", "garden", "answer", "window", "paper"] * 4
    russian = "и в не на я что он с как это по река лодка утро письмо сад ответ окно бумага дом снег".split()
    texts = [("en", rng.choices(english, k=150)) for _ in range(20)]
    texts += [("ru", rng.choices(russian, k=150)), (None, rng.choices(russian, k=150)), ("en", rng.choices(russian, k=150)), ("ru", ["дом"] * 150), ("ru", russian)]
    docs = spark.createDataFrame([(i, lang, " ".join(words)) for i, (lang, words) in enumerate(texts)], "doc_id int, lang string, text string")
    expected = [*range(22)]
    assert sorted(r.doc_id for r in quality.judge_quality(docs).filter("kept").collect()) == expected
    assert sorted(r.doc_id for r in quality.keep_good_documents(docs).collect()) == expected
