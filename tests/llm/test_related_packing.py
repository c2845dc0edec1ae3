"""Packing beside related documents: every token once, no padding, related windows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.related_packing import pack_related, related_order

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, capacity):
    """Pieces cover each text's ids exactly once, and sequences have no gaps and no padding."""
    encoder = Tokenizer.from_file(TOKENIZER)
    ids = [[*encoder.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for i, parts in pieces.items():
        parts.sort(key=lambda r: r.start)
        assert sum((r.ids for r in parts), []) == ids[i]
        at = 0
        for r in parts:
            assert (r.start, r.length, r.doc_tokens) == (at, len(r.ids), len(ids[i]))
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            at += r.length
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(x.length for x in parts[:i]) for i in range(len(parts))]
        used = sum(r.length for r in parts)
        assert used <= capacity and (used == capacity or used & (used - 1) == 0)


def test_every_token_is_packed_once(spark, odd_documents, no_documents):
    texts = [r.text for r in odd_documents.collect()]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, length string").repartition(3)
    for capacity, shard in ((2048, 4_000_000), (256, 5_000), (100, 1)):
        check(pack_related(docs, TOKENIZER, capacity, shard, with_ids=True).collect(), texts, capacity)
    assert pack_related(no_documents, TOKENIZER).count() == 0
    repeated = pack_related(odd_documents, TOKENIZER)
    assert repeated.groupBy().sum("length").first()[0] == pack_related(docs, TOKENIZER).groupBy().sum("length").first()[0]


def test_windows_hold_related_documents():
    rng = random.Random(2)
    topics = [rng.sample(range(1000), 60) for _ in range(8)]
    topic = [rng.randrange(8) for _ in range(400)]
    documents = [rng.choices(topics[t], k=rng.randint(20, 80)) + rng.choices(range(1000), k=10) for t in topic]
    lengths = np.array([len(d) for d in documents])
    order = related_order(np.concatenate(documents), lengths, 512)
    assert sorted(order) == list(range(400))
    same = np.mean([topic[a] == topic[b] for a, b in zip(order[:-1], order[1:], strict=True)])
    assert same > 0.8  # 1 in 8 by chance
