"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full sets confirm them.

An odd sketch folds the MinHash samples of a text into a bitmap of parities.  The number of
bits in which two bitmaps differ estimates high similarities closely, so few texts have to
be compared in full.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import bucket_classes, rare_keys
from quarry.llm.textblocks import distinct_per_row, find_words, mix, text_blocks, window_hashes
from quarry.sources.tables import WorkTables, stored

SHINGLE_WORDS = 5
PERCENT = 85
BANDS, BAND_ROWS = 32, 6
SKETCH_BITS = 512
#: Texts are compared in full unless their sketches differ by so many deviations more than those of just similar enough texts.
SKETCH_MARGIN = 4.75
STAR_ROWS = 5_000

_random = np.random.Generator(np.random.PCG64(17))
_XOR, _FACTOR = _random.integers(0, 2**64, (2, BANDS * BAND_ROWS), dtype=np.uint64)
_FACTOR |= np.uint64(1)


def _shingles(block):
    words = find_words(block, fold_case=True)
    hashes, at = window_hashes(words, SHINGLE_WORDS, whole_if_shorter=True)
    return hashes, words.row[at]


def _min_hashes(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One line per text with shingles: the smallest value of its shingles under each hash function."""
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    return np.stack([np.minimum.reduceat((hashes ^ x) * f, first) for x, f in zip(_XOR, _FACTOR, strict=True)], axis=1)


def _odd_sketches(minima: np.ndarray) -> np.ndarray:
    """Each sample flips one of the sketch's bits."""
    n, k = minima.shape
    bits = (mix(minima + np.arange(k, dtype=np.uint64)) >> np.uint64(55)).astype(np.int64)
    parity = np.bincount((np.arange(n)[:, None] * 512 + bits).ravel(), minlength=n * 512) & 1
    return np.packbits(parity.astype(np.uint8).reshape(n, 512), axis=1).view(np.int64)


def _most_different_bits(percent: int) -> int:
    """The limit for sketches of texts whose similarity is ``percent``: the mean and ``SKETCH_MARGIN`` deviations.

    Each sample in which two texts differ flips two bits.  Both the number of such samples
    and the bits they fall on vary.  At 85 percent, 52 bits differ, give or take 8.5.
    """
    bits, samples, unlike = SKETCH_BITS, BANDS * BAND_ROWS, 1 - percent / 100
    flips = 2 * samples * unlike
    even, both_even = (1 - 2 / bits) ** flips, (1 - 4 / bits) ** flips
    by_samples = samples * unlike * (1 - unlike) * (2 * even) ** 2
    by_bits = (bits + bits * (bits - 1) * both_even - (bits * even) ** 2) / 4
    return math.ceil(bits * (1 - even) / 2 + SKETCH_MARGIN * math.sqrt(by_samples + by_bits))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, row = _shingles(block)
            keys, sketches = [None] * block.rows, [None] * block.rows
            if len(row):
                minima = _min_hashes(hashes, row)
                bands = np.zeros((len(minima), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands + minima[:, i::BAND_ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for i, key, sketch in zip(np.unique(row).tolist(), bands, _odd_sketches(minima), strict=True):
                    keys[i], sketches[i] = key, sketch
            raw = block.data.tobytes().lower()
            words = [b" ".join(raw[a:b].split()) for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)]
            columns = [
                batch.column(0).slice(block.low, block.rows),
                batch.column(2).slice(block.low, block.rows),
                pa.array([hashlib.md5(w).digest() if w else None for w in words], pa.binary()),
                pa.array(distinct_per_row(hashes, row, block.rows)),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "id", "digest", "n_shingles", "keys", "sketch"])


def _confirm(percent: int):
    """Compare the texts that follow each hub with it; emit the pairs that are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, hubs = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
            found = []
            for block in text_blocks(batch.column(4)):
                hashes, row = _shingles(block)
                first = np.searchsorted(row, np.arange(block.rows + 1))
                for i in range(block.rows):
                    hub, part, is_member, place = keys[block.low + i]
                    own = np.unique(hashes[first[i] : first[i + 1]])
                    if (hub, part) != star:
                        star, hubs = (hub, part), []
                    if not is_member:
                        hubs.append(own)
                        continue
                    for other in hubs:
                        at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                        both = int((other[at] == own).sum()) if len(other) else 0
                        if both and 100 * both >= percent * (len(own) + len(other) - both):
                            found.append((hub, place))
                            break
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return confirm


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, row = _shingles(block)
            first = np.searchsorted(row, np.arange(block.rows + 1))
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.low, block.rows), pa.array(sets, pa.list_(pa.int64()))], names=["place", "shingles"])


def _different_bits(a: Column, b: Column) -> Column:
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def _confirmed(texts: DataFrame, pairs: DataFrame, percent: int, tables: WorkTables) -> DataFrame:
    """The pairs (hub, place) whose texts are similar enough, as links (a, b).

    Members travel to their hub; a hub with very many is copied to several tasks.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / STAR_ROWS).cast("int").alias("parts"))
    members = pairs.join(parts, "hub").select("place", F.struct("hub", F.pmod(F.hash("place"), "parts").alias("part"), F.lit(True).alias("member")).alias("role"))
    hubs = parts.select(F.col("hub").alias("place"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    hubs = hubs.select("place", F.struct(F.col("place").alias("hub"), "part", F.lit(False).alias("member")).alias("role"))
    roles = tables.store(members.union(hubs), "near-roles")
    # The roles grow with the corpus, so they are never broadcast, whatever the size.
    rows = texts.join(roles.hint("merge"), "place").select("role.hub", "role.part", "role.member", "place", "text")
    stars = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "member")
    return stars.mapInArrow(_confirm(percent), "a long, b long")


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as doc, with a number of its own as place.

    Ids may be null or repeated, so they can't tell rows apart.  The numbers hold only once stored.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("doc")), "numbered-documents")


def _classes(rows: DataFrame, percent: int) -> DataFrame:
    """place, id, n_shingles, first_id and kept of numbered rows.

    Exact copies are reduced to one text first; of the others, those with an equal band are
    compared as :func:`bucket_classes` says.
    """
    with WorkTables(rows.sparkSession) as tables:
        signed = rows.select("place", "doc.text", F.col("doc.doc_id").cast("long").alias("id"))
        signed = tables.store(signed.mapInArrow(_signatures, "place long, id long, digest binary, n_shingles long, keys array<long>, sketch array<long>"), "near-signatures")
        firsts = tables.store(signed.filter("digest is not null").groupBy("digest").agg(F.min("place").alias("first")), "near-firsts")
        copies = signed.select("place", "digest").join(firsts, "digest").select(F.col("place").alias("a"), F.col("first").alias("b")).filter("a <> b")
        unique = signed.join(firsts.select(F.col("first").alias("place")), "place")
        buckets = unique.select(F.explode("keys").alias("key"), "place")
        places = F.count("*").over(Window.partitionBy("key"))
        buckets = tables.store(buckets.withColumn("places", places).filter("places > 1"), "near-buckets")
        # Only texts that share a bucket are moved again, and those only once.
        wanted = tables.store(buckets.select("place").distinct(), "near-candidates")
        texts = tables.store(rows.select("place", F.col("doc.text").alias("text")).join(wanted.hint("merge"), "place"), "near-texts")
        sketches = signed.select("place", "sketch", "n_shingles")

        def confirm(pairs: DataFrame) -> DataFrame:
            sketched = pairs.join(sketches.toDF("hub", "hub_sketch", "hub_shingles"), "hub").join(sketches, "place")
            # Sets of too different sizes can't be alike.
            sketched = sketched.filter(100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles"))
            near = _different_bits(F.col("hub_sketch"), F.col("sketch")) <= _most_different_bits(percent)
            return _confirmed(texts, tables.store(sketched.filter(near).select("hub", "place"), "near-pairs"), percent, tables)

        def narrow(places: DataFrame) -> DataFrame:
            sets = texts.join(places, "place").select("place", "text").mapInArrow(_shingle_sets, "place long, shingles array<long>")
            return rare_keys(tables.store(sets, "near-sets"), percent)

        classes = bucket_classes(buckets, percent, confirm, narrow, tables.store(copies, "near-copies"))
        joined = signed.select("place", "id", "n_shingles").join(classes.withColumnRenamed("node", "place"), "place", "left")
        joined = stored(joined.withColumn("component", F.coalesce("component", "place")), "near-components")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "place")
    groups = joined.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    alone = F.col("first").isNull()
    return joined.join(groups, "component", "left").select(
        "place",
        "id",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("first_id"),
        (alone | (F.col("first.place") == F.col("place"))).alias("kept"),
    )


def near_duplicate_classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are compared with A-Z folded; a text with fewer than five words has its whole
    sequence as its only shingle, and one without words (null, empty) is linked with none.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links, null
    if none has an id) and kept (true for one row of each group, one with that id).  Every row
    is a document of its own, whether its id is null, repeated or neither.
    """
    kind = docs.schema["doc_id"].dataType
    classes = _classes(_numbered(docs.select("doc_id", "text")), percent)
    return classes.select(F.col("id").cast(kind).alias("doc_id"), "n_shingles", F.col("first_id").cast(kind).alias("component_id"), "kept")


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_classes` keeps, with all their columns."""
    rows = _numbered(docs)
    others = stored(_classes(rows, percent).filter("not kept").select("place"), "near-duplicates")
    return rows.join(others, "place", "left_anti").select("doc.*")
