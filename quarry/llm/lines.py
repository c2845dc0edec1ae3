"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Only DataFrame functions are used.  A line's shingles are nine characters each, from every
word's start on and, in words longer than that, from every eighth character on, so each
character counts.  Lines that share three of four MinHash values are compared, the full sets confirm
those of a Jaccard similarity of 0.8 or more, and of every component of like lines one occurrence stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import bucket_classes, rare_keys
from quarry.sources.tables import WorkTables, stored

PERCENT = 80
#: Shorter lines have too few shingles to tell like from unlike, so only equal ones repeat each other.
LEAST_CHARS = 20
#: Nine characters, then on to the next word or by eight characters; letters beyond U+303F (CJK, emoji) are words of their own.
SHINGLE = r"(?=([^\x00- ].{0,8}))[!-\u303F]{0,7}.?"
#: The ten largest primes below 2^31; a hash value's remainders by them order shingles independently.
MODULI = [2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549, 2147483543, 2147483497, 2147483489, 2147483477]

#: Size of the table of marks that tells which lines' texts are needed: at most 2 million numbers, whatever the input.
MARK_BITS = 27
#: One number for the document, its text and the line's number.
SPOT = "xxhash64(doc_id, version, number) as spot"


def _hashed(shingle: Column) -> Column:
    """A non-negative hash value."""
    return F.xxhash64(shingle).bitwiseAND(F.lit(2**63 - 1))


def _shingles(line: Column) -> Column:
    """The hash values of all shingles."""
    return F.transform(F.regexp_extract_all(F.lower(line), F.lit(SHINGLE), F.lit(1)), _hashed)


def _signatures(lines: DataFrame) -> DataFrame:
    """place and, for each modulus, the smallest and the largest remainder of the line's shingles in one number."""
    found = F.regexp_extract_all(F.lower("line"), F.lit(SHINGLE), F.lit(1))
    hashes = lines.select("place", F.explode(found).alias("shingle")).select("place", _hashed(F.col("shingle")).alias("x"))
    ends = [F.shiftleft(F.min(F.col("x") % m), 32).bitwiseOR(F.max(F.col("x") % m)).alias(f"ends_{m}") for m in MODULI]
    return hashes.groupBy("place").agg(*ends)


def _buckets(lines: DataFrame, tables: WorkTables | None = None) -> DataFrame:
    """key, place and places (how many there are) of lines that may be alike.

    The smallest and the largest remainder by each modulus are MinHash values.  Two moduli
    give four of them, and any three of the four are a key.  Of lines that are 0.8 alike, one
    pair in 5,000 shares no key; unlike lines with some shingles in common seldom share one.
    The keys of two moduli at a time are dealt out, as those of all would fill the disks; the
    result is made of tables in ``tables``.
    """
    tables = tables or WorkTables(lines.sparkSession)
    signed = tables.store(_signatures(lines), "line-signatures")

    def three_of_four(one: str, other: str) -> list[Column]:
        low, high = F.shiftright(other, 32), F.col(other).bitwiseAND(F.lit(2**32 - 1))
        return [F.xxhash64(F.lit(i), F.lit(one), one, half) for i, half in enumerate((low, high))]

    def shared(a: str, b: str) -> DataFrame:
        keyed = signed.select("place", F.explode(F.array(*three_of_four(a, b), *three_of_four(b, a))).alias("key"))
        return keyed.withColumn("places", F.count("*").over(Window.partitionBy("key"))).filter("places > 1")

    pairs = zip(signed.columns[1::2], signed.columns[2::2], strict=True)
    found = [tables.store(shared(a, b), f"line-buckets-{a}") for a, b in pairs]
    tables.drop("line-signatures")
    return reduce(DataFrame.union, found)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: its document, number and text."""
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return split.filter(F.col("line").rlike(r"[^\x00- ]")).withColumn("place", F.xxhash64("line"))


def _texts_at(lines: DataFrame, at: DataFrame) -> DataFrame:
    """place and line of the lines that ``at`` (spot, place) names, each once.

    A table of marks, of bounded size, first drops most other lines where they are read, so
    that their texts aren't shuffled; the join then decides.
    """
    slot = F.shiftrightunsigned("spot", 64 - MARK_BITS)
    word, bit = F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit")
    marks = at.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    marked = lines.selectExpr("line", "place", SPOT).select("*", word, bit).join(F.broadcast(marks), "word").filter("shiftrightunsigned(marks, bit) & 1 = 1")
    return marked.select("spot", "place", "line").join(at, ["spot", "place"]).dropDuplicates(["spot", "place"]).select("place", "line")


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without lines that equal or resemble one that comes earlier in the corpus.

    Earlier means a smaller doc_id, then a smaller line number; null ids come first.  Returns
    all columns, with ``text`` less the removed lines and with n_lines and n_removed added
    (columns of these names are replaced).  No document is dropped.  Lines of fewer than
    ``LEAST_CHARS`` characters go only if they equal an earlier one; blank lines always stay; a null text stays null and has no lines; rows with
    equal id and text are treated alike.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = _lines(docs)
    with WorkTables(docs.sparkSession) as tables:
        buckets = _buckets(lines.filter(F.length(F.trim("line")) >= LEAST_CHARS), tables)
        spots = tables.store(lines.select("doc_id", "version", "number", "place"), "line-places")
        firsts = spots.join(buckets.select("place").distinct(), "place").groupBy("place").agg(F.min(F.struct("doc_id", "version", "number")).alias("at"))
        at = tables.store(firsts.select("place", "at.*").selectExpr(SPOT, "place"), "candidate-lines")
        sets = _texts_at(lines, at).select("place", F.array_distinct(_shingles(F.col("line"))).alias("shingles"))
        stored_sets = tables.store(sets.withColumn("size", F.size("shingles")), "line-shingles")
        sets, sizes = stored_sets.select("place", "shingles"), stored_sets.select("place", "size")

        def confirm(pairs: DataFrame) -> DataFrame:
            # Sets of too different sizes can't be alike, so they aren't moved to each other.
            fit = pairs.join(sizes.toDF("hub", "other_size"), "hub").join(sizes, "place")
            fit = fit.filter(100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")).select("hub", "place")
            both = fit.join(sets.toDF("hub", "others"), "hub").join(sets, "place")
            common = F.size(F.array_intersect("shingles", "others"))
            alike = 100 * common >= percent * (F.size("shingles") + F.size("others") - common)
            return both.filter(alike).select(F.col("hub").alias("a"), F.col("place").alias("b"))

        def narrow(places: DataFrame) -> DataFrame:
            return rare_keys(sets.join(places, "place"), percent)

        classes = bucket_classes(buckets, percent, confirm, narrow)
        places = spots.join(classes.withColumnRenamed("node", "place"), "place", "left")
        places = places.select(F.coalesce("component", "place").alias("component"), F.struct("doc_id", "number", "version").alias("at"))
        kept = places.groupBy("component").agg(F.min("at").alias("first"), F.count("*").alias("lines")).filter("lines > 1")
        removed = places.join(kept, "component").filter("at <> first").select("at.*")
        removed = stored(removed.groupBy("doc_id", "version").agg(F.collect_set("number").alias("numbers")), "repeated-lines")

    whole = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("version"))
    same = whole.doc_id.eqNullSafe(removed.doc_id) & (whole.version == removed.version)
    joined = whole.join(removed, same, "left").select("doc", F.split("doc.text", "\n").alias("all"), "numbers")
    left = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "numbers")
    text = F.when(F.col("numbers").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("all", i)), "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    n_lines = F.when(F.col("doc.text").isNull(), 0).otherwise(F.size("all"))
    return joined.select(*columns, n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("numbers"), F.lit(0)).cast("long").alias("n_removed"))
