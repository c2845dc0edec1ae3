"""Find and mask personal data: fixed formats first, then identifiers found by their context.

Only DataFrame functions are used.  E-mail addresses, IP addresses, card and phone numbers
are found by their form.  They are the seeds of a bootstrap: words that mostly precede seeds
become patterns, and other tokens with digits after such words count as identifiers too.
Patterns and tokens lend each other confidence in a few rounds.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored

KINDS = ["email", "ip", "card", "phone", "id"]

# Each pattern takes a run of its characters whole (possessive), and starts only where a run
# or the last match ends, so no text makes it slow.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TOKEN = r"(?:(?<![A-Za-z0-9])|\G)[A-Za-z]*+[0-9][A-Za-z0-9_/-]*+"

SPAN = "start: int, kind: int, end: int"
HIT = f"{SPAN}, token: string, before: string"
FOUND_TOKEN = "start: int, end: int, token: string, before: string"

ROUNDS = 3
LEAST_SEEDS = 3
LEAST_CONFIDENCE = 0.5
LEAST_TOKEN_CHARS = 6
LEAST_TOKEN_DIGITS = 4


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _valid_card(hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[ -]", "")
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _none(fields: str) -> Column:
    return F.array().cast(f"array<struct<{fields}>>")


def _matches(text: Column, pattern: str, valid, record, fields: str) -> Column:
    """All matches that are ``valid``, each as ``record(hit, start, end, text before it)``, in code points."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.array(record(part["hit"], start, end, part["gap"]))
        return F.struct(end.alias("at"), F.when(valid(part["hit"]), F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), _none(fields).alias("found")), step)["found"]


def _last_word(gap: Column) -> Column:
    words = F.rtrim(F.translate(gap, "\t\n\r\"'(", "      "))
    return F.lower(F.substring_index(words, " ", -1))


def _hit(kind: int):
    return lambda hit, start, end, gap: F.struct(
        start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.lower(hit).alias("token"), _last_word(gap).alias("before")
    )


def base_hits(text: Column) -> Column:
    """Spans (start, kind, end) of the four fixed formats, by start, then kind, each with its text and the word before it."""
    kinds = [
        (EMAIL, lambda hit: hit.isNotNull(), F.contains(text, F.lit("@"))),
        (IP, lambda hit: hit.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"), text.rlike(r"[0-9]\.[0-9]")),
        (CARD, _valid_card, text.rlike("[0-9][ -]?[0-9]")),
        (PHONE, lambda hit: _digits(hit).between(10, 15), F.contains(text, F.lit("+"))),
    ]
    found = [F.when(may, _matches(text, pattern, valid, _hit(i), HIT)).otherwise(_none(HIT)) for i, (pattern, valid, may) in enumerate(kinds)]
    return F.array_sort(F.concat(*found))


def _tokens(text: Column) -> Column:
    """Tokens with digits that could be identifiers, each with the word before it."""

    def record(hit: Column, start: Column, end: Column, gap: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), F.lower(hit).alias("token"), _last_word(gap).alias("before"))

    def valid(hit: Column) -> Column:
        return (F.length(hit) >= LEAST_TOKEN_CHARS) & (_digits(hit) >= LEAST_TOKEN_DIGITS)

    return _matches(text, TOKEN, valid, record, FOUND_TOKEN)


def _discovered(docs: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id, version and added: the spans that context reveals, for documents that have any."""
    def seen_as(t: Column, seed: bool) -> Column:
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), t["token"].alias("token"), t["before"].alias("before"), F.lit(seed).alias("seed"))

    others = F.filter("tokens", lambda t: ~F.exists("hits", lambda h: (h["start"] < t["end"]) & (h["end"] > t["start"])))
    both = F.concat(F.transform("hits", lambda h: seen_as(h, True)), F.transform(others, lambda t: seen_as(t, False)))
    seen = found.select("doc_id", "version", F.explode(both).alias("t")).select("doc_id", "version", "t.*")
    seen = stored(seen.filter("before <> ''"), "identifier-tokens")
    patterns = seen.filter("seed").groupBy("before").agg(F.countDistinct("token").alias("seeds")).filter(F.col("seeds") >= LEAST_SEEDS).select("before")
    patterns = stored(patterns, "context-words")
    words = docs.select(F.explode(F.split(F.lower("text"), r"[ \t\n\r\"'(]+")).alias("before"))
    counts = stored(words.join(patterns, "before").groupBy("before").agg(F.count("*").alias("all")), "context-counts")
    graph = stored(seen.groupBy("before", "token").agg(F.max("seed").alias("seed"), F.count("*").alias("times")).join(counts, "before"), "context-graph")
    trust = graph.select("before", "token", "times", "all", F.col("seed").cast("double").alias("trust"), "seed")
    for _ in range(ROUNDS):
        scores = trust.groupBy("before").agg((F.sum(F.col("trust") * F.col("times")) / F.max("all")).alias("score"))
        scored = graph.join(scores, "before")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.least("score", F.lit(1.0)), F.lit(1e-9)))))
        tokens = scored.groupBy("token").agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("trust"))
        trust = stored(graph.join(tokens, "token"), "token-trust")
    good = trust.groupBy("before").agg((F.sum(F.col("trust") * F.col("times")) / F.max("all")).alias("score")).filter(F.col("score") >= LEAST_CONFIDENCE)
    new = seen.filter("not seed").join(good.select("before"), "before")
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    return new.groupBy("doc_id", "version").agg(F.collect_set(span).alias("added"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, version (a hash of the text), base and spans of every whole text.

    Both are lists of (start, kind, end) in code points, end exclusive, sorted; kind is the
    place in ``KINDS``.  ``spans`` adds to ``base`` the identifiers found by context.  Null and
    empty texts have none; rows with equal id and text have equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    may = text.rlike("[0-9@]")
    docs = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"), may.alias("may"))
    hits = F.when(F.col("may"), base_hits(F.col("text"))).otherwise(_none(HIT))
    tokens = F.when(F.col("may"), _tokens(F.col("text"))).otherwise(_none(FOUND_TOKEN))
    found = docs.select("doc_id", "version", hits.alias("hits"), tokens.alias("tokens"))
    found = stored(found, "personal-data")
    added = stored(_discovered(docs, found), "added-identifiers").withColumnRenamed("doc_id", "id").withColumnRenamed("version", "of")
    found = found.select("doc_id", "version", F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["kind"].alias("kind"), h["end"].alias("end"))).alias("base"))
    same = found.doc_id.eqNullSafe(added.id) & (found.version == added.of)
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return found.join(added, same, "left").select("doc_id", "version", "base", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each found span replaced by its kind in angle brackets.

    Of overlapping spans, the first one's kind stands for all.  All other columns stay as
    they are; texts without personal data, null and empty ones too.
    """
    found = find_personal_data(docs).filter(F.size("spans") > 0).select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "spans").dropDuplicates(["id", "of"])
    found = stored(found, "spans-to-mask")
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    joined = whole.join(found, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    text, names = F.col("doc.text"), F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        between = text.substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        more = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(between, F.get(names, span["kind"])))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("parts"))

    state = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step)
    rest = text.substr(state["at"] + 1, F.length(text))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(state["parts"], ""), rest))
    return joined.select(*[masked.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
