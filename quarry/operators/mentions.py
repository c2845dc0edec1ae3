"""News-mention lines: validation, typing, replay handling and per-key winners.

Input is the *landed lines* shape ``file_name, landed_at, line_no, line``: one
row per line of a landed tab-separated file.  A file may land more than once;
later landings are replays and are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.times import compact_datetime, utc_day
from quarry.operators.keyed import ORDER, KeyedTable
from quarry.operators.parted import PartedTable
from quarry.schemas import MENTION_COLUMNS, MENTION_FIELDS, MENTION_KEY
from quarry.sources.tables import stored

FIELD_COUNT = len(MENTION_FIELDS)
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Rejection reasons, in the order they are checked.
FIELD_COUNT_REASON = "field_count"
NULL_KEY_REASON = "null_key"
BAD_VALUE_REASON = "bad_value"

# Winner order inside one batch: latest mention time, then greatest
# identifier, then the remaining columns in table order; nulls rank lowest.
WINNER_ORDER: list[str] = ["MentionTimeDate", "MentionIdentifier"] + [
    c for c in MENTION_COLUMNS if c not in ("MentionTimeDate", "MentionIdentifier")
]


def is_csv_file(file_name: str | Column = "file_name", suffix: str = ".CSV") -> Column:
    """Case-sensitive file name glob ``*<suffix>``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.endswith(suffix)


def replay_landings(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at`` of every landing that is not its file's first.

    Computed on the landings (one row per file and landing time, reduced on
    the map side), never on the lines themselves.
    """
    landings = lines.select("file_name", "landed_at").distinct()
    first = F.min("landed_at").over(Window.partitionBy("file_name"))
    return landings.withColumn("_first", first).where(F.col("landed_at") > F.col("_first")).select(
        "file_name", "landed_at"
    )


def first_landings(lines: DataFrame, suffix: str | None = ".CSV") -> DataFrame:
    """Keep the lines of each file's first landing; drop replays.

    Replays are rare, so the lines are anti-joined with the stored table of
    replay landings.  Storing it runs a small job over two columns, so ``lines``
    is a batch DataFrame.
    """
    if suffix is not None:
        lines = lines.where(is_csv_file("file_name", suffix))
    return lines.join(stored(replay_landings(lines), "replays"), ["file_name", "landed_at"], "left_anti")


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one raw field; empty text is null."""
    if isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    pattern = DECIMAL_TEXT if isinstance(dtype, T.DoubleType) else INTEGER_TEXT
    value = F.when(raw.rlike(pattern), raw.try_cast(dtype))
    return value, raw.isNotNull() & value.isNull()


def parse_mention_lines(lines: DataFrame, keep: Sequence[str] = ("file_name", "landed_at", "line_no")) -> DataFrame:
    """Split each ``line`` on tabs and convert the 16 fields to their declared types.

    Adds the 16 typed mention columns and ``reason``: null for a valid line,
    otherwise ``field_count`` (not exactly 16 fields), ``null_key`` (empty
    event id) or ``bad_value`` (a non-empty field that does not convert).
    Quotes are ordinary characters and text is kept unchanged.

    The line is split once into raw field columns; types and the reason are
    computed inside one generator, so a later filter on ``reason`` is not
    inlined into per-field copies of the split.
    """
    split = lines.select(*keep, "line", F.split(F.col("line"), "\t", -1).alias("_f"))
    raws = split.select(
        *keep,
        "line",
        F.size("_f").alias("_n"),
        *[F.nullif(F.try_element_at("_f", F.lit(i + 1)), F.lit("")).alias(f"_r{i}") for i in range(FIELD_COUNT)],
    )
    typed: list[Column] = []
    failures: list[Column] = []
    for i, (name, dtype) in enumerate(MENTION_FIELDS):
        value, failed = _typed(F.col(f"_r{i}"), dtype)
        typed.append(value.cast(dtype).alias(name))
        failures.append(failed)
    any_failed = failures[0]
    for f in failures[1:]:
        any_failed = any_failed | f
    reason = (
        F.when(F.col("_n") != FIELD_COUNT, F.lit(FIELD_COUNT_REASON))
        .when(F.col("_r0").isNull(), F.lit(NULL_KEY_REASON))
        .when(any_failed, F.lit(BAD_VALUE_REASON))
    )
    return raws.select(*keep, "line", F.inline(F.array(F.struct(*typed, reason.alias("reason")))))


def valid_mentions(lines: DataFrame, keep: Sequence[str] = ("file_name", "landed_at", "line_no")) -> DataFrame:
    """Typed rows of the valid lines of first landings of ``*.CSV`` files."""
    parsed = parse_mention_lines(first_landings(lines), keep)
    return parsed.where(F.col("reason").isNull()).select(*keep, *MENTION_COLUMNS)


def rejected_mentions(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, reason`` of the lines that fail validation."""
    parsed = parse_mention_lines(first_landings(lines), ("file_name", "line_no"))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def winner_struct(batch_order: Column | None = None) -> Column:
    """Struct whose maximum is the winning row: batch order first, then the row order."""
    fields = [F.col(c) for c in WINNER_ORDER]
    if batch_order is not None:
        fields = [batch_order.alias("_batch"), *fields]
    return F.struct(*fields)


def latest_per_key(rows: DataFrame, key: str = MENTION_KEY, batch_order: Column | None = None) -> DataFrame:
    """One row per key: the maximum of (batch order, row order) wins.

    ``max`` over a struct is an ordinary aggregate with a partial step before
    the shuffle, so a key that holds a large share of the rows is reduced
    inside each map task and moves as one row per task.  With ``batch_order``
    the winning row's order is kept in column ``ORDER``.
    """
    best = rows.groupBy(key).agg(F.max(winner_struct(batch_order)).alias("_w"))
    order = [] if batch_order is None else [F.col("_w._batch").alias(ORDER)]
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in MENTION_COLUMNS], *order)


def mention_times(rows: DataFrame) -> DataFrame:
    """Adds ``mention_ts`` and ``event_ts``: the compact times as UTC instants (null if invalid)."""
    return rows.withColumn("mention_ts", compact_datetime("MentionTimeDate")).withColumn(
        "event_ts", compact_datetime("EventTimeDate")
    )


def upsert_batches(
    table: KeyedTable | PartedTable,
    rows: DataFrame,
    batch: str,
    batch_order: Column,
    batch_ids: DataFrame | None = None,
    already_filtered: bool = False,
) -> int | None:
    """Apply not-yet-applied batches of typed mention rows to a keyed table.

    ``batch`` names the column holding each row's batch id (for landed files,
    the file name) and ``batch_order`` orders the batches.  Within the new
    batches the greatest (batch order, row order) wins per key and replaces
    the stored row whole, unless that came from a batch of a higher order.

    ``batch_ids`` (column ``batch``) lists every batch being applied, including
    batches without valid rows, so they are logged as applied too; it is
    usually a narrow table (one row per file), which keeps the rows to a single
    pass.  Without it the ids are taken from ``rows``, which are then cached
    for their second use, so that form suits small inputs such as one
    micro-batch.  With ``already_filtered`` the caller has removed applied
    batches already.  Returns the new version, or None when nothing was new.
    """
    fresh = rows.where(F.col(MENTION_KEY).isNotNull())
    if not already_filtered:
        fresh = table.unapplied(fresh, batch)
    cached = batch_ids is None
    if cached:
        fresh = fresh.persist()
        ids = fresh.select(F.col(batch).cast("string").alias("batch"))
    else:
        ids = batch_ids if already_filtered else table.unapplied(batch_ids, "batch")
        ids = ids.select(F.col("batch").cast("string"))
    try:
        ids = ids.distinct()
        if ids.isEmpty():
            return None
        return table.replace_rows(latest_per_key(fresh, MENTION_KEY, batch_order), ids)
    finally:
        if cached:
            fresh.unpersist()


#: Type of :func:`landing_order`.
LANDING_ORDER_TYPE = "struct<landed_at: timestamp, file_name: string>"


def landing_order() -> Column:
    """Batch order of landed files: first landing time, then file name."""
    return F.struct(F.col("landed_at"), F.col("file_name"))


def lookup_requests(table: DataFrame, requests: DataFrame, key: str = MENTION_KEY) -> DataFrame:
    """Answer every request (``request_id, event_id``) from ``table``: ``found`` and the stored columns.

    ``event_id`` is text.  Only ASCII digits with an optional leading minus are an id; all
    other text, and numbers beyond 64 bits, match nothing.
    """
    event_id = F.col("event_id")
    asked = requests.select("request_id", "event_id", F.when(event_id.rlike(r"^-?[0-9]+\z"), event_id.try_cast("bigint")).alias("_asked"))
    # The few distinct ids meet the table first, so the table itself isn't moved for ids that it lacks.
    ids = asked.select("_asked").where(F.col("_asked").isNotNull()).distinct()
    found = table.join(ids, F.col(key) == F.col("_asked")).select(*MENTION_COLUMNS)
    answers = asked.join(found, F.col("_asked") == F.col(key), "left")
    return answers.select("request_id", "event_id", F.col(key).isNotNull().alias("found"), *MENTION_COLUMNS)


def changed_rows(after: DataFrame, before: DataFrame, key: str = MENTION_KEY) -> DataFrame:
    """Rows of ``after`` whose key is new (``change`` is ``insert``) or that differ in any column (``update``)."""
    old = before.select(F.col(key).alias("_key"), F.struct(*MENTION_COLUMNS).alias("_old"))
    joined = after.select(*MENTION_COLUMNS).join(old, F.col(key) == F.col("_key"), "left")
    same = F.struct(*MENTION_COLUMNS).eqNullSafe(F.col("_old"))
    change = F.when(F.col("_key").isNull(), "insert").when(~same, "update")
    return joined.select(*MENTION_COLUMNS, change.alias("change")).where("change is not null")


def add_to_history(history: DataFrame, rows: DataFrame, path: str) -> None:
    """Append the distinct mentions of ``rows`` that ``history``, stored at ``path``, doesn't have yet.

    Nulls equal each other.  The new rows are spread by day and event before they are
    written, so a busy day is written by several tasks.
    """
    dated = rows.select(*MENTION_COLUMNS, utc_day(compact_datetime("MentionTimeDate")).alias("day"))
    fresh = dated.subtract(history).repartitionByRange("day", MENTION_KEY)
    fresh.write.mode("append").partitionBy("day").parquet(path)


def backfill(table: PartedTable, rows: DataFrame, batches: DataFrame) -> int:
    """Add older mentions to a keyed table: a stored row gives way only to one that ranks higher.

    Stored and new rows of an event compete by the row order alone, so batches may be loaded in any
    order and again.  ``batches`` (column ``batch``) are logged.  Returns the number of parts rewritten.
    """
    best = stored(latest_per_key(rows), "backfill")
    held = table.find(best.select(F.col(MENTION_KEY).alias("key"))).select(*MENTION_COLUMNS)
    winners = latest_per_key(best.unionByName(held))
    return table.replace_rows(changed_rows(winners, held).drop("change"), batches)


def file_states(rows: DataFrame) -> DataFrame:
    """The row that each landed file leaves for each of its events: ``landed_at, file_name`` and the 16 columns."""
    best = rows.groupBy(MENTION_KEY, "landed_at", "file_name").agg(F.max(winner_struct()).alias("_w"))
    return best.select("landed_at", "file_name", *[F.col(f"_w.{c}").alias(c) for c in MENTION_COLUMNS])


def versions(states: DataFrame) -> DataFrame:
    """Every state that each event's row has had, from the rows that files left (:func:`file_states`).

    Rows with a null ``landed_at`` were there at first.  ``version`` counts from 1; it holds from
    ``valid_from`` until before ``valid_to`` (null: still).  A file that leaves a row as it was
    begins no version.
    """
    applied = Window.partitionBy(MENTION_KEY).orderBy(F.asc_nulls_first("landed_at"), F.asc_nulls_first("file_name"))
    row = F.struct(*MENTION_COLUMNS)
    marked = states.withColumn("_before", F.lag(row).over(applied))
    begun = marked.where(F.col("_before").isNull() | ~row.eqNullSafe(F.col("_before")))
    return begun.select(
        MENTION_KEY,
        F.row_number().over(applied).cast("bigint").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(applied).alias("valid_to"),
        *[c for c in MENTION_COLUMNS if c != MENTION_KEY],
    )


def batch_report(parsed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Per applied batch: lines read and rejected, keys inserted and keys replaced.

    ``parsed`` holds the parsed first landings (``file_name, landed_at,
    reason`` and the key); ``stored_keys`` the keys stored before the first
    batch.  A key is new in the earliest batch that has it, unless it was
    stored already; every other occurrence replaces.  Works on distinct
    ``(key, batch)`` pairs, so a hot key costs one row per batch.
    """
    batch_cols = ["file_name", "landed_at"]
    lines = parsed.groupBy(*batch_cols).agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    pairs = parsed.where(F.col("reason").isNull()).select(MENTION_KEY, *batch_cols).distinct()
    first = pairs.groupBy(MENTION_KEY).agg(F.min(F.struct(*batch_cols)).alias("_first"))
    stored = stored_keys.select(MENTION_KEY).distinct().withColumn("_stored", F.lit(True))
    flagged = pairs.join(first, MENTION_KEY).join(stored, MENTION_KEY, "left")
    is_new = F.col("_stored").isNull() & (F.struct(*batch_cols) == F.col("_first"))
    keys = flagged.groupBy(*batch_cols).agg(
        F.count_if(is_new).alias("new_keys"), F.count_if(~is_new).alias("replaced_keys")
    )
    report = lines.join(keys, batch_cols, "left")
    return report.select(
        *batch_cols,
        F.col("valid_lines").cast("bigint"),
        F.col("rejected_lines").cast("bigint"),
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
        F.coalesce("replaced_keys", F.lit(0)).cast("bigint").alias("replaced_keys"),
    )
