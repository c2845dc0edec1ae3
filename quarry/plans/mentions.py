"""News-mention jobs over landed mention files.

``mention_lines`` holds one row per line of each landed tab-separated mention
file (``file_name, landed_at, line_no, line``); a file that lands again is a
replay.  ``mention_index`` is the stored keyed table, one row per event id,
as it stood before the landed batches.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import archives as arc
from quarry.operators import mention_stats as stats
from quarry.operators import mentions as ops
from quarry.operators.keyed import KeyedTable
from quarry.operators.parted import PartedTable
from quarry.schemas import MENTION_COLUMNS, MENTION_KEY
from quarry.session import scratch_path
from quarry.sources.tables import read_table, stored

LOOKUP_EVENT = "474969244"


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed mention lines table."""
    return read_table(spark, folder, "mention_lines")


def mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of every file's first landing."""
    return ops.valid_mentions(landed_lines(spark, folder))


def mentions_parse(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid landed lines with the declared 16-column schema.

    Rejected lines go to ``quarantine`` (Parquet, with file, line number,
    text and reason) before the valid rows are returned.
    """
    quarantine = quarantine or scratch_path(spark, "mentions_quarantine")
    ops.rejected_mentions(landed_lines(spark, folder)).write.mode("overwrite").parquet(quarantine)
    return mentions(spark, folder).select("file_name", "line_no", *MENTION_COLUMNS)


def parse_landed(lines: DataFrame) -> DataFrame:
    """Valid rows of landed files read from storage (``file_name, line_no`` and the 16 columns).

    ``lines`` comes from :func:`quarry.sources.feeds.read_landed_files`, whose
    glob already chose the files; each file is its own first landing.
    """
    parsed = ops.parse_mention_lines(lines, ("file_name", "line_no"))
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *MENTION_COLUMNS)


def mentions_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that fail validation, with the reason."""
    return ops.rejected_mentions(landed_lines(spark, folder))


def mentions_latest(spark: SparkSession, folder: str) -> DataFrame:
    """All valid mentions collapsed to one row per event, the latest mention winning."""
    return ops.latest_per_key(mentions(spark, folder))


def upsert_landed(spark: SparkSession, folder: str, root: str) -> KeyedTable:
    """Seed a keyed table at ``root`` from ``mention_index`` and apply the landed files."""
    table = KeyedTable(spark, root, [MENTION_KEY])
    table.initialize(read_table(spark, folder, "mention_index").select(*MENTION_COLUMNS))
    lines = landed_lines(spark, folder)
    files = ops.first_landings(lines).select(F.col("file_name").alias("batch")).distinct()
    ops.upsert_batches(table, ops.valid_mentions(lines), "file_name", ops.landing_order(), batch_ids=files)
    return table


def mentions_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The keyed table after applying every landed batch in landing order, read back."""
    return upsert_landed(spark, folder, root or scratch_path(spark, "mentions_upsert")).read()


def lookup(table: DataFrame, value: str, key: str = MENTION_KEY) -> DataFrame:
    """Rows whose ``key`` equals ``value`` read as a decimal integer.

    The comparison is a literal equality, which reaches the Parquet scan as a
    pushed filter; text that is not an integer of 64 bits matches nothing.
    """
    text = value.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        return table.where(F.lit(False))
    return table.where(F.col(key) == F.lit(int(text)).cast("bigint"))


def mentions_lookup(spark: SparkSession, folder: str, value: str = LOOKUP_EVENT) -> DataFrame:
    """The stored mention row of one event id given as text."""
    return lookup(read_table(spark, folder, "mention_index"), value).select(*MENTION_COLUMNS)


def mention_load_lookup(
    spark: SparkSession, folder: str, value: str = LOOKUP_EVENT, root: str | None = None
) -> DataFrame:
    """Whole load job: upsert the landed files, then look up one event in the written table."""
    root = root or scratch_path(spark, "mention_load_lookup")
    ops.rejected_mentions(landed_lines(spark, folder)).write.mode("overwrite").parquet(f"{root}-quarantine")
    table = upsert_landed(spark, folder, root)
    return lookup(table.read(), value).select(*MENTION_COLUMNS)


def mentions_lookup_many(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup request answered from the stored keyed table, with one join for all."""
    return ops.lookup_requests(read_table(spark, folder, "mention_index"), read_table(spark, folder, "lookup_requests"))


def mention_change_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Events whose stored row is new or changed after the landed files are applied."""
    table = upsert_landed(spark, folder, root or scratch_path(spark, "mention_change_feed"))
    return ops.changed_rows(table.read(), read_table(spark, folder, "mention_index"))


def mention_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every distinct mention of every event, stored by day under ``root`` and read back.

    A further run with the same ``root`` adds only mentions that the history lacks.
    Rejected lines go to ``<root>-quarantine``.
    """
    root = root or scratch_path(spark, "mention_history")
    ops.rejected_mentions(landed_lines(spark, folder)).write.mode("overwrite").parquet(f"{root}-quarantine")
    known = read_table(spark, folder, "mention_index").select(*MENTION_COLUMNS)
    schema = T.StructType([*known.schema, T.StructField("day", T.DateType())])
    # An empty append makes the folder on the first run and changes nothing later.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(root)
    history = spark.read.schema(schema).parquet(root)
    ops.add_to_history(history, known.union(mentions(spark, folder).select(*MENTION_COLUMNS)), root)
    return spark.read.schema(schema).parquet(root)


def mention_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every state that each event's row in the keyed table has had, with the time it held.

    What each file left is stored under ``root``; a further run with the same ``root`` adds only
    files that it lacks.  Rejected lines go to ``<root>-quarantine``.
    """
    root = root or scratch_path(spark, "mention_versions")
    ops.rejected_mentions(landed_lines(spark, folder)).write.mode("overwrite").parquet(f"{root}-quarantine")
    known = read_table(spark, folder, "mention_index").select(
        F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("file_name"), *MENTION_COLUMNS
    )
    # An empty append makes the folder on the first run and changes nothing later.
    known.limit(0).write.mode("append").parquet(root)
    history = spark.read.schema(known.schema).parquet(root)
    same = F.col("new.landed_at").eqNullSafe(F.col("old.landed_at")) & F.col("new.file_name").eqNullSafe(F.col("old.file_name"))
    left = known.unionByName(ops.file_states(mentions(spark, folder))).alias("new")
    files = history.select("landed_at", "file_name").distinct().alias("old")
    left.join(files, same, "left_anti").write.mode("append").parquet(root)
    return ops.versions(spark.read.schema(known.schema).parquet(root))


def archive_backfill(spark: SparkSession, archives: str, seed: DataFrame, root: str) -> DataFrame:
    """Load past mentions from large archives into the keyed table at ``root``, keeping newer rows.

    ``archives`` is a glob of zip files whose ``*.CSV`` members hold mention lines; the table starts
    from ``seed``.  Unreadable archives and damaged members are recorded under ``<root>-damaged``,
    the other members are loaded.  Rejected lines go to ``<root>-quarantine``.
    """
    table = PartedTable(spark, root, MENTION_KEY)
    table.initialize(seed)
    directory = arc.archive_directory(spark, archives)
    lines = stored(arc.lines_in_parts(directory.where(ops.is_csv_file("member"))), "archive-lines")
    member = ["archive", "member", "position"]
    damaged = lines.where(F.col("error").isNotNull()).select(*member, "error")
    unreadable = directory.where(F.col("error").isNotNull()).select(*member, "error")
    damaged.union(unreadable).write.mode("overwrite").parquet(f"{root}-damaged")
    parsed = ops.parse_mention_lines(lines.join(damaged, ["archive", "position"], "left_anti"), ("archive", "member", "line_no"))
    rejected = parsed.where(F.col("reason").isNotNull())
    rejected.select("archive", "member", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{root}-quarantine")
    ops.backfill(table, parsed.where(F.col("reason").isNull()), directory.select(F.col("archive").alias("batch")).distinct())
    return table.read()


def upsert_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied batch: lines read and rejected, keys inserted and keys replaced."""
    parsed = ops.parse_mention_lines(ops.first_landings(landed_lines(spark, folder)))
    return ops.batch_report(parsed, read_table(spark, folder, "mention_index"))


def mentions_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: mentions, distinct sources, first and last mention time, mean tone."""
    return stats.per_event(mentions(spark, folder))


def mentions_per_source_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and UTC day: mentions, distinct events, mean tone."""
    return stats.per_source_day(mentions(spark, folder))


def mention_volume_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions, events and sources per 15-minute bucket of the mention time."""
    return stats.volume_by_bucket(mentions(spark, folder))


def top_sources_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five sources with most mentions on each UTC day."""
    return stats.top_sources_by_day(mentions(spark, folder))


def mention_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and events per whole hour between event time and mention time."""
    return stats.delay_histogram(mentions(spark, folder))


def duplicate_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that mention the same event more than once (the keyed load keeps one)."""
    return stats.repeated_documents(mentions(spark, folder))


def approx_sources_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sources per event, in bounded memory per event."""
    return stats.approx_sources(mentions(spark, folder))


def tone_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of document tone per mention type."""
    return stats.tone_quantiles(mentions(spark, folder))


def source_first_reports(spark: SparkSession, folder: str) -> DataFrame:
    """How often each source is first with an event, and how far behind it is on average."""
    known = read_table(spark, folder, "mention_index").select(*MENTION_COLUMNS)
    return stats.first_reports(known.union(mentions(spark, folder).select(*MENTION_COLUMNS)))


def late_mention_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landings more than an hour after their slot closed, and replayed landings."""
    return stats.late_landings(landed_lines(spark, folder))
