"""Profiles of validated mentions: per event, per source and day, per time bucket.

All take the typed mention rows produced by
:func:`quarry.operators.mentions.valid_mentions` (or any DataFrame with the
16 mention columns) and aggregate with Spark's two-phase aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.times import bucket_start, compact_datetime, floor_seconds_between, utc_day
from quarry.operators import sketches
from quarry.operators.mentions import mention_times
from quarry.operators.text import top_n_per_group
from quarry.schemas import MENTION_KEY

FEED_SLOT_SECONDS = 15 * 60


def per_event(mentions: DataFrame) -> DataFrame:
    """Per event: mentions, distinct sources, first and last mention time, mean tone."""
    return mentions.groupBy(MENTION_KEY).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("MentionSourceName").alias("sources"),
        F.min("MentionTimeDate").alias("first_mention"),
        F.max("MentionTimeDate").alias("last_mention"),
        F.avg("MentionDocTone").alias("avg_tone"),
    )


def per_source_day(mentions: DataFrame) -> DataFrame:
    """Per source and UTC day of the mention: mentions, distinct events, mean tone."""
    timed = mention_times(mentions).where(F.col("mention_ts").isNotNull())
    return timed.groupBy(
        F.col("MentionSourceName").alias("source"), utc_day("mention_ts").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct(MENTION_KEY).alias("events"),
        F.avg("MentionDocTone").alias("avg_tone"),
    )


def volume_by_bucket(mentions: DataFrame, seconds: int = FEED_SLOT_SECONDS, detail: bool = True) -> DataFrame:
    """Mentions per fixed time bucket of the mention time (epoch-aligned)."""
    timed = mention_times(mentions).where(F.col("mention_ts").isNotNull())
    aggs = [F.count(F.lit(1)).alias("mentions")]
    if detail:
        aggs += [
            F.count_distinct(MENTION_KEY).alias("events"),
            F.count_distinct("MentionSourceName").alias("sources"),
        ]
    return timed.groupBy(bucket_start("mention_ts", seconds).alias("bucket_start")).agg(*aggs)


def top_sources_by_day(mentions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sources with most mentions on each UTC day; ties by source name."""
    timed = mention_times(mentions).where(
        F.col("mention_ts").isNotNull() & F.col("MentionSourceName").isNotNull()
    )
    counts = timed.groupBy(
        utc_day("mention_ts").alias("day"), F.col("MentionSourceName").alias("source")
    ).agg(F.count(F.lit(1)).alias("mentions"))
    ranked = top_n_per_group(counts, ["day"], n, [F.desc("mentions"), F.asc("source")])
    return ranked.select("day", "rank", "source", "mentions")


def delay_histogram(mentions: DataFrame) -> DataFrame:
    """Mentions per whole hour between event time and mention time (floor; may be negative)."""
    timed = mention_times(mentions).where(F.col("mention_ts").isNotNull() & F.col("event_ts").isNotNull())
    return timed.groupBy(
        floor_seconds_between("mention_ts", "event_ts", 3600).alias("delay_hours")
    ).agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct(MENTION_KEY).alias("events"))


def repeated_documents(mentions: DataFrame, keep_files: bool = True) -> DataFrame:
    """(event, document) pairs that occur in more than one row, with their files."""
    rows = mentions.where(F.col("MentionIdentifier").isNotNull())
    aggs = [F.count(F.lit(1)).alias("occurrences")]
    if keep_files:
        aggs.append(F.count_distinct("file_name").alias("files"))
    grouped = rows.groupBy(MENTION_KEY, "MentionIdentifier").agg(*aggs)
    return grouped.where(F.col("occurrences") > 1)


def approx_sources(mentions: DataFrame, lg_k: int = sketches.GROUP_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct sources per event, with a bounded-size sketch per event."""
    return mentions.groupBy(MENTION_KEY).agg(sketches.sketch_distinct("MentionSourceName", lg_k).alias("sources"))


def tone_quantiles(mentions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per mention type: count of tones and approximate median and 90th percentile."""
    q = mentions.groupBy(F.col("MentionType").alias("mention_type")).agg(
        F.count("MentionDocTone").alias("n"),
        sketches.approx_quantiles("MentionDocTone", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.where(F.col("n") > 0).select(
        "mention_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def late_landings(lines: DataFrame, slot_seconds: int = FEED_SLOT_SECONDS, max_delay_minutes: int = 60) -> DataFrame:
    """Landings that came more than ``max_delay_minutes`` after their slot closed, or replays.

    A landing is a distinct ``(file_name, landed_at)``.  The slot starts at the
    time in the first 14 characters of the name and closes ``slot_seconds``
    later.  Works on the landings table (one row per landing), never on lines.
    """
    landings = lines.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("lines"))
    firsts = landings.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
    slot_close = F.timestamp_micros(
        F.unix_micros(compact_datetime(F.substring("file_name", 1, 14))) + slot_seconds * 1_000_000
    )
    out = landings.join(firsts, "file_name").select(
        "file_name",
        "landed_at",
        floor_seconds_between("landed_at", slot_close, 60).alias("delay_minutes"),
        (F.col("landed_at") != F.col("first_landed_at")).alias("replay"),
        "lines",
    )
    return out.where((F.col("delay_minutes") > max_delay_minutes) | F.col("replay"))


def first_reports(mentions: DataFrame) -> DataFrame:
    """Which sources break events and which follow: ``source, events, first_reports, avg_delay_s``.

    A source reports an event at its earliest mention of it, and the event breaks at the earliest
    of all; sources that tie are all first.  ``avg_delay_s`` is the mean time from break to report.
    Mentions without a source or a valid time are left out; repeated ones change nothing.
    """
    timed = mention_times(mentions).where(F.col("mention_ts").isNotNull() & F.col("MentionSourceName").isNotNull())
    reports = timed.groupBy(MENTION_KEY, F.col("MentionSourceName").alias("source")).agg(F.min("mention_ts").alias("reported"))
    breaks = timed.groupBy(MENTION_KEY).agg(F.min("mention_ts").alias("broke"))
    delay = F.unix_seconds("reported") - F.unix_seconds("broke")
    return reports.join(breaks, MENTION_KEY).groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay == 0).alias("first_reports"),
        F.avg(delay).alias("avg_delay_s"),
    )
