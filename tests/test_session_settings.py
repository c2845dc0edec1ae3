"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

from helpers import rows_of

from quarry.plans import feeds, mentions, orders, text


def test_time_jobs_ignore_the_session_time_zone(spark, odd):
    jobs = [
        mentions.mention_volume_15min,
        mentions.mentions_per_source_day,
        mentions.top_sources_per_day,
        mentions.mention_delay_histogram,
        mentions.late_mention_files,
        orders.order_windows,
        orders.order_items,
        orders.order_arrival_delay,
    ]
    in_utc = [rows_of(job(spark, odd)) for job in jobs]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = [rows_of(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    jobs = [
        text.word_count,
        text.delimited_value_counts,
        text.word_initials,
        feeds.manifest_parse,
        feeds.archive_checksum_check,
        mentions.mentions_parse,
        mentions.mentions_rejects,
        mentions.mention_delay_histogram,
        orders.order_items,
        orders.order_corrupt_messages,
    ]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results[ansi] = [rows_of(job(spark, odd)) for job in jobs]
        finally:
            spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results["true"] == results["false"]
