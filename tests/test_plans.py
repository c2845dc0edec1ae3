"""Physical plans: pruning, pushdown, partial aggregation, and joins with and without broadcasts."""

from __future__ import annotations

from helpers import rows_of

from quarry.operators import mentions as men
from quarry.plans import feeds, mentions, orders, text

BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_one_column_and_stays_in_the_jvm(spark, sf0001):
    df = text.word_count(spark, sf0001)
    df.collect()
    physical = df._jdf.queryExecution().executedPlan()
    plan = physical.toString()
    assert "ReadSchema: struct<line:string>" in df._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan


def test_order_and_mention_jobs_run_without_python(spark, sf0001):
    for df in (orders.order_windows(spark, sf0001), mentions.mentions_latest(spark, sf0001), orders.order_corrupt_messages(spark, sf0001)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = text.top_words_per_initial(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit runs on the map side


def test_latest_per_key_aggregates_partially(spark, sf0001):
    plan = mentions.mentions_latest(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max" in plan


def test_shuffle_fallback_gives_the_same_results(spark, odd):
    jobs = [
        lambda: mentions.mentions_upsert(spark, odd),
        lambda: mentions.mentions_parse(spark, odd),
        lambda: feeds.url_fetch(spark, odd),
        lambda: text.words_by_language(spark, odd),
        lambda: text.source_availability(spark, odd),
    ]
    broadcast = [rows_of(job()) for job in jobs]
    previous = spark.conf.get(BROADCAST_BYTES)
    spark.conf.set(BROADCAST_BYTES, "-1")
    try:
        shuffled = [rows_of(job()) for job in jobs]
        lines = spark.read.parquet(f"{odd}/mention_lines.parquet")
        plan = men.first_landings(lines)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(BROADCAST_BYTES, previous)
    assert broadcast == shuffled
    assert "BroadcastHashJoin" not in plan


def test_bodies_do_not_cross_the_join(spark, sf0001):
    plan = feeds.archive_checksum_check(spark, sf0001)._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "content#" in line and "Relation" not in line and "md5(" not in line]
    assert joins == []


def test_order_messages_are_parsed_once(spark, sf0001):
    for job in (orders.order_windows, orders.order_arrival_delay, orders.order_items):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 3  # the value itself, and two checks for text after it
