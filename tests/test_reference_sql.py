"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from helpers import rows_of

from quarry.plans import feeds, mentions, orders, text
from quarry.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "word_count": text.word_count,
    "source_availability": text.source_availability,
    "top_words": text.top_words,
    "raw_token_count": text.raw_token_count,
    "word_count_by_file": text.word_count_by_file,
    "word_weights_by_file": text.word_weights_by_file,
    "word_collocations": text.word_collocations,
    "file_token_totals": text.file_token_totals,
    "words_by_language": text.words_by_language,
    "delimited_value_counts": text.delimited_value_counts,
    "word_initials_ascii": text.word_initials_ascii,
    "manifest_parse": feeds.manifest_parse,
    "manifest_rejects": feeds.manifest_rejects,
    "manifest_select": feeds.manifest_select,
    "mentions_parse": mentions.mentions_parse,
    "mentions_rejects": mentions.mentions_rejects,
    "mentions_latest": mentions.mentions_latest,
    "mentions_upsert": mentions.mentions_upsert,
    "mentions_per_event": mentions.mentions_per_event,
    "duplicate_mentions": mentions.duplicate_mentions,
    "mentions_lookup_many": mentions.mentions_lookup_many,
    "mention_change_feed": mentions.mention_change_feed,
    "mention_history": mentions.mention_history,
    "mention_versions": mentions.mention_versions,
    "source_first_reports": mentions.source_first_reports,
    "mentions_lookup": mentions.mentions_lookup,
    "mention_delay_histogram": mentions.mention_delay_histogram,
    "order_title_totals": orders.order_title_totals,
    "titles_bought_together": orders.titles_bought_together,
    "order_corrupt_messages": orders.order_corrupt_messages,
}


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    rows = con.execute(sql).fetchall()
    from helpers import normalise

    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(JOBS[name](spark, folder))
    expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert len(got) == len(expected)
    assert got == expected
