"""Loading large archives over several tasks, and versions of events over repeated runs."""

from __future__ import annotations

import os
import zipfile

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from quarry.operators import archives as arc
from quarry.plans import mentions
from quarry.schemas import MENTION_COLUMNS
from quarry.sources.tables import read_table


def mention_line(event: int, time: int, document: str = "doc") -> str:
    """A mention made up for the test."""
    return "\t".join([str(event), "20200101000000", str(time), "1", "source", document, *["1"] * 7, "0.5", "", ""])


def archive(folder: str, name: str, members: dict[str, list[str]], damaged: str | None = None) -> None:
    path = f"{folder}/{name}"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as out:
        for member, lines in members.items():
            out.writestr(member, "".join(line + "\n" for line in lines))
    if damaged:  # one changed byte inside a member makes its CRC wrong
        raw = open(path, "rb").read()
        open(path, "wb").write(raw.replace(damaged.encode(), damaged.encode()[:-1] + b"#", 1))


@pytest.fixture()
def archives(tmp_folder) -> str:
    folder = f"{tmp_folder}/archives"
    os.mkdir(folder)
    many = {f"{i:03d}.CSV": [mention_line(i, 20200101000000 + i), mention_line(i % 7, 20200201000000 + i)] for i in range(60)}
    archive(folder, "a.zip", many | {"notes.txt": [mention_line(500, 1)], "empty.CSV": []})
    archive(folder, "b.zip", {"x.CSV": ["too\tshort", mention_line(3, 20990101000000)], "y.CSV": [mention_line(900, 5, "unreadable")]}, "unreadable")
    with open(f"{folder}/c.zip", "wb") as file:
        file.write(b"not a zip")
    return f"{folder}/*.zip"


def test_members_of_one_archive_are_read_by_several_tasks(spark, archives):
    directory = arc.archive_directory(spark, archives)
    assert directory.where("error is not null").count() == 1
    lines = arc.lines_in_parts(directory, task_bytes=1000, chunk_rows=1)
    assert lines.where("archive like '%a.zip'").select(F.spark_partition_id()).distinct().count() > 3
    assert lines.where("archive like '%a.zip'").count() == 121
    assert [r.member for r in lines.where("error is not null").collect()] == ["y.CSV"]


def test_backfill_keeps_newer_rows_and_may_run_again(spark, archives, tmp_folder):
    old = [mention_line(0, 20300101000000, "kept"), mention_line(1, 20100101000000, "replaced"), mention_line(777, 1, "alone")]
    landed = spark.createDataFrame([(line,) for line in old], "line string")
    seed = mentions.ops.parse_mention_lines(landed, ()).select(*MENTION_COLUMNS)
    root = f"{tmp_folder}/table"
    got = {r.GLOBALEVENTID: r.MentionTimeDate for r in mentions.archive_backfill(spark, archives, seed, root).collect()}
    want = {i: 20200101000000 + i for i in range(60)} | {i % 7: 20200201000000 + i for i in range(60)}
    assert got == want | {0: 20300101000000, 3: 20990101000000, 777: 1}
    assert {r.member for r in spark.read.parquet(f"{root}-damaged").collect()} == {"y.CSV", None}
    assert [r.line for r in spark.read.parquet(f"{root}-quarantine").collect()] == ["too\tshort"]
    again = mentions.archive_backfill(spark, archives, seed, root)
    assert {r.GLOBALEVENTID: r.MentionTimeDate for r in again.collect()} == got


def test_versions_give_the_table_at_any_time_and_are_added_once(spark, sf0001, tmp_folder):
    root = f"{tmp_folder}/states"
    first = rows_of(mentions.mention_versions(spark, sf0001, root))
    again = mentions.mention_versions(spark, sf0001, root)
    assert rows_of(again) == first
    now = again.where("valid_to is null").select(*MENTION_COLUMNS)
    assert rows_of(now) == rows_of(mentions.mentions_upsert(spark, sf0001))
    before = again.where("valid_from is null").select(*MENTION_COLUMNS)
    assert rows_of(before) == rows_of(read_table(spark, sf0001, "mention_index").select(*MENTION_COLUMNS))
