"""Following the master list: every address once, whatever the batches, stops and failures."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from brute import read_mention
from helpers import rows_of
from pyspark.sql import functions as F

from quarry.operators import mentions as men
from quarry.operators.fetch import resolve_from_mirror
from quarry.operators.keyed import SnapshotTable
from quarry.plans import feeds
from quarry.schemas import MENTION_COLUMNS
from quarry.sources import streams
from quarry.streaming import feed, jobs


def expected_record(lines, archives):
    """What the record of fetched addresses must hold, by plain Python."""
    first = {}
    for number, line in sorted(lines):
        fields = line.split(" ")
        url = fields[2] if len(fields) == 3 else ""
        if url.rpartition("/")[2].endswith("mentions.CSV.zip"):
            first.setdefault(url, number)
    bodies = {path.rpartition("/")[2]: content for _, path, content in sorted(archives)}
    rows = []
    for url, number in first.items():
        body = bodies.get(url.rpartition("/")[2])
        if body is None:
            rows.append((url, number, 404, None, None, None))
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(body))
            texts = [(n, archive.read(n)) for n in archive.namelist() if not n.endswith("/")]
        except Exception:
            rows.append((url, number, 200, False, 0, 0))
            continue
        found = [x for n, t in texts if n.endswith(".CSV") and t for x in t.decode().removesuffix("\n").split("\n")]
        valid = sum(read_mention(x) is not None for x in found)
        rows.append((url, number, 200, True, valid, len(found) - valid))
    return sorted(rows, key=repr)


def test_each_listed_archive_is_loaded_once(spark, tmp_folder, odd, monkeypatch):
    manifest = spark.read.parquet(f"{odd}/manifest_lines.parquet")
    mirror = spark.read.parquet(f"{odd}/feed_archives.parquet")
    seed = spark.read.parquet(f"{odd}/mention_index.parquet").select(*MENTION_COLUMNS)
    lines = sorted((r.line_no, r.line) for r in manifest.collect())
    requested: list[str] = []

    def fetch(requests):
        requested.extend(r.url for r in requests.collect())
        return resolve_from_mirror(requests, mirror)

    def run():
        source = streams.manifest_stream(spark, f"{tmp_folder}/in", max_files_per_trigger=1)
        feed.follow_feed(source, fetch, f"{tmp_folder}/feed", f"{tmp_folder}/cp", seed, jobs.AVAILABLE_NOW).awaitTermination()

    def land(part, number):
        os.makedirs(f"{tmp_folder}/in", exist_ok=True)
        path = f"{tmp_folder}/in/{number}.parquet"
        spark.createDataFrame(part, manifest.schema.simpleString()[7:-1].replace(":", " ")).toPandas().to_parquet(path)
        os.utime(path, (1_700_000_000 + number,) * 2)

    third = len(lines) // 3
    land(lines[:third], 0)
    upsert = men.upsert_batches

    def fail(*args, **more):
        raise OSError("stopped")

    monkeypatch.setattr(men, "upsert_batches", fail)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(men, "upsert_batches", upsert)
    land(lines[third : 2 * third], 1)
    run()
    land(lines[2 * third :] + lines[:5], 2)
    run()
    run()

    archives = [(r.modificationTime, r.path, bytes(r.content)) for r in mirror.collect()]
    found = feed.fetch_record(spark, f"{tmp_folder}/feed").read()
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected_record(lines, archives)
    assert len(requested) == len(set(requested)) == found.count()
    assert rows_of(feed.mention_table(spark, f"{tmp_folder}/feed").read()) == rows_of(feeds.mentions_end_to_end(spark, odd))
    rejected = spark.read.parquet(f"{tmp_folder}/feed/rejects")
    assert rejected.count() == found.agg(F.sum("rejected_lines")).first()[0]
    assert os.listdir(f"{tmp_folder}/feed/members") == []


def test_failed_refresh_leaves_the_manifest_readable(spark, tmp_folder, monkeypatch):
    path, root = f"{tmp_folder}/list.txt", f"{tmp_folder}/manifest"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("1 a http://x/1\n\n2 b\r\n2 b http://x/2 more\n3  http://x/3\n")
    assert feeds.refresh_manifest(spark, f"file:{path}", root)["status"] == 200
    first = [(1, "1", "a", "http://x/1"), (3, "2", "b\r", None), (5, "3", None, "http://x/3")]
    assert rows_of(SnapshotTable(spark, root).read()) == first
    assert spark.read.parquet(f"{root}/rejects-{0:012d}").count() == 1

    answer = feeds.refresh_manifest(spark, f"file:{path}-missing", root)
    assert (answer["status"], answer["available"]) == (404, False) and answer["error"]
    monkeypatch.setattr(SnapshotTable, "log_path", f"{tmp_folder}/list.txt/log")  # can't be written
    with pytest.raises(Exception):
        feeds.refresh_manifest(spark, f"file:{path}", root)
    monkeypatch.undo()
    assert rows_of(SnapshotTable(spark, root).read()) == first

    with open(path, "w", encoding="utf-8") as f:
        f.write("9 z http://x/9\n")
    assert feeds.refresh_manifest(spark, f"file:{path}", root)["available"]
    assert rows_of(SnapshotTable(spark, root).read()) == [(1, "9", "z", "http://x/9")]
