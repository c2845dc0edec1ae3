"""Master list, mirror fetches, archive listing and zip expansion."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import zipfile

from brute import read_mention
from pyspark.sql import functions as F

from quarry.operators import archives as arc
from quarry.operators import manifest as man
from quarry.functions.files import body_measures
from quarry.operators.fetch import fetch_http, fetch_persistently, resolve_from_mirror
from quarry.plans import feeds as plans
from quarry.sources.feeds import read_binary_listing


def manifest(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


LINES = [
    "150 aa11 http://h/v2/1.mentions.CSV.zip",
    "007 bb22 http://h/v2/1.export.CSV.zip",
    "9 cc33 http://h/v2/2.mentions.csv.zip",
    "9 dd44 http://h/v2/3.mentions.CSV.zip?x=1",
    "http://h/v2/",
    "1 2 3 4",
    "",
    "5  http://h/v2/4.mentions.CSV.zip",
    "6\tee http://h/v2/5.mentions.CSV.zip",
]


def test_manifest_parse_and_rejects(spark):
    df = manifest(spark, LINES)
    got = {r.line_no: (r.id, r.number, r.url) for r in man.parse_manifest(df).collect()}
    assert got[2] == ("007", "bb22", "http://h/v2/1.export.CSV.zip")
    assert got[5] == ("http://h/v2/", None, None)
    assert got[8] == ("5", None, "http://h/v2/4.mentions.CSV.zip")
    assert got[9] == ("6\tee", "http://h/v2/5.mentions.CSV.zip", None)
    assert 6 not in got and 7 not in got
    assert [tuple(r) for r in man.manifest_rejects(df).collect()] == [(6, "1 2 3 4", 4)]
    selected = {r.line_no: r.file_name for r in man.select_archives(man.parse_manifest(df)).collect()}
    assert selected == {1: "1.mentions.CSV.zip", 8: "4.mentions.CSV.zip"}


def zip_bytes(members: dict[str, bytes], dirs: tuple[str, ...] = ()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for d in dirs:
            z.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def listing(spark, files):
    t = dt.datetime(2026, 12, 1)
    rows = [(p, m or t, len(c), c) for p, c, m in files]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_archive_listing_and_expansion(spark):
    good = zip_bytes({"a.CSV": b"1\t2\nx\r\n", "b.txt": b""}, dirs=("sub/",))
    same = zip_bytes({"a.CSV": b"other\n"})
    escape = zip_bytes({"../x": b"up"})
    files = [
        ("feeds/2026/12/01/good.zip", good, None),
        ("feeds/2026/12/01/same.zip", same, None),
        ("feeds/2026/12/01/escape.zip", escape, None),
        ("feeds/2026/12/01/empty.zip", zip_bytes({}), None),
        ("feeds/2026/12/01/broken.zip", good[: len(good) // 2], None),
        ("feeds/2026/12/01/UPPER.ZIP", good, None),
        ("feeds/2026/12/01/_tmp.zip", good, None),
        ("feeds/2026/12/01/.hidden.zip", good, None),
        ("feeds/2026/12/01/notes.txt", b"text", None),
        ("feeds/2026/12/01/retry/again.zip", good, None),
    ]
    listed = arc.listed_archives(listing(spark, files))
    assert sorted(r.file_name for r in listed.collect()) == ["broken.zip", "empty.zip", "escape.zip", "good.zip", "same.zip"]
    recursive = arc.listed_archives(listing(spark, files), recursive=True)
    assert "feeds/2026/12/01/retry/again.zip" in {r.path for r in recursive.collect()}
    members = {(r.archive.split("/")[-1], r.member): r for r in arc.expand(listed).collect()}
    assert set(members) == {("good.zip", "a.CSV"), ("good.zip", "b.txt"), ("same.zip", "a.CSV"), ("escape.zip", "../x"), ("broken.zip", None)}
    assert members[("good.zip", "a.CSV")].size == 7
    assert members[("good.zip", "a.CSV")].md5 == hashlib.md5(b"1\t2\nx\r\n").hexdigest()
    assert members[("broken.zip", None)].error is not None and members[("broken.zip", None)].size is None
    lines = sorted((r.archive.split("/")[-1], r.member, r.line_no, r.line) for r in arc.member_lines(arc.expand(listed, with_content=True)).collect())
    assert lines == [
        ("escape.zip", "../x", 1, "up"),
        ("good.zip", "a.CSV", 1, "1\t2"),
        ("good.zip", "a.CSV", 2, "x\r"),
        ("same.zip", "a.CSV", 1, "other"),
    ]
    streamed = sorted((r.archive.split("/")[-1], r.member, r.line_no, r.line) for r in arc.expand_lines(listed, chunk_rows=1).collect())
    assert streamed == lines
    only_csv = {r.member for r in arc.expand_lines(listed, member_suffix=".CSV").collect()}
    assert only_csv == {"a.CSV"}


def test_mirror_resolution_picks_latest_copy(spark):
    early, late = dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2)
    files = [
        ("feeds/2026/12/01/1.mentions.CSV.zip", b"old", early),
        ("feeds/2026/12/01/retry/1.mentions.CSV.zip", b"new", late),
        ("feeds/2026/12/01/a/2.mentions.CSV.zip", b"a", early),
        ("feeds/2026/12/01/b/2.mentions.CSV.zip", b"b", early),
    ]
    requests = spark.createDataFrame(
        [("http://h/1.mentions.CSV.zip", "1.mentions.CSV.zip"), ("http://h/2.mentions.CSV.zip", "2.mentions.CSV.zip"),
         ("http://h/3.mentions.CSV.zip", "3.mentions.CSV.zip"), ("http://h/1.mentions.CSV.zip", "1.mentions.CSV.zip")],
        "url string, file_name string",
    )
    got = {r.url: (r.status, r.available, bytes(r.content) if r.content else None, r.error is None)
           for r in resolve_from_mirror(requests, listing(spark, files)).collect()}
    assert got == {
        "http://h/1.mentions.CSV.zip": (200, True, b"new", True),
        "http://h/2.mentions.CSV.zip": (200, True, b"b", True),
        "http://h/3.mentions.CSV.zip": (404, False, None, False),
    }


def test_checksum_check(spark):
    body = b"payload"
    digest = hashlib.md5(body).hexdigest()
    selected = spark.createDataFrame(
        [(1, "007", digest.upper(), "u1", "f1"), (2, "abc", digest, "u1", "f1"), (3, "7", "x", "u2", "f2")],
        "line_no long, id string, number string, csv_url string, file_name string",
    )
    fetched = spark.createDataFrame([("u1", 200, body), ("u2", 404, None)], "url string, status int, content binary")
    fetched = fetched.select("url", "status", *body_measures())
    got = {r.line_no: (r.status, r.size_ok, r.md5_ok) for r in man.checksum_check(selected, fetched).collect()}
    assert got == {1: (200, True, True), 2: (200, False, True), 3: (404, None, None)}


def test_http_fetch_with_file_urls(spark, tmp_folder):
    path = os.path.join(tmp_folder, "served.zip")
    with open(path, "wb") as f:
        f.write(b"zipbytes")
    requests = spark.createDataFrame(
        [(f"file://{path}",), (f"file://{tmp_folder}/missing.zip",), (None,)], "url string"
    )
    got = {r.url: (r.status, r.available, bytes(r.content) if r.content else None) for r in fetch_http(requests, partitions=2).collect()}
    assert got == {f"file://{path}": (200, True, b"zipbytes"), f"file://{tmp_folder}/missing.zip": (404, False, None)}


def test_addresses_are_spread_over_tasks(spark):
    requests = spark.createDataFrame([(f"file:///nowhere/{i}",) for i in range(400)], "url string")
    got = fetch_http(requests).select("status", F.spark_partition_id().alias("task")).collect()
    assert {r.status for r in got} == {404} and len({r.task for r in got}) > 1


def test_binary_listing_hides_temporary_names(spark, tmp_folder):
    day = os.path.join(tmp_folder, "feeds", "2026", "12", "01")
    os.makedirs(os.path.join(day, "retry"))
    for name in ("a.zip", "_tmp.zip", ".hidden.zip", "B.ZIP", "notes.txt", os.path.join("retry", "c.zip")):
        with open(os.path.join(day, name), "wb") as f:
            f.write(zip_bytes({"m.CSV": b"x\n"}))
    top = read_binary_listing(spark, day).select(F.substring_index("path", "/", -1).alias("n"))
    assert [r.n for r in top.collect()] == ["a.zip"]
    deep = read_binary_listing(spark, day, recursive=True).select(F.substring_index("path", "/", -1).alias("n"))
    assert sorted(r.n for r in deep.collect()) == ["a.zip", "c.zip"]


def test_feed_jobs_agree(spark, odd):
    fetch = {r.url: r for r in plans.url_fetch(spark, odd).collect()}
    avail = {r.url: r for r in plans.feed_availability(spark, odd).collect()}
    stored = {r.url: r for r in plans.archive_download(spark, odd).collect()}
    assert fetch.keys() == avail.keys() == stored.keys()
    for url, r in fetch.items():
        assert (r.status == 200) == avail[url].available == (r.length is not None)
        assert (stored[url].length, stored[url].md5) == (r.length, r.md5)
    members = plans.archive_expansion(spark, odd)
    assert members.count() == plans.archive_members(spark, odd).count()


def test_end_to_end_against_plain_python(spark, odd):
    from helpers import normalise, rows_of

    lines = sorted((r.line_no, r.line) for r in spark.read.parquet(f"{odd}/manifest_lines.parquet").collect())
    first_line: dict = {}
    for no, line in lines:
        f = line.split(" ")
        if line == "" or len(f) > 3:
            continue
        url = f[2] if len(f) > 2 and f[2] != "" else None
        if url is not None and url.split("/")[-1].endswith("mentions.CSV.zip"):
            first_line.setdefault(url, no)
    best: dict = {}
    for r in spark.read.parquet(f"{odd}/feed_archives.parquet").collect():
        name = r.path.split("/")[-1]
        if name not in best or (r.modificationTime, r.path) > (best[name][0], best[name][1]):
            best[name] = (r.modificationTime, r.path, bytes(r.content))
    table = {r.GLOBALEVENTID: tuple(r) for r in spark.read.parquet(f"{odd}/mention_index.parquet").collect()}
    order = [2, 5] + [i for i in range(16) if i not in (2, 5)]

    def key(row):
        return tuple((row[i] is not None, row[i].encode() if isinstance(row[i], str) else row[i]) for i in order)

    for url, _ in sorted(first_line.items(), key=lambda kv: kv[1]):
        hit = best.get(url.split("/")[-1])
        if hit is None:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(hit[2]))
            if z.testzip() is not None:
                continue
        except Exception:
            continue
        winners: dict = {}
        for info in z.infolist():
            if info.is_dir() or not info.filename.endswith(".CSV"):
                continue
            text = z.read(info).decode("utf-8", errors="replace")
            body = text[:-1] if text.endswith("\n") else text
            for line in body.split("\n") if text else []:
                row = read_mention(line)
                if row is not None and (row[0] not in winners or key(row) > key(winners[row[0]])):
                    winners[row[0]] = row
        table.update(winners)
    expected = sorted((tuple(normalise(v) for v in r) for r in table.values()), key=repr)
    assert rows_of(plans.mentions_end_to_end(spark, odd)) == expected


def test_archive_members_against_plain_python(spark, odd):
    expected_members, expected_lines = set(), set()
    for r in spark.read.parquet(f"{odd}/feed_archives.parquet").collect():
        parts = r.path.split("/")
        name = parts[-1]
        listed = (len(parts) == 5 and parts[0] == "feeds" and name.endswith(".zip") and not name.startswith(("_", ".")))
        if not listed:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(bytes(r.content)))
            ok = z.testzip() is None
        except Exception:
            ok = False
        if not ok:
            expected_members.add((r.path, None, None, None, True))
            continue
        for info in z.infolist():
            if info.is_dir():
                continue
            data = z.read(info)
            expected_members.add((r.path, info.filename, len(data), hashlib.md5(data).hexdigest(), False))
            text = data.decode("utf-8", errors="replace")
            body = text[:-1] if text.endswith("\n") else text
            for i, line in enumerate(body.split("\n") if text else [], start=1):
                expected_lines.add((r.path, info.filename, i, line))
    got = {(r.archive, r.member, r.size, r.md5, r.error is not None) for r in plans.archive_members(spark, odd).collect()}
    assert got == expected_members
    assert {tuple(r) for r in plans.archive_member_lines(spark, odd).collect()} == expected_lines


def test_manifest_from_fetched_body(spark, tmp_folder):
    path = os.path.join(tmp_folder, "masterfilelist.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("10 aa http://h/1.mentions.CSV.zip\n\n1 2 3 4\n")
    fetched = fetch_http(spark.createDataFrame([(f"file://{path}",)], "url string"))
    lines = man.manifest_lines_from_bodies(fetched)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [(1, "10 aa http://h/1.mentions.CSV.zip"), (2, ""), (3, "1 2 3 4")]
    assert [tuple(r) for r in man.parse_manifest(lines).collect()] == [(1, "10", "aa", "http://h/1.mentions.CSV.zip")]


def test_manifest_parse_matches_python_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.text(alphabet="a1 \t/.", max_size=12), min_size=1, max_size=8))
    def check(lines):
        df = manifest(spark, lines)
        expected_rows, expected_rejects = set(), set()
        for no, line in enumerate(lines, 1):
            if line == "":
                continue
            fields = line.split(" ")
            if len(fields) > 3:
                expected_rejects.add((no, line, len(fields)))
                continue
            padded = [f if f != "" else None for f in fields] + [None] * (3 - len(fields))
            expected_rows.add((no, *padded))
        assert {tuple(r) for r in man.parse_manifest(df).collect()} == expected_rows
        assert {tuple(r) for r in man.manifest_rejects(df).collect()} == expected_rejects

    check()


def test_requests_are_repeated_until_the_server_answers(spark, tmp_folder):
    asked = []

    def flaky(requests):
        """Host n fails n times; host 9 never answers, and host 4 has no such file."""
        urls = sorted(r.url for r in requests.collect())
        asked.append(urls)
        rows = []
        for url in urls:
            host = int(url[7])
            if host == 4:
                rows.append((url, 404, None, "HTTP 404"))
            elif host >= len(asked):
                rows.append((url, 503 if host < 9 else None, None, "busy"))
            else:
                rows.append((url, 200, b"body", None))
        return spark.createDataFrame(rows, "url string, status int, content binary, error string")

    requests = spark.createDataFrame([(f"http://{i}/x", "x") for i in (0, 1, 2, 3, 4, 9, 0)] + [(None, None)], "url string, file_name string")
    found = {r.url[7]: (r.attempts, r.status, r.content and bytes(r.content)) for r in fetch_persistently(requests, flaky, tmp_folder, wait=0.01).collect()}
    assert found == {"0": (1, 200, b"body"), "1": (2, 200, b"body"), "2": (3, 200, b"body"), "3": (3, 503, None), "4": (1, 404, None), "9": (3, None, None)}
    assert [len(urls) for urls in asked] == [6, 4, 3]


def test_each_host_gets_few_requests_at_a_time(spark, tmp_folder):
    urls = spark.createDataFrame([(f"file:{tmp_folder}/{i}",) for i in range(90)], "url string")  # all on one host
    for per_host, tasks in ((2, 2), (None, 40)):
        fetched = fetch_http(urls, partitions=40, per_host=per_host).select("url", F.spark_partition_id().alias("task")).collect()
        assert len(fetched) == 90 and len({r.task for r in fetched}) <= tasks
        assert per_host or len({r.task for r in fetched}) > 10
