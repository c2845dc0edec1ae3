"""News-feed jobs: master list, downloads, archive expansion and the full ingestion.

``manifest_lines`` is the raw master file list (``line_no, line``).
``feed_archives`` is the download folder as a binary-file listing (``path,
modificationTime, length, content``); it also serves as the mirror that
answers for published addresses: a url is found when a file there has the
url's file name (several copies: the latest, then the greatest path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.functions.files import body_measures
from quarry.operators import archives as arc
from quarry.operators import manifest as man
from quarry.operators import mentions as men
from quarry.operators.fetch import fetch_http, resolve_from_mirror
from quarry.operators.keyed import KeyedTable, SnapshotTable
from quarry.schemas import MENTION_COLUMNS, MENTION_KEY
from quarry.session import scratch_path
from quarry.sources.tables import read_table, stored


def manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw master file list table."""
    return read_table(spark, folder, "manifest_lines")


def mirror(spark: SparkSession, folder: str) -> DataFrame:
    """The download folder listing, also used as the mirror of published files."""
    return read_table(spark, folder, "feed_archives")


def selected(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed master-list rows that name a mention archive."""
    return man.select_archives(man.parse_manifest(manifest_lines(spark, folder)))


def _requests(sel: DataFrame) -> DataFrame:
    return sel.select(F.col("csv_url").alias("url"), "file_name")


def manifest_parse(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Parsed master list; lines with too many fields are written to ``quarantine``."""
    quarantine = quarantine or scratch_path(spark, "manifest_rejects")
    lines = manifest_lines(spark, folder)
    man.manifest_rejects(lines).write.mode("overwrite").parquet(quarantine)
    return man.parse_manifest(lines)


def manifest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Master-list lines with more than three fields, with their field count."""
    return man.manifest_rejects(manifest_lines(spark, folder))


def write_manifest_snapshot(spark: SparkSession, folder: str, sink: str) -> DataFrame:
    """Store the parsed list as Parquet at ``sink`` (replacing it) and read it back."""
    lines = manifest_lines(spark, folder)
    man.parse_manifest(lines).write.mode("overwrite").parquet(sink)
    man.manifest_rejects(lines).write.mode("overwrite").parquet(f"{sink}-rejects")
    return spark.read.parquet(sink)


def manifest_snapshot(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """The parsed master list as stored in its Parquet snapshot."""
    return write_manifest_snapshot(spark, folder, sink or scratch_path(spark, "manifest_snapshot"))


def refresh_manifest(spark: SparkSession, address: str, root: str, timeout: float = 60.0) -> Row:
    """Fetch the master list from ``address`` and make it the current snapshot of the table at ``root``.

    Returns ``url, status, available, error`` of the fetch.  Readers of the table
    (:class:`quarry.operators.keyed.SnapshotTable`) see the earlier snapshot until the new one is
    complete, so a failed fetch or write leaves it as it was.  Lines with too many fields go
    to ``<root>/rejects-<version>``.
    """
    request = spark.createDataFrame([(address,)], "url string")
    fetched = stored(fetch_http(request, partitions=1, timeout=timeout), "fetched-list")
    answer = fetched.drop("content").first()
    if answer["available"]:
        table = SnapshotTable(spark, root)
        lines = man.manifest_lines_from_bodies(fetched)
        version = 0 if table.version() is None else table.version() + 1
        man.manifest_rejects(lines).write.mode("overwrite").parquet(f"{table.root}/rejects-{version:012d}")
        table.commit(man.parse_manifest(lines))
    return answer


def manifest_select(spark: SparkSession, folder: str) -> DataFrame:
    """Mention archives picked from the master list by exact file-name suffix."""
    return selected(spark, folder).select("line_no", "csv_url", "file_name")


def feed_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct selected url: status, availability and error, without reading bodies."""
    found = resolve_from_mirror(_requests(selected(spark, folder)), mirror(spark, folder), body=())
    return found.select("url", "status", "available", "error")


def measured_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct selected url answered from the mirror, with length and md5 of its body."""
    return resolve_from_mirror(_requests(selected(spark, folder)), mirror(spark, folder), body=body_measures())


def url_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct selected url: status, body length and md5 (null unless 200), error."""
    return measured_bodies(spark, folder).select("url", "file_name", "status", "length", "md5", "error")


def archive_checksum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected line: does the fetched body match the declared size and md5?"""
    return man.checksum_check(selected(spark, folder), measured_bodies(spark, folder))


def download_archives(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Manifest snapshot -> selected urls -> fetched once each -> stored payloads.

    Writes ``manifest/`` and ``payloads/`` under ``root`` (payloads keep the
    body as binary, failed fetches as status rows) and returns the stored
    payloads read back.
    """
    snapshot = write_manifest_snapshot(spark, folder, f"{root}/manifest")
    sel = man.select_archives(snapshot)
    got = resolve_from_mirror(_requests(sel), mirror(spark, folder))
    got.select("file_name", "url", "status", "content", "error").write.mode("overwrite").parquet(f"{root}/payloads")
    return spark.read.parquet(f"{root}/payloads")


def archive_download(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored payload table: file name, url, status, length and md5 of each body."""
    payloads = download_archives(spark, folder, root or scratch_path(spark, "archive_download"))
    return payloads.select("file_name", "url", "status", *body_measures())


def archive_list(spark: SparkSession, folder: str) -> DataFrame:
    """Zip archives lying directly in the day folders of the download area."""
    return arc.listed_archives(mirror(spark, folder)).select("path", "file_name", "length")


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member files of every listed archive, with size and md5; bad archives as error rows."""
    members = arc.expand(arc.listed_archives(mirror(spark, folder)), with_content=False)
    return members.select("archive", "member", "size", "md5", "error")


def archive_member_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of the members of every readable listed archive."""
    return arc.expand_lines(arc.listed_archives(mirror(spark, folder)))


def archive_expansion(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Expand every listed archive and store members with their bytes; return the stored table."""
    sink = sink or scratch_path(spark, "archive_expansion")
    members = arc.expand(arc.listed_archives(mirror(spark, folder)), with_content=True)
    members.write.mode("overwrite").parquet(sink)
    return spark.read.parquet(sink).select("archive", "member", "size", "md5", "error")


def mentions_end_to_end(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Master list to keyed mention table, every step stored.

    Steps, each written under ``root``: manifest snapshot and its rejects;
    payloads fetched once per selected url; members of each readable payload
    keyed by (url, member name); parsed and rejected mention lines; the keyed table
    seeded from ``mention_index`` with one batch per url, applied in the order
    of the url's first line in the master list.
    """
    root = root or scratch_path(spark, "mentions_end_to_end")
    payloads = download_archives(spark, folder, root)
    readable = payloads.where(F.col("status") == 200).select(F.col("url").alias("archive"), "content")
    arc.expand(readable, archive="archive", with_content=True).write.mode("overwrite").parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members").where(F.col("member").endswith(".CSV"))
    lines = arc.member_lines(members).withColumnRenamed("archive", "url")
    men.parse_mention_lines(lines, keep=("url", "member", "line_no")).write.mode("overwrite").parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    parsed.where(F.col("reason").isNotNull()).select("url", "member", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{root}/rejects")
    first_line = (
        man.select_archives(spark.read.parquet(f"{root}/manifest"))
        .groupBy(F.col("csv_url").alias("url"))
        .agg(F.min("line_no").alias("first_line_no"))
    )
    valid = parsed.where(F.col("reason").isNull()).join(stored(first_line, "first-lines"), "url")
    table = KeyedTable(spark, f"{root}/table", [MENTION_KEY])
    table.initialize(read_table(spark, folder, "mention_index").select(*MENTION_COLUMNS))
    fetched = payloads.where(F.col("status") == 200).select(F.col("url").alias("batch"))
    men.upsert_batches(table, valid, "url", F.col("first_line_no"), batch_ids=fetched)
    return table.read()
