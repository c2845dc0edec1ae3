"""The feed's master file list: parsing, quarantine, selection and checksum checks.

Each list line is normally ``size md5 url`` separated by single spaces.  The
parse keeps every field as a string (no inference) and sets aside lines with
more than three fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.files import base_name, text_lines_of

MANIFEST_FIELDS = ("id", "number", "url")
MENTIONS_ARCHIVE_SUFFIX = "mentions.CSV.zip"


def _fields(line: str = "line") -> Column:
    return F.split(F.col(line), " ", -1)


def manifest_lines_from_bodies(fetched: DataFrame) -> DataFrame:
    """``line_no, line`` of master lists fetched as bodies (``content`` of a 200 answer).

    For a list published at an address: fetch it with
    :func:`quarry.operators.fetch.fetch_http`, then parse these lines.
    """
    ok = fetched.where(F.col("status") == 200)
    exploded = ok.select(F.posexplode(text_lines_of("content")).alias("_pos", "line"))
    return exploded.select((F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def parse_manifest(lines: DataFrame) -> DataFrame:
    """``line_no, id, number, url`` for every non-empty line with at most three fields.

    Adjacent spaces give an empty field, empty fields are null and missing
    trailing fields are null.  A repeated line gives one row per occurrence.
    """
    fields = _fields()
    ok = (F.col("line") != "") & (F.size(fields) <= len(MANIFEST_FIELDS))
    cols = []
    for i, name in enumerate(MANIFEST_FIELDS):
        raw = F.try_element_at(fields, F.lit(i + 1))
        cols.append(F.when(raw != "", raw).alias(name))
    return lines.where(ok).select("line_no", *cols)


def manifest_rejects(lines: DataFrame) -> DataFrame:
    """``line_no, line, field_count`` of the lines with more than three fields."""
    n = F.size(_fields())
    return lines.where((F.col("line") != "") & (n > len(MANIFEST_FIELDS))).select(
        "line_no", "line", n.cast("int").alias("field_count")
    )


def select_archives(parsed: DataFrame, suffix: str = MENTIONS_ARCHIVE_SUFFIX) -> DataFrame:
    """Rows whose url's last segment (query string included) ends with ``suffix``.

    Output ``line_no, id, number, csv_url, file_name``; the match is
    case-sensitive.
    """
    name = base_name("url")
    return parsed.where(F.col("url").isNotNull() & name.endswith(suffix)).select(
        "line_no", "id", "number", F.col("url").alias("csv_url"), name.alias("file_name")
    )


def checksum_check(selected: DataFrame, fetched: DataFrame) -> DataFrame:
    """Compare each selected line's declared size and md5 with the fetched body.

    ``fetched`` holds ``url, status, length, md5``.  ``size_ok``: the id read as a
    decimal integer (leading zeros allowed) equals the body length;
    ``md5_ok``: the number equals the body's md5, ignoring case.  Both are null
    unless the fetch answered 200.
    """
    joined = selected.join(
        fetched.select(F.col("url").alias("csv_url"), "status", "length", "md5"), "csv_url", "left"
    )
    declared = F.when(F.col("id").rlike("^[0-9]+$"), F.col("id").cast("decimal(38,0)"))
    ok = F.col("status") == 200
    size_ok = F.coalesce(declared == F.col("length").cast("decimal(38,0)"), F.lit(False))
    md5_ok = F.coalesce(F.lower(F.col("number")) == F.col("md5"), F.lit(False))
    return joined.select(
        "line_no",
        "file_name",
        "status",
        F.when(ok, size_ok).alias("size_ok"),
        F.when(ok, md5_ok).alias("md5_ok"),
    )
