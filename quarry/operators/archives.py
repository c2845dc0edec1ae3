"""Zip archives held as binary rows: listing rules, expansion and member lines.

Archives are rows of a binary-file listing (``path, modificationTime, length,
content``), as ``spark.read.format("binaryFile")`` produces.  A zip cannot be
split, so parallelism is per archive: each task expands the archives of its
partition inside ``mapInPandas`` and emits one Arrow batch per archive.
Turning member bytes into lines then happens in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.files import base_name, text_lines_of
from quarry.operators import pyexec
from quarry.sources.tables import stored

DAY_FOLDER = r"^feeds/[0-9]{4}/[0-9]{2}/[0-9]{2}/"
MEMBER_SCHEMA = "archive string, member string, size long, md5 string, content binary, error string"


def listed_archives(
    listing: DataFrame, folder_pattern: str = DAY_FOLDER, recursive: bool = False, extension: str = ".zip"
) -> DataFrame:
    """Rows of ``listing`` that a directory listing of the matching folders returns.

    The file must lie directly in a folder matching ``folder_pattern`` (or
    anywhere below it with ``recursive``), its name must end with
    ``extension`` (case-sensitive) and must not start with ``_`` or ``.``,
    which Spark and Hadoop treat as hidden.
    """
    below = r"(.*/)?" if recursive else ""
    name = base_name("path")
    return listing.where(
        F.col("path").rlike(folder_pattern + below + r"[^/]+$")
        & name.endswith(extension)
        & ~name.startswith("_")
        & ~name.startswith(".")
    ).withColumn("file_name", name)


def expand(archives: DataFrame, with_content: bool = False, archive: str = "path") -> DataFrame:
    """One row per member file: ``archive, member, size, md5, content, error``.

    ``content`` is null unless ``with_content``.  Unreadable archives give one
    row with a null member and an error; empty archives give none; directory
    entries are skipped.  Member names are kept as values and never used as
    paths.
    """
    rows = archives.select(F.col(archive).alias("archive"), "content")
    return rows.mapInPandas(pyexec.expand_zips(with_content), MEMBER_SCHEMA)


def expand_lines(
    archives: DataFrame, archive: str = "path", member_suffix: str | None = None, chunk_rows: int = 10_000
) -> DataFrame:
    """``archive, member, line_no, line`` for every line of every readable member.

    Members are streamed inside the expanding task and emitted in batches of
    ``chunk_rows`` lines, so a very large member never has to fit in memory as
    one value.  With ``member_suffix`` only matching members are read.
    """
    rows = archives.select(F.col(archive).alias("archive"), "content")
    return rows.mapInPandas(
        pyexec.expand_zip_lines(chunk_rows, member_suffix), "archive string, member string, line_no long, line string"
    )


def member_lines(members: DataFrame) -> DataFrame:
    """``archive, member, line_no, line`` for every line of stored member bytes.

    For members already stored with their content; bytes are decoded as UTF-8
    and split on ``\\n`` in the JVM; a final ``\\n`` does not start another line.
    """
    readable = members.where(F.col("error").isNull() & F.col("member").isNotNull())
    return readable.select(
        "archive", "member", F.posexplode(text_lines_of("content")).alias("_pos", "line")
    ).select("archive", "member", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def archive_directory(spark: SparkSession, files: str) -> DataFrame:
    """``archive, member, position, size, error`` for all members of the zip files that ``files`` (a glob) matches.

    Only the directories are read, so archives may be of any size.  An archive that cannot be
    opened gives one row with an error.
    """
    paths = spark.read.format("binaryFile").load(files).select(F.col("path").alias("archive"))
    schema = "archive string, member string, position long, size long, error string"
    return stored(paths.mapInPandas(pyexec.zip_directories(), schema), "archive-directory")


def lines_in_parts(directory: DataFrame, task_bytes: int = 64 << 20, chunk_rows: int = 10_000) -> DataFrame:
    """``archive, member, position, line_no, line, error`` for the members in ``directory``.

    The members of one archive are spread over tasks of about ``task_bytes`` of text; each task
    opens the archive and reads only its own.  A damaged member has a row with an error, besides
    the lines read before the damage was seen.
    """
    members = directory.where(F.col("member").isNotNull())
    size = members.agg(F.sum("size")).first()[0] or 0
    spread = members.select("archive", "member", "position").repartition(math.ceil(size / task_bytes) or 1, "archive", "position")
    schema = "archive string, member string, position long, line_no long, line string, error string"
    return spread.mapInPandas(pyexec.zip_lines_of_members(chunk_rows), schema)
