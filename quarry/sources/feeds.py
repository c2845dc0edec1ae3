"""Readers for the news feed: master list text, landed mention files, binary listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import MENTION_COLUMNS
from quarry.sources.text import read_text_lines


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """The master list as ``line_no, line`` (ready for ``operators.manifest.parse_manifest``)."""
    return read_text_lines(spark, path, recursive=False).select("line_no", "line")


def read_landed_files(spark: SparkSession, folder: str, glob: str = "*.CSV") -> DataFrame:
    """Landed mention files as ``file_name, landed_at, line_no, line``.

    ``glob`` is matched case-sensitively against file names, so ``*.CSV``
    skips ``.csv`` files.  ``landed_at`` is the file's modification time.
    Type and validate the lines with ``operators.mentions.parse_mention_lines``.
    """
    lines = read_text_lines(spark, folder, glob=glob, recursive=False, with_time=True)
    return lines.select(
        F.substring_index("file_name", "/", -1).alias("file_name"), "landed_at", F.col("line_no").cast("int"), "line"
    )


def read_mention_files_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated mention files with column types inferred from the data.

    Quoting is off, so a field that starts with ``"`` is read as it is.  The
    16 columns get their positional names; a file set whose first line has a
    different width is padded with nulls or cut to 16 columns.  Inference
    costs an extra pass over the files.
    """
    raw = (
        spark.read.option("sep", "\t")
        .option("header", False)
        .option("quote", "")
        .option("inferSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = [
        F.col(raw.columns[i]).alias(name) if i < len(raw.columns) else F.lit(None).cast("string").alias(name)
        for i, name in enumerate(MENTION_COLUMNS)
    ]
    return raw.select(F.col("_metadata.file_name").alias("file_name"), *cols)


def read_binary_listing(
    spark: SparkSession, folders: str | list[str], glob: str = "*.zip", recursive: bool = False
) -> DataFrame:
    """Files of ``folders`` as ``path, modificationTime, length, content``.

    Spark hides names starting with ``_`` or ``.``; with ``recursive=False``
    only the top level of each folder is listed.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folders)
    )
