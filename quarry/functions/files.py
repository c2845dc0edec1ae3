"""Column expressions for paths, addresses and file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import as_column


def base_name(path: str | Column) -> Column:
    """Text after the last ``/``; for a URL the query string stays part of it."""
    return F.substring_index(as_column(path), "/", -1)


def body_length(content: str | Column) -> Column:
    """Byte length of a binary body."""
    return F.octet_length(as_column(content)).cast("bigint")


def body_md5(content: str | Column) -> Column:
    """Lower-case hex MD5 of a binary body."""
    return F.md5(as_column(content))


def body_measures(content: str | Column = "content") -> list[Column]:
    """``length`` and ``md5`` of a binary body."""
    return [body_length(content).alias("length"), body_md5(content).alias("md5")]


def text_lines_of(content: str | Column) -> Column:
    """Array of the ``\\n``-separated lines of UTF-8 bytes.

    A final ``\\n`` does not start another line and empty content has no
    lines; ``\\r`` and tabs are kept.
    """
    text = F.decode(as_column(content), "UTF-8")
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
