"""Column expressions for lines, tokens and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by the space character only; tabs stay inside tokens.
TOKEN_SEPARATOR = " "

# The word of one token: its first run of ASCII letters and digits whose
# neighbours are neither Unicode letters, decimal digits nor underscore.
WORD_OF_TOKEN = r"(?:^|[^\p{L}\p{Nd}_])([a-zA-Z0-9]+)(?:$|[^\p{L}\p{Nd}_])"

# The same rule applied to a whole line at once: each match starts at a token
# start, skips as little of the token as possible and captures that token's
# first qualifying run, so a line yields at most one word per token, in order.
FIRST_WORD_OF_EACH_TOKEN = (
    r"(?:^|(?<= ))[^ ]*?(?<![\p{L}\p{Nd}_])([A-Za-z0-9]+)(?![\p{L}\p{Nd}_])"
)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF line endings."""
    c = as_column(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def raw_tokens(line: str | Column) -> Column:
    """Split on single spaces; n spaces give n + 1 tokens, empty ones included."""
    return F.split(as_column(line), TOKEN_SEPARATOR, -1)


def token_word(token: str | Column) -> Column:
    """The cleaned word of one token, or the empty string when it has none."""
    return F.regexp_extract(as_column(token), WORD_OF_TOKEN, 1)


def line_words(line: str | Column) -> Column:
    """Array of the cleaned words of a line, one per token that has a word."""
    return F.regexp_extract_all(as_column(line), F.lit(FIRST_WORD_OF_EACH_TOKEN), 1)


def initial_bucket(word: str | Column, alphabet: str = "unicode") -> Column:
    """Bucket of a word by its first character.

    ``unicode``: the full upper-case mapping of the first character when it is
    a Unicode letter (so ``ß`` gives ``SS`` and ``ﬁ`` gives ``FI``), else
    ``other``.  ``ascii``: the upper-cased first character when it is a-z or
    A-Z, else ``other``.
    """
    first = F.substring(as_column(word), 1, 1)
    if alphabet == "ascii":
        return F.when(first.rlike("^[A-Za-z]$"), F.upper(first)).otherwise(F.lit("other"))
    if alphabet != "unicode":
        raise ValueError(f"unknown alphabet {alphabet!r}")
    return F.when(first.rlike(r"^\p{L}"), F.upper(first)).otherwise(F.lit("other"))


def quoted_pair(token: str | Column, count: str | Column) -> Column:
    """``('token', n)`` with backslash and single quote escaped in the token."""
    escaped = F.replace(
        F.replace(as_column(token), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")
    )
    return F.concat(F.lit("('"), escaped, F.lit("', "), as_column(count).cast("string"), F.lit(")"))


def unquote_pair_token(text: str | Column) -> Column:
    """Inverse of :func:`quoted_pair` for the token part."""
    body = F.regexp_extract(as_column(text), r"(?s)^\('(.*)', -?[0-9]+\)$", 1)
    # Undo the escapes left to right: \\ -> \ and \' -> '.
    return F.regexp_replace(body, r"(?s)\\(.)", "$1")


def unquote_pair_count(text: str | Column) -> Column:
    return F.regexp_extract(as_column(text), r", (-?[0-9]+)\)$", 1).cast("bigint")
