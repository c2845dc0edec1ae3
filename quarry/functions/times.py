"""Time expressions.  All of them are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import as_column

MICROS_PER_SECOND = 1_000_000

# ISO-8601 date-time text carrying an explicit offset, e.g. 2026-12-05T18:05:07.857Z,
# 2026-12-05T18:05+0100 or 2026-12-05T18:05:07.123456789+01.  Groups: date and minute,
# seconds, up to six fraction digits, offset sign with hours (or Z), offset minutes.
ISO_WITH_OFFSET = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?:(:\d{2})(?:[.,](\d{1,6})\d*)?)?(Z|[+-]\d{2})(?::?(\d{2}))?\z"


def compact_datetime(value: str | Column) -> Column:
    """A ``yyyyMMddHHmmss`` number (or digit string) read as a UTC instant.

    Anything that is not exactly 14 digits forming a valid date-time is null.
    """
    v = as_column(value).cast("string")
    ok = v.rlike(r"^[0-9]{12}[0-5][0-9]\z")
    n = v.cast("bigint")
    return F.when(
        ok,
        F.try_make_timestamp(
            (n / 10**10).cast("int"),
            ((n / 10**8) % 100).cast("int"),
            ((n / 10**6) % 100).cast("int"),
            ((n / 10**4) % 100).cast("int"),
            ((n / 10**2) % 100).cast("int"),
            (n % 100).cast("int"),
            F.lit("UTC"),
        ),
    )


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(ts)) / (86400 * MICROS_PER_SECOND)).cast("int"))


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the fixed bucket of ``seconds`` (aligned to the epoch) holding ``ts``."""
    us = F.unix_micros(as_column(ts))
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(us / width) * width)


def floor_seconds_between(later: str | Column, earlier: str | Column, unit_seconds: int = 1) -> Column:
    """floor((later - earlier) / unit) as a whole number; may be negative."""
    diff = F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))
    return F.floor(diff / (unit_seconds * MICROS_PER_SECOND)).cast("bigint")


def iso_instant(text: str | Column) -> Column:
    """ISO-8601 text with an offset as an instant; other text is null.

    Seconds may be missing; fractions beyond microseconds are cut off.
    """
    t = as_column(text)

    def part(group: int, default: str) -> Column:
        found = F.regexp_extract(t, ISO_WITH_OFFSET, group)
        return F.when(found == "", default).otherwise(found)

    hours = part(4, "Z")
    offset = F.when(hours == "Z", "+00:00").otherwise(F.concat(hours, F.lit(":"), part(5, "00")))
    whole = F.concat(part(1, ""), part(2, ":00"), F.lit("."), part(3, "0"), offset)
    return F.when(t.rlike(ISO_WITH_OFFSET), whole.try_cast("timestamp"))


def epoch_seconds_instant(seconds: str | Column) -> Column:
    """Whole epoch seconds as an instant; out-of-range values are null."""
    s = as_column(seconds)
    return F.when(s.between(-62135596800, 253402300799), F.timestamp_seconds(s))
