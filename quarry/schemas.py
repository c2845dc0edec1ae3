"""Declared schemas of the inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Positional names and types of the 16 tab-separated mention fields.
MENTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("GLOBALEVENTID", T.LongType()),
    ("EventTimeDate", T.LongType()),
    ("MentionTimeDate", T.LongType()),
    ("MentionType", T.IntegerType()),
    ("MentionSourceName", T.StringType()),
    ("MentionIdentifier", T.StringType()),
    ("SentenceID", T.IntegerType()),
    ("Actor1CharOffset", T.IntegerType()),
    ("Actor2CharOffset", T.IntegerType()),
    ("ActionCharOffset", T.IntegerType()),
    ("InRawText", T.IntegerType()),
    ("Confidence", T.IntegerType()),
    ("MentionDocLen", T.IntegerType()),
    ("MentionDocTone", T.DoubleType()),
    ("MentionDocTranslationInfo", T.StringType()),
    ("Extras", T.StringType()),
]
MENTION_COLUMNS: list[str] = [name for name, _ in MENTION_FIELDS]
MENTION_KEY = "GLOBALEVENTID"
MENTION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MENTION_FIELDS])

# Lines of landed mention files, one row per line.
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# A message log as a stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# Lines of text files.
CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
