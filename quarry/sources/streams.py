"""Streaming sources: message logs, landed mention lines and arriving text lines.

File sources take new files in modification-time order; the checkpoint
remembers which files were processed, so a restart neither skips nor rereads
one.  ``max_files_per_trigger`` bounds the size of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import CORPUS_LINES_SCHEMA, LANDED_LINES_SCHEMA, MESSAGE_SCHEMA


#: Spark skips files that are this much older than the newest one; by default none is.
MAX_FILE_AGE = "36500d"


def _file_stream(spark: SparkSession, schema, max_files_per_trigger: int | None, max_file_age: str = MAX_FILE_AGE):
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def broker_options(servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic}


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of messages with a binary ``value`` column.

    With ``kafka`` options (for example ``{"kafka.bootstrap.servers": ...,
    "subscribe": "order_event"}``) it reads the broker through Spark's Kafka
    source, which needs the connector on the classpath.  With ``path`` it
    reads a folder of Parquet message-log files with the same columns as the
    broker delivers.
    """
    if kafka:
        reader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("partition").alias("topic_partition"),
            F.col("key").alias("msg_key"),
            "value",
            F.col("timestamp").alias("msg_time"),
        )
    if path is None:
        raise ValueError("give a folder path or kafka options")
    return _file_stream(spark, MESSAGE_SCHEMA, max_files_per_trigger).parquet(path)


def landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed mention lines (``file_name, landed_at, line_no, line``) from Parquet files."""
    return _file_stream(spark, LANDED_LINES_SCHEMA, max_files_per_trigger).parquet(path)


def landed_text_stream(
    spark: SparkSession, path: str, glob: str = "*.CSV", max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """A stream of the lines of landed text files: ``file_name, landed_at, line``.

    ``landed_at`` is the file's modification time, and only ``\\n`` ends a line.  Spark splits
    large files over several tasks, so no file has to fit in memory.  ``path`` may be a pattern
    of folders; file names are matched case-sensitively by ``glob``.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", glob)
    reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def corpus_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of text lines (``source_id, file_name, line_no, line``) from Parquet files."""
    return _file_stream(spark, CORPUS_LINES_SCHEMA, max_files_per_trigger).parquet(path)


def manifest_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of master-list lines (``line_no, line``) from Parquet files, each with later lines than the one before."""
    return _file_stream(spark, "line_no BIGINT, line STRING", max_files_per_trigger).parquet(path)
