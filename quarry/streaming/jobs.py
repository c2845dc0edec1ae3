"""Streaming jobs.

Every job takes a streaming DataFrame, a checkpoint folder and a sink, and
returns the started ``StreamingQuery``.  ``trigger`` is either
``"available-now"`` (process what has arrived, then stop) or a processing-time
interval such as ``"5 minutes"``.  Sinks that must hold a whole table after
each trigger are versioned snapshots (:mod:`quarry.operators.keyed`) whose
log records the micro-batch id, so a micro-batch that runs again after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.operators import mention_stats
from quarry.operators import mentions as men
from quarry.operators import orders as ords
from quarry.operators import text as txt
from quarry.operators.keyed import KeyedTable, SnapshotTable
from quarry.operators.parted import PartedTable

AVAILABLE_NOW = "available-now"
#: Snapshots that a running job keeps of its table; older ones of the same run are removed.
KEEP_VERSIONS = 10


def triggered(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``writer`` with the given trigger."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _epoch_done(table: SnapshotTable, epoch_id: int) -> bool:
    applied = table.applied_batches().where(F.col("batch") == F.lit(f"epoch-{epoch_id}"))
    return not applied.isEmpty()


def epoch_batch(df: DataFrame, epoch_id: int) -> DataFrame:
    """The id under which a table logs a micro-batch (column ``batch``)."""
    return df.sparkSession.range(1).select(F.lit(f"epoch-{epoch_id}").alias("batch"))


def publish_complete(
    stream: DataFrame, sink: str, checkpoint: str, trigger: str = AVAILABLE_NOW, keep_versions: int | None = KEEP_VERSIONS
) -> StreamingQuery:
    """Run an aggregation in complete mode; each trigger's full result becomes a snapshot of ``sink``."""
    table = SnapshotTable(stream.sparkSession, sink, keep_versions)

    def publish(df: DataFrame, epoch_id: int) -> None:
        if table.version() is not None and _epoch_done(table, epoch_id):
            return
        table.commit(df, epoch_batch(df, epoch_id))

    writer = stream.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def publish_updates(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    keys: list[str],
    seed: DataFrame,
    trigger: str = AVAILABLE_NOW,
    keep_versions: int | None = KEEP_VERSIONS,
) -> StreamingQuery:
    """Run an aggregation in update mode; changed rows replace stored rows by ``keys``."""
    table = KeyedTable(stream.sparkSession, sink, keys, null_keys=True, keep_versions=keep_versions)
    table.initialize(seed)

    def merge(df: DataFrame, epoch_id: int) -> None:
        if _epoch_done(table, epoch_id):
            return
        table.replace_rows(df, epoch_batch(df, epoch_id))

    writer = stream.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def append_files(stream: DataFrame, sink: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append each micro-batch to Parquet files; the sink's own log makes it exactly-once."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, trigger).start()


def word_count_stream(lines: DataFrame, sink: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Recurring word count: each trigger publishes the updated full counts."""
    return publish_complete(txt.word_counts(lines), sink, checkpoint, trigger)


def order_windows(messages: DataFrame, watermark: str = "1 second", size: str = "10 seconds", slide: str = "3 seconds") -> DataFrame:
    """Windowed quantity per title of a message stream, with the event-time watermark declared."""
    items = ords.decode_items(messages).withWatermark("timestamp", watermark)
    return ords.windowed_quantities(items, size, slide)


def order_windows_stream(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    mode: str = "complete",
    trigger: str = AVAILABLE_NOW,
    watermark: str = "1 second",
) -> StreamingQuery:
    """The streaming order job in ``complete``, ``update`` or ``append`` mode.

    ``complete`` re-emits every window each trigger, sorted by window start,
    and counts late items; ``update`` emits changed windows and ``append``
    emits a window once the watermark closes it; both drop items later than
    the watermark and let Spark evict closed windows from state.  ``sink``
    ``"console"`` prints each trigger's output untruncated instead of storing it.
    """
    windows = order_windows(messages, watermark)
    if sink == "console":
        ordered = windows.orderBy("window_start", "Title") if mode == "complete" else windows
        writer = (
            ordered.writeStream.outputMode(mode)
            .format("console")
            .option("truncate", "false")
            .option("checkpointLocation", checkpoint)
        )
        return triggered(writer, trigger).start()
    if mode == "complete":
        return publish_complete(windows.orderBy("window_start", "Title"), sink, checkpoint, trigger)
    if mode == "update":
        seed = messages.sparkSession.createDataFrame([], "window_start timestamp, window_end timestamp, Title string, count bigint")
        return publish_updates(windows, sink, checkpoint, ["window_start", "Title"], seed, trigger)
    if mode == "append":
        return append_files(windows, sink, checkpoint, trigger)
    raise ValueError(f"unknown output mode {mode!r}")


def order_items_stream(messages: DataFrame, sink: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Decode the message stream into an append-only item table."""
    items = ords.decode_items(messages).select("msg_offset", "item_no", "order_id", "Title", "Quantity", "timestamp")
    return append_files(items, sink, checkpoint, trigger)


def _new_first_landings(table: SnapshotTable | PartedTable, batch: DataFrame) -> DataFrame:
    """Lines of files never applied before, at their first landing in this batch."""
    lines = table.unapplied(batch, "file_name").where(men.is_csv_file())
    return lines.join(men.replay_landings(lines), ["file_name", "landed_at"], "left_anti")


def mentions_incremental(
    lines: DataFrame, table_root: str, checkpoint: str, seed: DataFrame, quarantine: str, trigger: str = "5 minutes"
) -> StreamingQuery:
    """Ingest newly landed mention files into the keyed table, each file once.

    ``lines`` has ``file_name, landed_at, line`` and maybe ``line_no``.  Per micro-batch: files
    already applied (replays) are skipped, rejected lines go to ``quarantine/epoch=<id>``, and
    the valid rows of each new file replace stored rows by event id, files applied in landing
    order even when an earlier one comes in a later micro-batch.  Only the parts of the table
    that hold the new events are rewritten, before the micro-batch completes.
    """
    table = PartedTable(lines.sparkSession, table_root, men.MENTION_KEY, men.LANDING_ORDER_TYPE)
    table.initialize(seed)
    place = [c for c in lines.columns if c != "line"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        parsed = men.parse_mention_lines(_new_first_landings(table, batch), place).persist()
        try:
            if parsed.isEmpty():  # a batch run again after its commit must not empty its quarantine
                return
            rejected = parsed.where(F.col("reason").isNotNull()).drop("landed_at", *men.MENTION_COLUMNS)
            rejected.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch_id}")
            files = parsed.select(F.col("file_name").alias("batch")).distinct()
            valid = parsed.where(F.col("reason").isNull())
            men.upsert_batches(table, valid, "file_name", men.landing_order(), batch_ids=files, already_filtered=True)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def order_store(messages: DataFrame, table_root: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Keep one row per order id: the content of its first message, and how many messages it had.

    Spark's aggregation state remembers each order, so a repeated message only adds to
    ``messages``, whichever micro-batch it comes in.  After each trigger the changed orders
    replace their rows in the table, of which only the parts that hold them are rewritten.
    """
    spark = messages.sparkSession
    orders = ords.first_messages(messages)
    table = PartedTable(spark, table_root, "order_id")
    table.initialize(spark.createDataFrame([], orders.schema))

    def merge(changed: DataFrame, epoch_id: int) -> None:
        epoch = epoch_batch(changed, epoch_id)
        if not table.unapplied(epoch, "batch").isEmpty():
            table.replace_rows(changed, epoch)

    writer = orders.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def mention_volume_stream(
    lines: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    keep_versions: int | None = KEEP_VERSIONS,
) -> StreamingQuery:
    """Mentions per 15-minute bucket, added up as files land; replays and late files handled.

    The bucket table is a keyed snapshot whose log holds the applied file
    names: a replayed file is skipped and a late file still adds to its own
    bucket.
    """
    spark = lines.sparkSession
    table = KeyedTable(spark, table_root, ["bucket_start"], keep_versions=keep_versions)
    table.initialize(spark.createDataFrame([], "bucket_start timestamp, mentions bigint"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        fresh = _new_first_landings(table, batch).persist()
        try:
            files = fresh.select(F.col("file_name").alias("batch")).distinct()
            if files.isEmpty():
                return
            parsed = men.parse_mention_lines(fresh).where(F.col("reason").isNull())
            increments = mention_stats.volume_by_bucket(parsed, detail=False)
            table.add_values(increments, ["mentions"], files)
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()
