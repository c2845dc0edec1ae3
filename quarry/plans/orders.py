"""Order jobs over the order message log (table ``order_messages``).

Each row is one message as a stream source delivers it: ``msg_offset, topic,
topic_partition, msg_key, value, msg_time`` with a binary UTF-8 JSON value.
Repeated messages are counted each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import orders as ops
from quarry.sources.tables import read_table


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The order message log table."""
    return read_table(spark, folder, "order_messages")


def items(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order items of the whole log."""
    return ops.decode_items(messages(spark, folder))


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ordered item with title, quantity and event time."""
    return items(spark, folder).select("msg_offset", "item_no", "order_id", "Title", "Quantity", "timestamp")


def order_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per title in 10-second windows sliding every 3 seconds."""
    return ops.windowed_quantities(items(spark, folder))


def order_tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per title in non-overlapping 10-second windows."""
    return ops.windowed_quantities(items(spark, folder), "10 seconds", None)


def order_corrupt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are not JSON objects or carry wrongly typed fields."""
    return ops.corrupt_messages(messages(spark, folder))


def order_title_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity, items and distinct orders per title over the whole log."""
    return ops.title_totals(items(spark, folder))


def top_titles_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling titles in each sliding 10-second window."""
    return ops.top_titles(items(spark, folder))


def approx_distinct_orders_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per sliding 10-second window."""
    return ops.approx_orders_per_window(ops.decode_orders(messages(spark, folder)))


def order_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages arrive each whole second after their event time."""
    return ops.arrival_delays(messages(spark, folder))


def titles_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of titles that are ordered together, with how much that exceeds chance."""
    return ops.titles_together(ops.order_titles(messages(spark, folder)))
