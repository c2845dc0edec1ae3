"""Order messages: JSON decoding with exact type checks, items, windows and totals.

A message value is UTF-8 JSON ``{"timestamp": ..., "payload": {"orderId":
..., "items": [{"title": ..., "quantity": ...}]}}``.  Decoding uses Spark's
VARIANT type, so each field's JSON type is known: a field of the wrong type
becomes null while the rest of the message is kept, and the same checks flag
corrupt messages.  Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.times import epoch_seconds_instant, floor_seconds_between, iso_instant
from quarry.operators import sketches
from quarry.operators.text import top_n_per_group
from quarry.sources.tables import stored

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(v: Column) -> Column:
    """JSON type name of a variant (STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID, ...)."""
    return F.schema_of_variant(v)


def _string(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def _integer(v: Column) -> Column:
    return F.when(_kind(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def _present(v: Column) -> Column:
    """The field exists and is not JSON null."""
    return v.isNotNull() & (_kind(v) != "VOID")


def event_time(v: Column) -> Column:
    """``timestamp``: ISO-8601 text with an offset, or integer epoch seconds; else null."""
    ts = _at(v, "$.timestamp")
    return F.coalesce(iso_instant(_string(ts)), epoch_seconds_instant(_integer(ts)))


def parse_value(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_v``: the message value parsed as VARIANT (null for invalid JSON).

    The parser stops at the end of the first value.  Text after it would be accepted, so the
    value must also parse as the only element of an array and as a field of an object.  The
    generator keeps Spark from copying the parsing into every later use of the column.
    """
    text = F.col(value).cast("string")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    parsed = F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))
    return messages.select("*", F.inline(F.array(F.struct(parsed.alias("_v")))))


def decode_items(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One row per ordered item: ``keep``, ``item_no, order_id, Title, Quantity, timestamp``.

    Invalid JSON, or missing, null or non-array ``items``, give no rows.  A
    title that is not a string or a quantity that is not an integer fitting
    INT is null; the other fields are kept.
    """
    parsed = parse_value(messages)
    v = F.col("_v")
    items = F.try_variant_get(v, "$.payload.items", "array<variant>")
    per_message = parsed.select(
        *keep,
        _string(_at(v, "$.payload.orderId")).alias("order_id"),
        event_time(v).alias("timestamp"),
        items.alias("_items"),
    )
    exploded = per_message.select(
        *keep, "order_id", "timestamp", F.posexplode("_items").alias("_pos", "_item")
    )
    item = F.col("_item")
    quantity = _integer(_at(item, "$.quantity"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        "order_id",
        _string(_at(item, "$.title")).alias("Title"),
        F.when(quantity.between(INT_MIN, INT_MAX), quantity.cast("int")).alias("Quantity"),
        "timestamp",
    )


def decode_orders(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One row per message: ``keep``, ``order_id, timestamp`` (items not expanded)."""
    parsed = parse_value(messages)
    v = F.col("_v")
    order = F.struct(_string(_at(v, "$.payload.orderId")).alias("order_id"), event_time(v).alias("timestamp"))
    return parsed.select(*keep, F.inline(F.array(order)))


def first_messages(messages: DataFrame) -> DataFrame:
    """One row per order id: the content of its message with the smallest offset, and its messages.

    ``order_id, msg_offset, timestamp, items, quantity, messages``: ``items`` counts the entries of
    the message's item list (0 if there is none) and ``quantity`` adds up those that are integers
    (null if none is).  Messages without a readable order id give nothing.  Works on batch and
    streaming DataFrames alike; the aggregation reduces an order's messages before the shuffle.
    """
    parsed = parse_value(messages)
    v = F.col("_v")
    content = F.struct(
        _string(_at(v, "$.payload.orderId")).alias("order_id"),
        event_time(v).alias("timestamp"),
        F.try_variant_get(v, "$.payload.items", "array<variant>").alias("_items"),
    )
    orders = parsed.select("msg_offset", F.inline(F.array(content))).where(F.col("order_id").isNotNull())
    quantities = F.transform("_items", lambda item: _integer(_at(item, "$.quantity")))
    quantities = F.filter(quantities, lambda q: q.between(INT_MIN, INT_MAX))
    quantity = F.when(F.size(quantities) > 0, F.aggregate(quantities, F.lit(0).cast("bigint"), lambda total, q: total + q))
    items = F.when(F.col("_items").isNull(), 0).otherwise(F.size("_items")).cast("bigint")
    first = F.min(F.struct("msg_offset", "timestamp", items.alias("items"), quantity.alias("quantity"))).alias("first")
    return orders.groupBy("order_id").agg(first, F.count(F.lit(1)).alias("messages")).select("order_id", "first.*", "messages")


def order_titles(messages: DataFrame) -> DataFrame:
    """``order_id, titles``: the distinct titles of each order, from its message with the smallest offset.

    Orders without a title are left out, as are messages without a readable order id.
    """
    parsed = parse_value(messages)
    v = F.col("_v")
    titles = F.transform(F.try_variant_get(v, "$.payload.items", "array<variant>"), lambda item: _string(_at(item, "$.title")))
    content = F.struct(
        _string(_at(v, "$.payload.orderId")).alias("order_id"),
        F.array_distinct(F.filter(titles, lambda t: t.isNotNull())).alias("titles"),
    )
    orders = parsed.select("msg_offset", F.inline(F.array(content))).where(F.col("order_id").isNotNull())
    first = orders.groupBy("order_id").agg(F.min(F.struct("msg_offset", "titles")).alias("first"))
    return first.select("order_id", F.col("first.titles").alias("titles")).where(F.size("titles") > 0)


def titles_together(orders: DataFrame) -> DataFrame:
    """Pairs of titles that share an order, and how much that exceeds chance (``lift`` above 1).

    ``orders`` comes from :func:`order_titles`.  Pairs are made inside each order, whose size its
    message bounds, and are counted before they are shuffled: no join brings orders together.
    """
    orders = stored(orders.select("titles"), "order-titles")
    title = orders.select("titles", F.explode("titles").alias("title_a"))
    pairs = title.select("title_a", F.explode(F.filter("titles", lambda t: t > F.col("title_a"))).alias("title_b"))
    held = title.groupBy("title_a").agg(F.count(F.lit(1)).alias("orders_a"))
    both = pairs.groupBy("title_a", "title_b").agg(F.count(F.lit(1)).alias("orders")).join(held, "title_a")
    both = both.join(held.toDF("title_b", "orders_b"), "title_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b") / F.lit(orders.count())
    return both.select("title_a", "title_b", "orders", "orders_a", "orders_b", (F.col("orders") / chance).alias("lift"))


def corrupt_flag(v: Column) -> Column:
    """True when a message is not a JSON object or a present field has the wrong type."""
    is_object = _kind(v).startswith("OBJECT")
    ts = _at(v, "$.timestamp")
    ts_kind = _kind(ts)
    bad_ts = _present(ts) & ~(
        (ts_kind == "BIGINT") | ((ts_kind == "STRING") & iso_instant(_string(ts)).isNotNull())
    )
    payload = _at(v, "$.payload")
    bad_payload = _present(payload) & ~_kind(payload).startswith("OBJECT")
    order_id = _at(v, "$.payload.orderId")
    bad_order = _present(order_id) & (_kind(order_id) != "STRING")
    items_v = _at(v, "$.payload.items")
    bad_items = _present(items_v) & ~_kind(items_v).startswith("ARRAY")
    items = F.try_variant_get(v, "$.payload.items", "array<variant>")

    def bad_item(it: Column) -> Column:
        title = _at(it, "$.title")
        qty = _at(it, "$.quantity")
        return (_present(it) & ~_kind(it).startswith("OBJECT")) | (
            _kind(it).startswith("OBJECT")
            & (
                (_present(title) & (_kind(title) != "STRING"))
                | (_present(qty) & (_kind(qty) != "BIGINT"))
            )
        )

    bad_any_item = F.coalesce(F.exists(items, bad_item), F.lit(False))
    return (
        v.isNull()
        | ~is_object
        | F.coalesce(bad_ts | bad_payload | bad_order | bad_items | bad_any_item, F.lit(False))
    )


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """``msg_offset, value`` (as text) of the messages the decoders would partly lose."""
    parsed = parse_value(messages)
    return parsed.where(corrupt_flag(F.col("_v"))).select(
        "msg_offset", F.col("value").cast("string").alias("value")
    )


def windowed_quantities(
    items: DataFrame, size: str = "10 seconds", slide: str | None = "3 seconds"
) -> DataFrame:
    """Sum of ``Quantity`` per event-time window and ``Title`` (named ``count``).

    Windows are ``[start, start + size)`` with starts every ``slide`` from the
    epoch; ``slide=None`` gives tumbling windows.  Items without a timestamp
    fall in no window; a null title is its own group; an all-null sum is null.
    Works on batch and streaming DataFrames alike.
    """
    w = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    agg = items.groupBy(w.alias("window"), F.col("Title")).agg(F.sum("Quantity").alias("count"))
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "Title",
        F.col("count").cast("bigint").alias("count"),
    )


def title_totals(items: DataFrame) -> DataFrame:
    """Per title: total quantity, item rows and distinct orders."""
    return items.groupBy("Title").agg(
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_titles(items: DataFrame, n: int = 3, size: str = "10 seconds", slide: str = "3 seconds") -> DataFrame:
    """The ``n`` titles with the largest quantity in each window; ties by title."""
    rows = items.where(F.col("Title").isNotNull() & F.col("Quantity").isNotNull())
    sums = windowed_quantities(rows, size, slide)
    ranked = top_n_per_group(sums, ["window_start"], n, [F.desc("count"), F.asc("Title")])
    return ranked.select("window_start", "rank", "Title", "count")


def approx_orders_per_window(
    orders: DataFrame, size: str = "10 seconds", slide: str = "3 seconds", lg_k: int = sketches.GROUP_SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct order ids per window over messages with a time and an order id."""
    rows = orders.where(F.col("timestamp").isNotNull() & F.col("order_id").isNotNull())
    agg = rows.groupBy(F.window("timestamp", size, slide).alias("window")).agg(
        sketches.sketch_distinct("order_id", lg_k).alias("orders")
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "orders"
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Messages per whole second between event time and broker arrival (floor)."""
    timed = decode_orders(messages, keep=("msg_time",)).where(F.col("timestamp").isNotNull())
    return timed.groupBy(floor_seconds_between("msg_time", "timestamp").alias("delay_s")).agg(
        F.count(F.lit(1)).alias("messages")
    )
