"""Order decoding, corrupt flags and event-time windows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quarry.operators import orders as ops
from quarry.plans import orders as plans

UTC = dt.timezone.utc


def messages(spark, values):
    rows = [(i, "order_event", 0, None, None if v is None else v.encode("utf-8"), dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, topic string, topic_partition int, msg_key binary, value binary, msg_time timestamp")


def order(ts, items, order_id="o1", **extra) -> str:
    body = {"timestamp": ts, "payload": {"orderId": order_id, "items": items}}
    body.update(extra)
    return json.dumps(body)


# Made-up order messages covering the decoding rules.
CASES = [
    order("2024-01-01T00:00:01Z", [{"title": "A", "quantity": 2}]),
    "not json",
    order("2024-01-01T00:00:01Z", []),
    json.dumps({"timestamp": "2024-01-01T00:00:01Z", "payload": {"orderId": "o2"}}),
    order("soon", [{"title": "B", "quantity": 1}]),
    order(1704067201, [{"title": "C", "quantity": 3}]),
    order("2024-01-01T01:00:01+01:00", [{"title": "D", "quantity": "2"}, {"title": None, "quantity": 4}]),
    order("2024-01-01T00:00:01Z", [{"title": 5, "quantity": 2.5}], order_id=12),
    order("2024-01-01T00:00:01Z", "x"),
    None,
    order("2024-01-01T00:00:02Z", [{"title": "E", "quantity": 1}], channel="web"),
    order("2024-01-01T00:00:02", [{"title": "F", "quantity": 1}]),
]


def test_decode_items(spark):
    got = sorted(tuple(r) for r in ops.decode_items(messages(spark, CASES)).collect())
    t1 = dt.datetime(2024, 1, 1, 0, 0, 1)
    assert got == [
        (0, 1, "o1", "A", 2, t1),
        (4, 1, "o1", "B", 1, None),
        (5, 1, "o1", "C", 3, t1),
        (6, 1, "o1", "D", None, t1),
        (6, 2, "o1", None, 4, t1),
        (7, 1, None, None, None, t1),
        (10, 1, "o1", "E", 1, dt.datetime(2024, 1, 1, 0, 0, 2)),
        (11, 1, "o1", "F", 1, None),
    ]


def test_corrupt_messages(spark):
    got = sorted(r.msg_offset for r in ops.corrupt_messages(messages(spark, CASES)).collect())
    assert got == [1, 4, 6, 7, 8, 9, 11]


def test_sliding_windows_hold_each_item_three_or_four_times(spark):
    values = [order(f"2024-01-01T00:00:{s:02d}.{ms:03d}Z", [{"title": "T", "quantity": 1}]) for s in range(20) for ms in (0, 500)]
    windows = ops.windowed_quantities(ops.decode_items(messages(spark, values)))
    per_item = {}
    for r in windows.collect():
        assert r.window_end - r.window_start == dt.timedelta(seconds=10)
        assert r.window_start.timestamp() % 3 == 0
    items = ops.decode_items(messages(spark, values))
    exploded = items.select("timestamp", F.window("timestamp", "10 seconds", "3 seconds").alias("w"))
    for r in exploded.collect():
        per_item.setdefault(r.timestamp, 0)
        per_item[r.timestamp] += 1
    for ts, n in per_item.items():
        assert n == (4 if ts.timestamp() % 3 < 1 else 3)


def test_window_sums_and_null_groups(spark):
    values = [
        order("2024-01-01T00:00:01Z", [{"title": "A", "quantity": 2}, {"title": None, "quantity": 1}]),
        order("2024-01-01T00:00:02Z", [{"title": "A", "quantity": None}]),
        order("2024-01-01T00:00:02Z", [{"title": "N", "quantity": None}]),
        order("2024-01-01T00:00:01Z", [{"title": "A", "quantity": 2}]),
    ]
    got = {(r.window_start.timestamp(), r.Title): r["count"] for r in ops.windowed_quantities(ops.decode_items(messages(spark, values))).collect()}
    base = dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp()
    assert got[(base - 6, "A")] == 4 and got[(base, "A")] == 4 and (base - 9, "A") not in got
    assert got[(base, None)] == 1
    assert got[(base, "N")] is None
    tumbling = ops.windowed_quantities(ops.decode_items(messages(spark, values)), "10 seconds", None)
    assert {r.window_start.timestamp() for r in tumbling.collect()} == {base}


def test_order_items_against_python_json(spark, odd):
    """Decode every message with the json module and compare item by item."""
    expected = set()
    import re

    iso = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
    for r in spark.read.parquet(f"{odd}/order_messages.parquet").collect():
        try:
            o = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        t = o.get("timestamp")
        if isinstance(t, str) and iso.fullmatch(t):
            ts = dt.datetime.fromisoformat(t.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)
        elif isinstance(t, int) and not isinstance(t, bool):
            ts = dt.datetime.fromtimestamp(t, UTC).replace(tzinfo=None)
        else:
            ts = None
        p = o.get("payload") if isinstance(o.get("payload"), dict) else {}
        oid = p.get("orderId") if isinstance(p.get("orderId"), str) else None
        items = p.get("items") if isinstance(p.get("items"), list) else []
        for i, it in enumerate(items):
            it = it if isinstance(it, dict) else {}
            title = it.get("title") if isinstance(it.get("title"), str) else None
            q = it.get("quantity")
            q = q if isinstance(q, int) and not isinstance(q, bool) and -(2**31) <= q < 2**31 else None
            expected.add((r.msg_offset, i + 1, oid, title, q, ts))
    got = {tuple(r) for r in plans.order_items(spark, odd).collect()}
    assert got == expected


def test_title_totals_and_top_titles(spark, odd):
    items = plans.items(spark, odd).collect()
    totals: dict = {}
    for r in items:
        q, n, orders = totals.get(r.Title, (None, 0, set()))
        if r.Quantity is not None:
            q = (q or 0) + r.Quantity
        if r.order_id is not None:
            orders = orders | {r.order_id}
        totals[r.Title] = (q, n + 1, orders)
    got = {r.Title: (r.quantity, r["items"], r.orders) for r in plans.order_title_totals(spark, odd).collect()}
    assert got == {t: (q, n, len(o)) for t, (q, n, o) in totals.items()}
    epoch = dt.datetime(1970, 1, 1)
    sums: dict = {}
    for it in items:
        if it.Title is None or it.Quantity is None or it.timestamp is None:
            continue
        us = int((it.timestamp - epoch) / dt.timedelta(microseconds=1))
        last = us // 3_000_000 * 3_000_000
        for start in range(last, last - 12_000_000, -3_000_000):
            if start <= us < start + 10_000_000:
                key = (epoch + dt.timedelta(microseconds=start), it.Title)
                sums[key] = sums.get(key, 0) + it.Quantity
    per_window: dict = {}
    for (start, title), total in sums.items():
        per_window.setdefault(start, []).append((-total, title.encode(), title, total))
    expected = sorted(
        (start, i + 1, title, total)
        for start, entries in per_window.items()
        for i, (_, _, title, total) in enumerate(sorted(entries)[:3])
    )
    assert sorted(tuple(r) for r in plans.top_titles_per_window(spark, odd).collect()) == expected


def test_arrival_delay(spark):
    rows = [(0, "order_event", 0, None, order("2024-01-01T00:00:01.500Z", []).encode(), dt.datetime(2024, 1, 1, 0, 0, 3)),
            (1, "order_event", 0, None, order(1704067210, []).encode(), dt.datetime(2024, 1, 1, 0, 0, 9, 500000)),
            (2, "order_event", 0, None, b"{", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "msg_offset long, topic string, topic_partition int, msg_key binary, value binary, msg_time timestamp")
    assert sorted(tuple(r) for r in ops.arrival_delays(df).collect()) == [(-1, 1), (1, 1)]


def test_approx_orders_within_bound(spark, sf001):
    exact = {}
    for r in plans.messages(spark, sf001).transform(ops.decode_orders).where("timestamp is not null and order_id is not null").select(
        F.window("timestamp", "10 seconds", "3 seconds").start.alias("w"), "order_id"
    ).collect():
        exact.setdefault(r.w, set()).add(r.order_id)
    got = {r.window_start: r.orders for r in plans.approx_distinct_orders_per_window(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[w] - len(s)) <= max(1, 0.05 * len(s)) for w, s in exact.items())


def test_windows_and_delays_against_plain_python(spark, odd):
    items = plans.items(spark, odd).collect()
    epoch = dt.datetime(1970, 1, 1)
    sliding: dict = {}
    tumbling: dict = {}
    for it in items:
        if it.timestamp is None:
            continue
        us = int((it.timestamp - epoch) / dt.timedelta(microseconds=1))
        last = us // 3_000_000 * 3_000_000
        for start in range(last, last - 12_000_000, -3_000_000):
            if start <= us < start + 10_000_000:
                key = (epoch + dt.timedelta(microseconds=start), it.Title)
                prev = sliding.get(key, "absent")
                sliding[key] = it.Quantity if prev in ("absent", None) else prev + (it.Quantity or 0)
        tkey = (epoch + dt.timedelta(microseconds=us // 10_000_000 * 10_000_000), it.Title)
        prev = tumbling.get(tkey, "absent")
        tumbling[tkey] = it.Quantity if prev in ("absent", None) else prev + (it.Quantity or 0)
    assert {(r.window_start, r.Title): r["count"] for r in plans.order_windows(spark, odd).collect()} == sliding
    assert {(r.window_start, r.Title): r["count"] for r in plans.order_tumbling_windows(spark, odd).collect()} == tumbling
    delays: dict = {}
    for r in plans.messages(spark, odd).transform(lambda m: ops.decode_orders(m, keep=("msg_time",))).collect():
        if r.timestamp is not None:
            d = int((r.msg_time - r.timestamp) / dt.timedelta(microseconds=1)) // 1_000_000
            delays[d] = delays.get(d, 0) + 1
    assert {r.delay_s: r.messages for r in plans.order_arrival_delay(spark, odd).collect()} == delays


def test_text_after_the_object_makes_a_message_invalid(spark):
    from quarry.operators.orders import parse_value

    values = ['{"a":1}', '{"a":1} more', '{"a":1}, {"b":2}', '{"a":1},"w":1', None, ""]
    rows = parse_value(spark.createDataFrame([(v,) for v in values], "value string")).selectExpr("_v is not null").collect()
    assert [r[0] for r in rows] == [True] + [False] * 5
