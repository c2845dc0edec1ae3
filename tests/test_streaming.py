"""Streaming jobs: equality with batch, restarts from checkpoints and late data."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from helpers import rows_of

from quarry.operators import mentions as men
from quarry.operators import orders as ords
from quarry.operators import text as txt
from quarry.operators.keyed import KeyedTable, SnapshotTable
from quarry.operators.parted import PartedTable
from quarry.schemas import MENTION_COLUMNS, MENTION_SCHEMA
from quarry.sources import streams
from quarry.streaming import jobs

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def land(folder: str, index: int, table: pa.Table) -> None:
    """Write one Parquet file whose modification time orders it after the earlier ones."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def message_table(messages: list[tuple[int, str]], first_offset: int) -> pa.Table:
    return pa.table(
        {
            "msg_offset": pa.array(range(first_offset, first_offset + len(messages)), pa.int64()),
            "topic": ["order_event"] * len(messages),
            "topic_partition": pa.array([0] * len(messages), pa.int32()),
            "msg_key": pa.array([None] * len(messages), pa.binary()),
            "value": pa.array([json.dumps(m).encode() for _, m in messages], pa.binary()),
            "msg_time": pa.array([EPOCH + dt.timedelta(seconds=s) for s, _ in messages], pa.timestamp("us", tz="UTC")),
        }
    )


def order_at(seconds: int, quantity: int, title: str = "T") -> tuple[int, dict]:
    ts = (EPOCH + dt.timedelta(seconds=seconds)).isoformat().replace("+00:00", "Z")
    return seconds, {"timestamp": ts, "payload": {"orderId": f"o{seconds}", "items": [{"title": title, "quantity": quantity}]}}


def windows_by_start(df) -> dict[int, int]:
    return {int((r.window_start.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()): r["count"] for r in df.collect()}


def run_late_data(spark, root: str, mode: str) -> dict[int, int]:
    # one title, one message per micro-batch; the last one is late
    sequence = [order_at(0, 2), order_at(60, 1), order_at(120, 1), order_at(1, 5)]
    for i, m in enumerate(sequence):
        land(f"{root}/in", i, message_table([m], i))
    source = streams.message_stream(spark, f"{root}/in", max_files_per_trigger=1)
    query = jobs.order_windows_stream(source, f"{root}/out", f"{root}/cp", mode)
    query.awaitTermination()
    if mode == "append":
        return windows_by_start(spark.read.parquet(f"{root}/out"))
    return windows_by_start(SnapshotTable(spark, f"{root}/out").read())


def test_late_data_in_each_mode(spark, tmp_folder):
    complete = run_late_data(spark, f"{tmp_folder}/complete", "complete")
    update = run_late_data(spark, f"{tmp_folder}/update", "update")
    append = run_late_data(spark, f"{tmp_folder}/append", "append")
    first = {-9: 2, -6: 2, -3: 2, 0: 2}
    middle = {51: 1, 54: 1, 57: 1, 60: 1}
    last = {111: 1, 114: 1, 117: 1, 120: 1}
    assert complete == {**first, -6: 7, -3: 7, 0: 7, **middle, **last}
    assert update == {**first, **middle, **last}
    assert append == {**first, **middle}


def test_order_windows_stream_restart_equals_batch(spark, tmp_folder, odd):
    messages = spark.read.parquet(f"{odd}/order_messages.parquet").orderBy("msg_offset")
    table = pa.Table.from_pandas(messages.toPandas(), preserve_index=False)
    chunks = [table.slice(i, 400) for i in range(0, table.num_rows, 400)]
    root = f"{tmp_folder}/orders"
    for i, chunk in enumerate(chunks[: len(chunks) // 2]):
        land(f"{root}/in", i, chunk)
    for _ in range(2):
        source = streams.message_stream(spark, f"{root}/in", max_files_per_trigger=1)
        jobs.order_windows_stream(source, f"{root}/out", f"{root}/cp", "complete").awaitTermination()
        jobs.order_items_stream(source, f"{root}/items", f"{root}/items-cp").awaitTermination()
        for i, chunk in enumerate(chunks[len(chunks) // 2 :], start=len(chunks) // 2):
            land(f"{root}/in", i, chunk)
    batch_windows = ords.windowed_quantities(ords.decode_items(messages))
    assert rows_of(SnapshotTable(spark, f"{root}/out").read()) == rows_of(batch_windows)
    batch_items = ords.decode_items(messages).select("msg_offset", "item_no", "order_id", "Title", "Quantity", "timestamp")
    assert rows_of(spark.read.parquet(f"{root}/items")) == rows_of(batch_items)


def test_word_count_stream_restart_equals_batch(spark, tmp_folder, odd):
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet")
    table = pa.Table.from_pandas(lines.toPandas(), preserve_index=False)
    root = f"{tmp_folder}/words"
    parts = [table.slice(i, 700) for i in range(0, table.num_rows, 700)]
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        land(f"{root}/in", i, p)
    jobs.word_count_stream(streams.corpus_stream(spark, f"{root}/in", 1), f"{root}/out", f"{root}/cp").awaitTermination()
    for i, p in enumerate(parts[half:], start=half):
        land(f"{root}/in", i, p)
    jobs.word_count_stream(streams.corpus_stream(spark, f"{root}/in", 1), f"{root}/out", f"{root}/cp").awaitTermination()
    assert rows_of(SnapshotTable(spark, f"{root}/out").read()) == rows_of(txt.word_counts(lines))


def test_incremental_mentions_equal_batch_upsert(spark, tmp_folder, odd):
    lines = spark.read.parquet(f"{odd}/mention_lines.parquet")
    pdf = lines.toPandas()
    landings = sorted(pdf.groupby(["landed_at", "file_name"]).groups)
    root = f"{tmp_folder}/mentions"
    for i, key in enumerate(landings):
        part = pdf[(pdf["landed_at"] == key[0]) & (pdf["file_name"] == key[1])]
        tbl = pa.Table.from_pandas(part, preserve_index=False).cast(
            pa.schema([("file_name", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")), ("line_no", pa.int32()), ("line", pa.string())])
        )
        land(f"{root}/in", i, tbl)
    seed = spark.read.parquet(f"{odd}/mention_index.parquet").select(*MENTION_COLUMNS)
    per_trigger = max(1, len(landings) // 3)
    for _ in range(2):  # the second run finds nothing new and changes nothing
        source = streams.landed_lines_stream(spark, f"{root}/in", per_trigger)
        jobs.mentions_incremental(source, f"{root}/table", f"{root}/cp", seed, f"{root}/q", jobs.AVAILABLE_NOW).awaitTermination()
    streamed = PartedTable(spark, f"{root}/table", "GLOBALEVENTID")
    batch = KeyedTable(spark, f"{tmp_folder}/batch", ["GLOBALEVENTID"])
    batch.initialize(seed)
    men.upsert_batches(batch, men.valid_mentions(lines), "file_name", men.landing_order())
    assert rows_of(streamed.read()) == rows_of(batch.read())

    source = streams.landed_lines_stream(spark, f"{root}/in", per_trigger)
    jobs.mention_volume_stream(source, f"{root}/volume", f"{root}/vcp").awaitTermination()
    from quarry.operators import mention_stats

    expected = mention_stats.volume_by_bucket(men.valid_mentions(lines), detail=False)
    assert rows_of(KeyedTable(spark, f"{root}/volume", ["bucket_start"]).read()) == rows_of(expected)


def test_console_sink_runs(spark, tmp_folder):
    land(f"{tmp_folder}/in", 0, message_table([order_at(0, 2), order_at(5, 1)], 0))
    source = streams.message_stream(spark, f"{tmp_folder}/in")
    query = jobs.order_windows_stream(source, "console", f"{tmp_folder}/cp", "complete")
    query.awaitTermination()
    assert query.exception() is None


def landed_table(rows: list[tuple[str, dt.datetime, int, str]]) -> pa.Table:
    return pa.table(
        {
            "file_name": [r[0] for r in rows],
            "landed_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "line_no": pa.array([r[2] for r in rows], pa.int32()),
            "line": [r[3] for r in rows],
        }
    )


def mention_line(key: str, mention_time: str, ident: str) -> str:
    return "\t".join([key, "20261130000000", mention_time, "1", "s.example", ident, "1", "-1", "-1", "1", "1", "1", "1", "0.5", "", ""])


def test_replay_in_a_later_micro_batch_is_ignored(spark, tmp_folder):
    t0 = dt.datetime(2026, 12, 1, 10, 20, tzinfo=dt.timezone.utc)
    name = "20261201100000.f0001.mentions.CSV"
    land(f"{tmp_folder}/in", 0, landed_table([(name, t0, 1, mention_line("7", "20261201100000", "first"))]))
    land(f"{tmp_folder}/in", 1, landed_table([("20261201101500.f0001.mentions.csv", t0, 1, mention_line("8", "20261201101500", "lower"))]))
    # the same file lands again later with different content; it must be ignored
    land(f"{tmp_folder}/in", 2, landed_table([(name, t0 + dt.timedelta(hours=2), 1, mention_line("7", "20261202000000", "replay"))]))
    seed = spark.createDataFrame([], "GLOBALEVENTID bigint, EventTimeDate bigint, MentionTimeDate bigint, MentionType int, "
                                     "MentionSourceName string, MentionIdentifier string, SentenceID int, Actor1CharOffset int, "
                                     "Actor2CharOffset int, ActionCharOffset int, InRawText int, Confidence int, MentionDocLen int, "
                                     "MentionDocTone double, MentionDocTranslationInfo string, Extras string")
    source = streams.landed_lines_stream(spark, f"{tmp_folder}/in", 1)
    jobs.mentions_incremental(source, f"{tmp_folder}/table", f"{tmp_folder}/cp", seed, f"{tmp_folder}/q", jobs.AVAILABLE_NOW).awaitTermination()
    got = [(r.GLOBALEVENTID, r.MentionIdentifier) for r in PartedTable(spark, f"{tmp_folder}/table", "GLOBALEVENTID").read().collect()]
    assert got == [(7, "first")]
    source = streams.landed_lines_stream(spark, f"{tmp_folder}/in", 1)
    jobs.mention_volume_stream(source, f"{tmp_folder}/volume", f"{tmp_folder}/vcp").awaitTermination()
    volume = [(r.bucket_start, r.mentions) for r in KeyedTable(spark, f"{tmp_folder}/volume", ["bucket_start"]).read().collect()]
    assert volume == [(dt.datetime(2026, 12, 1, 10, 0), 1)]


def test_files_of_equal_landing_time_win_by_name_in_any_trigger(spark, tmp_folder):
    landed = dt.datetime(2026, 12, 1, 10, 20, tzinfo=dt.timezone.utc)
    for i, name in enumerate("cfadbe"):  # one file a trigger, not in the order of their names
        land(f"{tmp_folder}/in", i, landed_table([(f"{name}.CSV", landed, 1, mention_line("7", "20261201100000", name))]))
    source = streams.landed_lines_stream(spark, f"{tmp_folder}/in", 1)
    seed = spark.createDataFrame([], MENTION_SCHEMA)
    jobs.mentions_incremental(source, f"{tmp_folder}/table", f"{tmp_folder}/cp", seed, f"{tmp_folder}/q", jobs.AVAILABLE_NOW).awaitTermination()
    table = PartedTable(spark, f"{tmp_folder}/table", "GLOBALEVENTID").read()
    assert [r.MentionIdentifier for r in table.collect()] == ["f"] and table.columns == MENTION_COLUMNS


def test_broker_options():
    options = streams.broker_options("one:9092,two:9092", "order_event")
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092" and options["subscribe"] == "order_event"


def write_files(folder: str, files: dict[str, str], start: int = 0) -> None:
    """Text files whose modification times follow their order."""
    for i, (name, text) in enumerate(files.items(), start):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        os.utime(f"{folder}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


def test_landed_text_stream_splits_lines(spark, tmp_folder):
    write_files(f"{tmp_folder}/landing", {"a.mentions.CSV": "1\tx\n\n3\tz\r\n", "b.mentions.CSV": "only\n", "c.mentions.csv": "skipped\n"})
    query = (
        streams.landed_text_stream(spark, f"{tmp_folder}/landing", max_files_per_trigger=1)
        .writeStream.format("parquet")
        .option("path", f"{tmp_folder}/out")
        .option("checkpointLocation", f"{tmp_folder}/cp")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = sorted((r.file_name, r.line, int(r.landed_at.replace(tzinfo=dt.timezone.utc).timestamp()))
                 for r in spark.read.parquet(f"{tmp_folder}/out").collect())
    assert got == [
        ("a.mentions.CSV", "", 1_700_000_000),
        ("a.mentions.CSV", "1\tx", 1_700_000_000),
        ("a.mentions.CSV", "3\tz\r", 1_700_000_000),
        ("b.mentions.CSV", "only", 1_700_000_001),
    ]


def test_large_mention_file_is_read_by_several_tasks_and_replays_are_ignored(spark, tmp_folder):
    lines = [mention_line(str(i), "20261201100000", f"first{i}") for i in range(3000)] + ["not a mention"]
    write_files(f"{tmp_folder}/in", {"1/a.mentions.CSV": "\n".join(lines) + "\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    tasks = spark.sparkContext.accumulator(0)
    try:
        for day in (1, 2):
            source = streams.landed_text_stream(spark, f"{tmp_folder}/in/*")
            parts = source.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{tmp_folder}/parts{day}")
            if day == 1:
                parts.foreachBatch(lambda df, _: tasks.add(df.rdd.getNumPartitions())).start().awaitTermination()
            seed = spark.createDataFrame([], MENTION_SCHEMA)
            jobs.mentions_incremental(source, f"{tmp_folder}/table", f"{tmp_folder}/cp", seed, f"{tmp_folder}/q", jobs.AVAILABLE_NOW).awaitTermination()
            write_files(f"{tmp_folder}/in", {"2/a.mentions.CSV": mention_line("5", "20261205100000", "replay") + "\n", "2/b.mentions.CSV": mention_line("6", "20261101100000", "b")}, 1)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks.value >= 5
    table = PartedTable(spark, f"{tmp_folder}/table", "GLOBALEVENTID").read()
    assert table.count() == 3000
    assert {r.GLOBALEVENTID: r.MentionIdentifier for r in table.where("GLOBALEVENTID in (5, 6, 7)").collect()} == {5: "first5", 6: "b", 7: "first7"}
    assert [(r.file_name, r.line, r.reason) for r in spark.read.parquet(f"{tmp_folder}/q").collect()] == [("a.mentions.CSV", "not a mention", "field_count")]


def test_repeated_messages_count_an_order_once(spark, tmp_folder):
    def order(order_id, *quantities, **more):
        return {"timestamp": "2024-01-01T00:00:00Z", "payload": {"orderId": order_id, "items": [{"title": "t", "quantity": q} for q in quantities], **more}}

    messages = [order("a", 1, 2), order("b", None, "3"), order("a", 9), order(None, 4), order(7, 4), order("A"), order("b", 5), {"payload": {"orderId": "c", "items": "none"}}, order("a", 1, 2)]
    cuts = {"one": [0, 9], "three": [0, 2, 3, 9], "each": list(range(10))}
    expected = [("A", 5, 0, None, 1), ("a", 0, 2, 3, 3), ("b", 1, 2, None, 2), ("c", 7, 0, None, 1)]
    for name, at in cuts.items():
        root = f"{tmp_folder}/{name}"
        for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            land(f"{root}/in", i, message_table([(0, m) for m in messages[a:b]], a))
            if i in (0, 1, len(at) - 2):  # stopped and started again in between
                source = streams.message_stream(spark, f"{root}/in", max_files_per_trigger=1)
                jobs.order_store(source, f"{root}/orders", f"{root}/cp").awaitTermination()
        rows = PartedTable(spark, f"{root}/orders", "order_id").read()
        assert sorted((r.order_id, r.msg_offset, r["items"], r.quantity, r.messages) for r in rows.collect()) == expected
        assert rows.where("timestamp is null").select("order_id").collect() == [("c",)]
