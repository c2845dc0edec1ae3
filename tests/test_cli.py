"""The command-line jobs on real files."""

from __future__ import annotations

import glob
import io
import os
import zipfile

from quarry.cli import main
from quarry.operators.keyed import SnapshotTable
from quarry.operators.parted import PartedTable


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_word_report_and_index(spark, tmp_folder):
    write(f"{tmp_folder}/texts/a/one.txt", "the cat don't\r\nthe end\n")
    write(f"{tmp_folder}/texts/b/two.txt", "The ßen été\n")
    main(["word-report", "--source", f"{tmp_folder}/texts", "--sink", f"{tmp_folder}/report"])
    (part,) = glob.glob(f"{tmp_folder}/report/part-*.csv")
    assert open(part, encoding="utf-8").read().splitlines() == ["word,count", "the,2", "The,1", "cat,1", "don,1", "end,1"]
    main(["word-index", "--source", f"{tmp_folder}/texts", "--sink", f"{tmp_folder}/index", "--codec", "snappy"])
    folders = sorted(d for d in os.listdir(f"{tmp_folder}/index") if d.startswith("capital="))
    assert folders == ["capital=C", "capital=D", "capital=E", "capital=SS", "capital=T", "capital=É"]
    back = spark.read.parquet(f"{tmp_folder}/index")
    assert {(r.word, r.capital) for r in back.collect()} >= {("ßen", "SS"), ("été", "É")}


def test_manifest_expand_and_mention_load(spark, tmp_folder):
    write(f"{tmp_folder}/list.txt", f"10 aa file:{tmp_folder}/1.mentions.CSV.zip\n1 2 3 4\n")
    main(["manifest-snapshot", "--source", f"{tmp_folder}/list.txt", "--sink", f"{tmp_folder}/manifest"])
    assert spark.read.parquet(f"{tmp_folder}/manifest").count() == 1
    assert spark.read.parquet(f"{tmp_folder}/manifest-rejects").count() == 1
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("1.mentions.CSV", "x\n")
    os.makedirs(f"{tmp_folder}/dl", exist_ok=True)
    with open(f"{tmp_folder}/dl/1.mentions.CSV.zip", "wb") as f:
        f.write(buf.getvalue())
    main(["expand", "--source", f"{tmp_folder}/dl", "--sink", f"{tmp_folder}/members"])
    assert [r.member for r in spark.read.parquet(f"{tmp_folder}/members").collect()] == ["1.mentions.CSV"]
    row = "\t".join(["474969244", "20261130000000", "20261201100000", "1", "s", "d", "1", "-1", "-1", "1", "1", "1", "1", "0.5", "", ""])
    write(f"{tmp_folder}/landed/20261201100000.f0001.mentions.CSV", row + "\nbad line\n")
    write(f"{tmp_folder}/landed/20261201101500.f0001.mentions.csv", row + "\n")
    main(["mention-load", "--source", f"{tmp_folder}/landed/*.CSV", "--table", f"{tmp_folder}/table", "--lookup", "474969244"])
    from quarry.operators.keyed import KeyedTable

    stored = KeyedTable(spark, f"{tmp_folder}/table", ["GLOBALEVENTID"]).read().collect()
    assert [r.GLOBALEVENTID for r in stored] == [474969244]
    assert spark.read.parquet(f"{tmp_folder}/table-rejects").count() == 1


def test_manifest_from_an_address_and_ingestion_of_files(spark, tmp_folder):
    write(f"{tmp_folder}/list.txt", f"10 aa file:{tmp_folder}/1.mentions.CSV.zip\n1 2 3 4\n")
    main(["manifest-snapshot", "--source", f"file://{tmp_folder}/list.txt", "--fetch", "--sink", f"{tmp_folder}/manifest"])
    assert [r.id for r in SnapshotTable(spark, f"{tmp_folder}/manifest").read().collect()] == ["10"]
    main(["download", "--manifest", f"{tmp_folder}/manifest", "--sink", f"{tmp_folder}/payloads", "--partitions", "1"])
    assert [r.url for r in spark.read.parquet(f"{tmp_folder}/payloads").collect()] == [f"file:{tmp_folder}/1.mentions.CSV.zip"]
    row = "\t".join(["5", "20261130000000", "20261201100000", "1", "s", "d", "1", "-1", "-1", "1", "1", "1", "1", "0.5", "", ""])
    write(f"{tmp_folder}/landed/20261201100000.f0001.mentions.CSV", row + "\nbad line\n")
    write(f"{tmp_folder}/landed/20261201101500.f0001.mentions.csv", row.replace("5", "6", 1) + "\n")
    main(["mention-ingest", "--source", f"{tmp_folder}/landed", "--files", "*.CSV", "--table", f"{tmp_folder}/table",
          "--checkpoint", f"{tmp_folder}/cp", "--trigger", "available-now"])
    assert [r.GLOBALEVENTID for r in PartedTable(spark, f"{tmp_folder}/table", "GLOBALEVENTID").read().collect()] == [5]
    assert spark.read.parquet(f"{tmp_folder}/table-rejects/epoch=0").count() == 1


def test_download_over_file_urls(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/served", exist_ok=True)
    with open(f"{tmp_folder}/served/1.mentions.CSV.zip", "wb") as f:
        f.write(b"zip bytes")
    write(
        f"{tmp_folder}/list.txt",
        f"9 aa file://{tmp_folder}/served/1.mentions.CSV.zip\n"
        f"9 bb file://{tmp_folder}/served/2.mentions.CSV.zip\n"
        f"9 cc file://{tmp_folder}/served/3.export.CSV.zip\n",
    )
    main(["manifest-snapshot", "--source", f"{tmp_folder}/list.txt", "--sink", f"{tmp_folder}/manifest"])
    main(["download", "--manifest", f"{tmp_folder}/manifest", "--sink", f"{tmp_folder}/payloads", "--partitions", "2"])
    got = {r.file_name: (r.status, bytes(r.content) if r.content else None, r.error is None)
           for r in spark.read.parquet(f"{tmp_folder}/payloads").collect()}
    assert got == {"1.mentions.CSV.zip": (200, b"zip bytes", True), "2.mentions.CSV.zip": (404, None, False)}


def test_streaming_commands(spark, tmp_folder):
    provider = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(provider)
    try:
        run_streaming_commands(spark, tmp_folder)
    finally:
        spark.conf.set(provider, previous)


def run_streaming_commands(spark, tmp_folder):
    import datetime as dt
    import json

    import pyarrow as pa
    import pyarrow.parquet as pq

    epoch = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    values = [json.dumps({"timestamp": f"2024-01-01T00:00:0{s}Z", "payload": {"orderId": "o", "items": [{"title": "T", "quantity": 1}]}}).encode() for s in (1, 2)]
    os.makedirs(f"{tmp_folder}/log", exist_ok=True)
    pq.write_table(
        pa.table({
            "msg_offset": pa.array([0, 1], pa.int64()), "topic": ["order_event"] * 2, "topic_partition": pa.array([0, 0], pa.int32()),
            "msg_key": pa.array([None, None], pa.binary()), "value": pa.array(values, pa.binary()),
            "msg_time": pa.array([epoch, epoch], pa.timestamp("us", tz="UTC")),
        }),
        f"{tmp_folder}/log/part-0.parquet",
    )
    main(["order-windows", "--source", f"{tmp_folder}/log", "--sink", f"{tmp_folder}/windows", "--checkpoint", f"{tmp_folder}/cp",
          "--mode", "append", "--trigger", "available-now"])
    main(["order-windows", "--source", f"{tmp_folder}/log", "--sink", f"{tmp_folder}/windows-all", "--checkpoint", f"{tmp_folder}/cp2",
          "--mode", "complete", "--trigger", "available-now"])
    got = {(r.window_start, r["count"]) for r in SnapshotTable(spark, f"{tmp_folder}/windows-all").read().collect()}
    assert got == {(dt.datetime(2023, 12, 31, 23, 59, 54), 2), (dt.datetime(2023, 12, 31, 23, 59, 57), 2), (dt.datetime(2024, 1, 1), 2)}
    line = "\t".join(["5", "20261130000000", "20261201100000", "1", "s", "d", "1", "-1", "-1", "1", "1", "1", "1", "0.5", "", ""])
    os.makedirs(f"{tmp_folder}/landed", exist_ok=True)
    pq.write_table(
        pa.table({"file_name": ["20261201100000.f0001.mentions.CSV"], "landed_at": pa.array([epoch], pa.timestamp("us", tz="UTC")),
                  "line_no": pa.array([1], pa.int32()), "line": [line]}),
        f"{tmp_folder}/landed/part-0.parquet",
    )
    main(["mention-ingest", "--source", f"{tmp_folder}/landed", "--table", f"{tmp_folder}/table", "--checkpoint", f"{tmp_folder}/mcp",
          "--trigger", "available-now"])
    assert [r.GLOBALEVENTID for r in PartedTable(spark, f"{tmp_folder}/table", "GLOBALEVENTID").read().collect()] == [5]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
