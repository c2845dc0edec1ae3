"""Command-line entry for ``spark-submit`` (or ``python -m quarry``).

Each subcommand runs one job on real paths::

    spark-submit quarry/cli.py word-report --source texts/ --sink report/
    python -m quarry word-index --source texts/ --sink index/ --codec zstd
    python -m quarry token-pairs --source texts/ --sink pairs/
    python -m quarry manifest-snapshot --source masterfilelist.txt --sink manifest/
    python -m quarry download --manifest manifest/ --sink payloads/ --partitions 64
    python -m quarry expand --source downloads/feeds/2026/12/01 --sink members/
    python -m quarry mention-load --source 'landed/*.CSV' --table mentions/ --lookup 474969244
    python -m quarry mention-ingest --source landed/ --files '*.CSV' --table mentions/ --checkpoint cp/ --trigger '5 minutes'
    python -m quarry order-windows --source log/ --sink windows/ --checkpoint cp/ --mode complete
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.operators import archives as arc
from quarry.operators import manifest as man
from quarry.operators import mentions as men
from quarry.operators import text as txt
from quarry.operators.fetch import fetch_http
from quarry.operators.keyed import KeyedTable, SnapshotTable
from quarry.plans.feeds import refresh_manifest
from quarry.plans.mentions import lookup
from quarry.schemas import MENTION_COLUMNS, MENTION_KEY, MENTION_SCHEMA
from quarry.sinks.files import write_pairs_text, write_partitioned_parquet, write_sorted_csv
from quarry.sources import feeds, streams
from quarry.sources.text import read_lines
from quarry.streaming import jobs


def word_report(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = txt.word_counts(read_lines(spark, args.source))
    write_sorted_csv(counts, args.sink, [F.desc("count"), F.asc("word")])


def word_index(spark: SparkSession, args: argparse.Namespace) -> None:
    index = txt.token_initials(read_lines(spark, args.source), args.alphabet)
    write_partitioned_parquet(index, args.sink, "capital", ["word"], args.codec)


def token_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    write_pairs_text(txt.token_counts(read_lines(spark, args.source)), args.sink, "token")


def manifest_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.fetch:
        answer = refresh_manifest(spark, args.source, args.sink)
        if not answer["available"]:
            raise SystemExit(f"{args.source}: {answer['error']}; the stored list is unchanged")
        return
    lines = feeds.read_manifest_text(spark, args.source)
    man.parse_manifest(lines).write.mode("overwrite").parquet(args.sink)
    man.manifest_rejects(lines).write.mode("overwrite").parquet(f"{args.sink.rstrip('/')}-rejects")


def download(spark: SparkSession, args: argparse.Namespace) -> None:
    fetched_list = SnapshotTable(spark, args.manifest)
    manifest = spark.read.parquet(args.manifest) if fetched_list.version() is None else fetched_list.read()
    selected = man.select_archives(manifest)
    requests = selected.select(F.col("csv_url").alias("url"), "file_name")
    fetched = fetch_http(requests, partitions=args.partitions, timeout=args.timeout)
    names = requests.select("url", "file_name").distinct()
    fetched.join(names, "url").select("file_name", "url", "status", "content", "error").write.mode(
        "overwrite"
    ).parquet(args.sink)


def expand(spark: SparkSession, args: argparse.Namespace) -> None:
    listing = feeds.read_binary_listing(spark, args.source, "*.zip", args.recursive)
    arc.expand(listing, with_content=True).write.mode("overwrite").parquet(args.sink)


def mention_load(spark: SparkSession, args: argparse.Namespace) -> None:
    folder, _, glob = args.source.rpartition("/")
    lines = feeds.read_landed_files(spark, folder or ".", glob or "*.CSV")
    parsed = men.parse_mention_lines(men.first_landings(lines, suffix=None))
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{args.table.rstrip('/')}-rejects")
    table = KeyedTable(spark, args.table, [MENTION_KEY])
    table.initialize(spark.createDataFrame([], MENTION_SCHEMA))
    valid = parsed.where(F.col("reason").isNull())
    files = lines.select(F.col("file_name").alias("batch")).distinct()
    men.upsert_batches(table, valid, "file_name", men.landing_order(), batch_ids=files)
    if args.lookup:
        lookup(table.read(), args.lookup).select(*MENTION_COLUMNS).show(truncate=False)


def mention_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.files:
        source = streams.landed_text_stream(spark, args.source, args.files, args.max_files)
    else:
        source = streams.landed_lines_stream(spark, args.source, args.max_files)
    seed = spark.createDataFrame([], MENTION_SCHEMA)
    query = jobs.mentions_incremental(
        source, args.table, args.checkpoint, seed, f"{args.table.rstrip('/')}-rejects", args.trigger
    )
    query.awaitTermination()


def order_windows(spark: SparkSession, args: argparse.Namespace) -> None:
    kafka = streams.broker_options(args.kafka, args.topic) if args.kafka else None
    source = streams.message_stream(spark, None if kafka else args.source, kafka, args.max_files)
    query = jobs.order_windows_stream(source, args.sink, args.checkpoint, args.mode, args.trigger)
    query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description="Word statistics, feed ingestion and order stream jobs.")
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, fn, help_text: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name, help=help_text)
        c.set_defaults(run=fn)
        return c

    c = command("word-report", word_report, "cleaned word counts as one sorted CSV file with a header")
    c.add_argument("--source", required=True)
    c.add_argument("--sink", required=True)
    c = command("word-index", word_index, "token counts as Parquet partitioned by initial")
    c.add_argument("--source", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--codec", default="none", choices=["none", "snappy", "gzip", "zstd", "lz4"])
    c.add_argument("--alphabet", default="unicode", choices=["unicode", "ascii"])
    c = command("token-pairs", token_pairs, "raw token counts as ('token', n) text lines")
    c.add_argument("--source", required=True)
    c.add_argument("--sink", required=True)
    c = command("manifest-snapshot", manifest_snapshot, "parse the master file list into a Parquet snapshot")
    c.add_argument("--source", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--fetch", action="store_true", help="the source is a web address; fetch it on an executor")
    c = command("download", download, "fetch the selected mention archives over HTTP on the executors")
    c.add_argument("--manifest", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--partitions", type=int, default=None)
    c.add_argument("--timeout", type=float, default=60.0)
    c = command("expand", expand, "expand zip archives of a folder into stored members")
    c.add_argument("--source", required=True)
    c.add_argument("--sink", required=True)
    c.add_argument("--recursive", action="store_true")
    c = command("mention-load", mention_load, "validate landed mention files and upsert them into a keyed table")
    c.add_argument("--source", required=True, help="folder/glob, for example landed/*.CSV")
    c.add_argument("--table", required=True)
    c.add_argument("--lookup", default=None)
    c = command("mention-ingest", mention_ingest, "keep ingesting newly landed mention files")
    c.add_argument("--source", required=True)
    c.add_argument("--files", default=None, help="name pattern of tab-separated files, such as *.CSV; without it, Parquet files of landed lines")
    c.add_argument("--table", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--trigger", default="5 minutes")
    c.add_argument("--max-files", dest="max_files", type=int, default=None)
    c = command("order-windows", order_windows, "windowed quantity per title over the order stream")
    c.add_argument("--source", default=None)
    c.add_argument("--kafka", default=None, help="bootstrap servers; reads --topic instead of --source")
    c.add_argument("--topic", default="order_event")
    c.add_argument("--sink", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--mode", default="complete", choices=["complete", "update", "append"])
    c.add_argument("--trigger", default=jobs.AVAILABLE_NOW)
    c.add_argument("--max-files", dest="max_files", type=int, default=None)
    return p


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAMING_COMMANDS = {"mention-ingest", "order-windows"}


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"quarry {args.command}")
    if args.command in STREAMING_COMMANDS:
        # Window state of a long-running stream lives in RocksDB on local disk
        # instead of executor memory, unless the cluster chose a provider.
        builder = builder.config(STATE_STORE, ROCKSDB_STATE_STORE)
    spark = builder.getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
