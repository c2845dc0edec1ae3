"""Follow the news feed: load every archive that its growing master list names, once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import archives as arc
from quarry.operators import manifest as man
from quarry.operators import mentions as men
from quarry.operators.parted import PartedTable
from quarry.session import is_written, remove_folder
from quarry.streaming.jobs import epoch_batch, triggered

RECORD_SCHEMA = "url string, line_no bigint, status int, readable boolean, valid_lines bigint, rejected_lines bigint"


def fetch_record(spark: SparkSession, root: str) -> PartedTable:
    """The record of fetched addresses that :func:`follow_feed` keeps under ``root``."""
    return PartedTable(spark, f"{root}/fetched", "url")


def mention_table(spark: SparkSession, root: str) -> PartedTable:
    """The keyed table that :func:`follow_feed` loads under ``root``."""
    return PartedTable(spark, f"{root}/mentions", men.MENTION_KEY)


def follow_feed(
    manifest: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    root: str,
    checkpoint: str,
    seed: DataFrame,
    trigger: str = "5 minutes",
    member_suffix: str = ".CSV",
) -> StreamingQuery:
    """Fetch each newly listed mention archive once and load its lines into the keyed table.

    ``manifest`` is a stream of master-list lines (``line_no, line``) in list order; ``fetch``
    answers requests (``url, file_name``) with ``url, status, content, error``, as
    :func:`quarry.operators.fetch.fetch_http` does.  An address is fetched once over all runs,
    whatever the answer.  Under ``root`` are:

    - ``fetched``: one row per address with its first line number, status, whether the archive
      could be read whole, and how many of its lines are valid or rejected;
    - ``payloads/epoch=<id>``: the bodies, stored before anything else happens, so a micro-batch
      that runs again fetches nothing;
    - ``rejects/epoch=<id>``: rejected lines with their reason;
    - ``mentions``: the keyed table, which starts from ``seed``; archives are applied in list order.
    """
    spark = manifest.sparkSession
    record, table = fetch_record(spark, root), mention_table(spark, root)
    record.initialize(spark.createDataFrame([], RECORD_SCHEMA))
    table.initialize(seed)

    def fetch_new(batch: DataFrame, payloads: str) -> None:
        listed = man.select_archives(man.parse_manifest(batch)).groupBy(F.col("csv_url").alias("url"), "file_name")
        new = listed.agg(F.min("line_no").alias("line_no")).join(record.read().select("url"), "url", "left_anti").persist()
        try:
            answers = fetch(new.select("url", "file_name")).select("url", "status", "content", "error")
            answers.join(new.select("url", "line_no"), "url").write.mode("overwrite").parquet(payloads)
        finally:
            new.unpersist()

    def load(payloads: DataFrame, members: DataFrame, rejects: str, epoch: DataFrame) -> None:
        texts = arc.member_lines(members.where(F.col("member").endswith(member_suffix))).withColumnRenamed("archive", "url")
        parsed = men.parse_mention_lines(texts, ("url", "member", "line_no")).persist()
        try:
            parsed.where(F.col("reason").isNotNull()).drop(*men.MENTION_COLUMNS).write.mode("overwrite").parquet(rejects)
            valid = parsed.where(F.col("reason").isNull()).join(payloads.select("url", F.col("line_no").alias("listed")), "url")
            fetched = payloads.where(F.col("status") == 200).select(F.col("url").alias("batch"))
            men.upsert_batches(table, valid, "url", F.col("listed"), batch_ids=fetched)

            lines = parsed.groupBy("url").agg(
                F.count_if(F.col("reason").isNull()).alias("valid"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
            )
            broken = members.where(F.col("error").isNotNull()).select(F.col("archive").alias("url"), F.lit(True).alias("broken"))
            answers = payloads.select("url", "line_no", "status").join(lines, "url", "left").join(broken, "url", "left")
            ok = F.col("status") == 200
            outcome = {
                "readable": F.col("broken").isNull(),
                "valid_lines": F.coalesce("valid", F.lit(0)),
                "rejected_lines": F.coalesce("rejected", F.lit(0)),
            }
            record.replace_rows(answers.select("url", "line_no", "status", *[F.when(ok, c).alias(n) for n, c in outcome.items()]), epoch)
        finally:
            parsed.unpersist()

    def apply(batch: DataFrame, epoch_id: int) -> None:
        epoch = epoch_batch(batch, epoch_id)
        if record.unapplied(epoch, "batch").isEmpty():
            return
        stored = f"{root}/payloads/epoch={epoch_id}"
        if not is_written(spark, stored):
            fetch_new(batch, stored)
        payloads = spark.read.parquet(stored)
        opened = f"{root}/members/epoch={epoch_id}"
        bodies = payloads.where(F.col("status") == 200).select(F.col("url").alias("archive"), "content")
        arc.expand(bodies, with_content=True, archive="archive").write.mode("overwrite").parquet(opened)
        load(payloads, spark.read.parquet(opened), f"{root}/rejects/epoch={epoch_id}", epoch)
        remove_folder(spark, opened)

    writer = manifest.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()
