"""Uniform random shards of exact sizes.

How many rows each input partition sends to each shard is drawn first: a matrix with the
same law as if all rows had been shuffled at once (multivariate hypergeometric).  Every
partition then permutes its own rows and deals them out by its line of the matrix, the
rows are exchanged once, and permuted again where they arrive.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import stored

BLOCK_ROWS = 20_000
PARTITION_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition below these


def hypergeometric(good: int, bad: int, drawn: int, random: np.random.Generator) -> int:
    """How many of ``drawn`` balls are good, by inversion over the 12 standard deviations around the mean."""
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if low == high:
        return low
    mean = drawn * good / total
    reach = 12 * (mean * (bad / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 12
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach) + 1) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[min(np.searchsorted(chances, random.random() * chances[-1], "right"), len(k) - 1)])


def communication_matrix(senders: list[int], receivers: list[int], random: np.random.Generator) -> list[list[int]]:
    """How many rows every sender gives to every receiver; lines and columns add up exactly."""
    left = list(receivers)
    lines = []
    for rows in senders:
        line, others = [], sum(left)
        for capacity in left:
            others -= capacity
            line.append(hypergeometric(capacity, others, rows, random))
            rows -= line[-1]
        left = [a - b for a, b in zip(left, line, strict=True)]
        lines.append(line)
    return lines


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows to shards 0 to ``shards - 1`` at random, with counts at most one apart.

    Adds shard and slot (the row's place in its shard, from 0 without gaps); columns of these
    names are replaced.  Nulls, repeated rows and long values are dealt like any others; an
    empty table stays empty.  The driver holds one number per input partition and shard.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    permuted = rows.select(F.struct("*").alias("row"), F.rand(seed).alias("draw")).sortWithinPartitions("draw")
    at = F.monotonically_increasing_id()
    dealt = stored(permuted.select("row", at.alias("at"), F.rand(seed + 1).alias("again")), "permuted-rows")
    sender = F.shiftright("at", PARTITION_BITS).alias("sender")
    counts = sorted((r.sender, r["count"]) for r in dealt.groupBy(sender).count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    lines = communication_matrix([n for _, n in counts], sizes, np.random.default_rng(seed))
    cuts = json.dumps([{"sender": s, "cuts": np.cumsum(line).tolist()} for (s, _), line in zip(counts, lines, strict=True)])
    matrix = stored(spark.range(1).select(F.inline(F.from_json(F.lit(cuts), "array<struct<sender: bigint, cuts: array<bigint>>>"))), "shard-matrix")

    blocks = -(-max(sizes) // BLOCK_ROWS) or 1
    place = F.col("at").bitwiseAND((1 << PARTITION_BITS) - 1)
    sent = dealt.withColumn("sender", sender).join(matrix, "sender").select(
        "row",
        "at",
        "again",
        F.size(F.filter("cuts", lambda cut: cut <= place)).alias("shard"),
        F.floor(F.col("again") * blocks).cast("int").alias("block"),
    )
    sums = Window.partitionBy("shard").orderBy("block")
    block_rows = sent.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    offsets = block_rows.select("shard", "block", (F.sum("rows").over(sums) - F.col("rows")).alias("before"))
    mixed = sent.withColumn("place", F.row_number().over(Window.partitionBy("shard", "block").orderBy("again", "at")))
    return mixed.join(offsets, ["shard", "block"]).select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
