"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimates: 1% keeps a 5%
# error bound five standard deviations away, with about 13 KB of registers per
# group.
DISTINCT_RSD = 0.01


def approx_distinct(col: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ distinct count; ignores nulls and never depends on row order."""
    return F.approx_count_distinct(col, rsd)


# log2 of the register count of per-group distinct sketches: at most 2^14
# four-bit registers (8 KB) per group, about 0.8% relative standard error.
GROUP_SKETCH_LG_K = 14


def sketch_distinct(col: str | Column, lg_k: int = GROUP_SKETCH_LG_K) -> Column:
    """Distinct count per group with an Apache DataSketches HLL sketch.

    The sketch keeps exact coupons while a group is small and switches to
    ``2^lg_k`` registers as it grows, so many small groups stay cheap and
    every group's memory is bounded.  Nulls are ignored; an empty group is 0.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_quantiles(
    col: str | Column, quantiles: list[float], accuracy: int = 10_000
) -> Column:
    """Greenwald-Khanna quantiles; each value's rank is within n/accuracy of ceil(q n)."""
    return F.percentile_approx(col, quantiles, accuracy)


#: Frequent-value sketches track at least this many values, so smaller inputs are counted exactly.
LEAST_TRACKED = 10_000


def heavy_hitters(df: DataFrame, col: str, support: float = 0.001, error: float = 0.00025) -> DataFrame:
    """Values whose frequency may reach ``support`` of all rows, with estimated counts.

    One frequent-items sketch is kept per task and merged (``approx_top_k``).  It tracks
    ``4 / error`` values, which keeps every estimate within ``error`` times the number of
    rows; ``error`` should be at most half of ``support``.  Every value at ``support`` or
    above is reported, and none below ``support - error``.  Nulls don't count.
    """
    tracked = max(LEAST_TRACKED, math.ceil(4 / error))
    values = df.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    top = F.expr(f"approx_top_k(item, {min(tracked, math.ceil(2 / support))}, {tracked})")
    found = values.agg(top.alias("top"), F.count("item").alias("n")).select("n", F.inline("top"))
    return found.where(F.col("count") >= support * F.col("n")).select(F.col("item").alias(col), F.col("count").cast("long").alias("count"))
