"""Exact order statistics without a single-partition sort.

A global window (``Window.orderBy(x)`` with no partition) moves every row to
one task.  These operators instead

1. collapse the column to distinct values with counts (map-side combined),
2. cut the value range into buckets at approximate quantiles of the distinct
   values (a bounded array of split points is the only thing collected),
3. run the cumulative sum inside each bucket and add the bucket's offset,
   taken from a table with one row per bucket (broadcast; its size is the
   bucket count, a parameter).

Per-group quantiles use the same collapse and a window partitioned by group,
so a group's task holds its distinct values, not its rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Value-range buckets for running counts: each window task holds about
# 1/DEFAULT_BUCKETS of the distinct values; the offsets table has this many rows.
DEFAULT_BUCKETS = 256


def value_counts(df: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """Distinct non-null values (per group) with their row counts as ``count``."""
    keys = keys or []
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count")))


def _bucket_splits(counts: DataFrame, value: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("q"),
                     F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    inner = sorted({float(q) for q in (row["q"] or [])})
    return inner


def cumulative_counts(df: DataFrame, value: str, buckets: int = DEFAULT_BUCKETS,
                      counts: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-null ``value``: ``count``, ``cumulative`` and ``n``.

    ``cumulative`` counts rows with a value at or below this one; ``n`` is the
    total number of non-null rows.  ``counts`` may pass precomputed
    ``(value, count)`` rows.
    """
    vc = counts if counts is not None else value_counts(df, value)
    splits = _bucket_splits(df if df is not None else vc, value, max(1, buckets))
    if splits:
        edges = [-math.inf] + splits + [math.inf]
        bucketed = Bucketizer(splits=edges, inputCol="_v", outputCol="_bucket", handleInvalid="keep") \
            .transform(vc.withColumn("_v", F.col(value).cast("double"))).drop("_v")
    else:
        bucketed = vc.withColumn("_bucket", F.lit(0.0))
    totals = bucketed.groupBy("_bucket").agg(F.sum("count").alias("_bucket_rows"))
    ordered = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    offsets = (totals
               .withColumn("_offset", F.sum("_bucket_rows").over(ordered) - F.col("_bucket_rows"))
               .withColumn("n", F.sum("_bucket_rows").over(everything))
               .select("_bucket", "_offset", "n"))
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn("cumulative", F.sum("count").over(within) + F.col("_offset"))
            .select(value, "count", "cumulative", "n"))


def values_at_ranks(cumulative: DataFrame, value: str, ranks: list[Column]) -> DataFrame:
    """Rows of a ``cumulative_counts`` table holding the given 0-based ranks.

    Returns ``(rank_index, value)`` for each rank column (ranks may depend on
    ``n``).  The value at rank k is the one with ``cumulative - count <= k < cumulative``.
    """
    parts = []
    for i, rank in enumerate(ranks):
        hit = (F.col("cumulative") - F.col("count") <= rank) & (rank < F.col("cumulative"))
        parts.append(cumulative.where(hit).select(F.lit(i).alias("rank_index"), F.col(value)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def interpolated_percentile(df: DataFrame, value: str, p: float, buckets: int = DEFAULT_BUCKETS,
                            cumulative: DataFrame | None = None) -> DataFrame:
    """Exact linearly interpolated percentile (the ``h = p (n - 1)`` rule).

    One row: ``n`` and ``cutoff``.  Sort the values as x0..x(n-1); with
    ``h = p (n - 1)`` the result is ``x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h])``.
    Only the (at most two) distinct values holding those ranks are touched
    after the bucketed running count.
    """
    cum = cumulative if cumulative is not None else cumulative_counts(df, value, buckets)
    h = F.lit(p) * (F.col("n") - 1)
    k = F.floor(h)
    start = F.col("cumulative") - F.col("count")
    at_k = (start <= k) & (k < F.col("cumulative"))
    at_next = (start <= k + 1) & (k + 1 < F.col("cumulative"))
    picked = (cum.where(at_k | at_next)
              .agg(F.max("n").alias("n"),
                   F.max(h).alias("_h"),
                   F.max(F.when(at_k, F.col(value))).cast("double").alias("_lo"),
                   F.max(F.when(at_next, F.col(value))).cast("double").alias("_hi")))
    frac = F.col("_h") - F.floor(F.col("_h"))
    return picked.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.col("_lo") + frac * (F.coalesce(F.col("_hi"), F.col("_lo")) - F.col("_lo"))).alias("cutoff"))


def group_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact per-group quantiles: the smallest value with at least ``q * n`` values at or below it.

    Returns one row per group with a non-null value: ``keys``, ``n`` and one
    column per entry of ``qs`` (output name -> q).
    """
    if not keys:
        cum = cumulative_counts(df, value)
        return cum.agg(F.max("n").alias("n"), *[
            F.min(F.when(F.col("cumulative") >= F.lit(q) * F.col("n"), F.col(value))).alias(name)
            for name, q in qs.items()])
    counts = value_counts(df, value, keys)
    part = Window.partitionBy(*keys)
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("_cum", F.sum("count").over(running))
           .withColumn("_n", F.sum("count").over(part)))
    aggs = [F.max("_n").alias("n")]
    for name, q in qs.items():
        aggs.append(F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)
