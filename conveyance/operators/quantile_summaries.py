"""Price summaries of bounded size that can be stored and merged in any order.

A group's sorted prices are cut into stretches of nearly equal size.  The summary keeps
the highest price of each stretch, with the number of prices in it.  Summaries merge by
putting their rows together.  A rank read from merged summaries is off by less than one stretch
of each, so by less than one part in ``parts`` of all prices, however many are merged.
Groups of up to ``parts`` prices are kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 400


def summarise(rows: DataFrame, keys: list[str], value: str, count: str, parts: int = PARTS) -> DataFrame:
    """Summary rows (keys, value, count) of a table with a row per group and distinct value, and how often it occurs."""
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumns({"_to": F.sum(count).over(up_to), "_n": F.sum(count).over(group)})
    stretch = F.ceil(F.col("_n") / parts)
    ends = F.floor(F.col("_to") / stretch) > F.floor((F.col("_to") - F.col(count)) / stretch)
    kept = ranked.where(ends | (F.col("_to") == F.col("_n")))
    before = F.coalesce(F.lag("_to").over(group.orderBy(value)), F.lit(0))
    return kept.select(*keys, value, (F.col("_to") - before).cast("long").alias(count))


def merged_quantiles(summaries: DataFrame, keys: list[str], value: str, count: str, quantiles: dict[str, float]) -> DataFrame:
    """Each group's exact number of values, as ``count``, and its quantiles by name, from all its summary rows."""
    group = Window.partitionBy(*keys)
    merged = summaries.groupBy(*keys, value).agg(F.sum(count).alias(count))
    ranked = merged.withColumns({"_to": F.sum(count).over(group.orderBy(value)), "_n": F.sum(count).over(group)})
    return ranked.groupBy(*keys).agg(F.max("_n").cast("long").alias(count), *[
        F.min(F.when(F.col("_to") >= F.ceil(F.col("_n") * F.lit(q)), F.col(value))).alias(name) for name, q in quantiles.items()])
