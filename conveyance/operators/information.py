"""Mutual information between a target and many fields, alone and in pairs, from one pass over the rows."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 10


def level_starts(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each group the smallest value of each level, as a sorted array ``starts``.

    A value's level is the tenth of the group's rows that its number of smaller values falls in, so equal
    values share a level.  Groups are sorted by distinct values, not by rows.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_k"))
    group = Window.partitionBy(*keys)
    smaller = F.coalesce(F.sum("_k").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = F.floor(smaller * LEVELS / F.sum("_k").over(group))
    return (counts.withColumn("_level", level).groupBy(*keys, "_level").agg(F.min(value).alias("_start"))
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_start")).alias("starts")))


def level_of(value: Column, starts: Column) -> Column:
    """The number of the level that a value falls in; null for null."""
    return F.when(value.isNotNull(), F.size(F.filter(starts, lambda start: start <= value)))


def field_information(rows: DataFrame, target: str, fields: list[str]) -> DataFrame:
    """Bits that each field and each pair of fields tell about the target, and what chance alone would give.

    All columns hold levels; null is a level of its own.  Every row counts once for each field and pair,
    and these counts are combined before they are shuffled.
    """
    fields = sorted(fields)
    views = [(f, None) for f in fields] + list(combinations(fields, 2))
    level = F.array(*[
        F.struct(F.lit(a).alias("field"), F.lit(b).cast("string").alias("second_field"), F.col(a).cast("string").alias("one"),
                 (F.lit(None) if b is None else F.col(b)).cast("string").alias("other")) for a, b in views])
    counts = rows.select(F.col(target).alias("target"), F.explode(level).alias("view")).groupBy("view", "target").agg(
        F.count("*").alias("n")).select("view.*", "target", "n")
    view = ["field", "second_field"]
    of_level, of_target = (F.sum("n").over(Window.partitionBy(*view, *names)) for names in (["one", "other"], ["target"]))
    whole = F.sum("n").over(Window.partitionBy(*view))
    shares = counts.withColumns({"level_n": of_level, "target_n": of_target, "whole": whole})
    bits = F.sum(F.col("n") / F.col("whole") * F.log2(F.col("n") * F.col("whole") / (F.col("level_n") * F.col("target_n"))))
    kinds = shares.groupBy(*view).agg(
        F.greatest(bits, F.lit(0.0)).alias("bits"), F.count_distinct(F.struct("one", "other")).alias("k"),
        F.count_distinct(F.struct("target")).alias("l"), F.max("whole").alias("whole"))
    chance = (F.col("k") - 1) * (F.col("l") - 1) / (F.col("whole") * (2 * math.log(2)))
    return kinds.select(*view, "bits", chance.alias("chance_bits"))
