"""Data-quality audits over a sales table: missing keys, extremes, repeats,
join coverage and postcode formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions.postcodes import canonical_postcode, postcode_breaches, postcode_class


def latest(df: DataFrame, date: str, tie: str, k: int) -> DataFrame:
    """The ``k`` most recent rows, ties broken by ``tie`` ascending, numbered ``rank``.

    Sort-then-limit plans as a per-partition top-k merged once
    (``TakeOrderedAndProject``); only ``k`` rows are ever numbered.
    """
    top = df.orderBy(F.col(date).desc(), F.col(tie).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(date).desc(), F.col(tie).asc()))
                          .cast("int"))


def extreme_row(df: DataFrame, value: str, tie: str, largest: bool = True) -> DataFrame:
    """The single row with the largest (or smallest) ``value``; ties to the smallest ``tie``."""
    order = F.col(value).desc_nulls_last() if largest else F.col(value).asc_nulls_last()
    return df.where(F.col(value).isNotNull()).orderBy(order, F.col(tie).asc()).limit(1)


def value_range(df: DataFrame, value: str) -> DataFrame:
    return df.agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"),
                  F.count(value).alias(f"{value}d_rows"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows, with their row count and whether all copies agree.

    Copies agree when the smallest and largest whole-row struct are equal
    (null-safe), which needs only partial min/max aggregates, so a key with a
    huge number of copies is combined map-side.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select(key, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def match_rate(fact: DataFrame, keys: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Rows, null-key rows and rows whose key equals no dimension key, exactly.

    The fact table is first collapsed to one row per key value (map-side
    combined), so the join sees distinct keys only.
    """
    per_key = fact.groupBy(fact_key).agg(F.count(F.lit(1)).alias("_rows"))
    present = keys.select(F.col(dim_key).alias(fact_key)).where(F.col(fact_key).isNotNull()) \
        .distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(present, fact_key, "left")
    total = F.sum("_rows")
    unmatched = F.sum(F.when(F.col("_hit").isNull(), F.col("_rows")).otherwise(0))
    return joined.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(fact_key).isNull(), F.col("_rows")).otherwise(0)), F.lit(0))
        .cast("long").alias("null_rows"),
        F.coalesce(unmatched, F.lit(0)).cast("long").alias("unmatched_rows"),
        F.try_divide(unmatched.cast("double"), total).alias("unmatched_share"))


def format_classes(df: DataFrame, column: str) -> DataFrame:
    """Rows and distinct raw texts per postcode format class."""
    per_text = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_text.withColumn("class", postcode_class(column))
            .groupBy("class")
            .agg(F.sum("_rows").cast("long").alias("rows"), F.count(column).alias("distinct_values")))


def format_breaches(df: DataFrame, column: str) -> DataFrame:
    """Rows and distinct raw texts per postcode format rule broken.

    Rows are first counted per distinct text (a map-side partial aggregate),
    so the rules are judged once per text; a text breaking several rules is
    counted under each.
    """
    per_text = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_text.select(column, "_rows", F.explode(postcode_breaches(column)).alias("reason"))
            .groupBy("reason")
            .agg(F.sum("_rows").cast("long").alias("rows"), F.count(column).alias("distinct_values")))


def unmatched_values(fact: DataFrame, keys: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Each non-null key text absent from the dimension, its row count, its
    canonical form and whether that form is present."""
    per_key = fact.where(F.col(fact_key).isNotNull()).groupBy(fact_key) \
        .agg(F.count(F.lit(1)).alias("sales"))
    present = keys.select(F.col(dim_key).alias(fact_key)).where(F.col(fact_key).isNotNull()).distinct()
    missing = per_key.join(present, fact_key, "left_anti") \
        .withColumn("canonical", canonical_postcode(fact_key))
    hits = present.select(F.col(fact_key).alias("canonical"), F.lit(True).alias("_hit"))
    return (missing.join(hits, "canonical", "left")
            .select(fact_key, "sales", "canonical",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("canonical_in_directory")))
