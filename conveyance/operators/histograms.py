"""Equal-width histograms, trimming and repeatable sampling.

Bin assignment is a column expression evaluated where the rows are; only
``bins`` rows (a parameter) ever come out, and every bin is listed, empty or
not, by joining the counts onto a generated range of bin numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators.ranks import cumulative_counts, interpolated_percentile


def trimmed(df: DataFrame, value: str, cutoff: Column) -> DataFrame:
    """Rows whose non-null ``value`` is at or below ``cutoff`` (a scalar column)."""
    return df.where(F.col(value).isNotNull() & (F.col(value) <= cutoff))


def trim_cutoff(df: DataFrame, value: str, p: float = 0.99) -> Column:
    """The exact interpolated ``p`` percentile, computed once, as a literal.

    A literal bound (rather than a subquery) is pushed into the Parquet scan
    by every plan that trims with it.
    """
    cutoff = interpolated_percentile(df.select(value), value, p).first()["cutoff"]
    return F.lit(cutoff).cast("double")


def _range(values: DataFrame, value: str) -> tuple[Column, Column]:
    row = values.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi")).first()
    return F.lit(row["lo"]).cast("double"), F.lit(row["hi"]).cast("double")


def key_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Repeatable Bernoulli sample by key: a key is kept when a seeded 64-bit hash
    of it falls below ``fraction``.  All rows of a key are kept or dropped
    together, and the result does not depend on partitioning or order."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))


def _finish(spark: SparkSession, counted: DataFrame, bins: int, lower: Column, upper: Column) -> DataFrame:
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counted, "bin", "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out.select("bin", "lower", "upper", ((F.col("lower") + F.col("upper")) / 2).alias("mid"), "count")


def histogram_left(values: DataFrame, value: str, bins: int = 250) -> DataFrame:
    """Equal-width bins [lower, upper) over [min, max]; the last bin also holds the maximum.

    With ``lo = hi`` every value lands in bin 1 and the width is 0.
    """
    spark = values.sparkSession
    lo, hi = _range(values, value)
    w = (hi - lo) / F.lit(bins)
    x = F.col(value).cast("double")
    guess = F.floor(F.try_divide(x - lo, w)).cast("int") + 1
    edge_lo = lo + (guess - 1) * w
    edge_hi = lo + guess * w
    fixed = (F.when(x < edge_lo, guess - 1).when(x >= edge_hi, guess + 1).otherwise(guess))
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counted = values.where(F.col(value).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    binc = F.col("bin")
    return _finish(spark, counted, bins, lo + (binc - 1) * w, lo + binc * w)


def histogram_right(values: DataFrame, value: str, bins: int = 250) -> DataFrame:
    """Right-closed bins (e[i-1], e[i]] labelled by midpoint, as a data-frame cut does it.

    Edges are equally spaced from min to max and the first edge is then
    lowered by 0.1% of the range, so the minimum falls in bin 1.  When min
    equals max the edges instead span min - 0.1%|min| to max + 0.1%|max|
    (0.001 either way at zero), and with an even number of bins the lower half ends in that value.
    """
    spark = values.sparkSession
    lo, hi = _range(values, value)
    same = lo == hi
    pad_lo = F.when(lo == 0, F.lit(0.001)).otherwise(F.abs(lo) * 0.001)
    pad_hi = F.when(hi == 0, F.lit(0.001)).otherwise(F.abs(hi) * 0.001)
    start = F.when(same, lo - pad_lo).otherwise(lo)
    stop = F.when(same, hi + pad_hi).otherwise(hi)
    w = (stop - start) / F.lit(bins)
    first = F.when(same, start).otherwise(start - (hi - lo) * 0.001)

    def edge(i: Column) -> Column:
        middle = same & (i * 2 == bins)  # exactly the one value, whatever the rounding
        return F.when(i <= 0, first).when(i >= bins, stop).when(middle, lo).otherwise(start + i * w)

    x = F.col(value).cast("double")
    guess = F.ceil((x - start) / w).cast("int")
    fixed = F.when(x <= edge(guess - 1), guess - 1).when(x > edge(guess), guess + 1).otherwise(guess)
    b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    counted = values.where(F.col(value).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    binc = F.col("bin")
    return _finish(spark, counted, bins, edge(binc - 1), edge(binc))


def ecdf(df: DataFrame, value: str) -> DataFrame:
    """Count, cumulative count and cumulative share at each distinct value."""
    cum = cumulative_counts(df, value)
    return cum.select(value, F.col("count").cast("long"), F.col("cumulative").cast("long"),
                      (F.col("cumulative") / F.col("n")).alias("ecdf"))
