"""Running totals over tables too large for one sorted partition.

A window over a whole table, or over a source holding a third of it, would sort
those rows in one task.  Here rows are cut into ordered buckets, totals run
inside each bucket, and the sums of earlier buckets are added from a small
table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one bucket should hold; a bucket is sorted by one task.
ROWS_PER_BUCKET = 50_000


def bucket_bits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bits of a bucket number that leave about ``rows_per_bucket`` rows in each bucket."""
    return max(1, (max(1, n_rows) // rows_per_bucket).bit_length())


def shuffled_bucket(shuffle_key: Column, bits: int) -> Column:
    """The leading bits of a 64-bit hash, so that buckets are ordered as the hash is (unsigned)."""
    return F.shiftrightunsigned(shuffle_key, 64 - bits)


def content_hash(df: DataFrame, key: str, seed: int) -> Column:
    """A 64-bit hash of the key, which orders rows at random but always alike."""
    return F.xxhash64(F.lit(seed), F.col(key))


def tie_break(df: DataFrame) -> Column:
    """A hash of every hashable column: rows that still tie are copies of each other."""
    plain = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("map", "variant")]
    return F.xxhash64(*[F.col(f"`{name}`") for name in plain])


def running_totals(df: DataFrame, totals: dict[str, Column], bucket: Column, order: list[Column],
                   by: str | None = None) -> DataFrame:
    """Add, for each name in ``totals``, the sum of that column over all earlier rows.

    Rows are earlier if their ``bucket`` is smaller, or if ``order`` puts them
    first within the bucket.  With ``by``, totals restart for each of its values
    (null is a value too).  The first row gets 0.  Names starting with ``_cv_``
    are reserved for working columns.
    """
    part = F.col(by) if by else F.lit(0)
    rows = df.withColumns({"_cv_part": part, "_cv_bucket": bucket} | {f"_cv_add_{n}": c for n, c in totals.items()})
    sums = rows.groupBy("_cv_part", "_cv_bucket").agg(*[F.sum(f"_cv_add_{n}").alias(f"_cv_sum_{n}") for n in totals])
    earlier = Window.partitionBy("_cv_part").orderBy("_cv_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("_cv_part").alias("_cv_p"), F.col("_cv_bucket").alias("_cv_b"),
                          *[F.coalesce(F.sum(f"_cv_sum_{n}").over(earlier), F.lit(0)).alias(f"_cv_off_{n}")
                            for n in totals])
    within = (Window.partitionBy("_cv_part", "_cv_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({f"_cv_in_{n}": F.coalesce(F.sum(f"_cv_add_{n}").over(within), F.lit(0)) for n in totals})
    joined = rows.join(offsets, F.col("_cv_part").eqNullSafe(F.col("_cv_p")) & (F.col("_cv_bucket") == F.col("_cv_b")))
    out = joined.withColumns({n: F.col(f"_cv_in_{n}") + F.col(f"_cv_off_{n}") for n in totals})
    return out.drop(*[c for c in out.columns if c.startswith("_cv_")])
