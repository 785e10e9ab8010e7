"""Sharding a corpus by a pseudo-random permutation of its row numbers.

Every row gets a global number that depends only on the data, never on files
or partitions.  A keyed Feistel network permutes those numbers; numbers that
leave the range are sent through again until they return to it (cycle walking),
which keeps the mapping one to one.  The permuted number gives the shard
(remainder) and the slot in it (quotient), so shard sizes differ by one row at
most, and both can be computed, or inverted, without looking at the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.llm.numbering import bucket_bits, content_hash, running_totals, shuffled_bucket, tie_break
from conveyance.session import ship_package

ROUNDS = 6
_MASK = (1 << 64) - 1


def _round_keys(seed: int) -> list[np.uint64]:
    keys, state = [], seed & _MASK
    for _ in range(ROUNDS):
        state = (state * 6364136223846793005 + 1442695040888963407) & _MASK
        keys.append(np.uint64(state ^ (state >> 29)))
    return keys


def _mix(values: np.ndarray, key: np.uint64) -> np.ndarray:
    x = (values + key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _feistel(values: np.ndarray, half_bits: int, keys: list[np.uint64], inverse: bool) -> np.ndarray:
    half, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = values >> half, values & mask
    if inverse:
        left, right = right, left
        keys = keys[::-1]
    for key in keys:
        left, right = right, left ^ (_mix(right, key) & mask)
    if inverse:
        left, right = right, left
    return (left << half) | right


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permute numbers from 0 to n - 1, or undo it with ``inverse``."""
    if n <= 1 or not len(numbers):
        return np.asarray(numbers, dtype=np.int64).copy()
    half_bits, keys = max(1, ((n - 1).bit_length() + 1) // 2), _round_keys(seed)
    out = _feistel(np.asarray(numbers).astype(np.uint64), half_bits, keys, inverse)
    outside = np.flatnonzero(out >= np.uint64(n))
    while len(outside):
        out[outside] = _feistel(out[outside], half_bits, keys, inverse)
        outside = outside[out[outside] >= np.uint64(n)]
    return out.astype(np.int64)


def shard_rows(df: DataFrame, key: str, n_shards: int = 8, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... without gaps in each shard) to every row.

    Rows are numbered by a hash of ``key``, then the key (nulls first), then all
    other columns, so a rerun over the same rows gives the same shards however
    they are stored.  Repeated rows are kept and placed separately.  An empty
    table stays empty.  Columns already named shard or slot are replaced; names
    starting with ``_cv_`` are reserved.
    """
    ship_package(df.sparkSession)
    n = df.count()
    bits = bucket_bits(n)
    rows = df.withColumn("_cv_hash", content_hash(df, key, seed))
    numbered = running_totals(rows.withColumnRenamed("_cv_hash", "cv_hash"), {"cv_number": F.lit(1)},
                              shuffled_bucket(F.col("cv_hash"), bits),
                              [F.col("cv_hash"), F.col(key), tie_break(df)])

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("cv_place", permuted(F.col("cv_number")))
    return placed.withColumns({"shard": (F.col("cv_place") % n_shards).cast("int"),
                               "slot": F.expr(f"cv_place div {n_shards}")}).drop("cv_hash", "cv_number", "cv_place")


def document_shards(spark: SparkSession, root: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with row counts at most one apart between shards.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 (of the
    UTF-8 text; a null text counts as empty), law ("rows"), shard, slot, and
    grown_shard, which stays null as an added shard moves rows between all.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
