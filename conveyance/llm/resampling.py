"""Resample documents towards a target distribution of wording.

Words and short runs of words fall into hashed buckets.  A bucket's gain says how
much likelier it is in the target texts than in all documents.  A document's weight
is its mean gain, read off one array of gains, and random noise that belongs to its
key turns the best scores into a draw without replacement by weight.

Ranks come from a distributed radix sort.  Each pass orders the rows by one digit of
the composite key (score, then document key), the least digit first, and keeps the
order of equal digits: rows are counted for each digit and block of positions, prefix
sums of the counts give each such group its first place, and each row its place from
there.  No task sorts more than one block, whatever the scores are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.session import cut_lineage, ship_package

BUCKETS = 10_000
#: A digit of the sort has this many bits; the table of first places by digit has 2 to this power rows at most.
DIGIT_BITS = 16
#: A block has 2 to this power positions.
BLOCK_BITS = 20
#: A-Z become lower case, all other ASCII characters but letters and digits become spaces.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes | None, max_words: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """The bucket of each run of 1 to ``max_words`` words, repeats included, and the number of words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    hashes = list(map(crc32, words))
    found = list(hashes)
    for n in range(1, max_words):
        # the hash of a longer run goes on from that of the run without its last word
        hashes = [crc32(b" " + word, before) for before, word in zip(hashes, words[n:], strict=False)]
        found += hashes
    return np.array(found, np.int64) % buckets, len(words)


def bucket_counts(texts: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts (one binary column) fall into each bucket; tasks send one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in all documents."""
    all_rows, target_rows, n = int(everywhere.sum()), int(target.sum()), len(everywhere)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_rows + n) / ((s + 1) * (target_rows + n))))
                     for s, t in zip(everywhere.tolist(), target.tolist(), strict=True)], np.int64)


def _digits(rows: DataFrame, key: str) -> list[Column]:
    """The digits of a column of longs in which its values differ, the least one first."""
    flipped = F.col(key).bitwiseXOR(F.lit(-1 << 63))  # orders negative numbers first
    ends = rows.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    bits = 0 if ends["low"] is None else ((ends["low"] ^ ends["high"]) & ((1 << 64) - 1)).bit_length()
    return [F.shiftrightunsigned(flipped, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            for shift in range(0, bits, DIGIT_BITS)]


def radix_sorted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``position``, their place (from 0) when ordered by the ``keys``, columns of longs without nulls.

    The first key counts most.  Rows equal in all keys keep the order that they have
    in ``rows``, which should be stored (a checkpoint or a table).  The names position,
    digit, block, n, first, before and within are reserved.
    """
    passes = [digit for key in reversed(keys) for digit in _digits(rows, key)]
    rows = rows.withColumn("position", F.monotonically_increasing_id())
    group = ["digit", "block"]
    earlier_digits = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    for digit in passes or [F.lit(0).cast("long")]:
        dealt = rows.withColumns({"digit": digit, "block": F.shiftright("position", BLOCK_BITS)})
        counts = dealt.groupBy(*group).agg(F.count("*").alias("n"))
        firsts = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
            "digit", F.coalesce(F.sum("n").over(earlier_digits), F.lit(0)).alias("first"))
        places = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0))).join(firsts, "digit")
        within = F.row_number().over(Window.partitionBy(*group).orderBy("position")) - 1
        moved = dealt.withColumn("within", within).join(places.drop("n"), group)
        rows = cut_lineage(moved.withColumn("position", F.col("first") + F.col("before") + F.col("within"))
                           .drop(*group, "first", "before", "within"))
    return rows


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
             max_words: int = 1, min_words: int = 20, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those whose wording is like that of the target texts.

    Returns for every document its key, n_features, weight (mean gain, 0 without
    features), score (weight plus noise that depends on seed and key alone) and rank:
    1, 2, 3... for those drawn, else null.  Documents under ``min_words`` words are
    never drawn and don't count for the percentage.  Equal scores rank by key, which
    is an integer; a null key comes last, and copies of a row rank one after another.
    Null texts have no words.  An empty target gives every bucket a gain by its size alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key_type = docs.schema[key].dataType.simpleString()
    body = F.col(text).cast("binary").alias("text")
    gains = bucket_gains(bucket_counts(docs.select(body), max_words, buckets),
                         bucket_counts(target.select(F.col(text).cast("binary")), max_words, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, draw in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                found, n_words = feature_buckets(value.as_py(), max_words, buckets)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
                rows.append((n_words, len(found), weight, weight + noise))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["cv_key", "n_words", "n_features", "weight", "score"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long").alias("draw")
    scored = cut_lineage(docs.select(F.col(key).alias("cv_key"), body, draw).mapInArrow(
        score, f"cv_key {key_type}, n_words long, n_features long, weight long, score long"))
    able = scored.filter(F.col("n_words") >= min_words)
    order = able.withColumns({"falling": -F.col("score"), "rising": F.coalesce(F.col("cv_key").cast("long"), F.lit((1 << 63) - 1))})
    n_drawn = able.count() * percent // 100
    place = F.col("position") + 1
    ranked = radix_sorted(order, ["falling", "rising"]).withColumn("rank", F.when(place <= n_drawn, place))
    rest = scored.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("cv_key").alias(key), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(rest.select(*columns))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents drawn towards the wording of the benchmark; every document with its weight and rank."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
