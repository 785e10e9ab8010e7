"""Matching energy certificates to sales: address keys, exact matches, an
exact-under-threshold fuzzy match, and certificate history per property.

The fuzzy match compares the different addresses of a postcode.  Most postcodes hold
few, so their pairs are formed by a plain join.  A crowded postcode can hold a large share of
all sales; its addresses are packed into bands, and every band of certificates meets every band of sales.
Bands are shuffled once and read again by each task that needs them, so disk grows with the addresses.
Two bands first compare lengths and the letters used: ``d`` edits take away or add at
most ``d`` letters.  Only pairs that pass go on, and their true edit distance
is taken at once, so pairs are neither shuffled nor stored.  No pair that can reach the threshold is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.functions.addresses import address_key, expand_abbreviations
from conveyance.functions.postcodes import canonical_postcode
from conveyance.session import cut_lineage, ship_package

#: A postcode with more pairs of addresses than this is crowded.
CROWDED_PAIRS = 100_000
#: Addresses in one band of a crowded postcode.
BAND_SIZE = 20_000


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per transaction id (copies of a sale are identical; the smallest
    whole-row struct is kept so the choice is deterministic)."""
    cols = [c for c in sales.columns if c != "transaction_id"]
    return (sales.groupBy("transaction_id").agg(F.min(F.struct(*cols)).alias("_r"))
            .select("transaction_id", "_r.*"))


def certificate_keys(certs: DataFrame) -> DataFrame:
    return certs.select(F.lit("certificate").alias("source"), F.col("lmk_key").alias("id"),
                        canonical_postcode("postcode").alias("postcode"),
                        address_key("address1", "address2").alias("address_key"))


def sale_keys(sales: DataFrame) -> DataFrame:
    return sales.select(F.lit("sale").alias("source"), F.col("transaction_id").alias("id"),
                        canonical_postcode("postcode").alias("postcode"),
                        address_key("saon", "paon", "street").alias("address_key"))


def exact_pairs(cert_keys: DataFrame, sale_keys_: DataFrame) -> DataFrame:
    """(lmk_key, transaction_id) pairs with equal non-null postcode and address key."""
    c = cert_keys.where(F.col("postcode").isNotNull()).select(
        F.col("id").alias("lmk_key"), "postcode", "address_key")
    s = sale_keys_.where(F.col("postcode").isNotNull()).select(
        F.col("id").alias("transaction_id"), "postcode", "address_key")
    return c.join(s, ["postcode", "address_key"]).select("lmk_key", "transaction_id")


def exactly_matched(cert_keys: DataFrame, sale_keys_: DataFrame) -> DataFrame:
    """lmk_key of the certificates that have an exact pair; the pairs themselves are not formed."""
    return cert_keys.join(sale_keys_, ["postcode", "address_key"], "left_semi").select(F.col("id").alias("lmk_key"))


def letter_masks(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each key's length and a 64-bit mask of its letters, a letter's second occurrence counting as another letter."""
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))
    letters = np.frombuffer("".join(keys).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = np.sort(np.repeat(np.arange(len(keys)), lengths) << 21 | letters)
    first = np.flatnonzero(np.diff(letters, prepend=-1))
    occurrence = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
    bits = np.uint64(1) << ((letters & 0x1FFFFF) * 11 + occurrence * 29 & 63).astype(np.uint64)
    masks = np.zeros(len(keys), np.uint64)
    filled = lengths > 0
    if len(letters):
        masks[filled] = np.bitwise_or.reduceat(bits, (np.cumsum(lengths) - lengths)[filled])
    return lengths, masks


def _alike_in_letters(certs: list[str], sales: list[str], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose lengths and letters allow a similarity of ``threshold``."""
    lengths, masks = letter_masks(sales)
    order = np.argsort(lengths, kind="stable")
    lengths, masks = lengths[order], masks[order]

    @lru_cache(None)
    def reach(length: int) -> tuple[int, int, np.ndarray]:
        edits = np.floor((1 - threshold) * np.maximum(lengths, length) + 1e-9)
        near = np.flatnonzero(np.abs(lengths - length) <= edits)  # without gaps, as lengths are in order
        start, end = (near[0], near[-1] + 1) if len(near) else (0, 0)
        return start, end, np.minimum(edits[start:end], 64).astype(np.uint8)

    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    other, n_other = np.empty_like(masks), np.empty(len(masks), np.uint8)  # reused, as new ones for each key take longer than the filter
    for at, (length, mask) in enumerate(zip(*letter_masks(certs), strict=True)):
        start, end, edits = reach(int(length))
        np.bitwise_and(masks[start:end], ~mask, out=other[:end - start])
        found = np.flatnonzero(np.bitwise_count(other[:end - start], out=n_other[:end - start]) <= edits)
        found = found[np.bitwise_count(mask & ~masks[start:end][found]) <= edits[found]]
        left.append(np.full(len(found), at))
        right.append(order[start + found])
    return np.concatenate(left), np.concatenate(right)


def _crowded_pairs(certs: DataFrame, sales: DataFrame, sizes: DataFrame, threshold: float, side: int) -> DataFrame:
    """Plausible pairs (postcode, a, b, transaction_id) of the postcodes in ``sizes``, from bands of about ``side`` addresses."""
    ship_package(certs.sparkSession)
    n_tasks = int(certs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def bands(size: str) -> Column:
        return F.ceil(F.col(size) / side)

    n_certs, n_sales = sizes.agg(F.sum(bands("n_certs")), F.sum(bands("n_sales"))).first()
    cert_parts = min(n_certs, math.isqrt(n_tasks) + 1)
    sale_parts = min(n_sales, n_tasks // cert_parts + 1)

    def packed(rows: DataFrame, size: str, parts: int, name: str, *columns: str) -> DataFrame:
        """A row for each band, dealt evenly over ``parts`` partitions."""
        return (rows.join(F.broadcast(sizes), "postcode")
                .groupBy("postcode", F.pmod(F.xxhash64("key"), bands(size)).alias("band"))
                .agg(F.collect_list(F.struct(*columns)).alias(name))
                .repartitionById(parts, (F.pmod(F.xxhash64("postcode"), F.lit(parts)) + F.col("band")).cast("int"))
                .select("postcode", name))

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                c, s = batch["certs"][at].values, batch["sales"][at].values
                left, right = _alike_in_letters(c.field("key").to_pylist(), s.field("key").to_pylist(), threshold)
                c, s = c.take(pa.array(left)), s.take(pa.array(right))
                postcode = pa.array([batch["postcode"][at].as_py()] * len(left), pa.string())
                yield pa.RecordBatch.from_arrays([postcode, c.field("key"), s.field("key"), s.field("transaction_id")],
                                                 ["postcode", "a", "b", "transaction_id"])

    # each task reads one partition of either side, so that no band is copied for the bands it meets
    met = packed(certs, "n_certs", cert_parts, "certs", "key").hint("shuffle_replicate_nl").join(
        packed(sales, "n_sales", sale_parts, "sales", "key", "transaction_id"), "postcode")
    return met.mapInArrow(plausible, "postcode string, a string, b string, transaction_id string")


def fuzzy_pairs(certs: DataFrame, sales: DataFrame, threshold: float = 0.85, crowded_pairs: int = CROWDED_PAIRS,
                band_size: int = BAND_SIZE) -> DataFrame:
    """Best sale per certificate with ``1 - d / max(len) >= threshold``, and that sale's postcode and key.

    ``certs`` has (lmk_key, postcode, key); ``sales`` has (transaction_id,
    postcode, key), copies allowed.  Only sales in postcodes that hold a certificate take part.
    """
    certs = cut_lineage(certs.select("lmk_key", "postcode", "key").where("lmk_key IS NOT NULL"))
    # the score depends on the keys alone, so each is compared once; of the sales at an
    # address the smallest id, which wins ties, stands for all
    wanted = cut_lineage(certs.select("postcode", "key").distinct())
    sales = cut_lineage(sales.join(wanted.select("postcode").distinct(), "postcode", "left_semi")
                        .groupBy("postcode", "key").agg(F.min("transaction_id").alias("transaction_id"))
                        .where("transaction_id IS NOT NULL"))
    sizes = (wanted.groupBy("postcode").agg(F.count("*").alias("n_certs"))
             .join(sales.groupBy("postcode").agg(F.count("*").alias("n_sales")), "postcode"))
    # few: each has hundreds of addresses
    crowded = cut_lineage(sizes.where(F.col("n_certs") * F.col("n_sales") > crowded_pairs))
    names = F.broadcast(crowded.select("postcode"))
    most = F.greatest(F.length("a"), F.length("b"))
    few = (wanted.join(names, "postcode", "left_anti").withColumnRenamed("key", "a")
           .join(sales.join(names, "postcode", "left_anti").withColumnRenamed("key", "b"), "postcode")
           .where(F.abs(F.length("a") - F.length("b")) <= F.floor((1 - threshold) * most + 1e-9)))
    pairs = few.select("postcode", "a", "b", "transaction_id")
    if not crowded.isEmpty():
        pairs = pairs.unionByName(_crowded_pairs(wanted, sales, crowded, threshold, band_size))
    score = F.when(most == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.levenshtein("a", "b") / most)
    best = (pairs.withColumn("score", score).where(F.col("score") >= threshold).groupBy("postcode", F.col("a").alias("key"))
            .agg(F.min(F.struct((-F.col("score")).alias("_neg"), "transaction_id", "postcode", F.col("b").alias("key"))).alias("_b")))
    return certs.join(best, ["postcode", "key"]).groupBy("lmk_key").agg(F.min("_b").alias("_b")).select(
        "lmk_key", "_b.transaction_id", (-F.col("_b._neg")).alias("score"), "_b.postcode", "_b.key")


def fuzzy_inputs(cert_keys: DataFrame, sale_keys_: DataFrame, exact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unmatched certificates and all distinct sales, with abbreviations expanded."""
    unmatched = cert_keys.where(F.col("postcode").isNotNull()) \
        .join(exact.select(F.col("lmk_key").alias("id")).distinct(), "id", "left_anti")
    certs = unmatched.select(F.col("id").alias("lmk_key"), "postcode",
                             expand_abbreviations("address_key").alias("key"))
    sales = sale_keys_.where(F.col("postcode").isNotNull()).select(
        F.col("id").alias("transaction_id"), "postcode", expand_abbreviations("address_key").alias("key"))
    return certs, sales


def latest_by(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """Per key, the fields of the row greatest in ``order`` (a partial aggregate)."""
    return (df.groupBy(key)
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                *[F.col(c) for c in fields])).alias("_m"),
                 F.count(F.lit(1)).alias("_n"))
            .select(key, *[F.col(f"_m.{c}").alias(c) for c in fields], "_n"))
