"""Dropping lines that many documents repeat.

Two Bloom filters over the keys of all lines, one for keys seen once and one for
keys seen again, are built by every task and merged.  Only lines whose key the
second filter holds are shuffled, as digests, to be counted exactly and to find
the document that keeps the line.  A filter that fills up lets more lines
through to the exact count but never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.session import cut_lineage, ship_package

WHITESPACE = b" \t\n\x0b\x0c\r"
PROBES = 3
#: Bytes of one filter at most; both are sent between tasks in slices and the second one to every executor.
MAX_FILTER_BYTES = 64 << 20
_SLICE = 1 << 16


def line_digests(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 128-bit digest of each line's key, or None for lines whose key is shorter than ``min_chars``.

    The key is the line without ASCII whitespace at both ends, with A-Z in lower case.
    """
    out: list[bytes | None] = []
    for line in text.lower().split(b"\n"):
        key = line.strip(WHITESPACE)
        long_enough = len(key) >= min_chars and (
            len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return out


def probe_bits(digests: list[bytes], n_bits: int) -> np.ndarray:
    """Positions in a filter of ``n_bits`` (a power of two), one row of PROBES for each digest."""
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)
    return (halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) & np.uint64(n_bits - 1)


class SeenFilters:
    """A Bloom filter of keys seen once and one of keys seen again."""

    def __init__(self, n_bits: int):
        self.n_bits = n_bits
        self.once = np.zeros(n_bits // 8, np.uint8)
        self.again = np.zeros(n_bits // 8, np.uint8)

    @staticmethod
    def _holds(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
        return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)

    @staticmethod
    def _put(bits: np.ndarray, at: np.ndarray) -> None:
        np.bitwise_or.at(bits, (at >> np.uint64(3)).ravel(), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8).ravel())

    def add(self, digests: list[bytes]) -> None:
        """Add keys, each once for every document that holds it."""
        counts = pd.Series(digests, dtype=object).value_counts()
        at = probe_bits(list(counts.index), self.n_bits)
        self._put(self.again, at[(counts.to_numpy() > 1) | self._holds(self.once, at)])
        self._put(self.once, at)


def merge_slices(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The seen-again bits of several tasks together: what one of them saw again or two of them saw."""
    once, again = parts[0]
    for other_once, other_again in parts[1:]:
        again = again | other_again | (once & other_once)
        once = once | other_once
    return again


def _repeated_filter(texts: DataFrame, n_bits: int, min_chars: int) -> bytes:
    """The merged filter of keys seen more than once, over a column ``text`` of bytes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(n_bits)
        for batch in batches:
            found: list[bytes] = []
            for text in batch.column(0):
                if text.is_valid:
                    found.extend(set(line_digests(text.as_py(), min_chars)) - {None})
            if found:
                seen.add(found)
        for at in range(0, n_bits // 8, _SLICE):
            once = seen.once[at:at + _SLICE]
            if once.any():
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([at // _SLICE], pa.int64()),
                    "once": pa.array([zlib.compress(once.tobytes(), 1)], pa.binary()),
                    "again": pa.array([zlib.compress(seen.again[at:at + _SLICE].tobytes(), 1)], pa.binary())})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        bits = merge_slices([tuple(np.frombuffer(zlib.decompress(x), np.uint8) for x in pair)
                             for pair in zip(part["once"], part["again"], strict=True)])
        return pd.DataFrame({"slice": [part["slice"].iloc[0]], "again": [zlib.compress(bits.tobytes(), 1)]})

    merged = (texts.mapInArrow(build, "slice long, once binary, again binary")
              .groupBy("slice").applyInPandas(merge, "slice long, again binary"))
    bits = bytearray(n_bits // 8)
    for row in merged.toLocalIterator():
        part = zlib.decompress(row["again"])
        bits[row["slice"] * _SLICE:row["slice"] * _SLICE + len(part)] = part
    return bytes(bits)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", min_docs: int = 3, min_chars: int = 20,
                        max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the one with the largest key.

    Lines end at a newline; they are the same if their keys are (see
    ``line_digests``), and lines with keys under ``min_chars`` code points always
    stay.  Returns ``docs`` with ``text`` replaced by the lines that stay, and
    n_lines and n_dropped.  A null text is one empty line.  A row counts as a
    document: copies of the row with the largest key all keep their lines.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.col(key).alias("cv_key"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # one bit for every 8 bytes of text: lines rarely come under 24 bytes on average
    n_bits = min(8 * max_filter_bytes, max(8 * _SLICE, 1 << (total // 8).bit_length()))
    again = spark.sparkContext.broadcast(_repeated_filter(texts.select("text"), n_bits, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(again.value, np.uint8)
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column(0)):
                if text.is_valid:
                    own = sorted(set(line_digests(text.as_py(), min_chars)) - {None})
                    found.extend(own)
                    rows.extend([row] * len(own))
            if found:
                hit = np.flatnonzero(SeenFilters._holds(bits, probe_bits(found, n_bits)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found[i] for i in hit], pa.binary()), batch.column(1).take(pa.array(np.array(rows)[hit]))],
                    ["line", "cv_key"])

    key_type = docs.schema[key].dataType.simpleString()
    held = cut_lineage(texts.mapInArrow(suspects, f"line binary, cv_key {key_type}"))
    repeated = (held.groupBy("line").agg(F.count("*").alias("n"), F.max("cv_key").alias("keeper"))
                .filter(F.col("n") >= min_docs).select("line", "keeper"))
    drops = (held.join(repeated, "line").filter(~F.col("cv_key").eqNullSafe(F.col("keeper")))
             .groupBy("cv_key").agg(F.collect_set("line").alias("cv_lines")))

    fields = [f for f in docs.schema.fields if f.name not in ("text", "n_lines", "n_dropped")]
    names = [f.name for f in fields]
    joined = (docs.select("text", *names)
              .join(drops.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col("cv_key")), "left").drop("cv_key"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, lines in zip(batch.column("text").to_pylist(), batch.column("cv_lines").to_pylist(), strict=True):
                text = text or ""
                parts = text.split("\n")
                if lines:
                    gone = set(lines)
                    own = [p for p, d in zip(parts, line_digests(text.encode(), min_chars), strict=True) if d not in gone]
                    text = "\n".join(own)
                n_lines.append(len(parts))
                n_dropped.append(len(parts) - len(own) if lines else 0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], [*names, "text", "n_lines", "n_dropped"])

    schema = docs.select(*names, "text").schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(rewrite, schema).select(
        *[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and kept_sha256, the digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
