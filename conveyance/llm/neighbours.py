"""Approximate nearest neighbours by a forest of hash prefixes.

Vectors are hashed to long bit strings by random hyperplanes, a different set for
each tree, and every tree keeps its strings sorted.  A query goes down each tree
to the strings with the longest prefix in common with its own.  All trees then go
up together, a bit at a time, until the ranges of matching strings hold enough
matches and enough different candidates, which are ranked by their exact inner product.

Vectors are dealt over blocks, each with a forest of its own that one task builds,
and the best of all blocks are merged.  Equal vectors are indexed once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.session import cut_lineage, ship_package

BLOCK_ROWS = 8_192
TREES = 64
BITS = 24
#: Matches that a query looks for in all trees of a block together, as a multiple of the block's rows.
#: Vectors without clusters need about this much for nine in ten of their true neighbours.
MATCHES_PER_ROW = 1.2
#: Different candidates that a query needs at least, as a multiple of the neighbours wanted; smaller blocks are searched
#: whole.  One vector can match in every tree, so matches alone don't tell how many were found.
CANDIDATES_PER_NEIGHBOUR = 10
_COPIES_SALT = 64


class PrefixForest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 5):
        self.vectors, self.bits = vectors, bits
        random = np.random.default_rng(seed)
        # one more coordinate makes all vectors equally long, so that angles rank as inner products do
        self.longest = float((vectors ** 2).sum(axis=1).max(initial=0.0))
        self.planes = random.normal(size=(trees, vectors.shape[1] + 1, bits))
        extra = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0.0))
        codes = self._codes(np.column_stack([vectors, extra]))
        self.orders = np.argsort(codes, axis=1, kind="stable")
        self.strings = np.take_along_axis(codes, self.orders, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        values = np.int64(1) << np.arange(self.bits, dtype=np.int64)[::-1]
        return np.stack([(vectors @ planes > 0) @ values for planes in self.planes])

    def candidates(self, queries: np.ndarray, enough: float, different: int) -> list[np.ndarray]:
        """For each query the positions of vectors in the prefix ranges of all trees.

        The ranges together hold at least ``enough`` matches and ``different`` vectors, or the whole block.
        """
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
        waiting = np.arange(len(queries))
        for depth in range(self.bits, -1, -1):
            low = codes[:, waiting] >> (self.bits - depth) << (self.bits - depth)
            first = np.stack([np.searchsorted(s, q) for s, q in zip(self.strings, low, strict=True)])
            last = np.stack([np.searchsorted(s, q + (1 << (self.bits - depth)))
                             for s, q in zip(self.strings, low, strict=True)])
            ready = ((last - first).sum(axis=0) >= enough) | (depth == 0)
            for at in np.flatnonzero(ready):
                seen = np.zeros(len(self.vectors), bool)
                for order, a, b in zip(self.orders, first[:, at], last[:, at], strict=True):
                    seen[order[a:b]] = True
                if depth and np.count_nonzero(seen) < min(different, len(seen)):
                    ready[at] = False
                else:
                    found[waiting[at]] = np.flatnonzero(seen)
            waiting = waiting[~ready]
            if not len(waiting):
                break
        return found


def _usable(column: str) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                       column: str = "embedding", matches_per_row: float = MATCHES_PER_ROW) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Both tables have an id and a vector; ids are unique.  Returns query_id, rank
    (from 1), vec_id and score, in double precision; equal scores rank by id, and
    fewer candidates than ``k`` are all returned.  Vectors that are null, zero, or
    hold a null or a number that isn't finite take no part, and vectors meet only
    others of their length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    wanted = F.transform(column, lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.filter(_usable(column)).select(F.col(key).alias("id"), wanted.alias("vector"))
    asked = queries.filter(_usable(column)).select(F.col(key).alias("id"), wanted.alias("vector"))
    # copies of a vector tie, so a query can need only the k + 1 smallest ids of each; salted, as one may be very common
    salted = Window.partitionBy("vector", "salt").orderBy("id")
    whole = Window.partitionBy("vector").orderBy("id")
    few = (rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_COPIES_SALT)))
           .withColumn("n", F.row_number().over(salted)).filter(F.col("n") <= k + 1)
           .withColumn("n", F.row_number().over(whole)).filter(F.col("n") <= k + 1))
    distinct = cut_lineage(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                           .withColumn("block_hash", F.xxhash64("vector")))
    different = cut_lineage(asked.select("vector").distinct())
    n_blocks = distinct.count() // BLOCK_ROWS + 1
    n_chunks = different.count() // BLOCK_ROWS + 1
    every_block, every_chunk = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_blocks, n_chunks))
    left = (distinct.withColumn("block", F.pmod("block_hash", F.lit(n_blocks)).cast("int"))
            .select("block", every_chunk.alias("chunk"), F.size("vector").alias("length"), "vector", "ids"))
    right = (different.withColumn("chunk", F.pmod(F.xxhash64("vector"), F.lit(n_chunks)).cast("int"))
             .select(every_block.alias("block"), "chunk", F.size("vector").alias("length"), "vector"))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame({"vector": [], "ids": [], "score": []})
        data, wants = np.stack(index["vector"].to_numpy()), np.stack(asked["vector"].to_numpy())
        least = np.array([ids[0] for ids in index["ids"]])
        forest = PrefixForest(data)
        query, place, score = [], [], []
        different = CANDIDATES_PER_NEIGHBOUR * (k + 1)
        for n, near in enumerate(forest.candidates(wants, matches_per_row * len(data), different)):
            scores = data[near] @ wants[n]
            if len(near) > k + 1:
                # ties at the last place stay until ids decide
                close = scores >= np.partition(scores, -k - 1)[-k - 1]
                near, scores = near[close], scores[close]
            best = np.lexsort((least[near], -scores))[:k + 1]
            query.append(np.full(len(best), n))
            place.append(near[best])
            score.append(scores[best])
        query, place = np.concatenate(query), np.concatenate(place)
        return pd.DataFrame({"vector": asked["vector"].to_numpy()[query], "ids": index["ids"].to_numpy()[place],
                             "score": np.concatenate(score)})

    keys = ["block", "chunk", "length"]
    id_type = vectors.schema[key].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, f"vector array<double>, ids array<{id_type}>, score double")
    by_score = Window.partitionBy("vector").orderBy(F.desc("score"), F.col("ids")[0])
    best = (found.withColumn("n", F.row_number().over(by_score)).filter(F.col("n") <= k + 1)
            .groupBy("vector").agg(F.collect_list(F.struct("score", "ids")).alias("near")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.select(F.col("id").alias("query_id"), "vector").join(best, "vector")
            .select("query_id", F.inline("near")).select("query_id", "score", F.explode("ids").alias("id"))
            .filter("id <> query_id").withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for each whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
