"""k-means over integer vectors, with centroids ruled out by an n-simplex projection.

Components become whole numbers, so sums, means and distances are exact and the result
is the same on any cluster layout.  A few vectors serve as pivots.  The distances from
a vector to them, measured once, fix an apex over the simplex that the pivots span: its
place in their space and its height above it.  Two apexes bound the distance of their
vectors from below (heights on the same side) and from above (on opposite sides).  In
each round only centroids whose lower bound is within the least upper bound are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.session import cut_lineage, ship_package

PIVOTS = 16
#: Bounds give way by this share of the squared lengths, far more than doubles lose.
_SLACK = 1e-7


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows, in one thread: Python tasks already fill the cores."""
    return np.einsum("ij,kj->ik", a, b)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class SimplexProjection:
    """Apexes over a simplex of pivots; a pivot that lies in the space of those before it is left out."""

    def __init__(self, candidates: np.ndarray):
        self.pivots = candidates[:1]
        self.base = np.zeros((0, 0))  # lower triangular: the pivots' own coordinates, seen from the first one
        self.inverse = self.base
        for pivot in candidates[1:]:
            apex = self.apexes(pivot[None, :])[0]
            if apex[-1] ** 2 > 1e-4 * max(1, squared_distances(self.pivots[:1], pivot)[0]):
                size = len(self.base)
                self.base = np.block([[self.base, np.zeros((size, 1))], [apex[None, :]]])
                self.inverse = np.linalg.inv(self.base)
                self.pivots = np.vstack([self.pivots, pivot])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' space, then the height above it, from distances to the pivots alone."""
        away = np.stack([squared_distances(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        lengths = (self.base ** 2).sum(axis=1)
        products = (away[:, :1] + lengths - away[:, 1:]) / 2
        inside = _products(products, self.inverse)
        height = np.sqrt(np.maximum(away[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def possible_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For apexes of vectors and of centroids, whether each centroid can be the nearest one."""
    long = (vectors ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1)
    lower = long - 2 * _products(vectors, centroids)
    upper = lower + 4 * np.outer(vectors[:, -1], centroids[:, -1])
    slack = _SLACK * long + 1
    return lower - slack <= (upper + slack).min(axis=1, keepdims=True)


def assign(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
           centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equal ones the first) and the squared distance to it."""
    distances = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    possible = possible_centroids(apexes, centroid_apexes)
    for n, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, n])
        distances[rows, n] = squared_distances(vectors[rows], centroid)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, n_clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    key: str = "vec_id", column: str = "embedding", seed: int = 3) -> DataFrame:
    """Assign each vector to one of ``n_clusters`` centroids after ``rounds`` rounds of k-means.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are
    the vectors whose keys have the smallest salted hashes.  Returns the key, cluster,
    distance (squared, in scaled units), cluster_inertia and inertia (distances summed over the cluster
    and over all) and centroid_sha256 (digest of the final centroid).

    Vectors that are null, of another size than ``size``, or hold a null or a number that
    isn't finite take no part, and neither do those with a component so large (for 64
    components, 131,072) that squared distances leave 64 bits.  Repeated rows count
    each time.  With fewer vectors than clusters each starts one; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    key_type = vectors.schema[key].dataType.simpleString()
    largest = 2 ** ((62 - (size - 1).bit_length()) // 2 - 1) - 1
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    usable = (F.size(column) == size) & ~F.exists(scaled, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > largest))
    whole = F.transform(scaled, lambda x: F.floor(x).cast("long"))
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(key).alias("cv_key"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("cv_key").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(max(n_clusters, PIVOTS)).select("vector").collect()
    result = (f"cv_key {key_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    if not first:
        return spark.createDataFrame([], result).withColumnRenamed("cv_key", key)
    start = np.array([row.vector for row in first], np.int64)
    space = SimplexProjection(start[:PIVOTS])
    width = len(space.pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = space.apexes(_matrix(batch.column(1), size, np.int64))
            ends = pa.array(np.arange(0, apexes.size + 1, width), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                                             ["cv_key", "vector", "apex"])

    placed = cut_lineage(rows.mapInArrow(project, f"cv_key {key_type}, vector array<long>, apex array<double>"))

    def assigned(centroids: np.ndarray) -> Callable:
        apexes = space.apexes(centroids)
        return lambda batch: assign(_matrix(batch.column("vector"), size, np.int64),
                                    _matrix(batch.column("apex"), width, np.float64), centroids, apexes)

    def totals(centroids: np.ndarray) -> np.ndarray:
        """For each cluster the sums of all components, the number of vectors and the distances summed."""
        nearest = assigned(centroids)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), size + 2), np.int64)
            for batch in batches:
                cluster, distance = nearest(batch)
                values = np.column_stack([_matrix(batch.column("vector"), size, np.int64),
                                          np.ones(len(cluster), np.int64), distance])
                np.add.at(sums, cluster, values)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

        found = placed.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        return np.array([row.total for row in sorted(found.collect())], np.int64).reshape(-1, size + 2)

    centroids = start[:n_clusters]
    for _ in range(rounds):
        sums = totals(centroids)
        count = sums[:, size:size + 1]
        centroids = np.where(count > 0, sums[:, :size] // np.maximum(count, 1), centroids)
    inertia = totals(centroids)[:, -1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    nearest = assigned(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("cv_key"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                 pa.array(np.full(len(cluster), inertia.sum())), pa.array(digests[cluster].tolist(), pa.string())],
                ["cv_key", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return placed.mapInArrow(label, result).withColumnRenamed("cv_key", key)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings of 64 components in 8 clusters after 10 rounds."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
