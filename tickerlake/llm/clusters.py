"""Clusters of embeddings around centroids, in whole numbers.

Of two centroids a and b, a vector x is nearer to b exactly if it lies beyond the plane
half-way between them: x . 2(b - a) > |b|^2 - |a|^2. These normals and thresholds are
computed once for all pairs. Each vector then runs a tournament: the leader meets every
other centroid once, and a test of the sign leaves one of the two, the one with the
smaller number on the plane itself. Only the distance to the winner is computed.

Tasks add up their vectors per centroid before anything is shuffled, so a cluster that
holds most rows costs no more than others. The driver sees centroids only.

Defined results: vectors with NULL, infinite or NaN entries, or of another length, are left
out; repeated vectors and ids all stay; with fewer vectors than centroids each one starts
a cluster; without any the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.tables import read_table
from tickerlake.llm.vectors import matrix, whole_vectors
from tickerlake.session import work_folder
from tickerlake.sources import sinks

BLOCK_ROWS = 1024  # vectors compared at a time, so that their normals stay in the cache


class Bisectors:
    """The planes half-way between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each vector; ties: the smaller number."""
        leaders = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), BLOCK_ROWS):
            block, leader = vectors[start:start + BLOCK_ROWS], leaders[start:start + BLOCK_ROWS]
            for rival in range(1, len(self.centroids)):
                beyond = np.einsum("ij,ij->i", block, self.normals[leader, rival])
                leader[beyond > self.thresholds[leader, rival]] = rival
        return leaders


def first_centroids(vectors: DataFrame, count: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the ``count`` smallest hashes, in the order of the hashes."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = vectors.orderBy(F.sha2(name.cast("binary"), 256), "whole").limit(count).collect()
    return np.array([row["whole"] for row in first], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without any stays."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        # The last column counts the vectors.
        sums = np.zeros((count, dimensions + 1), np.int64)
        for batch in batches:
            block = matrix(batch, dimensions)
            nearest = planes.nearest(block)
            order = np.argsort(nearest, kind="stable")
            present, starts = np.unique(nearest[order], return_index=True)
            if len(present):
                counted = np.column_stack([block, np.ones(len(block), np.int64)])
                sums[present] += np.add.reduceat(counted[order], starts)
        cluster, component = np.nonzero(sums)
        yield pa.record_batch([cluster, component, sums[cluster, component]],
                              names=["cluster", "component", "total"])

    parts = vectors.mapInArrow(run, "cluster long, component long, total long")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    sums = np.zeros((count, dimensions + 1), object)
    for row in parts.groupBy("cluster", "component").agg(total).collect():
        sums[row["cluster"], row["component"]] = int(row["total"])
    return np.array([[s // sum_[-1] for s in sum_[:-1]] if sum_[-1] else old
                     for sum_, old in zip(sums.tolist(), centroids.tolist())], np.int64)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance): the nearest centroid of each vector, and its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            block = matrix(batch, centroids.shape[1])
            nearest = planes.nearest(block)
            distance = ((block - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.record_batch([batch["id"], nearest.astype(np.int32), distance],
                                  names=["id", "cluster", "distance"])

    return vectors.mapInArrow(run, StructType([
        vectors.schema["id"], *StructType.fromDDL("cluster int, distance long")]))


def cluster(spark: SparkSession, rows: DataFrame, centroids: int = 40, rounds: int = 5,
            scale: int = 256, dimensions: int = 64, seed: str = "2", id_column: str = "vec_id",
            vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector, and the centroids after ``rounds`` moves.

    ``rows`` may have any further columns. Distances are squares of whole numbers, with
    all entries scaled by ``scale``.
    """
    vectors = whole_vectors(rows, scale, dimensions, id_column, vector_column)
    middle = first_centroids(vectors, centroids, seed)
    if not len(middle):
        middle = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        middle = moved(vectors, middle)
    found = sinks.materialize(spark, assigned(vectors, middle), work_folder(spark, "clusters"))
    return found, middle


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with the inertia of the cluster and of all.

    Inertia is the sum of squared distances; one beyond 64 bits is NULL.
    """
    found, centroids = cluster(spark, read_table(spark, folder, "embeddings"))
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("of_cluster"))
    total = inertia.agg(F.sum("of_cluster")).first()[0]
    # One row per centroid.
    about = F.broadcast(inertia.join(digests, "cluster"))
    return found.join(about, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance",
        F.col("of_cluster").try_cast("long").alias("cluster_inertia"),
        F.lit(total).try_cast("long").alias("inertia"), "centroid_sha256")
