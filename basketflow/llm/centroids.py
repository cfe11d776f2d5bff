"""Clustering of vectors around centroids, exact in whole numbers.

Every round assigns each vector to its nearest centroid and moves the centroids
to the means.  Most distances need not be computed: for any two pivots p and s,
Ptolemy's inequality gives

    d(x, c) * d(p, s) >= |d(x, p) * d(c, s) - d(x, s) * d(c, p)|

A few pivot pairs are fixed at the start, and each vector is stored with its
distances to them.  A centroid whose bound is above the best distance found is
left out; the bound is rounded down by more than its arithmetic can err, so
ties and near misses are always computed.

Components are whole multiples of 1/1024, so all distances and means are exact
and equal runs give equal clusters, however the table is divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

SCALE = 1024
# Scaled components below this bound keep squared distances within 64 bits.
LARGEST = 2**27
PIVOT_PAIRS = 6
# Vectors that pivots are chosen from.
PIVOT_CANDIDATES = 64
# Relative error that is allowed for in the bounds, far above the true one.
SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def pivot_pairs(candidates: np.ndarray) -> np.ndarray:
    """Up to ``PIVOT_PAIRS`` pairs of vectors, each as far apart as can be."""
    pairs: list[tuple[int, int]] = []
    apart = squared(candidates[:, None], candidates[None, :])
    while len(pairs) < PIVOT_PAIRS and apart.size and apart.max() > 0:
        i, j = np.unravel_index(apart.argmax(), apart.shape)
        pairs.append((i, j))
        for used in (i, j):
            apart[used, :] = apart[:, used] = 0
    return candidates[np.array(pairs, dtype=int).reshape(-1, 2)]


@dataclass(frozen=True)
class Clusters:
    centroids: np.ndarray
    pivots: np.ndarray

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Lower bounds of the distance of each vector to each centroid."""
        low = np.zeros((len(to_pivots), len(self.centroids)))
        for i, (p, s) in enumerate(self.pivots):
            left = to_pivots[:, 2 * i, None] * np.sqrt(squared(self.centroids, s))
            right = to_pivots[:, 2 * i + 1, None] * np.sqrt(squared(self.centroids, p))
            safe = np.abs(left - right) - SLACK * (left + right)
            np.maximum(low, safe / np.sqrt(squared(p, s)), out=low)
        return low

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid of each vector (ties: the smaller number), the
        squared distance, and how many distances were computed."""
        low = self.bounds(to_pivots)
        cluster = low.argmin(axis=1)
        best = squared(vectors, self.centroids[cluster])
        first, computed = cluster.copy(), len(vectors)
        for number, centroid in enumerate(self.centroids):
            open_rows = np.flatnonzero((low[:, number] ** 2 * (1 - 4 * SLACK) <= best) & (first != number))
            distance = squared(vectors[open_rows], centroid)
            computed += len(open_rows)
            held = best[open_rows]
            nearer = (distance < held) | ((distance == held) & (number < cluster[open_rows]))
            best[open_rows[nearer]], cluster[open_rows[nearer]] = distance[nearer], number
        return cluster, best, computed


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """``vec_id, vector`` with whole components; see ``cluster`` for those left out."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return vectors.where((F.size("embedding") == length) & F.coalesce(fits, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector")
    )


def order_key(seed: int) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, length: int = 64) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``
    of every vector of ``length`` components in ``vec_id, embedding``.

    The first centroids are the ``k`` vectors whose ids have the smallest seeded
    hashes (all vectors, if fewer).  A centroid without vectors stays where it
    is.  Distances are squared and in units of 1/1024; inertia is their sum.
    Vectors that are NULL, of another length, or with a component that is NULL,
    not finite or beyond 131,072 take no part.  Repeated rows count as often as
    they occur.
    """
    spark = vectors.sparkSession
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    whole = whole_vectors(vectors, length)
    drawn = whole.orderBy(order_key(seed), "vector").limit(max(k, PIVOT_CANDIDATES)).collect()
    if not drawn:
        return spark.createDataFrame([], result)
    drawn = np.array([row["vector"] for row in drawn], dtype=np.int64)
    pivots = pivot_pairs(drawn)
    flat = pivots.reshape(-1, length)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), length).astype(np.int64)
            far = np.stack([np.sqrt(squared(rows, p)) for p in flat], axis=1) if len(flat) else np.zeros((len(rows), 0))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(flat), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "to_pivots"])

    rows = staged(whole.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<double>"), "measured")

    def read(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray]:
        points = _matrix(batch.column(at), length).astype(np.int64)
        far = _matrix(batch.column(at + 1), len(flat)) if len(flat) else np.zeros((len(points), 0))
        return points, far

    def sums(clusters: Clusters) -> DataFrame:
        """Rows and component sums per cluster."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(clusters.centroids), length + 1), dtype=np.int64)
            for batch in batches:
                points, far = read(batch, 0)
                near, _, _ = clusters.nearest(points, far)
                for number in range(len(total)):
                    mine = points[near == number]
                    total[number, :length] += mine.sum(axis=0)
                    total[number, length] += len(mine)
            number, component = np.indices(total.shape)
            columns = [pa.array(a.ravel()) for a in (number, component, total)]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total"])

        parts = rows.select("vector", "to_pivots").mapInArrow(add, "cluster long, component long, total long")
        return parts.groupBy("cluster", "component").agg(F.sum("total"))

    clusters = Clusters(drawn[:k], pivots)
    for _ in range(rounds):
        total = np.zeros((len(clusters.centroids), length + 1), dtype=np.int64)
        for number, component, value in sums(clusters).collect():
            total[number, component] = value
        held = total[:, length:]
        clusters = Clusters(np.where(held > 0, total[:, :length] // np.maximum(held, 1), clusters.centroids), pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distance, _ = clusters.nearest(*read(batch, 1))
            columns = [batch.column(0), pa.array(near.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = staged(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    inertia = {number: total for number, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in clusters.centroids.tolist()]
    of_cluster = [(n, inertia[n], sum(inertia.values()), digests[n]) for n in inertia]
    # One row per cluster.
    names = spark.createDataFrame(
        of_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(names), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
