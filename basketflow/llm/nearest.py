"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to the nearest of 32
centroids of its own, which gives 1024 cells.  A query visits cells in the
order of the summed distances to their two centroids, found with a heap, until
they hold a set share of all vectors.  The vectors in those cells are ranked by
their exact distance.

Cells and the queries that visit them meet in blocks of bounded size, so a
full cell is spread over many tasks.  Of vectors that are equal only those
eleven with the smallest ids are indexed: no query can have more among its ten
nearest.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged

CENTROIDS = 32
# Vectors the centroids are fitted to, drawn by a hash of the id.
SAMPLE = 20_000
# Share of all vectors that a query is compared with; recall grows with it.
VISITED_SHARE = 0.55
BLOCK_VECTORS, BLOCK_QUERIES = 4_000, 1_000


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        cut = self.first.shape[1]
        near = [
            _distances(half, centroids).argmin(axis=1)
            for half, centroids in ((vectors[:, :cut], self.first), (vectors[:, cut:], self.second))
        ]
        return near[0] * len(self.second) + near[1]

    def visits(self, vector: np.ndarray, wanted: float) -> list[int]:
        """Cells by summed centroid distance until they hold ``wanted`` vectors."""
        cut = self.first.shape[1]
        one = _distances(vector[None, :cut], self.first)[0]
        two = _distances(vector[None, cut:], self.second)[0]
        by_one, by_two = one.argsort(), two.argsort()
        heap, visited, held = [(one[by_one[0]] + two[by_two[0]], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(by_one[i]) * len(two) + int(by_two[j])
            if self.counts[cell]:
                visited.append(cell)
                held += self.counts[cell]
            # Each pair is pushed once: along the first half only from j = 0.
            if j + 1 < len(two):
                heapq.heappush(heap, (one[by_one[i]] + two[by_two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[by_one[i + 1]] + two[by_two[0]], i + 1, 0))
        return visited


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * rows @ centroids.T


def k_means(rows: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centroids of the rows by Lloyd's algorithm."""
    random = np.random.default_rng(seed)
    distinct = np.unique(rows, axis=0)
    centroids = distinct[random.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        near = _distances(rows, centroids).argmin(axis=1)
        sizes = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, rows)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without NULL, zero, incomplete or non-finite vectors."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, visited_share: float = VISITED_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found
    for every query, nearest first, equal distances by ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``.  Vectors of another length
    than most have no part in the search.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    rows = staged(usable(vectors), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["n"])
    asked = usable(queries).where(F.size("vector") == lengths["n"])
    share = min(1.0, SAMPLE / lengths["count"])
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * share)
    sample = np.array([r["vector"] for r in drawn.select("vector").collect()] or [rows.first()["vector"]])
    cut = (lengths["n"] + 1) // 2
    halves = [k_means(half, CENTROIDS, seed) for seed, half in enumerate((sample[:, :cut], sample[:, cut:]))]
    index = MultiIndex(*halves, np.zeros(len(halves[0]) * len(halves[1]), int))

    @F.pandas_udf("int")
    def cell_of(batch: pd.Series) -> pd.Series:
        return pd.Series(index.cells(np.vstack(batch)) if len(batch) else [], dtype="int32")

    equal = Window.partitionBy("vector").orderBy("vec_id")
    entries = staged(
        rows.withColumn("_copy", F.row_number().over(equal)).where(F.col("_copy") <= k + 1)
        .select("vec_id", "vector", cell_of("vector").alias("cell")),
        "entries",
    )
    for row in entries.groupBy("cell").count().collect():
        index.counts[row["cell"]] = row["count"]
    wanted = max(visited_share * index.counts.sum(), k + 1)

    @F.pandas_udf("array<int>")
    def visits(batch: pd.Series) -> pd.Series:
        return pd.Series([index.visits(vector, wanted) for vector in batch], dtype=object)

    # Each block of vectors meets each block of queries of the same cell.
    query_blocks = math.ceil(asked.count() / BLOCK_QUERIES)
    vector_blocks = F.element_at(
        F.array(*[F.lit(max(1, math.ceil(n / BLOCK_VECTORS))) for n in index.counts.tolist()]), F.col("cell") + 1
    )
    left = entries.select(
        "cell",
        F.pmod(F.xxhash64("vec_id"), vector_blocks).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1))).alias("query_part"),
        "vec_id",
        "vector",
    )
    right = asked.select("vec_id", "vector", F.explode(visits("vector")).alias("cell")).select(
        "cell",
        F.explode(F.sequence(F.lit(0), (vector_blocks - 1).cast("int"))).alias("part"),
        F.pmod(F.xxhash64("vec_id"), F.lit(max(query_blocks, 1))).cast("int").alias("query_part"),
        F.col("vec_id").alias("query_id"),
        "vector",
    )
    keys = ["cell", "part", "query_part"]

    def best(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asking):
            held = held.sort_values("vec_id")
            ids, matrix = held["vec_id"].to_numpy(), np.vstack(held["vector"])
            for query_id, vector in zip(asking["query_id"], asking["vector"]):
                distance = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
                distance[ids == query_id] = np.inf
                top = distance.argsort(kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[top], "score": distance[top]}))
        found = pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return found[found["score"] < np.inf]

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
