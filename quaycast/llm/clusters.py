"""Clusters of vectors around centroids, in exact whole-number arithmetic.

Each round builds a vantage-point tree over the centroids and sends it to all tasks. A vector walks the tree from its
most promising branch on and leaves out every branch that the triangle inequality shows to be further away than the
nearest centroid so far.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import save_table, table

LEAF = 4


class CentroidTree:
    """Vantage-point tree over whole-number centroids (k, dims)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append((members, ()))
            return at
        self.nodes.append(None)
        vantage, rest = members[0], members[1:]
        away = np.sqrt(((self.centroids[rest] - self.centroids[vantage]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        halves = [h for h in np.array_split(order, 2) if len(h)]
        self.nodes[at] = (members[:1], [(away[h].min(), away[h].max(), self._build(rest[h])) for h in halves])
        return at

    def nearest(self, x: np.ndarray):
        """(centroid, squared distance) of the nearest centroid per row of ``x``; ties go to the smaller number."""
        best = np.full(len(x), np.iinfo(np.int64).max)
        who = np.full(len(x), len(self.centroids))
        bound = np.full((len(x), len(self.nodes)), np.inf)
        bound[:, 0] = 0
        rows = np.arange(len(x))
        while len(rows):
            at = bound[rows].argmin(1)
            low = bound[rows, at]
            # A branch exactly as far as the best so far may still hold a centroid of a smaller number.
            near = (low < np.inf) & (low <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9))
            rows, at = rows[near], at[near]
            for node in np.unique(at):
                held = rows[at == node]
                members, branches = self.nodes[node]
                here = bound[held, node]
                bound[held, node] = np.inf
                for c in members:
                    away = ((x[held] - self.centroids[c]) ** 2).sum(1)
                    closer = (away < best[held]) | ((away == best[held]) & (c < who[held]))
                    best[held[closer]], who[held[closer]] = away[closer], c
                if branches:
                    away = np.sqrt(away.astype(float))
                    for low_, high, child in branches:
                        bound[held, child] = np.maximum(here, np.maximum(away - high, low_ - away) - 1e-9 * (away + high))
        return who, best


def whole_vectors(vectors: DataFrame, dims: int = 64, scale: float = 256.0) -> DataFrame:
    """(vec_id, x) of the vectors with exactly ``dims`` components, none null or non-finite; x holds
    floor(``scale`` * component) as whole numbers."""
    value = F.col("embedding")
    finite = F.forall(value, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return vectors.where((F.size(value) == dims) & finite).select(
        "vec_id", F.transform(value, lambda v: F.floor(v.cast("double") * scale)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centroid_sums(x: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and componentwise sum of every cluster that has any."""
    tree = CentroidTree(centroids)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(0))
                who, _ = tree.nearest(points)
                found = np.unique(who)
                sums = [points[who == c].sum(0) for c in found]
                yield pa.RecordBatch.from_pydict({"cluster": found, "n": [int((who == c).sum()) for c in found], "total": sums})

    parts = x.select("x").mapInArrow(run, "cluster long, n long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(centroids.shape[1])])
    return {r[0]: (r[1], list(r[2:])) for r in sums.collect()}


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds.

    ``vectors`` has vec_id and embedding; vectors with other than ``dims`` components, or with null or non-finite ones,
    are left out. The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; with fewer vectors,
    all of them. Repeated rows count as often as they occur. A null vec_id never starts a centroid unless too few have an
    id. Components must keep squared distances below 2**63. Returns vec_id, cluster, distance (squared),
    cluster_inertia, inertia and centroid_sha256, the digest of the cluster's final centroid.
    """
    spark = vectors.sparkSession
    x = save_table(whole_vectors(vectors, dims), "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = x.orderBy(place.asc_nulls_last(), "x").limit(k).select("x").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["x"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = centroids.copy()
        for c, (n, total) in _centroid_sums(x, centroids).items():
            centroids[c] = [s // n for s in total]
    tree = CentroidTree(centroids)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                who, away = tree.nearest(_matrix(batch.column("x")))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(who, pa.int32()), pa.array(away)], ["vec_id", "cluster", "distance"])

    assigned = save_table(x.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, "vec_id long, cluster int, distance long"),
                          "assigned-vectors")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector of the embeddings table."""
    return cluster_vectors(table(spark, root, "embeddings"))
