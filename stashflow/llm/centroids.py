"""Clustering around centroids in whole numbers, searched with a vantage-point tree.

Vectors become whole numbers, so that sums, distances and ties are exact and the
result does not depend on how Spark splits the work. Each round builds a tree over the
centroids and sends it to the tasks with their code. Every vector searches it best
first: it opens the node with the smallest possible distance, and leaves out nodes
that lie farther away than its best centroid; nodes exactly as far stay in, as an equally near
centroid with a smaller number wins. A round returns one row of sums for each centroid.

Vectors that are null, of another length, or hold null or non-finite numbers take no
part. Repeated rows count as often as they occur. Components beyond ``2**27`` in whole
numbers count as that, so that a squared distance fits a long; sums of distances that do
not fit stay at the largest long. Fewer vectors than ``k`` give that many centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

LEAF = 3
MOST = 1 << 27
#: Bounds are rounded down by this share, so that rounding never shuts out an equal distance.
SLACK = 1e-9
_LONGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Tree:
    """Nodes in the order of their creation; node 0 is the root."""

    centroids: np.ndarray  # (k, width) whole numbers
    vantage: list[int]  # the centroid that an inner node measures from; -1 for a leaf
    near: list[tuple]  # of an inner node: (child, least, largest distance of its centroids from the vantage point)
    members: list[np.ndarray]  # of a leaf: its centroids


def squared(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows from one centroid."""
    gap = x - centroid
    return np.einsum("ij,ij->i", gap, gap)


def grow_tree(centroids: np.ndarray, leaf: int = LEAF) -> Tree:
    tree = Tree(centroids, [], [], [])

    def grow(members: np.ndarray) -> int:
        node = len(tree.vantage)
        tree.vantage.append(-1)
        tree.near.append(())
        tree.members.append(members)
        if len(members) > leaf:
            # The member farthest from the first one splits the others well.
            far = members[np.argmax(squared(centroids[members], centroids[members[0]]))]
            distance = np.sqrt(squared(centroids[members], centroids[far]).astype(np.float64))
            order = np.argsort(distance, kind="stable")
            halves = np.array_split(order, 2)
            tree.vantage[node] = int(far)
            tree.near[node] = tuple((grow(members[h]), distance[h].min(), distance[h].max()) for h in halves)
        return node

    grow(np.arange(len(centroids)))
    return tree


def nearest_centroid(x: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each row; ties go to the smaller number.

    All rows take a step at a time: each opens the most promising of its own open nodes.
    """
    best, least = np.zeros(len(x), np.int64), np.full(len(x), _LONGEST)
    bound = np.full((len(x), len(tree.vantage)), np.inf)
    bound[:, 0] = 0
    rows = np.arange(len(x))
    while len(rows):
        node = bound[rows, :].argmin(1)
        open_ = bound[rows, node] * (1 - SLACK) <= np.sqrt(least[rows].astype(np.float64))
        rows, node = rows[open_], node[open_]
        for n in np.unique(node):
            here = rows[node == n]
            if tree.vantage[n] < 0:
                for c in tree.members[n]:
                    d = squared(x[here], tree.centroids[c])
                    wins = (d < least[here]) | ((d == least[here]) & (c < best[here]))
                    best[here[wins]], least[here[wins]] = c, d[wins]
            else:
                d = np.sqrt(squared(x[here], tree.centroids[tree.vantage[n]]).astype(np.float64))
                for child, low, high in tree.near[n]:
                    bound[here, child] = np.maximum(np.maximum(low - d, d - high), bound[here, n])
            bound[here, n] = np.inf
        rows = rows[np.isfinite(bound[rows]).any(1)]
    return best, least


def whole_vectors(vectors: DataFrame, width: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the vector in whole numbers, of every vector that takes part."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    number = F.transform(v, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(float(-MOST))), F.lit(float(MOST)))))
    return vectors.filter((F.size(v) == width) & finite).select(F.col(id_col).alias("id"), number.alias("v"))


def _matrix(v: pa.Array, width: int) -> np.ndarray:
    return v.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _sums(rows: DataFrame, tree: Tree, width: int) -> list:
    """One row for each centroid that is nearest to any vector: its number, count and sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            best, _ = nearest_centroid(x, tree)
            found = np.unique(best)
            yield pa.RecordBatch.from_pydict({
                "cluster": found, "n": np.array([(best == c).sum() for c in found], np.int64),
                "total": pa.array([x[best == c].sum(0) for c in found], pa.list_(pa.int64()))})

    parts = rows.select("v").mapInArrow(add, "cluster long, n long, total array<long>")
    wide = F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(width)])
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), wide.alias("total")).collect()



def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: str = "1",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid, centroid_sha256`` of every vector that takes part.

    The first centroids are the vectors whose ids, after ``seed`` and a colon, have the
    smallest SHA-256. ``distance`` is squared and in whole numbers; inertia sums it
    over the cluster and over all vectors. The table is read once a round and twice more.
    """
    rows = whole_vectors(vectors, width, scale, id_col, vector_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(first) else 0):
        found = _sums(rows, grow_tree(centroids), width)
        centroids = centroids.copy()
        for r in found:
            centroids[r["cluster"]] = [int(t) // r["n"] for t in r["total"]]
    tree = grow_tree(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, least = nearest_centroid(_matrix(batch.column("v"), width), tree)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(least)],
                                             ["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    assigned = rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long").checkpoint()
    sums = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    inertia = min(sum(sums.values()), _LONGEST)
    about = [(c, min(sums[c], _LONGEST), inertia, centroids[c].tolist(),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in sums]
    of_cluster = vectors.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")
