"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Every tree halves the vectors again and again by a hyperplane between two random
members. Trees are grown on a bounded sample of distinct vectors (``SAMPLE``);
every vector is then filed under one leaf of each tree. A query walks all trees
through one shared priority queue, nearest hyperplane first, until the leaves
found hold ``share`` times as many entries as there are vectors, copies across trees counted.
Vectors without structure need a large share for a high recall, and leaves that are small against the table.
Queries and vectors of a leaf meet in one shuffle, in blocks of bounded size, and are ranked there by the exact
cosine in double precision. The sample's members of a query's leaves give a score that its neighbours must reach,
so a leaf reports only vectors that can still be among them.

Equal vectors are one entry that keeps its smallest ids, so copies cannot crowd a
leaf. Vectors that are null, zero or hold null or non-finite numbers take no
part. Rows equal in id and vector count once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

TREES = 4
SAMPLE = 20_000
#: A table of up to LEAF vectors is one leaf. Others have at least LEAVES leaves, if these can hold 8 vectors,
#: and none of over LEAF vectors while the sample allows.
LEAVES = 64
LEAF = 1_000
SHARE = 1.0
#: Queries and vectors of one leaf that meet in one task.
BLOCK = 50_000
#: Scores that agree in so many digits are ties: the same angle can differ in the last bits.
DIGITS = 12
TIE = 10.0 ** -DIGITS


@dataclass(frozen=True)
class Tree:
    normal: np.ndarray  # one row per inner node
    cut: np.ndarray
    child: np.ndarray  # two per inner node; a leaf is stored as -1 - leaf
    members: list[np.ndarray]  # rows of the sample in each leaf
    weight: np.ndarray  # their share of the sample


def grow_tree(x: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    normal, cut, child, members = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > leaf:
            a, b = x[rng.choice(rows, 2, replace=False)]
            across = (a - b) / np.linalg.norm(a - b)
            side = x[rows] @ across
            middle = np.median(side)
            right = side > middle
            if right.any():
                node = len(normal)
                normal.append(across)
                cut.append(middle)
                child.append([0, 0])
                child[node] = [grow(rows[~right]), grow(rows[right])]
                return node
        members.append(rows)
        return -len(members)

    grow(np.arange(len(x)))
    width = x.shape[1]
    weight = np.array([len(rows) for rows in members]) / max(len(x), 1)
    return Tree(np.array(normal).reshape(-1, width), np.array(cut), np.array(child, np.int64).reshape(-1, 2), members, weight)


def leaves_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    node = np.zeros(len(x), np.int64) if len(tree.cut) else np.full(len(x), -1)
    while len(open_ := np.flatnonzero(node >= 0)):
        at = node[open_]
        node[open_] = tree.child[at, (np.einsum("ij,ij->i", x[open_], tree.normal[at]) > tree.cut[at]).astype(int)]
    return -1 - node


def search_forest(forest: list[Tree], query: np.ndarray, share: float) -> list[tuple[int, int]]:
    """(tree, leaf) of the most promising leaves, until they hold ``share`` of the vectors, copies counted."""
    margins = [tree.normal @ query - tree.cut for tree in forest]
    queue = [(-np.inf, t, 0 if len(tree.cut) else -1) for t, tree in enumerate(forest)]
    found, held = [], 0.0
    while queue and held < share:
        distance, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(distance, abs(margin)), t, int(forest[t].child[node, 1 - near])))
            node = int(forest[t].child[node, near])
        found.append((t, -1 - node))
        held += forest[t].weight[-1 - node]
    return found


def score_to_reach(forest: list[Tree], leaves: list[tuple[int, int]], scores: np.ndarray, k: int) -> float:
    """The ``k``-th best of the sample's ``scores`` within the leaves: ``k`` vectors found there are as near."""
    inside = scores[np.unique(np.concatenate([forest[t].members[leaf] for t, leaf in leaves]))]
    return float(np.partition(inside, -k)[-k]) if len(inside) >= k else -np.inf


def _unit(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return finite & F.exists(vector, lambda v: v != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, sample: int = SAMPLE, leaf: int = LEAF, share: float = SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of every row that fulfils ``queries``.

    A query is never its own neighbour. Ties go to the smaller id.
    """
    rows = (vectors.filter(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), queries.alias("asks")).distinct())
    # k + 1 ids of a vector are enough: one of them may be the query itself.
    ranked = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).filter(F.col("n") <= k + 1)
    entries = ranked.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    total = entries.count()
    picked = entries.select("v").orderBy(F.xxhash64("v")).limit(sample).collect()
    if not picked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _unit([r["v"] for r in picked])
    rng = np.random.default_rng(7)
    size = leaf if total <= leaf else max(8, min(leaf, total // LEAVES) * len(x) // total)
    forest = [grow_tree(x, size, rng) for _ in range(trees)]
    place = T.ArrayType(T.IntegerType())

    @F.pandas_udf(place)
    def filed(v: pd.Series) -> pd.Series:
        unit = _unit(v)
        return pd.Series(list(np.stack([leaves_of(tree, unit) * trees + t for t, tree in enumerate(forest)], axis=1)))

    @F.pandas_udf("leaves array<int>, least double")
    def asked(v: pd.Series) -> pd.DataFrame:
        leaves, least = [], []
        for q in _unit(v):
            found = search_forest(forest, q, share)
            leaves.append([n * trees + t for t, n in found])
            least.append(score_to_reach(forest, found, x @ q, k + 1))
        return pd.DataFrame({"leaves": leaves, "least": least})

    def rank(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"q": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if len(asking) and len(there):
            b, ids = _unit(there["v"]), there["ids"].to_numpy()
            first, copies = np.array([i[0] for i in ids]), np.array([len(i) for i in ids])
        for at in range(0, len(asking) if len(there) else 0, 256):
            part = asking.iloc[at:at + 256]
            near = _unit(part["v"]) @ b.T
            last = max(near.shape[1] - k - 1, 0)
            low = np.maximum(np.partition(near, last, axis=1)[:, last], part["least"].to_numpy()) - TIE
            # All entries that tie with the last one compete by their smallest id.
            row, hit = np.nonzero(near >= low[:, None])
            order = np.lexsort((first[hit], -near[row, hit].round(DIGITS), row))
            row, hit = row[order], hit[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) <= k
            row, hit = row[best], hit[best]
            out.append(pd.DataFrame({"q": part["q"].to_numpy()[row].repeat(copies[hit]),
                                     "vec_id": np.concatenate([np.empty(0, np.int64), *ids[hit]]),
                                     "score": near[row, hit].repeat(copies[hit])}))
        return pd.concat(out)

    # Equal query vectors are searched once, under their smallest id.
    askers = rows.filter("asks").select("id", "v")
    heads = askers.groupBy("v").agg(F.min("id").alias("q")).checkpoint()
    left = heads.select("q", "v", asked("v").alias("a")).select("q", "v", "a.least", F.explode("a.leaves").alias("leaf"))
    right = entries.select("ids", "v", F.explode(filed("v")).alias("leaf"))
    # Every block of a leaf's queries meets every block of its vectors.
    asking, there = 1 + heads.count() // BLOCK, 1 + int(total * max(t.weight.max() for t in forest)) // BLOCK
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = left.withColumn("qs", F.pmod(F.xxhash64("q"), F.lit(asking)).cast("int")).withColumn("vs", numbers(there))
    right = right.withColumn("vs", F.pmod(F.xxhash64("v"), F.lit(there)).cast("int")).withColumn("qs", numbers(asking))
    block = ("leaf", "qs", "vs")
    hits = (left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(rank, "q long, vec_id long, score double")
            .groupBy("q", "vec_id").agg(F.max("score").alias("score")))
    order = (F.round("score", DIGITS).desc(), F.asc("vec_id"))
    top = hits.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy(*order))).filter(F.col("n") <= k + 1)
    lists = top.groupBy("q").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
    each = (askers.join(heads, "v").join(lists, "q").select(F.col("id").alias("query_id"), F.inline("found"))
            .filter("query_id <> vec_id"))
    last = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return each.withColumn("rank", last).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
