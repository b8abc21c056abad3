"""Clusters against plain loops over all centroids."""

import hashlib

import numpy as np

from stashflow.llm.centroids import cluster_vectors, grow_tree, nearest_centroid


def _by_hand(vectors, k, rounds):
    """vectors: (id, whole numbers)."""
    order = sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(rounds):
        near = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(vectors, near) if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    near, inertia = assign(), {}
    for d, c in near:
        inertia[c] = inertia.get(c, 0) + d
    return {i: (c, d, inertia[c], sum(inertia.values()),
                hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(vectors, near)}


def test_search_finds_the_smallest_number_among_the_nearest():
    rng = np.random.default_rng(4)
    for k in (1, 2, 7, 40):
        c, x = rng.integers(-3, 4, (k, 4)), rng.integers(-3, 4, (500, 4))
        all_ = ((x[:, None] - c) ** 2).sum(-1)
        best, least = nearest_centroid(x, grow_tree(c))
        assert (best == all_.argmin(1)).all() and (least == all_.min(1)).all()


def test_clusters_equal_plain_loops(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-6, 7, (300, 5)) / 4
    x[100:200] = x[0]  # a very common vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0] * 4, 1), (902, [None] * 5, 1), (903, [float("nan")] * 5, 1), (904, [float("inf")] * 5, 1), (905, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    want = _by_hand([(i, [int(np.floor(2 * c)) for c in v]) for i, v, _ in rows], 16, 3)
    got = cluster_vectors(df, width=5, scale=2).collect()
    assert {r.id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in got} == want


def test_few_repeated_huge_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0]), (1, [1e30, 0.0]), (None, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    got = cluster_vectors(df, width=2).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0}
    assert cluster_vectors(df.limit(0), width=2).count() == 0
