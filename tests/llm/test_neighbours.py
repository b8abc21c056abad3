"""Neighbours found against brute force."""

import numpy as np
from pyspark.sql import functions as F

from stashflow.llm import neighbours
from stashflow.llm.neighbours import nearest


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:400] = x[7]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1500, None, "x"), (1550, [0.0] * 16, "x"), (1600, [float("nan")] * 16, "x"), (1650, [None] * 16, "x"),
             (1700, [float("inf")] * 16, "x"), rows[50]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = nearest(df, F.col("vec_id") % 50 == 0, leaf=60).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near, hits = unit @ unit.T, 0
    assert {r.query_id for r in got} == set(range(0, 1500, 50)) and len(got) == 5 * 30
    for q in range(0, 1500, 50):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [near[q, r.vec_id] for r in own], atol=1e-12)
        want = [i for i in np.lexsort((np.arange(1500), -near[q].round(12))) if i != q][:5]
        hits += len({r.vec_id for r in own} & set(want))
        if q == 150:
            assert [r.vec_id for r in own] == [7, 100, 101, 102, 103]
    assert hits >= 0.9 * 150


def test_blocks_of_a_leaf_give_the_same_neighbours(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(400, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = lambda: {(r.query_id, r.rank, r.vec_id) for r in nearest(df, F.col("vec_id") % 20 == 0, leaf=100).collect()}
    whole = found()
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    assert found() == whole and len(whole) == 100


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id) for r in nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 2), (0, 2, 1)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_ties_of_many_different_vectors_go_to_the_smaller_ids(spark):
    rows = [(0, [1.0] + [0.0] * 60)] + [(i, [float(i)] + [float(i) * (j == i) for j in range(1, 61)]) for i in range(60, 0, -1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]


def test_recall_on_small_and_larger_tables(spark, data_root):
    """Every table size finds nine of ten true neighbours."""
    from stashflow.llm.jobs import nearest_vectors

    for size in ("sf0.001", "sf0.01", "sf0.1"):
        rows = [r for r in spark.read.parquet(f"{data_root}/{size}/embeddings.parquet").collect() if r.embedding and None not in r.embedding]
        x, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
        good = np.isfinite(x).all(1) & (x != 0).any(1)
        x, ids = x[good] / np.linalg.norm(x[good], axis=1, keepdims=True), ids[good]
        got, hits = {}, 0
        for r in nearest_vectors(spark, f"{data_root}/{size}").collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        for q in got:
            near = x @ x[ids == q][0]
            near[ids == q] = -2
            hits += len(got[q] & set(ids[np.lexsort((ids, -near))[:5]]))
        assert set(got) == set(ids[ids % 50 == 0]) and hits >= 0.9 * 5 * len(got), size
