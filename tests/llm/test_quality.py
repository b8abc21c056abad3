"""Quality scores: the pair term, what is learned, and texts without words."""

import numpy as np
from pyspark.sql import functions as F

from stashflow.llm.quality import BUCKETS, RANK, Machine, quality_score, score_of, text_features, train_quality

DDL = "doc_id long, text string, n_chars int, score string"


def _docs(n):
    """Invented texts: plain ones, and ones whose words are all doubled or all in capitals."""
    rng, words = np.random.default_rng(1), [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    for i in range(n):
        text = list(rng.choice(words, rng.integers(20, 60)))
        good = int(i % 3 > 0)
        if not good:
            text = np.repeat(text, 2) if i % 2 else [w.upper() for w in text]
        yield i, " ".join(text), good


def test_pairs_are_summed_like_every_pair_by_itself():
    rng = np.random.default_rng(2)
    m = Machine(0.3, rng.normal(0, 0.2, BUCKETS), rng.normal(0, 0.2, (BUCKETS, RANK)))
    bucket, value = text_features("one two two three, four", {"n_chars": 7, "site": None})
    z = m.bias + sum(m.weight[b] * v for b, v in zip(bucket, value))
    for i in range(len(bucket)):
        for j in range(i):
            z += m.factor[bucket[i]] @ m.factor[bucket[j]] * value[i] * value[j]
    assert abs(score_of((bucket, value), m) - 1 / (1 + np.exp(-z))) < 1e-6


def test_learns_structure_and_scores_unseen_texts(spark):
    rows = list(_docs(800))
    docs = spark.createDataFrame([(i, t, len(t), "own") for i, t, _ in rows], DDL)
    odd = spark.createDataFrame([(900, None, None, None), (901, "", 0, None), (902, " \n", 2, ""), (None, "wab wba", 7, ""),
                                 (903, "wab " * 200_000, 1, ""), (0, rows[0][1], 1, "")] + [(3, "x", 1, "")] * 50, DDL)
    labels = spark.createDataFrame([(i, g, "x") for i, _, g in rows if i < 600] + [(5, None, "x"), (None, 1, "x")],
                                   "doc_id long, quality int, text string")
    docs = docs.union(odd)
    machine = train_quality(docs.filter("doc_id < 600"), labels, ("n_chars",))
    got = docs.select("doc_id", quality_score(F.col("text"), machine, ("n_chars",)).alias("s")).collect()
    assert len(got) == 856 and all(0 <= r.s <= 1 for r in got)
    score = {r.doc_id: r.s for r in got}
    assert np.mean([(score[i] >= 0.5) == g for i, _, g in rows if i >= 600]) > 0.95


def test_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "")], DDL)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known, want in ((labels, 1.0), (labels.filter("false"), 0.5)):
        machine = train_quality(docs, known)
        assert abs(docs.select(quality_score(F.col("text"), machine)).first()[0] - want) < 1e-9
    assert docs.limit(0).select(quality_score(F.col("text"), machine)).count() == 0
