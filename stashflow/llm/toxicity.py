"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: there are no confirmed clean texts.
With the share ``prior`` of toxic texts in the corpus, the risk of calling
unlabelled text toxic is the mean loss over unlabelled texts minus ``prior``
times that over toxic ones. Where this estimate falls below zero the model has
begun to memorise the sample, and the step goes the other way.

A text is its lower-cased words and their beginnings, hashed, each by its share of
the text. Both samples are bounded (``positives``, ``unlabelled``) and picked by a
hash of the id; everything in ``docs`` is scored.

Defined results: null, empty and wordless texts get the score of a text without
a known word. Without toxic examples every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

POSITIVES = 2000
UNLABELLED = 6000
BUCKETS = 1 << 18
#: A word is learned from if its shares of toxic and of unlabelled texts differ by that many standard errors.
CLEAR = 4.0
#: Beginnings of words that count as entries of their own, for inflected and compound words.
STEMS = (5, 6, 7, 8)
#: An entry has half its weight where it is one word in so many.
HALF = 300
_WORD = re.compile(r"[^\W\d_]+")


def sigmoid(z: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, value) of the words of a whole text and of their beginnings.

    The value rises from 0 to 1 with the share of the text's words that the entry makes up.
    """
    words = Counter(_WORD.findall((text or "").lower()))
    counts = Counter(words)
    for word, n in words.items():
        for length in STEMS:
            if len(word) > length:
                counts[word[:length] + "-"] += n
    bucket = np.fromiter((xxhash.xxh32_intdigest(w) % BUCKETS for w in counts), np.int32, len(counts))
    n = np.fromiter(counts.values(), np.float32, len(counts))
    return bucket, n / (n + words.total() / HALF)


def _spread(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value) of every entry."""
    return (np.repeat(np.arange(len(texts)), [len(b) for b, _ in texts]),
            np.concatenate([b for b, _ in texts]), np.concatenate([v for _, v in texts]))


def train_nnpu(toxic: list, unlabelled: list, prior: float, rounds: int = 400, rate: float = 0.05,
               decay: float = 1e-4) -> np.ndarray:
    """Weight of every bucket and the bias (last), by the class-prior-corrected risk with logistic loss."""
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -50.0
    if not toxic or not unlabelled:
        return weights
    (pr, pf, pv), (ur, uf, uv) = _spread(toxic), _spread(unlabelled)
    in_toxic, in_other = np.bincount(pf, minlength=BUCKETS), np.bincount(uf, minlength=BUCKETS)
    both = (in_toxic + in_other) / (len(toxic) + len(unlabelled))
    error = np.sqrt(both * np.maximum(1 - both, 0) * (1 / len(toxic) + 1 / len(unlabelled)))
    known = np.abs(in_toxic / len(toxic) - in_other / len(unlabelled)) > CLEAR * error
    place = np.cumsum(known) - 1
    pr, pf, pv = pr[known[pf]], place[pf[known[pf]]], pv[known[pf]]
    ur, uf, uv = ur[known[uf]], place[uf[known[uf]]], uv[known[uf]]
    size = int(known.sum())
    w, bias = np.zeros(size), np.log(prior / (1 - prior))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        p = np.bincount(pr, w[pf] * pv, len(toxic)) + bias
        u = np.bincount(ur, w[uf] * uv, len(unlabelled)) + bias
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        on_u, on_p = sigmoid(u) / len(unlabelled), -prior * sigmoid(p) / len(toxic)
        if negative < 0:
            on_u, on_p = -on_u, -on_p
        else:
            on_p = on_p - prior * sigmoid(-p) / len(toxic)
        slope = np.append(np.bincount(pf, on_p[pr] * pv, size) + np.bincount(uf, on_u[ur] * uv, size) + decay * w,
                          on_p.sum() + on_u.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[:-1][known], weights[-1] = w, bias
    return weights


def score_of(text: str | None, weights: np.ndarray) -> float:
    bucket, value = word_features(text)
    return float(sigmoid(weights[bucket] @ value + weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, positives: int = POSITIVES,
                   unlabelled: int = UNLABELLED) -> np.ndarray:
    """Weights learned from texts of ``docs`` that ``labels`` (doc_id, toxic) confirms, and from others.

    ``prior`` defaults to the toxic share of the labelled rows.
    """
    marked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = marked.agg(F.avg("toxic")).first()[0] if prior is None else prior
    if not share:
        return train_nnpu([], [], 0.0)
    pick = F.xxhash64("doc_id")
    toxic = marked.filter("toxic = 1").orderBy(pick).limit(positives).select("doc_id", F.lit(True).alias("toxic"))
    others = docs.select("doc_id").filter("doc_id is not null").distinct().orderBy(pick).limit(unlabelled)
    chosen = toxic.union(others.withColumn("toxic", F.lit(False))).checkpoint()  # bounded by both sample sizes

    @F.arrow_udf(T.StructType([T.StructField("bucket", T.BinaryType()), T.StructField("value", T.BinaryType())]))
    def features(texts: pa.Array) -> pa.Array:
        found = [word_features(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x.tobytes() for x in c], pa.binary()) for c in zip(*found)]
                                          if found else [pa.array([], pa.binary())] * 2, names=["bucket", "value"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    found = texts.select("toxic", features("text").alias("x"))  # a repeated id counts once
    sides: tuple[list, list] = ([], [])
    for r in found.toLocalIterator():
        sides[r["toxic"]].append((np.frombuffer(r["x"]["bucket"], np.int32), np.frombuffer(r["x"]["value"], np.float32)))
    return train_nnpu(sides[1], sides[0], float(min(max(share, 1e-6), 1 - 1e-6)))


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """Score of a text column, from 0 to 1."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_of(t.as_py(), weights) for t in texts], pa.float64())

    return score(text)
