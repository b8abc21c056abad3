"""Quality scores from a factorisation machine over words, structure and metadata.

A text is a set of hashed features: its words and runs of signs, the level of each
structure statistic (share of capitals, of repeated lines, ...) and the level of each
metadata column. Every feature has a weight and ``RANK`` factors; a pair of features
adds the product of their factors. The sum over all pairs takes linear time, as half
the difference between the square of the sum and the sum of the squares.

The machine learns from a bounded sample of labelled rows (``SAMPLE``), picked by a
hash of the id; every row of the scored table is scored over its whole text.

Defined results: null, empty and blank texts have no words, only structure levels, and
get the score of those. Null metadata is a level of its own. Repeated ids count once in
training, with their highest label. Without labels of both kinds every score is the
share of good labels, or 0.5 without any.
"""

from __future__ import annotations

import functools
import math
import operator
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

SAMPLE = 3000
BUCKETS = 1 << 17
RANK = 4
#: A feature is learned from if so many sampled texts have it.
LEAST_TEXTS = 8
_TOKEN = re.compile(r"\w+|[^\w\s]+")


@dataclass(frozen=True)
class Machine:
    bias: float
    weight: np.ndarray  # (BUCKETS,)
    factor: np.ndarray  # (BUCKETS, RANK)


def _level(share: float) -> int:
    """Levels that are fine near 0 and 1: the rounded log-odds of a share."""
    share = min(max(share, 0.002), 0.998)
    return round(2 * math.log(share / (1 - share)))


@functools.cache
def _kinds() -> np.ndarray:
    """0 for a sign, 1 small or caseless letter, 2 capital, 3 digit, 4 white space, by UTF-16 unit."""
    units = map(chr, range(1 << 16))
    return np.fromiter((4 if c.isspace() else 3 if c.isdigit() else 2 if c.isupper() else int(c.isalpha()) for c in units), np.int8)


def structure(text: str, tokens: list[str], distinct: int) -> dict[str, int]:
    """The level of each statistic of a text's structure."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    sign, small, capital, digit, _ = np.bincount(_kinds()[units], minlength=5).tolist()
    lines = [line for line in text.split("\n") if line.strip()]
    n = max(len(tokens), 1)
    return {
        "length": round(math.log2(1 + len(text))),
        "signs": _level(sign / max(sign + small + capital + digit, 1)),
        "capitals": _level(capital / max(small + capital, 1)),
        "digits": _level(digit / max(len(units), 1)),
        "token length": round(len(text) / n),
        "distinct": _level(distinct / n),
        "doubled": _level(sum(map(operator.eq, tokens, tokens[1:])) / n),
        "repeated lines": _level(1 - len(set(lines)) / max(len(lines), 1)),
    }


def text_features(text: str | None, metadata: dict) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, value) of a whole text; words together weigh as much as all levels together."""
    text = text or ""
    tokens = _TOKEN.findall(text.lower())
    counts = Counter(tokens)
    levels = [f"{name}\t{level}" for name, level in structure(text, tokens, len(counts)).items()]
    for name, value in metadata.items():
        number = isinstance(value, (int, float)) and math.isfinite(value)
        levels.append(f"{name}\t{round(math.log2(1 + abs(value))) if number else value}")
    values = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)))
    values /= max(np.linalg.norm(values), 1e-9)
    names = [*counts, *levels]
    bucket = (np.fromiter(map(xxhash.xxh32_intdigest, names), np.uint32, len(names)) % BUCKETS).astype(np.int32)
    return bucket, np.concatenate([values, np.full(len(levels), len(levels) ** -0.5)]).astype(np.float32)


def score_of(found: tuple[np.ndarray, np.ndarray], m: Machine) -> float:
    bucket, value = found
    each = m.factor[bucket] * value[:, None]
    z = m.bias + m.weight[bucket] @ value + 0.5 * float((each.sum(0) ** 2 - (each ** 2).sum(0)).sum())
    return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def train_machine(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 60,
                  rate: float = 0.1, decay: float = 1e-5) -> Machine:
    """Weights and factors that minimise the logistic loss, by Adam over the whole sample."""
    share = float(good.mean()) if len(good) else 0.5
    weight, factor = np.zeros(BUCKETS), np.zeros((BUCKETS, RANK))
    if share in (0.0, 1.0) or not len(good):
        return Machine(math.copysign(50.0, share - 0.5) if share != 0.5 else 0.0, weight, factor)
    row = np.repeat(np.arange(len(texts)), [len(b) for b, _ in texts])
    bucket, value = np.concatenate([b for b, _ in texts]), np.concatenate([v for _, v in texts]).astype(np.float64)
    known = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS) >= LEAST_TEXTS)
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    kept = place[bucket] >= 0
    row, at, value = row[kept], place[bucket[kept]], value[kept]
    order = np.argsort(at, kind="stable")
    first_of_text, first_of_feature = np.searchsorted(row, np.arange(len(texts))), np.searchsorted(at[order], np.arange(len(known)))
    # Columns: the weight, then the factors.
    theta = np.random.default_rng(5).normal(0, 0.05, (len(known), 1 + RANK))
    theta[:, 0] = 0
    bias, mean, spread = math.log(share / (1 - share)), 0.0, 0.0
    for step in range(1, rounds + 1):
        each = theta[at] * value[:, None]
        total = np.add.reduceat(each, first_of_text)
        squares = np.add.reduceat(each[:, 1:] ** 2, first_of_text)
        z = bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1)
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - good) / len(good)
        pull = np.column_stack([np.ones(len(at)), total[row, 1:] - each[:, 1:]]) * (error[row] * value)[:, None]
        slope = np.add.reduceat(pull[order], first_of_feature) + decay * theta
        slope = np.append(slope.ravel(), error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        theta, bias = theta - move[:-1].reshape(theta.shape), bias - move[-1]
    weight[known], factor[known] = theta[:, 0], theta[:, 1:]
    return Machine(float(bias), weight, factor)


def _with_metadata(texts: pa.Array, metadata: pa.Array):
    names = metadata.type.names if pa.types.is_struct(metadata.type) else []
    for text, m in zip(texts, metadata):
        yield text_features(text.as_py(), {n: (m.as_py() or {}).get(n) for n in names})


def _metadata(columns: tuple[str, ...]) -> Column:
    return F.struct(*columns) if columns else F.lit(0)


def train_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = SAMPLE) -> Machine:
    """A machine learned from texts of ``docs`` that ``labels`` (doc_id, quality) marks good (1) or bad (0).

    ``metadata`` names number or string columns of ``docs``.
    """
    marked = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("good")))
    found = docs.join(marked, "doc_id", "left_semi").select("doc_id").distinct()
    chosen = found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).join(marked, "doc_id").checkpoint()

    @F.arrow_udf(T.StructType([T.StructField("bucket", T.BinaryType()), T.StructField("value", T.BinaryType())]))
    def features(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([{"bucket": b.tobytes(), "value": v.tobytes()} for b, v in _with_metadata(texts, known)],
                        pa.struct([("bucket", pa.binary()), ("value", pa.binary())]))

    # Bounded by the sample: one text an id.
    picked = (docs.select("doc_id", F.struct("text", _metadata(metadata).alias("m")).alias("d"))
              .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good").agg(F.min("d").alias("d"))
              .select("good", features("d.text", "d.m").alias("x")))
    texts, good = [], []
    for r in picked.toLocalIterator():
        texts.append((np.frombuffer(r["x"]["bucket"], np.int32), np.frombuffer(r["x"]["value"], np.float32)))
        good.append(int(r["good"]))
    return train_machine(texts, np.array(good, np.float64))


def quality_score(text: Column, machine: Machine, metadata: tuple[str, ...] = ()) -> Column:
    """Score of a text column with the metadata columns of its row, from 0 to 1 (good)."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([score_of(x, machine) for x in _with_metadata(texts, known)], pa.float64())

    return score(text, _metadata(metadata))
