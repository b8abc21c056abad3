"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A text's fingerprint has a bit set where over half of its shingles' hashes have
it set. Two fingerprints are linked if they differ in at most ``distance`` bits;
linked texts form groups.

Pairs are found by the pigeonring principle. The 64 bits form a ring of
``SEGMENTS`` segments. If two fingerprints differ in ``distance`` bits at most,
then from some segment on every chain of l segments differs in at most
l x distance / SEGMENTS bits. The chain of the first ``CHAIN`` segments is the
join key: one side looks up every key within the chain's budgets, so candidates
agree on about 25 bits. The longer chains prune candidates before the full
Hamming check.

Spark takes a table of exploded keys for as small as the fingerprints it came from,
and would send it whole through the driver. Joins here ask for a merge instead.

Equal fingerprints are one node, so copies never meet in pairs. Where very many
different fingerprints share a key, pairs would grow with the square of their
number. Those are linked through the points within half the distance of each
instead: two fingerprints are linked exactly if such balls meet.

Defined results: null and blank texts have fingerprint zero and are linked like
any other; texts shorter than a shingle are one shingle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from stashflow.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
SEED = 42
SEGMENTS = 10
CHAIN = 4
CROWD = 2000
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_COLUMN = np.arange(0, 2048, 256)


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of one text; A-Z count as a-z, words are split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    # Count each byte value per position first; its bits follow from the counts.
    values = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((values + _COLUMN).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf(T.LongType())
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return compute(F.coalesce(text.cast("binary"), F.lit(b"")))


def _ring(segments: int) -> list[int]:
    return [round(i * 64 / segments) for i in range(segments + 1)]


def _chains(distance: int) -> list[tuple[int, int, int]]:
    """(start bit, chain bits, difference) of every key that a linked fingerprint may have."""
    edge, out = _ring(SEGMENTS), []
    for first in range(SEGMENTS):
        width = [edge[(first + i) % SEGMENTS + 1] - edge[(first + i) % SEGMENTS] for i in range(CHAIN)]
        total = sum(width)
        of = [i for i, w in enumerate(width) for _ in range(w)]  # segment of each bit, from the top
        for n in range(CHAIN * distance // SEGMENTS + 1):
            for bits in combinations(range(total), n):
                if all(sum(of[b] < k for b in bits) <= k * distance // SEGMENTS for k in range(1, CHAIN + 1)):
                    out.append((edge[first], total, sum(1 << (total - 1 - b) for b in bits)))
    return out


def _keys(prints: DataFrame, chains: list[tuple[int, int, int]]) -> DataFrame:
    table = F.array(*[F.struct(F.lit(s).alias("turn"), F.lit(w).alias("width"), F.lit(d).cast("long").alias("flip"))
                      for s, w, d in chains])
    rows = prints.select("fp", F.explode(table).alias("c")).select("fp", "c.turn", "c.width", "c.flip")
    turned = "(shiftleft(fp, turn) | if(turn = 0, 0L, shiftrightunsigned(fp, 64 - turn)))"
    # The start bit stands above the chain's bits, so one number is the whole key.
    return rows.select("fp", F.expr(f"(shiftrightunsigned({turned}, 64 - width) ^ flip) | "
                                    "shiftleft(cast(turn as long), 40)").alias("key"))


def _pruned(pairs: DataFrame, distance: int) -> DataFrame:
    """Keeps pairs whose every longer chain stays within its budget, then those near enough in all."""
    edge = _ring(SEGMENTS)
    turn = "shiftrightunsigned(key, 40)"
    pairs = pairs.withColumn("diff", F.expr("a ^ b")).withColumn(
        "ring", F.expr(f"shiftleft(diff, int({turn})) | if({turn} = 0, 0L, shiftrightunsigned(diff, 64 - int({turn})))"))
    for length in range(CHAIN + 1, SEGMENTS):
        # The shortest span of so many segments: a chain is at least as long for every start.
        span = min((edge[(i + length) % SEGMENTS] - edge[i]) % 64 for i in range(SEGMENTS))
        pairs = pairs.filter(F.expr(f"bit_count(shiftrightunsigned(ring, {64 - span})) <= {length * distance // SEGMENTS}"))
    return pairs.filter(F.bit_count("diff") <= distance).select("a", "b").distinct()


def _balls(prints: DataFrame, distance: int) -> DataFrame:
    """Links of crowded fingerprints through shared points within half the distance."""
    masks = [sum(1 << b for b in bits) for n in range((distance + 1) // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    points = prints.select("fp", F.explode(F.lit(np.array(signed, np.int64))).alias("m")).select(
        "fp", F.expr("fp ^ m").alias("point"))
    heads = points.groupBy("point").agg(F.min("fp").alias("head"), F.count("*").alias("n")).filter("n > 1")
    return points.join(heads.hint("merge"), "point").filter("fp <> head").select(F.col("fp").alias("a"), F.col("head").alias("b")).distinct()


def near_prints(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` at most ``distance`` bits apart.

    Every near pair is connected; in keys of over ``crowd`` fingerprints the
    connection may run through other members.
    """
    if distance % 2:
        raise ValueError("an even distance is needed: near fingerprints must share a point halfway")
    chains = _chains(distance)
    own = _keys(prints, [c for c in chains if c[2] == 0])
    full = own.groupBy("key").count().filter(F.col("count") > crowd).select("key").checkpoint()
    tried = _keys(prints, chains)
    if full.isEmpty():
        return _pruned(_candidates(own, tried), distance)
    # A fingerprint that looks into a crowded key, or lives in one, is linked through its ball.
    dense = own.union(tried).join(full.hint("merge"), "key", "left_semi").select("fp").distinct()
    rest = _candidates(*[keys.join(full.hint("merge"), "key", "left_anti") for keys in (own, tried)])
    return _pruned(rest, distance).union(_balls(dense, distance))


def _candidates(own: DataFrame, tried: DataFrame) -> DataFrame:
    return (own.withColumnRenamed("fp", "a").join(tried.withColumnRenamed("fp", "b").hint("merge"), "key")
            .filter("a < b").select("a", "b", "key"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                   distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest id reachable over links) of every row.

    Rows without an id join their group but never name it; a group of such rows
    alone has a null component.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_prints(prints.select("fp"), distance, crowd))
    nodes = prints.join(roots.hint("merge"), prints.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(groups.hint("merge"), "root").select("fp", "component_id")
    return rows.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")
