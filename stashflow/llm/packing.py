"""Best-two-fit packing of pieces into sequences of a fixed length.

A sequence is filled greedily with the largest pieces that fit. Then its smallest
piece makes way for two unpacked pieces that fill the widened gap more tightly.

Pieces of equal length are interchangeable, so the plan needs only the number of
pieces of each length: at most ``capacity`` numbers, whatever the size of the
corpus. The same filling repeats until one of its lengths runs out, so the plan
is a short list of fillings with a repeat count. Tasks then read the place of a
piece off its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T


def _best_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two available lengths with the largest sum within ``room``; zeros if there are none."""
    lengths = np.append(0, np.flatnonzero(left[:room + 1]))  # zero stands for no piece
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    # A length that is its own best partner must be there twice, or takes the next smaller one.
    at = np.where((lengths[at] == lengths) & (left[lengths] < 2), np.maximum(at - 1, 0), at)
    total = np.where((at > 0) & (lengths > 0), lengths + lengths[at], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if total[best] else (0, 0)


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths, how many sequences are filled so) for all pieces counted by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        filling, gap = [], capacity
        taken = left.copy()
        while gap and len(fits := np.flatnonzero(taken[:gap + 1])):
            largest = int(fits[-1])
            n = min(int(taken[largest]), gap // largest)
            filling += [largest] * n
            taken[largest] -= n
            gap -= largest * n
        while gap:
            smallest = min(filling)
            a, b = _best_two(taken, gap + smallest)
            if a + b <= smallest:
                break
            filling.remove(smallest)
            filling += [a, b]
            taken[smallest] += 1
            taken[a] -= 1
            taken[b] -= 1
            gap += smallest - a - b
        use = Counter(filling)
        times = min(int(left[length]) // n for length, n in use.items())
        for length, n in use.items():
            left[length] -= n * times
        plan.append((sorted(filling, reverse=True), times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first rank of each filling, its first sequence, and the offsets inside it."""
    rows, sequence, ranks = defaultdict(list), 0, Counter()
    for filling, times in plan:
        offsets, at = defaultdict(list), 0
        for length in filling:
            offsets[length].append(at)
            at += length
        for length, own in offsets.items():
            rows[length].append((ranks[length], sequence, own))
            ranks[length] += len(own) * times
        sequence += times
    out = {}
    for length, found in rows.items():
        first, start, offsets = zip(*found)
        n = np.array([len(o) for o in offsets])
        out[length] = np.array(first), np.array(start), n, np.cumsum(n) - n, np.concatenate(offsets)
    return out


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """The rows of ``pieces`` plus ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    Every length from 1 to ``capacity`` is packed; other rows (null, zero, too
    long) keep null places. Equal rows are packed each.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("int").alias("size")).checkpoint()
    fit = rows.filter(F.col("size").between(1, capacity))
    counts = {r["size"]: r["count"] for r in fit.groupBy("size").count().collect()}
    places = _places(plan_fillings(counts, capacity))

    # Ranks in two steps, so that one frequent length is spread over tasks.
    spread = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fit = fit.withColumn("hash", F.xxhash64("row")).withColumn("part", F.pmod("hash", F.lit(spread)))
    before = fit.groupBy("size", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("size").orderBy("part")) - F.col("count"))
    ranked = fit.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("hash")) - 1)
    ranked = ranked.join(before.select("size", "part", "before"), ["size", "part"])

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), np.int64)
        for length, at in size.groupby(size).indices.items():
            first, start, n, base, offsets = places[length]
            r = rank.to_numpy()[at]
            row = np.searchsorted(first, r, side="right") - 1
            r = r - first[row]
            out[at, 0] = start[row] + r // n[row]
            out[at, 1] = offsets[base[row] + r % n[row]]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.select("row", place("size", F.col("before") + F.col("rank")).alias("place"))
    rest = rows.filter(~F.coalesce(F.col("size").between(1, capacity), F.lit(False)))
    rest = rest.select("row", F.lit(None).cast(placed.schema["place"].dataType).alias("place"))
    return placed.union(rest).select(*[F.col("row").getField(c).alias(c) for c in pieces.columns],
                                     "place.sequence_id", "place.offset")
