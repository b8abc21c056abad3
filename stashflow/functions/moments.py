"""Mergeable price moments (n, mean, M2) and population standard deviation.

Statistics over a time range are assembled from partial aggregates. Merging
uses the pairwise update of Chan, Golub and LeVeque on (count, mean, sum of
squared deviations) rather than raw power sums, so equal prices give a
deviation of exactly zero and near-equal ones do not cancel catastrophically.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return F.struct(n.cast("bigint").alias("n"), mean.cast("double").alias("mean"),
                    m2.cast("double").alias("m2"))


def merge_moments(parts: Column) -> Column:
    """Merge an array of moments structs into one struct(n, mean, m2), pairwise in one pass.

    An empty array gives n = 0, mean 0 and m2 0.
    """
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    return F.aggregate(parts, zero, lambda acc, x: merge_two(acc, x))


def merge_two(a: Column, b: Column) -> Column:
    """Merge two moments structs; either may have n = 0."""
    n = a["n"] + b["n"]
    delta = b["mean"] - a["mean"]
    mean = (F.when(a["n"] == 0, b["mean"]).when(b["n"] == 0, a["mean"])
            .otherwise(a["mean"] + delta * b["n"] / n))
    m2 = (F.when(a["n"] == 0, b["m2"]).when(b["n"] == 0, a["m2"])
          .otherwise(a["m2"] + b["m2"] + delta * delta * a["n"] * b["n"] / n))
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def std_of(m: Column) -> Column:
    """Population standard deviation of a moments struct (0 for one value)."""
    return F.sqrt(F.greatest(m["m2"] / m["n"], F.lit(0.0)))
