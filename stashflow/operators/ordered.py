"""Order-dependent steps that stay parallel under skew.

``lag`` over a whole group puts the group in one task. Here groups are cut
into time buckets: the previous row inside a bucket comes from a window over
(group, bucket); the first row of a bucket takes the last row of the group's
preceding non-empty bucket, found over one row per bucket. The same two-level
prefix gives a running maximum in arrival order without a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stashflow.operators.timebuckets import bucket


def previous_value(df: DataFrame, keys: list[str], value: str, out: str,
                   order: tuple[str, ...] = ("ts", "seq"), bucket_seconds: int = 300) -> DataFrame:
    """Adds ``out`` = ``value`` of the preceding row of the same keys in ``order``, and
    ``_has_prev`` telling whether such a row exists (the value itself may be null).

    No window over rows holds more than one ``bucket_seconds`` bucket of one key;
    the lag across buckets runs over one row per non-empty bucket.
    """
    rows = df.withColumn("_b", bucket(order[0], bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(*order)
    rows = (rows.withColumn("_in_prev", F.lag(value).over(inner))
                .withColumn("_first", F.row_number().over(inner) == 1))
    tails = (rows.groupBy(*keys, "_b")
             .agg(F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order)).alias("_tail")))
    tails = tails.withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_b")))
    r = rows.alias("r")
    t = tails.select(*keys, "_b", "_prev_tail").alias("t")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys] + [F.col("r._b") == F.col("t._b")]
    j = r.join(t, cond, "inner")
    prev = F.when(F.col("r._first"), F.col("t._prev_tail.v")).otherwise(F.col("r._in_prev"))
    has = F.when(F.col("r._first"), F.col("t._prev_tail").isNotNull()).otherwise(F.lit(True))
    return j.select(*[F.col(f"r.{c}").alias(c) for c in df.columns], prev.alias(out), has.alias("_has_prev"))


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       block_width: int = 1 << 20) -> DataFrame:
    """Adds ``out`` = greatest ``value`` among rows with a smaller ``order`` (null for the first).

    ``order`` (an arrival number) is cut into blocks of ``block_width`` units. A
    window per block gives the running maximum inside it; a window over the
    block maxima, one row per block, gives the maximum of all earlier blocks.
    """
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_width)).cast("bigint"))
    inner = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_max", F.max(value).over(inner))
    maxima = rows.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    maxima = maxima.withColumn(
        "_before", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    j = rows.join(maxima.select("_blk", "_before"), "_blk", "inner")
    best = F.greatest(F.col("_in_max"), F.col("_before"))
    return j.withColumn(out, best).drop("_blk", "_in_max", "_before")


def totals_between(asks: DataFrame, facts: DataFrame, keys: list[str], ask: str, seconds: int, sums: list[str],
                   bucket_seconds: int = 300) -> DataFrame:
    """``ask`` and, for each of ``sums``, the total over facts of the same keys later than the ask's ``ts`` by at most ``seconds``.

    A total between two times is the running total at the later one less that at the earlier,
    so every ask adds two rows to those of the facts, and no pairs are formed. Running
    totals have two levels: inside a time bucket, and over one row a bucket. Sums should be
    exact numbers, as long runs of others lose digits when subtracted.
    """
    def typed(c: str, column) -> Column:
        """A sum in the column's own type; adding decimals would widen it and cut digits."""
        return column.cast(facts.schema[c].dataType)

    none = [typed(c, F.lit(0)).alias(c) for c in sums]
    until = F.timestamp_micros(F.unix_micros("ts") + seconds * 1_000_000)
    ends = [asks.select(*keys, at.alias("ts"), F.col(ask).alias("_ask"), F.lit(sign).alias("_sign"), *none)
            for at, sign in ((F.col("ts"), -1), (until, 1))]
    no_ask = [F.lit(None).cast(asks.schema[ask].dataType).alias("_ask"), F.lit(0).alias("_sign")]
    rows = facts.select(*keys, "ts", *no_ask, *sums).unionByName(ends[0]).unionByName(ends[1]).withColumn("_b", bucket("ts", bucket_seconds))

    inner = Window.partitionBy(*keys, "_b").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = rows.groupBy(*keys, "_b").agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_b", *[F.sum(c).over(before).alias(c) for c in sums]).alias("b")
    running = rows.withColumns({c: F.sum(c).over(inner) for c in sums}).where("_sign <> 0").alias("r")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "_b"]]
    at_ends = running.join(blocks, cond).select(F.col("r._ask").alias(ask), "r._sign", *[
        typed(c, typed(c, F.col(f"r.{c}")) + F.coalesce(typed(c, F.col(f"b.{c}")), typed(c, F.lit(0)))).alias(c) for c in sums])
    return at_ends.groupBy(ask).agg(*[typed(c, F.sum(F.when(F.col("_sign") > 0, F.col(c)).otherwise(-F.col(c)))).alias(c) for c in sums])
