"""Running and trailing aggregates over hour-aligned sliding windows.

A listing at hour h falls in the windows starting at h - k hours for
k = 0 .. back (6-hour windows sliding by 1 hour: back = 5). Its *running* value in
the window starting at s covers the rows of its key with ts >= s and
(ts, seq) <= its own. The *trailing* value is the running value in the oldest
window, the one the stored tables keep.

Instead of copying each row into all its windows before a shuffle, rows are summed into
ticks (``rules.tick_seconds``), and everything else is built from the ticks:

1. totals per (key, tick), aggregated partially before the shuffle;
2. one shuffle of the ticks by key: each tick gets the moments of the earlier ticks of its
   slide (hour), and each slide those of the previous slides the windows reach;
3. per row the running value inside its own tick, and one equi-join on (key, tick), which
   keeps the rows' partitioning.

A hot key is thus spread over its ticks: no window over rows holds more than one
tick of one key, and what a key brings together grows with the time span, not with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.functions.moments import merge_moments, merge_two, moments_struct, std_of
from stashflow.operators.timebuckets import bucket, bucket_start

HOUR = 3600


def _slides(rules: MarketRules) -> tuple[int, int]:
    """Length of a slide in seconds, and the number of whole slides before a row's own that its windows reach."""
    slide = rules.stats_slide_hours * HOUR
    if slide % rules.tick_seconds:
        raise ValueError("tick_seconds must divide the window slide")
    return slide, rules.trailing_hours_back


def _moment_aggs(value: str | None) -> list[Column]:
    """Number, mean and sum of squared deviations."""
    if value is None:
        return [F.count(F.lit(1)), F.lit(0.0), F.lit(0.0)]
    v = F.col(value)
    return [F.count(v), F.avg(v), F.var_pop(v) * F.count(v)]


def _earlier_ticks(ticks: Column) -> Column:
    """``done``: each tick of a sorted array with the moments of those before it; ``run``: the moments of all."""
    none = moments_struct(F.lit(0), F.lit(0.0), F.lit(0.0))
    start = F.struct(F.array().cast("array<struct<tick:bigint,m:struct<n:bigint,mean:double,m2:double>>>").alias("done"), none.alias("run"))
    return F.aggregate(ticks, start, lambda a, x: F.struct(
        F.concat(a["done"], F.array(F.struct(x["tick"].alias("tick"), a["run"].alias("m")))).alias("done"),
        merge_two(a["run"], x).alias("run")))


def _window_moments(df: DataFrame, key: str, value: str | None, rules: MarketRules,
                    order: tuple[str, ...], reach: list[int]) -> DataFrame:
    """Rows with ``_slide`` (slide index), ``_own`` (running moments inside the row's tick) and
    ``_pre``: for each k of ``reach``, moments of the key's rows in earlier ticks from k slides before the
    row's own slide on.
    """
    slide, back = _slides(rules)
    run = (Window.partitionBy(key, "_tick").orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if value else None
    own = (moments_struct(F.count(F.lit(1)).over(run), F.lit(0.0), F.lit(0.0)) if v is None else
           moments_struct(F.count(v).over(run), F.avg(v).over(run), F.var_pop(v).over(run) * F.count(v).over(run)))
    rows = df.withColumn("_tick", bucket("ts", rules.tick_seconds)).withColumn("_own", own)

    aggs = [c.alias(n) for c, n in zip(_moment_aggs(value), ("n", "mean", "m2"))]
    ticks = df.groupBy(key, bucket("ts", rules.tick_seconds).alias("tick")).agg(*aggs).repartition(key)
    slides = (ticks.groupBy(key, F.floor(F.col("tick") * rules.tick_seconds / slide).cast("bigint").alias("_slide"))
              .agg(F.sort_array(F.collect_list(F.struct("tick", "n", "mean", "m2"))).alias("_t")))
    slides = slides.select(key, "_slide", _earlier_ticks(F.col("_t")).alias("_t"))
    previous = Window.partitionBy(key).orderBy("_slide").rangeBetween(-back, -1)
    slides = slides.withColumn("_before", F.collect_list(F.struct("_slide", "_t.run")).over(previous))

    def since(k: int) -> Column:
        """Moments of the k slides before the row's own."""
        return merge_moments(F.transform(F.filter("_before", lambda x: x["_slide"] >= F.col("_slide") - k), lambda x: x["run"]))

    slides = slides.select(key, "_slide", "_t.done", F.array(*[since(k) for k in reach]).alias("_before"))
    prefixes = slides.select(key, "_slide", "_before", F.explode("done").alias("_d")).select(
        key, "_slide", F.col("_d.tick").alias("_tick"), F.transform("_before", lambda m: merge_two(m, F.col("_d.m"))).alias("_pre"))
    return rows.join(prefixes, [key, "_tick"], "inner")


def trailing_moments(df: DataFrame, key: str, value: str | None = None,
                     rules: MarketRules = DEFAULT_RULES, order: tuple[str, ...] = ("ts", "seq"),
                     out: str = "_m") -> DataFrame:
    """Adds struct ``out`` (n, mean, m2) of the trailing (oldest) window of each row."""
    j = _window_moments(df, key, value, rules, order, [rules.trailing_hours_back])
    merged = merge_two(F.col("_pre")[0], F.col("_own"))
    return j.withColumn(out, merged).drop("_tick", "_slide", "_own", "_pre")


def running_moments(df: DataFrame, key: str, value: str | None = None,
                    rules: MarketRules = DEFAULT_RULES, order: tuple[str, ...] = ("ts", "seq"),
                    out: str = "_m") -> DataFrame:
    """One row per input row and window containing it: ``window_start`` and moments ``out``."""
    slide, back = _slides(rules)
    j = _window_moments(df, key, value, rules, order, list(range(back, -1, -1)))
    j = j.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(back))))
    start = F.col("_slide") - F.lit(back) + F.col("_k")
    return j.select(*df.columns, bucket_start(start, slide).alias("window_start"),
                    merge_two(F.col("_pre")[F.col("_k")], F.col("_own")).alias(out))


def stats_columns(m: str = "_m", rules: MarketRules = DEFAULT_RULES) -> list[Column]:
    """n, avgPrice, STD (population) and threshold from a moments struct."""
    mc = F.col(m)
    std = std_of(mc)
    return [mc["n"].alias("n"), mc["mean"].alias("avgPrice"), std.alias("STD"),
            (mc["mean"] - F.lit(rules.stored_threshold_deviations) * std).alias("threshold")]
