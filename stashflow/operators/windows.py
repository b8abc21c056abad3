"""Counts and price statistics per key and sliding, epoch-aligned window.

Spark's ``window()`` assigns each row to every sliding window containing it;
the aggregation combines partially before the shuffle, so the row copies never
cross the network, only one partial result per key, window and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators.trailing import running_moments, stats_columns


def _stats_window(rules: MarketRules):
    return F.window("ts", f"{rules.stats_window_hours} hours", f"{rules.stats_slide_hours} hours")


def _bounds(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.col("window.start")).withColumn(
        "window_end", F.col("window.end")).drop("window")


def sighting_counts(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Sightings per listing identity and dedup window."""
    size = rules.dedup_slot_seconds * rules.dedup_window_slots
    w = F.window("ts", f"{size} seconds", f"{rules.dedup_slot_seconds} seconds")
    ident = list(rules.identity)
    out = _bounds(df.groupBy(*ident, w).agg(F.count(F.lit(1)).alias("sightings")))
    return out.select(*ident, "window_start", "window_end", "sightings")


def supply_counts(eligible_rows: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Eligible listings per raw typeLine and statistics window."""
    out = _bounds(eligible_rows.groupBy("typeLine", _stats_window(rules))
                  .agg(F.count(F.lit(1)).alias("supply")))
    return out.select("typeLine", "window_start", "window_end", "supply")


def price_moments(priced_rows: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """n, sum and sum of squares of price per clean name and statistics window."""
    p = F.col("price")
    out = _bounds(priced_rows.groupBy("cleanName", _stats_window(rules)).agg(
        F.count(p).alias("n"), F.sum(p).alias("sum_price"), F.sum(p * p).alias("sum_sq")))
    return out.select("cleanName", "window_start", "window_end", "n", "sum_price", "sum_sq")


def window_price_stats(priced_rows: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Mean, population deviation and stored threshold per clean name and window."""
    p = F.col("price")
    out = _bounds(priced_rows.groupBy("cleanName", _stats_window(rules)).agg(
        F.count(p).alias("n"), F.avg(p).alias("avgPrice"), F.stddev_pop(p).alias("STD")))
    return out.select("cleanName", "window_start", "window_end", "n", "avgPrice", "STD",
                      (F.col("avgPrice") - F.lit(rules.stored_threshold_deviations) * F.col("STD")).alias("threshold"))


def running_price_stats(priced_rows: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Per priced row and window containing it, its name's statistics so far in that window."""
    r = running_moments(priced_rows.select("seq", "ts", "cleanName", "price"), "cleanName", "price", rules)
    return r.select("seq", "cleanName", "window_start", *stats_columns("_m", rules))


def running_supply_counts(eligible_rows: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Per eligible row and window containing it, its type's supply so far in that window."""
    r = running_moments(eligible_rows.select("seq", "ts", "typeLine"), "typeLine", None, rules)
    return r.select("seq", "typeLine", "window_start", F.col("_m.n").alias("count"))
