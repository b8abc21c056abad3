"""Market reports over the landed listings: lifetimes, repricing, hourly and daily summaries,
ingest quality and approximate distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.functions.prices import asking_price, currency_of, price_status
from stashflow.operators import alerts as al
from stashflow.operators import dedup as dd
from stashflow.operators import listings as ls
from stashflow.operators.ordered import previous_value, running_max_before
from stashflow.operators.timebuckets import truncate
from stashflow.sources import tables as tb

HOUR, DAY = 3600, 86400


def _eligible(spark, data_dir, rules):
    return ls.eligible(ls.statistics_input(tb.listings(spark, data_dir), rules), rules)


def _trailing_stats(spark, data_dir, rules):
    return ls.trailing_price_stats(ls.priced_listings(ls.statistics_input(tb.listings(spark, data_dir), rules),
                                                      rules), rules)


def reprice_events(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Every change of note on a seller's item, with old and new prices."""
    rows = dd.distinct_sightings(tb.listings(spark, data_dir)).select("accountName", "id", "seq", "ts", "note")
    p = previous_value(rows, ["accountName", "id"], "note", "old_note")
    ev = p.where(F.col("_has_prev") & ~F.col("old_note").eqNullSafe(F.col("note")))
    return ev.select("accountName", "id", "seq", "ts", "old_note", F.col("note").alias("new_note"),
                     asking_price("old_note", rules).alias("old_price"),
                     asking_price("note", rules).alias("new_price"))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dd.distinct_sightings(tb.listings(spark, data_dir)).select("id", "ts", "note", "accountName")
    return rows.groupBy("id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"), F.countDistinct("note").alias("notes"),
        F.countDistinct("accountName").alias("sellers"))


def hourly_name_summary(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    e = _eligible(spark, data_dir, rules)
    p = F.when(F.col("price") >= 0, F.col("price"))
    return (e.groupBy("cleanName", truncate("ts", HOUR).alias("hour"))
             .agg(F.count(F.lit(1)).alias("listed"), F.count(p).alias("priced"),
                  F.min(p).alias("min_price"), F.max(p).alias("max_price"), F.avg(p).alias("avg_price")))


def seller_activity(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    e = _eligible(spark, data_dir, rules).where(F.col("accountName").isNotNull())
    stats = _trailing_stats(spark, data_dir, rules)
    deal_seqs = al.deals(stats, rules).select("seq", F.lit(1).alias("_deal"))
    j = e.select("seq", "accountName", "id", truncate("ts", DAY).alias("day")).join(deal_seqs, "seq", "left")
    return j.groupBy("accountName", "day").agg(
        F.countDistinct("id").alias("items"), F.count(F.lit(1)).alias("listed"),
        F.count("_deal").alias("deals"))


def top_deals_per_name(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES,
                       top: int = 5) -> DataFrame:
    stats = _trailing_stats(spark, data_dir, rules)
    d = al.deals(stats, rules).withColumn("depth", (F.col("avgPrice") - F.col("price")) / F.col("avgPrice"))
    # Depths equal in exact arithmetic can differ in the last bits; rounding the sort key
    # lets (ts, seq) settle such ties, as the deal rule's tolerance does.
    w = Window.partitionBy("cleanName").orderBy(F.round("depth", 12).desc(), "ts", "seq")
    ranked = d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("cleanName", F.col("rank").cast("int").alias("rank"), "seq", "ts", "price",
                         "avgPrice", "depth")


def supply_trend(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Hourly new eligible listings per type, empty hours included, and the change per hour."""
    counts = (_eligible(spark, data_dir, rules)
              .groupBy("typeLine", truncate("ts", HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("listed")))
    span = counts.groupBy("typeLine").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select("typeLine", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = hours.join(counts, ["typeLine", "hour"], "left").withColumn("listed", F.coalesce("listed", F.lit(0)).cast("bigint"))
    prev = F.lag("listed", 1, 0).over(Window.partitionBy("typeLine").orderBy("hour"))
    return full.select("typeLine", "hour", "listed", (F.col("listed") - prev).alias("change"))


def duplicate_rate(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    raw = tb.listings(spark, data_dir)
    landed = raw.groupBy(truncate("ts", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("landed"), F.countDistinct("seq").alias("_distinct"))
    kept = (dd.deduplicate(raw.select("seq", "ts", *rules.identity), rules)
            .groupBy(truncate("ts", HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("kept")))
    j = landed.join(kept, "hour", "left").withColumn("kept", F.coalesce("kept", F.lit(0)).cast("bigint"))
    return j.select("hour", "landed", (F.col("landed") - F.col("_distinct")).alias("replayed"), "kept",
                    (F.lit(1.0) - F.col("kept") / F.col("_distinct")).alias("removed_share"))


def price_status_breakdown(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    d = dd.deduplicate(tb.listings(spark, data_dir).select("seq", "ts", *rules.identity), rules)
    status = F.coalesce(price_status("note", rules), F.lit("no_note"))
    return d.groupBy(truncate("ts", HOUR).alias("hour"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("listings"))


def currency_mix(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    e = _eligible(spark, data_dir, rules)
    c = e.groupBy("cleanName", currency_of("note", rules).alias("currency")).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("cleanName"))
    return c.withColumn("share", F.col("listings") / total)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose time is behind the newest time landed before them (in seq order)."""
    rows = dd.distinct_sightings(tb.listings(spark, data_dir)).select("seq", "ts")
    r = running_max_before(rows, "seq", "ts", "high_ts")
    late = r.where(F.col("high_ts") > F.col("ts"))
    secs = (F.unix_micros("high_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return late.select("seq", "ts", "high_ts", secs.alias("lateness_seconds"))


def latest_sighting_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dd.distinct_sightings(tb.listings(spark, data_dir))
    cols = rows.columns
    return (rows.groupBy("id")
            .agg(F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("_row"), F.count(F.lit(1)).alias("sightings"))
            .select("_row.*", "sightings"))


def approx_distinct_sellers(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sellers per name (relative error ``rsd``)."""
    e = _eligible(spark, data_dir, rules)
    return e.groupBy("cleanName").agg(
        F.approx_count_distinct("accountName", rsd).cast("double").alias("sellers_est"),
        F.count(F.lit(1)).alias("listings"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES,
                           accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of usable prices per name from a quantile sketch."""
    p = ls.priced_listings(ls.statistics_input(tb.listings(spark, data_dir), rules), rules)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (p.groupBy("cleanName").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("cleanName", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_price_quantiles_by_hour(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of usable prices per name and hour from a quantile sketch."""
    p = ls.priced_listings(ls.statistics_input(tb.listings(spark, data_dir), rules), rules)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (p.groupBy("cleanName", truncate("ts", HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("cleanName", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_hourly_distinct_items(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    rows = tb.listings(spark, data_dir)
    return rows.groupBy(truncate("ts", HOUR).alias("hour")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("items_est"), F.count(F.lit(1)).alias("rows"))
