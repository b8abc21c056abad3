"""Prices in hindsight: what followed past deals, and what names cost without joke prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators import alerts as al
from stashflow.operators import listings as ls
from stashflow.operators.ordered import totals_between
from stashflow.plans import stashes
from stashflow.sources import pages as pg
from stashflow.session import checkpoint_root
from stashflow.sources import tables as tb

#: Prices below this are summed as exact decimals.
_EXACT_BELOW = 1e12


def _amounts(priced: DataFrame) -> DataFrame:
    """One row's share in exact and in floating sums, which can be subtracted from totals."""
    small = F.col("price") < _EXACT_BELOW
    return priced.withColumns({
        "n": F.lit(1).cast("long"), "exact": F.when(small, F.col("price")).otherwise(0.0).cast("decimal(36,12)"),
        "huge_n": F.when(small, 0).otherwise(1).cast("long"), "huge": F.when(small, 0.0).otherwise(F.col("price"))})


def backtest(deals: DataFrame, priced: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Each deal with the number and mean price of later listings of its name, those of its own item left out.

    ``deals`` has the deal's ``id``; listings count up to ``horizon_hours`` after the deal. The
    name's total in that time less the item's own gives the others, so no pair of deal and listing is formed.
    """
    sums, asks = ["n", "exact", "huge_n", "huge"], deals.select("seq", "cleanName", "id", "ts")
    rows = _amounts(priced).select("cleanName", "id", "ts", *sums)
    of_name = totals_between(asks, rows, ["cleanName"], "seq", horizon_hours * 3600, sums)
    of_item = totals_between(asks, rows, ["cleanName", "id"], "seq", horizon_hours * 3600, sums)
    both = of_name.alias("a").join(of_item.alias("o"), "seq").select("seq", *[(F.col(f"a.{c}") - F.col(f"o.{c}")).alias(c) for c in sums])
    total = F.col("exact").cast("double") + F.when(F.col("huge_n") > 0, F.col("huge")).otherwise(0.0)
    mean = F.when(F.col("n") > 0, total / F.col("n"))
    return deals.select("seq", "ts", "cleanName", "price").join(both, "seq").select("seq", "ts", "cleanName", "price", F.col("n").alias("later_n"), mean.alias("later_avg"),
                                          (mean / F.col("price")).alias("ratio"))


def _priced_and_deals(spark: SparkSession, data_dir: str, rules: MarketRules) -> tuple[DataFrame, DataFrame]:
    """Priced listings, and the deals among them with their item id."""
    priced = ls.priced_listings(ls.statistics_input(tb.listings(spark, data_dir), rules), rules).select("seq", "ts", "id", "cleanName", "price")
    deals = al.deals(ls.trailing_price_stats(priced, rules), rules)
    return priced, deals.join(priced.select("seq", "id"), "seq")


def deal_backtest(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Each deal beside the mean asked for other items of its name over the next day."""
    priced, deals = _priced_and_deals(spark, data_dir, rules)
    return backtest(deals, priced)


def sales(priced: DataFrame, deals: DataFrame, pages: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Per name, items that were deals and items that never were: how many, how many sold, and the hours to the sale.

    An item starts with its first deal, or else its first priced listing. It counts if it
    was sold after that, or if a page fetched after that still shows it.
    """
    place = F.struct("ts", "seq")
    first = priced.groupBy("id").agg(F.min_by(F.struct("cleanName", "ts"), place).alias("_l"))
    deal = deals.groupBy("id").agg(F.min_by(F.struct("cleanName", "ts"), place).alias("_d"))
    start = F.coalesce("_d", "_l")
    items = first.join(deal, "id", "left").select("id", F.col("_d").isNotNull().alias("is_deal"), start["cleanName"].alias("cleanName"),
                                                  start["ts"].alias("start"))
    shown = pg.flatten(pages).where("id is not null and stashID is not null").groupBy("id").agg(F.max("fetched_at").alias("last_shown"))
    gone = stashes.sold(pages, rules).select("id", "gone_at")
    known = items.join(gone, "id", "left").join(shown, "id", "left").withColumn(
        "sold", F.coalesce(F.col("gone_at") > F.col("start"), F.lit(False)))
    known = known.where(F.col("sold") | (F.col("last_shown") > F.col("start")))
    hours = F.when(F.col("sold"), (F.unix_micros("gone_at") - F.unix_micros("start")) / 3.6e9)
    return known.groupBy("cleanName", "is_deal").agg(
        F.count("*").alias("items"), F.count_if("sold").alias("sold"), F.avg(hours).alias("hours_to_sale"))


def deal_sales(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Whether alerts find bargains: how many deals sell, and how fast, beside other items of the same name."""
    priced, deals = _priced_and_deals(spark, data_dir, rules)
    return sales(priced, deals, tb.market_pages(spark, data_dir), rules)


def without_outliers(priced: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Price statistics per name after dropping far prices again and again, until none is left.

    Each round drops the prices over ``deviations`` standard deviations from the mean of those that remain,
    for all names at once. Rounds work on the number of listings per name and price, not on listings.
    """
    checkpoint_root(priced.sparkSession)
    prices = priced.groupBy("cleanName", "price").agg(F.count("*").alias("c")).checkpoint()
    name, left, dropped = Window.partitionBy("cleanName"), prices, True
    while dropped:
        n, p = F.sum("c").over(name), F.col("price")
        judged = left.withColumn("_mean", F.sum(F.col("c") * p).over(name) / n)
        judged = judged.withColumn("_std", F.sqrt(F.sum(F.col("c") * (p - F.col("_mean")) ** 2).over(name) / n))
        judged = judged.withColumn("_stays", F.abs(p - F.col("_mean")) <= deviations * F.col("_std") + 1e-9 * F.col("_mean")).checkpoint()
        dropped = judged.where("not _stays").limit(1).count() > 0
        left = judged.where("_stays").select("cleanName", "price", "c")
    kept = judged.groupBy("cleanName").agg(F.sum("c").alias("_n"), F.first("_mean").alias("avgPrice"), F.first("_std").alias("STD"),
                                           F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    rows = prices.groupBy("cleanName").agg(F.sum("c").alias("n"))
    return rows.join(kept, "cleanName").select("cleanName", "n", (F.col("n") - F.col("_n")).alias("dropped"), "avgPrice", "STD",
                                               "min_price", "max_price")


def fair_prices(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """What each name costs without the joke and bait prices that distort its mean."""
    return without_outliers(ls.priced_listings(ls.statistics_input(tb.listings(spark, data_dir), rules), rules))
