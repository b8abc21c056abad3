"""Jobs over the landed listings table: dedup, pricing, statistics and deals.

Every function takes ``(spark, data_dir)``: the folder holding the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators import alerts as al
from stashflow.operators import dedup as dd
from stashflow.operators import filters as fl
from stashflow.operators import listings as ls
from stashflow.operators import tables as tt
from stashflow.operators import windows as wn
from stashflow.sources import tables as tb

LISTING_COLUMNS = tb.LISTING_COLUMNS


def _stat_rows(spark: SparkSession, data_dir: str, rules: MarketRules) -> DataFrame:
    """Listings cut to the columns statistics need (see ``statistics_input``)."""
    return ls.statistics_input(tb.listings(spark, data_dir), rules)


def dedup_listings(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return dd.deduplicate(tb.listings(spark, data_dir), rules).select(*LISTING_COLUMNS)


def dedup_copies(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return dd.dedup_copies(tb.listings(spark, data_dir), rules)


def dedup_strict(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return dd.dedup_strict(tb.listings(spark, data_dir), rules).select(*LISTING_COLUMNS)


def currency_filter(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return dd.distinct_sightings(fl.currency_filter(tb.listings(spark, data_dir), rules))


def league_filter(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return dd.distinct_sightings(fl.league_filter(tb.listings(spark, data_dir), rules))


def eligible_listings(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return ls.eligible(tb.listings(spark, data_dir), rules)


def priced_listings(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return ls.priced_listings(tb.listings(spark, data_dir), rules)


def trailing_price_stats(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return ls.trailing_price_stats(ls.priced_listings(_stat_rows(spark, data_dir, rules), rules), rules)


def _deals(spark, data_dir, rules, deviations=None, min_samples=None) -> DataFrame:
    stats = trailing_price_stats(spark, data_dir, rules)
    return al.deals(stats, rules, deviations, min_samples).select(*al.DEAL_COLUMNS)


def deals(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Listings at least one deviation below their name's trailing mean, in the alert band."""
    return _deals(spark, data_dir, rules)


def deals_two_sigma(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return _deals(spark, data_dir, rules, deviations=rules.stored_threshold_deviations)


def deals_min_samples(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES,
                      min_samples: int = 5) -> DataFrame:
    return _deals(spark, data_dir, rules, min_samples=min_samples)


def asking_prices(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Price and status of every distinct non-null asking note."""
    notes = tb.listings(spark, data_dir).select("note").where(F.col("note").isNotNull()).distinct()
    return ls.with_price(notes, rules).select("note", "price", "price_status")


def clean_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every distinct (name, typeLine) pair."""
    pairs = tb.listings(spark, data_dir).select("name", "typeLine").distinct()
    return ls.with_clean_name(pairs)


def purchase_messages(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    rows = tb.listings(spark, data_dir).drop("extra")
    return ls.with_message(ls.eligible(rows, rules)).select("seq", "privateMessage")


def sighting_counts(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return wn.sighting_counts(dd.distinct_sightings(tb.listings(spark, data_dir)), rules)


def supply_counts(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return wn.supply_counts(ls.eligible(_stat_rows(spark, data_dir, rules), rules), rules)


def trailing_supply_counts(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return ls.trailing_supply_counts(ls.eligible(_stat_rows(spark, data_dir, rules), rules), rules)


def running_supply_counts(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return wn.running_supply_counts(ls.eligible(_stat_rows(spark, data_dir, rules), rules), rules)


def price_moments(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return wn.price_moments(ls.priced_listings(_stat_rows(spark, data_dir, rules), rules), rules)


def window_price_stats(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return wn.window_price_stats(ls.priced_listings(_stat_rows(spark, data_dir, rules), rules), rules)


def running_price_stats(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return wn.running_price_stats(ls.priced_listings(_stat_rows(spark, data_dir, rules), rules), rules)


ENRICHED_COLUMNS = ["seq", "ts", "accountName", "stashID", "stashName", "id", "name", "typeLine", "note",
                    "league", "x", "y", "icon", "cleanName", "count", "price", "price_status", "privateMessage"]


def enriched(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    # The pass-through item fields are not part of the enriched record.
    return ls.enrich(ls.eligible(tb.listings(spark, data_dir).drop("extra"), rules), rules)


def enriched_listings(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Eligible listings with clean name, trailing supply count, price and purchase message."""
    return enriched(spark, data_dir, rules).select(*ENRICHED_COLUMNS)


def listing_table_rows(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return tt.listing_rows(enriched(spark, data_dir, rules))


def price_table_rows(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return tt.price_rows(trailing_price_stats(spark, data_dir, rules))
