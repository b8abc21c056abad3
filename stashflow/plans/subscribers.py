"""Subscriber jobs: pattern validation, matching, alerts, alert records and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators import alerts as al
from stashflow.operators import listings as ls
from stashflow.operators import tables as tt
from stashflow.operators.dedup import distinct_sightings
from stashflow.operators.filters import in_band, is_deal
from stashflow.plans import boards as bd
from stashflow.plans import market as mk
from stashflow.session import checkpoint_root
from stashflow.sources import tables as tb
from stashflow.sources.tables import LISTING_TABLE_COLUMNS

ALERT_COLUMNS = ["request_id", "client_id", "seq", "ts", "cleanName", "price", "avgPrice", "STD"]


def subscription_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = tb.subscriptions(spark, data_dir)
    return al.validate_subscriptions(subs).select("request_id", "client_id", "pattern", "valid")


def subscription_match(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    names = ls.eligible(ls.statistics_input(tb.listings(spark, data_dir), rules), rules).select("cleanName")
    pairs = al.match_names(tb.subscriptions(spark, data_dir), names, rules)
    return pairs.select("request_id", "client_id", "pattern", "cleanName")


def _alerts(spark, data_dir, rules) -> DataFrame:
    # All names on the market take a scan of two columns; the names of deals would take finding the deals twice.
    names = mk.clean_item_names(spark, data_dir)
    return al.subscription_alerts(tb.subscriptions(spark, data_dir), mk.deals(spark, data_dir, rules), rules, names=names)


def subscription_alerts(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Each deal delivered to every valid subscription whose pattern matches its name."""
    return _alerts(spark, data_dir, rules).select(*ALERT_COLUMNS)


def alert_records(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Alerts as sent: the client id and the listing-table record of the listing as JSON.

    Alerts are found once, and supply is counted only for the item types among them. Only listings
    with an alert are read whole; dedup and counts do with the columns they need.
    """
    checkpoint_root(spark)
    alerts = _alerts(spark, data_dir, rules).select("request_id", "client_id", "seq").checkpoint()
    listings = tb.listings(spark, data_dir)
    alerted = distinct_sightings(listings.drop("extra", "stashID").join(alerts, "seq", "left_semi")).checkpoint()
    eligible = ls.eligible(ls.statistics_input(listings, rules), rules).join(alerted.select("typeLine").distinct(), "typeLine", "left_semi")
    counts = ls.trailing_supply_counts(eligible, rules).select("seq", "count")
    rows = tt.listing_rows(ls.with_message(ls.with_price(ls.with_clean_name(alerted), rules)).join(counts, "seq"))
    record = F.to_json(F.struct(*LISTING_TABLE_COLUMNS), {"ignoreNullFields": "false"})
    return (alerts.join(rows.select("seq", record.alias("value")), "seq", "inner")
            .select("request_id", "seq", F.col("client_id").alias("id"), "value"))


def recent_alert_feed(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    feed = al.recent_feed(_alerts(spark, data_dir, rules), rules.feed_length)
    return feed.select("client_id", F.col("rank").cast("int").alias("rank"), "request_id", "seq", "ts",
                       "cleanName", "price")


def subscription_activity(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    subs = subscription_validation(spark, data_dir)
    names = (subscription_match(spark, data_dir, rules).groupBy("request_id")
             .agg(F.count(F.lit(1)).alias("names")))
    alerts = (_alerts(spark, data_dir, rules).groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("alerts")))
    out = subs.join(names, "request_id", "left").join(alerts, "request_id", "left")
    return out.select("request_id", "client_id", "pattern", "valid",
                      F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
                      F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"))


def alerts_on_changes(changes: DataFrame, subs: DataFrame, price_table: DataFrame,
                      rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Alert matching subscriptions on changed listing rows cheap against a price table.

    The band filter and the price lookup run before the pattern match, so the
    nested-loop match only sees candidate rows' distinct names.
    """
    cheap = tt.lookup_prices(changes.where(in_band("price", rules)), price_table)
    cheap = cheap.where(is_deal("price", "avgPrice", "STD", rules.deal_deviations, rules))
    pairs = al.match_names(subs, cheap.select(F.col("itemName")), rules, name_col="itemName")
    return (cheap.join(pairs, "itemName", "inner")
            .select("request_id", "client_id", "id", "itemName", "price", "avgPrice", "STD"))


def serve_subscription_alerts(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """After a listing load: alerts on the changed rows against the stored price table."""
    changes = bd.listing_change_feed(spark, data_dir, rules)
    return alerts_on_changes(changes, tb.subscriptions(spark, data_dir), tb.price_board(spark, data_dir), rules)
