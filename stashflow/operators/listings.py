"""From raw sightings to the eligible, priced and enriched listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.functions.messages import purchase_message
from stashflow.functions.names import clean_name
from stashflow.functions.prices import asking_price, price_status
from stashflow.operators.dedup import deduplicate
from stashflow.operators.filters import currency_filter, league_filter, priced
from stashflow.operators.trailing import stats_columns, trailing_moments


def with_clean_name(df: DataFrame) -> DataFrame:
    return df.withColumn("cleanName", clean_name("name", "typeLine"))


def with_price(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumns({"price": asking_price("note", rules), "price_status": price_status("note", rules)})


def eligible(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """New listings in an accepted currency and a Standard league, named and priced.

    The currency filter runs before the dedup: the note is part of the
    identity, so it keeps or drops whole dedup groups, and it shrinks the
    shuffle. The league filter must follow the dedup, because league is not
    part of the identity.
    """
    kept = league_filter(deduplicate(currency_filter(df, rules), rules), rules)
    return with_price(with_clean_name(kept), rules)


def statistics_input(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Only the listing columns that dedup, the filters, naming and pricing read.

    Dedup carries whole rows through its shuffle as one struct, which Spark
    cannot prune afterwards; jobs that need only statistics project first, so
    the scan skips the wide pass-through columns.
    """
    cols = ["seq", "ts", *rules.identity, "name", "typeLine", "league"]
    return df.select(*dict.fromkeys(cols))


def priced_listings(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return priced(eligible(df, rules))


def trailing_price_stats(priced_rows: DataFrame, rules: MarketRules = DEFAULT_RULES,
                         order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Each priced row with n, avgPrice, STD and threshold of its name's trailing window."""
    keep = ["cleanName", "ts", "price", *[c for c in order if c != "ts"]]
    m = trailing_moments(priced_rows.select(*keep), "cleanName", "price", rules, order)
    return m.select(*[c for c in order if c != "ts"], "cleanName", "ts", "price", *stats_columns("_m", rules))


def trailing_supply_counts(eligible_rows: DataFrame, rules: MarketRules = DEFAULT_RULES,
                           order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Each eligible row with the count of its raw typeLine over its trailing window."""
    keep = ["typeLine", "ts", *[c for c in order if c != "ts"]]
    m = trailing_moments(eligible_rows.select(*keep), "typeLine", None, rules, order)
    return m.select(*[c for c in order if c != "ts"], "typeLine", "ts", F.col("_m.n").alias("count"))


def with_message(df: DataFrame) -> DataFrame:
    return df.withColumn("privateMessage", purchase_message())


def enrich(eligible_rows: DataFrame, rules: MarketRules = DEFAULT_RULES,
           order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Eligible rows plus trailing supply count and purchase message."""
    cols = [c for c in eligible_rows.columns if c != "extra"]
    m = trailing_moments(eligible_rows.select(*cols), "typeLine", None, rules, order)
    return with_message(m.withColumn("count", F.col("_m.n")).drop("_m"))
