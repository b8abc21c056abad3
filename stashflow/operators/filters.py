"""Row filters of the market watch: currency, league, priced rows, price band and deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules


def names_currency(note="note", rules: MarketRules = DEFAULT_RULES) -> Column:
    low = F.lower(F.col(note) if isinstance(note, str) else note)
    cond = None
    for token, _, _ in rules.currencies:
        c = low.contains(token)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def currency_filter(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Keep notes naming an accepted currency (substring of the lower-cased note)."""
    return df.where(names_currency("note", rules))


def league_filter(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Keep leagues containing the league token, case-sensitive."""
    return df.where(F.coalesce(F.col("league").contains(rules.league_token), F.lit(False)))


def priced(df: DataFrame) -> DataFrame:
    """Rows with a usable price; zero is usable, negative codes are not."""
    return df.where(F.col("price") >= 0)


def in_band(price="price", rules: MarketRules = DEFAULT_RULES) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return (p > F.lit(rules.band_low)) & (p < F.lit(rules.band_high))


def is_deal(price="price", mean="avgPrice", std="STD", deviations: float | None = None,
            rules: MarketRules = DEFAULT_RULES) -> Column:
    """price <= mean - k * std, with the tie allowance; a NaN or null std never passes."""
    k = rules.deal_deviations if deviations is None else deviations
    p, m, s = (F.col(c) if isinstance(c, str) else c for c in (price, mean, std))
    return F.coalesce(~F.isnan(s) & (p <= m - F.lit(k) * s + F.lit(rules.tie_tolerance)), F.lit(False))
