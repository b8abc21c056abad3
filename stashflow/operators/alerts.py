"""Deals, subscription matching and the alert records sent to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.functions.patterns import pattern_is_valid, pattern_matches, pieces_of, required_piece
from stashflow.operators.filters import in_band, is_deal

DEAL_COLUMNS = ["seq", "ts", "cleanName", "price", "n", "avgPrice", "STD"]


def deals(stats: DataFrame, rules: MarketRules = DEFAULT_RULES, deviations: float | None = None,
          min_samples: int | None = None) -> DataFrame:
    """Rows of trailing statistics inside the price band and at least k deviations below the mean."""
    k = rules.deal_deviations if deviations is None else deviations
    least = rules.min_samples if min_samples is None else min_samples
    return stats.where(in_band("price", rules) & is_deal("price", "avgPrice", "STD", k, rules)
                       & (F.col("n") >= least))


def validate_subscriptions(subs: DataFrame) -> DataFrame:
    """Subscriptions with ``valid``: the pattern compiles as a regular expression."""
    return subs.withColumn("valid", pattern_is_valid("pattern"))


def match_names(subs: DataFrame, names: DataFrame, rules: MarketRules = DEFAULT_RULES,
                name_col: str = "cleanName") -> DataFrame:
    """Pairs of valid subscription and distinct name its pattern finds, ignoring case.

    Patterns are tested against the distinct names only (a vocabulary, far smaller than the
    listings). Names are indexed by their three-letter pieces: a pattern that requires a piece
    is tested on the names that hold it, by an equi-join. Only patterns without one (``.*``,
    alternatives) meet every name.
    """
    valid = validate_subscriptions(subs).where("valid").drop("valid").withColumn("_piece", required_piece("pattern"))
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    found = pattern_matches(F.col(name_col), F.col("pattern"))
    indexed = distinct.select(name_col, F.explode(pieces_of(name_col)).alias("_piece"))
    some = indexed.join(valid.where("_piece is not null"), "_piece").where(found)
    every = distinct.join(valid.where("_piece is null"), found)
    return some.select(*every.columns).unionByName(every).drop("_piece")


def subscription_alerts(subs: DataFrame, deal_rows: DataFrame, rules: MarketRules = DEFAULT_RULES,
                        name_col: str = "cleanName", names: DataFrame | None = None) -> DataFrame:
    """Each deal delivered to every valid subscription whose pattern matches its name.

    ``names`` may hold the names of all deals and more; without it, deals are evaluated once for their names.
    """
    pairs = match_names(subs, deal_rows if names is None else names, rules, name_col)
    return deal_rows.join(pairs, name_col, "inner")


def recent_feed(alerts: DataFrame, length: int, order: tuple[str, ...] = ("ts", "seq", "request_id"),
                client: str = "client_id") -> DataFrame:
    """Each client's ``length`` newest alerts, rank 1 the newest.

    The rank filter becomes a WindowGroupLimit, which keeps only the top rows
    per client before the window is evaluated, so a busy client never buffers
    all its alerts in one task.
    """
    w = Window.partitionBy(client).orderBy(*[F.col(c).desc() for c in order])
    return alerts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= length)
