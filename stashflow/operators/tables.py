"""Keyed serving tables: projections, upserts and the change feed of a load.

Tables are plain Parquet folders keyed by one column. A load replaces each key
with its latest incoming record (``latest_by_key``), keeps the other stored
rows, and writes a new version, so a rerun over the same input gives the same
table. The change feed reports the keys whose row is new or differs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators.filters import in_band, is_deal
from stashflow.sources.tables import LISTING_TABLE_COLUMNS, PRICE_TABLE_COLUMNS


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, aggregated partially before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = F.struct(*[c for c in df.columns if c not in keys])
    return (df.groupBy(*keys)
              .agg(F.max_by(rest, F.struct(*order)).alias("_row"))
              .select(*[c if c in keys else f"_row.{c}" for c in df.columns]))


def listing_rows(enriched: DataFrame) -> DataFrame:
    """Project enriched listings onto the listing-table fields (plus ts and seq for ordering)."""
    extra = [c for c in ("seq", "ts", "partition", "offset") if c in enriched.columns]
    return enriched.select(
        *extra, "id", F.col("cleanName").alias("itemName"), F.col("count").cast("bigint").alias("count"),
        F.col("accountName").alias("sellerID"), "x", "y", "note", "icon", "league", "price",
        "stashName", "privateMessage")


def read_listing_table(stored: DataFrame) -> DataFrame:
    """Stored listing rows with count, x and y read as integers (text null or junk gives null)."""
    def as_int(c: str, t: str) -> Column:
        return F.col(c).cast("string").try_cast(t).alias(c)
    return stored.select("id", "itemName", as_int("count", "bigint"), "sellerID", as_int("x", "int"),
                         as_int("y", "int"), "note", "icon", "league", F.col("price").cast("double"),
                         "stashName", "privateMessage")


def upsert(stored: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key: its update if there is one, else the stored row; nothing deleted.

    A union and one aggregation, so that expensive updates are evaluated once.
    """
    rows = (updates.select(*columns, F.lit(1).alias("_new"))
            .unionByName(stored.select(*columns, F.lit(0).alias("_new"))))
    return latest_by_key(rows, key, ["_new"]).select(*columns)


def _differs(a: str, b: str, columns: list[str]) -> Column:
    return reduce(lambda x, y: x | y, [~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def changed_rows(stored: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Updates whose key is new or whose row differs from the stored one (null equal to null)."""
    n = updates.select(*columns).alias("n")
    s = stored.select(*columns).alias("s")
    j = n.join(s, F.col(f"n.{key}") == F.col(f"s.{key}"), "left")
    return j.where(F.col(f"s.{key}").isNull() | _differs("n", "s", columns)).select("n.*")


def listing_updates(listing_table_rows: DataFrame, order: list[str]) -> DataFrame:
    """Latest incoming listing row per item id."""
    return latest_by_key(listing_table_rows, "id", order).select(*LISTING_TABLE_COLUMNS)


def price_rows(stats: DataFrame) -> DataFrame:
    """Project trailing statistics onto price-table records; incomplete records are skipped."""
    extra = [c for c in ("seq", "ts", "partition", "offset") if c in stats.columns]
    return stats.select(*extra, F.col("cleanName").alias("id"), F.col("cleanName").alias("name"),
                        "avgPrice", "STD", "threshold").dropna(subset=PRICE_TABLE_COLUMNS)


def price_updates(price_table_rows: DataFrame, order: list[str]) -> DataFrame:
    return latest_by_key(price_table_rows, "id", order).select(*PRICE_TABLE_COLUMNS)


def lookup_prices(listing_table: DataFrame, price_table: DataFrame) -> DataFrame:
    """Listing rows with the stored statistics of their item name; a miss gives no row."""
    p = price_table.select(F.col("id").alias("_pid"), "avgPrice", "STD", "threshold")
    return listing_table.join(p, F.col("itemName") == F.col("_pid"), "inner").drop("_pid")


def board_deals(listing_table: DataFrame, price_table: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Stored listings in the alert band and at least k deviations below their stored mean."""
    j = lookup_prices(listing_table, price_table)
    return j.where(in_band("price", rules) & is_deal("price", "avgPrice", "STD", rules.deal_deviations, rules))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
