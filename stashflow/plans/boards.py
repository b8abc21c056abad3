"""Jobs that load and query the serving tables (current listings and current prices).

``load_table`` writes a load as a new version under a table folder, creating the
table on first use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators import listings as ls
from stashflow.operators import tables as tt
from stashflow.plans import market as mk
from stashflow.session import work_dir
from stashflow.sources import store
from stashflow.sources import tables as tb
from stashflow.sources.tables import LISTING_TABLE_COLUMNS, PRICE_TABLE_COLUMNS


def stored_listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.read_listing_table(tb.item_board(spark, data_dir))


def load_table(updates: DataFrame, table_root: str, key: str, columns: list[str],
               initial: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Upsert ``updates`` into the table at ``table_root`` and write the next version.

    The table is created from ``initial`` (or empty) when absent. Returns the
    new version's path and the rows that were inserted or changed. Loading
    the same updates again writes an identical version and reports no change.
    """
    spark = updates.sparkSession
    current = store.read_current(spark, table_root)
    if current is None:
        current = initial if initial is not None else spark.createDataFrame([], updates.select(*columns).schema)
    path = store.write_next(tt.upsert(current, updates, key, columns), table_root)
    return path, tt.changed_rows(current, spark.read.parquet(path), key, columns)


def loaded(updates: DataFrame, name: str, columns: list[str], initial: DataFrame) -> DataFrame:
    """The table that a load into a new folder leaves behind, read back."""
    spark = updates.sparkSession
    path, _ = load_table(updates, work_dir(spark, name), "id", columns, initial)
    return spark.read.parquet(path)


def listing_upsert(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """The listing table after loading the enriched listings: latest row per id replaces the stored one."""
    updates = tt.listing_updates(mk.listing_table_rows(spark, data_dir, rules), ["ts", "seq"])
    return loaded(updates, "listing_table", LISTING_TABLE_COLUMNS, stored_listing_table(spark, data_dir))


def listing_change_feed(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Rows the listing load inserts or changes, once per id."""
    updates = tt.listing_updates(mk.listing_table_rows(spark, data_dir, rules), ["ts", "seq"])
    return tt.changed_rows(stored_listing_table(spark, data_dir), updates, "id", LISTING_TABLE_COLUMNS)


def price_upsert(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """The price table after loading each name's statistics as of its latest priced listing."""
    updates = tt.price_updates(mk.price_table_rows(spark, data_dir, rules), ["ts", "seq"])
    return loaded(updates, "price_table", PRICE_TABLE_COLUMNS, tb.price_board(spark, data_dir))


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    j = tt.lookup_prices(tb.item_board(spark, data_dir), tb.price_board(spark, data_dir))
    return j.select("id", "itemName", "price", "avgPrice", "STD", "threshold")


def board_deals(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    j = tt.board_deals(tb.item_board(spark, data_dir), tb.price_board(spark, data_dir), rules)
    return j.select("id", "itemName", "price", "avgPrice", "STD")


def price_table_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = "2026-03-04 00:00:00",
                      rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """The price table as it stood at ``as_of`` (UTC), rebuilt from the listing history.

    Trailing statistics only look back, so rows at or after the moment are cut
    before any statistic is computed; the filter reaches the scan.
    """
    moment = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime.fromtimestamp(0, dt.timezone.utc)) // dt.timedelta(microseconds=1)
    rows = ls.statistics_input(tb.listings(spark, data_dir), rules)
    rows = rows.where(F.col("ts") < F.timestamp_micros(F.lit(micros)))
    stats = ls.trailing_price_stats(ls.priced_listings(rows, rules), rules)
    latest = tt.latest_by_key(tt.price_rows(stats), "id", ["ts", "seq"])
    return latest.select(*PRICE_TABLE_COLUMNS, F.col("ts").alias("as_of"))


def missing_price_names(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Eligible names without a stored price, and stored prices whose name no longer occurs."""
    names = (ls.eligible(ls.statistics_input(tb.listings(spark, data_dir), rules), rules)
             .groupBy(F.col("cleanName").alias("name")).agg(F.count(F.lit(1)).alias("listings")))
    ids = tb.price_board(spark, data_dir).select(F.col("id").alias("name"))
    unpriced = names.join(ids, "name", "left_anti").withColumn("kind", F.lit("unpriced"))
    stale = (ids.join(names, "name", "left_anti").withColumn("kind", F.lit("stale"))
             .withColumn("listings", F.lit(0).cast("bigint")))
    return unpriced.select("name", "kind", "listings").unionByName(stale.select("name", "kind", "listings"))
