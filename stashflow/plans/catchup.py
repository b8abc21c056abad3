"""Catching up subscribers who were away: what changed since the table version they last saw.

The listing table is stored as it stood at every midnight (UTC), the last one after all
rows. A subscriber's position names the version last seen; the difference between that version
and the newest holds each changed item once, however often it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators import alerts as al
from stashflow.operators import tables as tt
from stashflow.operators.filters import in_band, is_deal
from stashflow.operators.timebuckets import bucket, bucket_start
from stashflow.plans import market as mk
from stashflow.plans.boards import stored_listing_table
from stashflow.session import checkpoint_root, work_dir
from stashflow.sources import store
from stashflow.sources import tables as tb
from stashflow.sources.tables import LISTING_TABLE_COLUMNS

DAY = 86400


def store_versions(rows: DataFrame, stored: DataFrame, root: str) -> dict[int, str]:
    """Writes the table as it stood at each midnight from the first day of ``rows`` to the end of the last.

    ``rows`` are listing-table rows with ts and seq. Returns the path of each version by its day (days
    since 1970; a version holds the rows before that day). Each version adds one day to the one before it.
    """
    spark = rows.sparkSession
    rows.withColumn("_day", bucket("ts", DAY)).write.partitionBy("_day").parquet(f"{root}/rows")
    by_day = spark.read.schema(rows.withColumn("_day", F.lit(0).cast("long")).schema).parquet(f"{root}/rows")
    days = sorted(r["_day"] for r in by_day.select("_day").distinct().collect()) or [0]
    table, versions = stored, {}
    for day in range(days[0], days[-1] + 2):
        new = tt.listing_updates(by_day.where(F.col("_day") == day - 1), ["ts", "seq"])
        versions[day] = store.write_next(tt.upsert(table, new, "id", LISTING_TABLE_COLUMNS), f"{root}/table")
        table = spark.read.parquet(versions[day])
    return versions


def catch_up(subs: DataFrame, versions: dict[int, str], price_table: DataFrame, positions_root: str,
             rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """One row per valid subscription and cheap matching item that changed since the version it last saw.

    A subscription's position is the one saved below ``positions_root``, else the day it was
    made. The new positions are saved, so the next call returns only later changes.
    """
    spark = subs.sparkSession
    made, last = F.floor(F.unix_micros("requested_at") / (DAY * 1_000_000)).cast("long"), max(versions)
    subs = subs.select("request_id", "client_id", "pattern", made.alias("_since"))
    at = F.least(F.greatest("_since", F.lit(min(versions))), F.lit(last))
    subs = subs.withColumn("_seen", F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])[at])
    saved = store.read_current(spark, f"{positions_root}/positions")
    if saved is not None:
        subs = subs.join(saved, "request_id", "left").withColumns(
            {"_since": F.coalesce("since", "_since"), "_seen": F.coalesce("seen", "_seen")}).drop("since", "seen")
    subs = subs.checkpoint()

    cheap = tt.lookup_prices(spark.read.parquet(versions[last]).where(in_band("price", rules)), price_table)
    cheap = cheap.where(is_deal("price", "avgPrice", "STD", rules.deal_deviations, rules)).select(*LISTING_TABLE_COLUMNS).checkpoint()
    changes = cheap.withColumns({"old_price": F.col("price"), "_seen": F.lit("")}).limit(0)
    for path in sorted(r["_seen"] for r in subs.select("_seen").distinct().collect()):  # at most as many as there are versions
        seen = spark.read.parquet(path)
        changed = tt.changed_rows(seen, cheap, "id", LISTING_TABLE_COLUMNS)
        changes = changes.unionByName(changed.join(seen.select("id", F.col("price").alias("old_price")), "id", "left").withColumn("_seen", F.lit(path)))
    pairs = al.match_names(subs, cheap, rules, name_col="itemName")
    found = changes.join(pairs, ["itemName", "_seen"]).select(
        "request_id", "client_id", bucket_start(F.col("_since"), DAY).alias("since"), "id", "itemName", "old_price", "price", "privateMessage")
    path = store.write_next(found, f"{positions_root}/delivered")
    store.write_next(subs.select("request_id", F.lit(last).cast("long").alias("since"), F.lit(versions[last]).alias("seen")),
                     f"{positions_root}/positions")
    return spark.read.parquet(path)


def subscription_catch_up(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """What each subscriber missed since the day of the subscription."""
    checkpoint_root(spark)
    root = work_dir(spark, "catch_up")
    rows = mk.listing_table_rows(spark, data_dir, rules)
    versions = store_versions(rows, stored_listing_table(spark, data_dir), root)
    return catch_up(tb.subscriptions(spark, data_dir), versions, tb.price_board(spark, data_dir), root, rules)
