"""What happened to stashes between their appearances on the market pages.

A page shows a stash with all its items, so an item that is missing from a later
appearance has been sold or taken back. Appearances are ordered by fetch time,
cursor and place on the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.functions import jsonvals as jv
from stashflow.functions.names import clean_name
from stashflow.functions.prices import asking_price
from stashflow.operators.timebuckets import truncate
from stashflow.plans.boards import stored_listing_table
from stashflow.session import checkpoint_root, work_dir
from stashflow.sources import pages as pg
from stashflow.sources import store
from stashflow.sources import tables as tb

DAY = 86400
PLACE = ["fetched_at", "cursor", "stash_pos"]


ITEM_FIELDS = ["id", "name", "typeLine", "note"]


def appearances(pages: DataFrame) -> DataFrame:
    """Every appearance of a stash with its items, numbered per stash, with the time of the next one (null for the last)."""
    listed = F.transform(jv.as_array(F.col("_s"), "$.items"), lambda item, at: F.struct(
        at.alias("item_pos"), *[jv.text(item, f"$.{f}").alias(f) for f in ITEM_FIELDS]))
    seen = pg.stashes(pages).where(F.col("stashID").isNotNull()).select("stashID", "accountName", *PLACE, listed.alias("items"))
    order = Window.partitionBy("stashID").orderBy(*PLACE)
    return seen.select("*", F.row_number().over(order).alias("nth"), F.lead("fetched_at").over(order).alias("next_at"))


def shown_items(seen: DataFrame) -> DataFrame:
    """The items with an id of every appearance, each with the appearance's number and successor."""
    return seen.select("stashID", "accountName", *PLACE, "nth", "next_at", F.inline("items")).where(F.col("id").isNotNull())


def turnover(pages: DataFrame) -> DataFrame:
    """Items added, removed and repriced per stash and day, against the stash's preceding appearance."""
    checkpoint_root(pages.sparkSession)
    seen = appearances(pages).checkpoint()  # read twice, parsed once
    shown = (shown_items(seen).groupBy("stashID", "id", "nth", "fetched_at", "next_at")
             .agg(F.max_by("note", "item_pos").alias("note")))
    order = Window.partitionBy("stashID", "id").orderBy("nth")
    shown = shown.select("*", F.lag("nth").over(order).alias("_before"), F.lag("note").over(order).alias("_note"),
                         F.lead("nth").over(order).alias("_after"))
    stayed = F.coalesce(F.col("_before") == F.col("nth") - 1, F.lit(False))
    leaves = F.col("next_at").isNotNull() & ~F.coalesce(F.col("_after") == F.col("nth") + 1, F.lit(False))
    none = F.lit(0)
    arrived = shown.where("nth > 1").select(
        "stashID", F.col("fetched_at").alias("at"), (~stayed).cast("int").alias("added"), none.alias("removed"),
        (stayed & ~F.col("note").eqNullSafe(F.col("_note"))).cast("int").alias("repriced"))
    left = shown.where(leaves).select("stashID", F.col("next_at").alias("at"), none.alias("added"),
                                      F.lit(1).alias("removed"), none.alias("repriced"))
    # Every comparison counts, also one in which nothing changed.
    compared = seen.where("nth > 1").select(
        "stashID", F.col("fetched_at").alias("at"), none.alias("added"), none.alias("removed"), none.alias("repriced"))
    return (arrived.unionByName(left).unionByName(compared)
            .groupBy("stashID", truncate("at", DAY).alias("day"))
            .agg(*[F.sum(c).alias(c) for c in ("added", "removed", "repriced")]))


def sold(pages: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Items whose stash appeared again without them and that no other stash has shown since."""
    last = F.max_by(F.struct("stashID", "accountName", "name", "typeLine", "note", "fetched_at", "next_at"),
                    F.struct(*PLACE, "item_pos"))
    gone = (shown_items(appearances(pages)).groupBy("id").agg(last.alias("_l"), F.min("fetched_at").alias("first_seen"))
            .where("_l.next_at is not null").select("id", "first_seen", "_l.*"))
    gone = gone.withColumns({c: F.coalesce(c, F.lit("")) for c in ("name", "typeLine")})
    return gone.select("id", "stashID", "accountName", clean_name("name", "typeLine").alias("cleanName"), "note",
                       asking_price("note", rules).alias("price"), "first_seen", F.col("fetched_at").alias("last_seen"),
                       F.col("next_at").alias("gone_at"))


def expire_sold(table_root: str, pages: DataFrame) -> DataFrame:
    """Writes the next version of a listing table without the items sold by now, and returns it."""
    spark = pages.sparkSession
    kept = store.read_current(spark, table_root).join(sold(pages).select("id"), "id", "left_anti")
    return spark.read.parquet(store.write_next(kept, table_root))


def stash_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover(tb.market_pages(spark, data_dir))


def sold_items(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return sold(tb.market_pages(spark, data_dir), rules)


def listing_table_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing table without sold items, written to a new table folder."""
    root = work_dir(spark, "listing_table")
    store.write_next(stored_listing_table(spark, data_dir), root)
    return expire_sold(root, tb.market_pages(spark, data_dir))
