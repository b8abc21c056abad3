"""Ingest jobs: market pages to listings and topic messages, and topic decoding.

Query functions take ``(spark, data_dir)`` and return DataFrames; the
``*_job`` functions also write their output (topic folder, archive, table) to a
location the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stashflow.functions import jsonvals as jv
from stashflow.operators import dedup as dd
from stashflow.session import work_dir
from stashflow.sources import pages as pg
from stashflow.sources import store
from stashflow.sources import tables as tb
from stashflow.sources import topic as tp

FLAT_NO_POINTER = [c for c in pg.FLAT_COLUMNS if c != "next_change_id"]


def publish_pages(pages: DataFrame, root: str) -> DataFrame:
    """Publishes the items of ``pages`` to ``<root>/topic`` and sets unreadable pages aside; returns the messages."""
    pg.quarantine(pages).write.parquet(f"{root}/quarantine")
    return tp.publish(pg.to_messages(pages), F.col("key"), F.col("value"), F.col("fetched_at"), "listings_raw", root)


def ingest_pages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topic message per listed item of every fetched page, refetches included."""
    return publish_pages(tb.market_pages(spark, data_dir), work_dir(spark, "ingest"))


def ingest_from_cursor(spark: SparkSession, data_dir: str, start: str | None = None,
                       max_pages: int = 50) -> DataFrame:
    """Messages of the pages on the cursor chain from ``start`` (default: the least cursor).

    The cursor at which a following run resumes is written to ``resume`` beside the topic.
    """
    pages = tb.market_pages(spark, data_dir)
    if start is None:
        start = pages.agg(F.min("cursor")).first()[0]
    chain = pg.follow_chain(pages, start, max_pages)
    fetches = pages.join(chain.select("cursor", "fetched_at"), ["cursor", "fetched_at"], "left_semi")
    root = work_dir(spark, "ingest")
    msgs = publish_pages(fetches, root)
    pg.chain_end(pages, chain).write.parquet(f"{root}/resume")
    return msgs.join(chain.select("cursor", "hop"), "cursor", "inner").select(
        "hop", "cursor", "fetched_at", "stash_pos", "item_pos", "key", "value")


def resume_cursor(spark: SparkSession, data_dir: str, start: str | None = None, max_pages: int = 50) -> DataFrame:
    """Where an ingest from ``start`` (default: the least cursor) stopped: the next cursor to request,
    the next_change_id of the last page it read."""
    pages = tb.market_pages(spark, data_dir)
    if start is None:
        start = pages.agg(F.min("cursor")).first()[0]
    return pg.chain_end(pages, pg.follow_chain(pages, start, max_pages))


def archive_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page archive after all pages were loaded into a new one."""
    return archive_job(tb.market_pages(spark, data_dir), work_dir(spark, "archive"))


def archive_job(pages: DataFrame, archive_root: str) -> DataFrame:
    """Merge fetches into the page archive, write its next version and return it.

    ``<root>/fetches`` logs every (cursor, fetch time) with its number of rows and
    ``<root>/pages`` holds the latest fetch per cursor. Both merges give the same
    result when repeated, so a load that failed half-way is simply run again.
    """
    spark = pages.sparkSession
    fetches = pages.groupBy("cursor", "fetched_at").agg(F.count(F.lit(1)).alias("copies"))
    logged = store.read_current(spark, f"{archive_root}/fetches")
    if logged is not None:
        fetches = fetches.unionByName(logged).groupBy("cursor", "fetched_at").agg(F.max("copies").alias("copies"))
    fetches = spark.read.parquet(store.write_next(fetches, f"{archive_root}/fetches"))
    counts = fetches.groupBy(F.col("cursor").alias("_cursor")).agg(F.sum("copies").alias("fetch_count"))

    bodies, archived = pages.select(*pg.PAGE_COLUMNS), store.read_current(spark, f"{archive_root}/pages")
    if archived is not None:
        bodies = bodies.unionByName(archived.select(*pg.PAGE_COLUMNS))
    latest = pg.latest_fetch_per_cursor(bodies).drop("fetch_count")
    latest = latest.join(counts, F.col("cursor").eqNullSafe(F.col("_cursor"))).drop("_cursor")
    return spark.read.parquet(store.write_next(latest, f"{archive_root}/pages"))


def flatten_job(pages: DataFrame, root: str) -> DataFrame:
    """The items of ``pages`` as typed rows; pages that do not parse are set aside in ``<root>/quarantine``."""
    pg.quarantine(pages).write.parquet(f"{root}/quarantine")
    return pg.flatten(pages)


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per listed item of every fetched page."""
    return flatten_job(tb.market_pages(spark, data_dir), work_dir(spark, "flattened"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.quarantine(tb.market_pages(spark, data_dir))


def page_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.chain_gaps(tb.market_pages(spark, data_dir))


def page_archive_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive (latest fetch per cursor) flattened into a typed listing table with ts."""
    root = work_dir(spark, "archive")
    flat = flatten_job(archive_job(tb.market_pages(spark, data_dir), root), root)
    flat.select(*FLAT_NO_POINTER, F.col("fetched_at").alias("ts")).write.parquet(f"{root}/listings")
    return spark.read.parquet(f"{root}/listings")


def stash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each stash's most recent appearance on the pages (none if it was empty)."""
    pages = tb.market_pages(spark, data_dir)
    s = pg.stashes(pages).where(F.col("stashID").isNotNull())
    latest = (s.groupBy("stashID")
              .agg(F.max_by(F.struct("cursor", "fetched_at", "stash_pos", "accountName", "stashName"),
                            F.struct("fetched_at", "cursor", "stash_pos")).alias("_a"))
              .select("stashID", "_a.*"))
    flat = pg.flatten(pages).select("cursor", "fetched_at", "stash_pos", "item_pos", "id", "typeLine", "note")
    j = flat.join(latest, ["cursor", "fetched_at", "stash_pos"], "inner")
    return j.select("stashID", "accountName", "stashName", "fetched_at", "item_pos", "id", "typeLine", "note")


def decode_job(messages: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append decoded rows to the typed listing table and bad messages to the quarantine."""
    tp.decode(messages).write.mode("append").parquet(table_path)
    tp.quarantine(messages).write.mode("append").parquet(quarantine_path)


def decode_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listing table that decoding the raw topic fills."""
    root = work_dir(spark, "decoded")
    decode_job(tb.topic_records(spark, data_dir), f"{root}/listings", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/listings")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that decoding the raw topic sets aside."""
    root = work_dir(spark, "decoded")
    decode_job(tb.topic_records(spark, data_dir), f"{root}/listings", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def encode_listing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dd.distinct_sightings(tb.listings(spark, data_dir))
    return rows.select("seq", tp.listing_json(rows).alias("value"))


def topic_roundtrip_job(rows: DataFrame, topic_path: str, topic: str = "listings_roundtrip",
                        partitions: int = 8) -> DataFrame:
    """Publish listings (key = seq text, value = listing JSON, time = ts), read them back and decode.

    Returns one row per message read back, with seq from the key, the typed
    fields, ts from the message time and ``_rest``: canonical JSON of the fields
    outside the typed columns.
    """
    spark = rows.sparkSession
    tp.append_messages(rows, F.col("seq").cast("string"), tp.listing_json(rows), F.col("ts"), topic, topic_path, partitions)
    back = tp.read_messages(spark, topic_path).withColumn("_v", jv.parse(F.col("value")))
    return back.select(F.col("key").cast("bigint").alias("seq"), F.col("timestamp").alias("ts"),
                       *tp.typed_fields(F.col("_v")), tp.residual_fields(F.col("_v")).alias("_rest"))
