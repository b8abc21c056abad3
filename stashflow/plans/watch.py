"""The market watch from the raw listing topic: analytics branches, loaders and the batch run.

Topic rows carry (partition, offset) instead of an arrival number; the
operators order by (ts, seq) with ``seq = struct(partition, offset)``, so every
listing operator runs unchanged on decoded messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.functions import jsonvals as jv
from stashflow.operators import listings as ls
from stashflow.operators import tables as tt
from stashflow.operators.dedup import distinct_sightings, distinct_whole_rows
from stashflow.plans.boards import load_table, loaded, stored_listing_table
from stashflow.plans.ingest import topic_roundtrip_job
from stashflow.plans.subscribers import alerts_on_changes
from stashflow.session import work_dir
from stashflow.sources import tables as tb
from stashflow.sources import topic as tp
from stashflow.sources.tables import LISTING_TABLE_COLUMNS, PRICE_TABLE_COLUMNS

ORDER = ["ts", "seq"]
ENRICHED_FIELDS = [*tp.TYPED_FIELDS, "cleanName", "count", "price", "privateMessage"]


def decoded_listings(messages: DataFrame) -> DataFrame:
    """Decoded topic rows with ``seq = struct(partition, offset)``; bad messages are left out."""
    return tp.with_seq(tp.decode(messages))


def enriched_from_topic(messages: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    return ls.enrich(ls.eligible(decoded_listings(messages), rules), rules)


def stats_from_topic(messages: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    rows = ls.priced_listings(ls.statistics_input(decoded_listings(messages), rules), rules).select("seq", "ts", "cleanName", "price")
    return ls.trailing_price_stats(rows, rules)


def _position() -> Column:
    """Message key: the place of the source message in the raw topic."""
    return F.concat_ws("-", "partition", "offset")


def publish_enriched_listings(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Listing branch: publishes one enriched JSON message per kept listing; bad messages are set aside."""
    root, raw = work_dir(spark, "enriched"), tb.topic_records(spark, data_dir)
    tp.quarantine(raw).write.parquet(f"{root}/quarantine")
    e = enriched_from_topic(raw, rules)
    value = jv.object_json(None, {f: jv.to_variant(F.col(f)) for f in ENRICHED_FIELDS})
    rows = e.select(F.col("seq.partition").alias("partition"), F.col("seq.offset").alias("offset"), "ts",
                    value.alias("value"))
    return tp.publish(rows, _position(), F.col("value"), F.col("ts"), "listings_enriched", root)


def publish_price_stats(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Statistics branch: publishes each priced eligible listing with its name's trailing statistics;
    bad messages are set aside."""
    root, raw = work_dir(spark, "price_stats"), tb.topic_records(spark, data_dir)
    tp.quarantine(raw).write.parquet(f"{root}/quarantine")
    s = stats_from_topic(raw, rules)
    rows = s.select(F.col("seq.partition").alias("partition"), F.col("seq.offset").alias("offset"), "ts",
                    "cleanName", "price", "n", "avgPrice", "STD", "threshold")
    value = F.to_json(F.struct("cleanName", "price", "n", "avgPrice", "STD", "threshold"))
    return tp.publish(rows, _position(), value, F.col("ts"), "price_stats", root)


def _listing_updates(messages: DataFrame, rules: MarketRules) -> DataFrame:
    return tt.listing_updates(tt.listing_rows(enriched_from_topic(messages, rules)), ORDER)


def _price_updates(messages: DataFrame, rules: MarketRules) -> DataFrame:
    return tt.price_updates(tt.price_rows(stats_from_topic(messages, rules)), ORDER)


def listing_table_load(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Loads the enriched listings of the raw topic into the listing table and returns the table."""
    return loaded(_listing_updates(tb.topic_records(spark, data_dir), rules), "listing_table", LISTING_TABLE_COLUMNS,
                  stored_listing_table(spark, data_dir))


def price_table_load(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Loads each name's latest statistics from the raw topic into the price table and returns the table."""
    return loaded(_price_updates(tb.topic_records(spark, data_dir), rules), "price_table", PRICE_TABLE_COLUMNS,
                  tb.price_board(spark, data_dir))


def batch_market_watch_job(messages: DataFrame, listing_root: str, price_root: str, alerts_path: str,
                           quarantine_path: str, subs: DataFrame, initial_listings: DataFrame | None = None,
                           initial_prices: DataFrame | None = None,
                           rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Load both tables from the topic, then alert subscribers on the listing changes.

    Prices are looked up in the newly loaded price table. Returns the alerts,
    also written to ``alerts_path``. Bad messages are set aside in ``quarantine_path``.
    """
    spark = messages.sparkSession
    tp.quarantine(messages).write.parquet(quarantine_path)
    listing_updates = _listing_updates(messages, rules)
    _, changes = load_table(listing_updates, listing_root, "id", LISTING_TABLE_COLUMNS, initial_listings)
    price_path, _ = load_table(_price_updates(messages, rules), price_root, "id", PRICE_TABLE_COLUMNS,
                                   initial_prices)
    alerts = alerts_on_changes(changes, subs, spark.read.parquet(price_path), rules)
    alerts.write.mode("overwrite").parquet(alerts_path)
    return spark.read.parquet(alerts_path)


def batch_market_watch(spark: SparkSession, data_dir: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Whole batch run from the raw topic to alerts, tables written under a fresh work folder."""
    root = work_dir(spark, "market_watch")
    return batch_market_watch_job(
        tb.topic_records(spark, data_dir), f"{root}/listing_table", f"{root}/price_table", f"{root}/alerts", f"{root}/quarantine",
        tb.subscriptions(spark, data_dir), stored_listing_table(spark, data_dir),
        tb.price_board(spark, data_dir), rules)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed listings to a topic folder, read them back and check every field."""
    root, rows = work_dir(spark, "roundtrip"), tb.listings(spark, data_dir)
    back = topic_roundtrip_job(distinct_whole_rows(rows), f"{root}/topic")
    # The pass-through fields are most of a listing, so they meet their source as digests.
    src = distinct_sightings(rows.select("seq", _digest(jv.normalized(jv.parse(F.col("extra")))).alias("_extra")))
    j = back.withColumn("_rest", _digest(F.col("_rest"))).join(src, "seq", "inner")
    return j.select("seq", "ts", *tp.TYPED_FIELDS,
                    F.col("_rest").eqNullSafe(F.col("_extra")).alias("extra_equal"))
