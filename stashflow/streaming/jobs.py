"""Streaming market-watch jobs over landing folders.

Sources are folders of Parquet files read with a declared schema (on a cluster
the listing topic would come from ``format("kafka")`` with the same columns).
Sinks are exactly-once: the file sink for append-only outputs, and
``foreachBatch`` writing one folder per batch id, overwritten if the batch is
replayed after a failure. Keyed tables are an append-only log of per-batch
latest rows, merged on read by (ts, seq), so a late row never replaces a newer
one and a replay changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators import alerts as al
from stashflow.operators import listings as ls
from stashflow.operators import tables as tt
from stashflow.operators.filters import currency_filter, league_filter, priced
from stashflow.operators.ordered import running_max_before
from stashflow.operators.timebuckets import bucket, truncate
from stashflow.operators.trailing import stats_columns
from stashflow.operators.windows import supply_counts
from stashflow.plans import subscribers as sb
from stashflow.sources import pages as pg
from stashflow.sources.store import exists, versions_like
from stashflow.sources import topic as tp
from stashflow.sources.tables import LISTING_COLUMNS, LISTING_TABLE_COLUMNS, PRICE_TABLE_COLUMNS
from stashflow.session import checkpoint_root
from stashflow.streaming.arrivals import trailing_as_arrived
from stashflow.streaming.batches import BatchTable, days_of


def read_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def batch_folder_sink(root: str):
    """foreachBatch writer: each batch to ``root/batch=<id>``; a replay overwrites its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id:010d}")
    return write


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders of a foreachBatch output, with the batch id as column ``batch_id``."""
    if not exists(spark, root):
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", IntegerType())]))
    return spark.read.parquet(root).withColumnRenamed("batch", "batch_id")


def run_available(writer, checkpoint: str) -> None:
    """Run a query over everything available now, then stop (restartable from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# -- listings -----------------------------------------------------------------------------------

def first_arrivals(rows: DataFrame, before: DataFrame, order: tuple[str, ...] = ("seq",), rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """The first of ``rows`` of each listing identity and slot that ``before`` doesn't hold.

    Known identities join the same grouping without their other columns, so whole rows are shuffled once, and no column twice.
    """
    key = [*rules.identity, bucket("ts", rules.dedup_slot_seconds).alias("_slot")]
    row = F.struct(*order, *[c for c in rows.columns if c not in {*order, *rules.identity}])
    new = rows.select(*key, row.alias("_row"), F.lit(False).alias("_known"))
    both = new.unionByName(before.select(*key, F.lit(None).cast(new.schema["_row"].dataType).alias("_row"), F.lit(True).alias("_known")))
    first = both.groupBy(*rules.identity, "_slot").agg(F.min("_row").alias("_row"), F.max("_known").alias("_known"))
    return first.where("not _known").select(*[c if c in rules.identity else f"_row.{c}" for c in rows.columns])


@dataclass(frozen=True)
class ListingStream:
    """The steps of a stream of listings, for use in ``foreachBatch``; what they keep lies below ``root``.

    ``order`` tells the order of arrival and identifies a row. Steps read what earlier
    batches left and replace what the batch itself wrote, so a batch can be repeated. No state expires:
    a row counts however late it is.
    """

    root: str
    order: tuple[str, ...] = ("seq",)
    rules: MarketRules = DEFAULT_RULES

    @property
    def _passed(self) -> BatchTable:
        return BatchTable(f"{self.root}/sightings")

    def sightings(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All sightings passed so far; ``schema`` is that of the stream's rows."""
        return self._passed.before(spark, schema)

    def new_sightings(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """First arrival of each listing identity in each slot, over all batches so far.

        A row that arrives again as a copy counts once.
        """
        before = self._passed.before(rows.sparkSession, rows.schema, batch_id, days_of(rows))
        return self._passed.put(first_arrivals(rows, before, self.order, self.rules), batch_id)

    def needed(self, rows: DataFrame) -> DataFrame:
        """The columns that dedup, filters, names, prices and counts read; whole rows are far wider."""
        return rows.select(*dict.fromkeys([*self.order, "ts", *self.rules.identity, "name", "typeLine", "league"]))

    def _named(self, sightings: DataFrame) -> DataFrame:
        return ls.with_price(ls.with_clean_name(league_filter(sightings, self.rules)), self.rules)

    def eligible(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """New sightings in an accepted currency and league, named and priced.

        The currency filter runs before the dedup (the note is part of the
        identity), which keeps the stored sightings few; the league filter must follow it.
        """
        return self._named(self.new_sightings(currency_filter(rows, self.rules), batch_id))

    def _earlier(self, clean: DataFrame, batch_id: int) -> DataFrame:
        """Eligible rows of earlier batches on the days of ``clean``."""
        stored = StructType([f for f in clean.schema.fields if f.name not in ("cleanName", "price", "price_status")])
        return self._named(self._passed.before(clean.sparkSession, stored, batch_id, days_of(clean)))

    def price_stats(self, clean: DataFrame, batch_id: int, also: tuple[str, ...] = ()) -> DataFrame:
        """Each priced row with its name's trailing statistics as known when it arrived, and the columns ``also``."""
        keep = list(dict.fromkeys([*self.order, "cleanName", "ts", "price", *also]))
        m = trailing_as_arrived(priced(clean).select(*keep), priced(self._earlier(clean, batch_id)), BatchTable(f"{self.root}/price_counts"),
                                batch_id, "cleanName", "price", list(self.order), self.rules)
        m = m.withColumn("_m", F.struct("n", "mean", "m2"))
        return m.select(*keep, *stats_columns("_m", self.rules))

    def enriched(self, clean: DataFrame, batch_id: int) -> DataFrame:
        """Eligible rows with their message and the supply of their type over rows that arrived no later."""
        m = trailing_as_arrived(clean.drop("extra"), self._earlier(clean, batch_id), BatchTable(f"{self.root}/supply_counts"),
                                batch_id, "typeLine", None, list(self.order), self.rules)
        return ls.with_message(m.withColumnRenamed("n", "count").drop("mean", "m2"))

    def supply_counts(self, clean: DataFrame, batch_id: int) -> DataFrame:
        """The new counts of all types and sliding windows that the batch adds eligible listings to."""
        log, key = BatchTable(f"{self.root}/supply"), ["typeLine", "window_start", "window_end"]
        added = log.put(supply_counts(clean, self.rules), batch_id, "window_start")
        before = log.before(clean.sparkSession, added.schema, batch_id, days_of(added, ts="window_start"))
        known = before.join(added.select(*key), key, "left_semi")
        return known.unionByName(added).groupBy(*key).agg(F.sum("supply").alias("supply"))


def listing_job(stream: ListingStream, prices=None, listings=None, supply=None, unused: tuple[str, ...] = ("extra",)):
    """foreachBatch writer: cleans a batch once and hands it to up to three branches.

    ``prices`` gets the price statistics, ``listings`` the enriched listings and ``supply`` the supply
    counts, each as (rows, batch id). ``unused`` names the columns that ``listings`` can do without.
    """
    branches = [(prices, stream.price_stats), (listings, stream.enriched), (supply, stream.supply_counts)]

    def write(df: DataFrame, batch_id: int) -> None:
        checkpoint_root(df.sparkSession)
        clean = stream.eligible(stream.needed(df) if listings is None else df.drop(*unused), batch_id)
        for output, step in branches:
            if output is not None:
                output(step(clean, batch_id), batch_id)
    return write


def price_history_job(stream: ListingStream, root: str):
    """foreachBatch writer: publishes each hour's prices per name once, when a listing shows that the hour is over.

    A priced listing is late if an earlier arrival had closed its hour; it goes to a table of its own.
    ``root/published/batch=N`` holds the hours that batch N closed.
    """
    hour = stream.rules.stats_slide_hours * 3600
    clock, kept, late = (BatchTable(f"{root}/{k}") for k in ("clock", "kept", "late"))

    def write(df: DataFrame, batch_id: int) -> None:
        checkpoint_root(df.sparkSession)
        spark, arrival = df.sparkSession, stream.order[0]
        tick = clock.before(spark, StructType.fromDDL("ts timestamp"), batch_id).agg(F.max("ts")).first()[0]
        now = df.agg(F.max("ts").alias("ts")).where("ts is not null")
        latest = clock.put(now, batch_id).unionByName(spark.createDataFrame([(tick,)], now.schema)).agg(F.max("ts")).first()[0]
        if latest is None:
            return
        seen = running_max_before(df.select(arrival, "ts").distinct(), arrival, "ts", "_seen").select(arrival, F.greatest("_seen", F.lit(tick)).alias("_seen"))
        rows = priced(stream.eligible(stream.needed(df), batch_id)).select(arrival, "ts", "cleanName", "price").join(seen, arrival)
        rows = rows.withColumn("_hour", bucket("ts", hour)).withColumn("_late", F.coalesce(bucket("_seen", hour) > F.col("_hour"), F.lit(False))).checkpoint()
        late.put(rows.where("_late").select(arrival, "ts", "cleanName", "price"), batch_id)
        sums = rows.where("not _late").groupBy("cleanName", truncate("ts", hour).alias("hour")).agg(
            F.count("*").alias("n"), F.min("price").alias("low"), F.max("price").alias("high"), F.sum("price").alias("total"))
        added = kept.put(sums, batch_id, "hour")
        opened = F.lit(True) if tick is None else bucket("hour", hour) >= bucket(F.lit(tick), hour)
        closing = kept.before(spark, added.schema, batch_id).unionByName(added).where(opened & (bucket("hour", hour) < bucket(F.lit(latest), hour)))
        batch_folder_sink(f"{root}/published")(closing.groupBy("cleanName", "hour").agg(
            F.sum("n").alias("n"), F.min("low").alias("min_price"), F.max("high").alias("max_price"),
            (F.sum("total") / F.sum("n")).alias("avg_price")), batch_id)
    return write


def price_history(spark: SparkSession, root: str, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """The published hours with the number of listings that came too late for each; hours with late ones only have no prices."""
    hour = rules.stats_slide_hours * 3600
    published = read_batches(spark, f"{root}/published", StructType.fromDDL(
        "cleanName string, hour timestamp, n bigint, min_price double, max_price double, avg_price double")).drop("batch_id")
    late = BatchTable(f"{root}/late").before(spark, StructType.fromDDL("ts timestamp, cleanName string"))
    late = late.groupBy("cleanName", truncate("ts", hour).alias("hour")).agg(F.count("*").alias("late"))
    both = published.join(late, ["cleanName", "hour"], "full")
    return both.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "late")})


def clean_writer(stream: ListingStream, root: str):
    """foreachBatch writer: appends the batch's eligible listings to a clean table."""
    def write(df: DataFrame, batch_id: int) -> None:
        batch_folder_sink(root)(stream.eligible(df, batch_id), batch_id)
    return write


# -- keyed tables as logs -----------------------------------------------------------------------

def merged_table(base: DataFrame, updates: DataFrame, key: str, columns: list[str],
                 order: list[str]) -> DataFrame:
    """Base rows (oldest) overlaid with logged updates: per key the update of greatest order.

    A base without the order columns (the stored table) sorts below every update.
    """
    return _merged(base, updates, key, columns, order).select(*columns)


def _merged(base: DataFrame, updates: DataFrame, key: str, columns: list[str], order: list[str]) -> DataFrame:
    """``merged_table`` keeping the order columns (null for rows only in a stored table)."""
    b = base.select(*columns, *[F.col(c) if c in base.columns
                                else F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order])
    u = updates.select(*columns, *order)
    return tt.latest_by_key(b.unionByName(u), key, order)


def latest_counts(spark: SparkSession, root: str, schema: StructType, key: list[str]) -> DataFrame:
    """Final state of an update-mode aggregate written per batch: latest batch per key."""
    rows = read_batches(spark, root, schema)
    cols = [c for c in rows.columns if c != "batch_id"]
    return tt.latest_by_key(rows, key, ["batch_id"]).select(*cols)


def _snapshot_before(spark: SparkSession, root: str, batch_id: int) -> tuple[str, int] | None:
    """The newest complete snapshot written by a batch before ``batch_id``: (path, its batch)."""
    folder = f"{root}/snapshots"
    best = None
    for name in versions_like(spark, folder, "upto="):
        n = int(name[len("upto="):])
        if n < batch_id and (best is None or n > best[1]):
            best = (f"{folder}/{name}", n)
    return best


def listing_table_state(spark: SparkSession, root: str, stored: DataFrame, schema: StructType,
                        batch_id: int, order: list[str], ids: DataFrame | None = None) -> DataFrame:
    """The listing table as it stood before ``batch_id``, with order columns.

    Starts from the newest snapshot older than the batch (or the stored table)
    and overlays only the update logs written after it, so the work per batch
    is bounded by the table plus ``compact_every`` batch logs, not the whole log.
    With ``ids``, only their rows are read into the merge.
    """
    snap = _snapshot_before(spark, root, batch_id)
    base, since = (spark.read.parquet(snap[0]), snap[1]) if snap else (stored, -1)
    updates = read_batches(spark, f"{root}/updates", schema)
    updates = updates.where((F.col("batch_id") > since) & (F.col("batch_id") < batch_id)).drop("batch_id")
    if ids is not None:
        base, updates = (rows.join(ids, "id", "left_semi") for rows in (base, updates))
    return _merged(base, updates, "id", LISTING_TABLE_COLUMNS, order)


def listing_log_writer(root: str, stored: DataFrame, order: list[str] = ["ts", "seq"], compact_every: int = 16,
                       on_changes=None):
    """foreachBatch writer for the listing table: per batch, the latest row per id and the changes.

    ``root/updates/batch=N`` holds the batch's latest rows (with their order
    columns); ``root/changes/batch=N`` the rows that were new or differed from
    the table as it stood before the batch, once per id. Every
    ``compact_every`` batches ``root/snapshots/upto=N`` stores the whole table
    after batch N. A replayed batch reads only snapshots older than itself and
    rewrites its own folders with the same rows. ``on_changes(changes, batch_id)``,
    when given, runs on the batch's written changes (for example to alert on them).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = tt.listing_rows(df)
        latest = tt.latest_by_key(rows, "id", order).select(*LISTING_TABLE_COLUMNS, *order).checkpoint()
        touched = listing_table_state(spark, root, stored, latest.schema, batch_id, order, latest.select("id")).checkpoint()
        # A late row never replaces a newer one already in the table.
        newer = latest.alias("n").join(touched.select("id", F.struct(*order).alias("_o")).alias("b"), "id", "left") \
            .where(F.col("b._o").isNull() | F.col("b._o.ts").isNull()
                   | (F.struct(*[F.col(f"n.{c}") for c in order]) > F.col("b._o"))).select("n.*")
        newer.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id:010d}")
        changes = tt.changed_rows(touched.select(*LISTING_TABLE_COLUMNS), newer.select(*LISTING_TABLE_COLUMNS),
                                  "id", LISTING_TABLE_COLUMNS)
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id:010d}")
        if on_changes is not None:
            on_changes(spark.read.parquet(f"{root}/changes/batch={batch_id:010d}"), batch_id)
        if batch_id % compact_every == compact_every - 1:
            state = listing_table_state(spark, root, stored, latest.schema, batch_id, order)
            after = _merged(state, newer, "id", LISTING_TABLE_COLUMNS, order)
            after.write.mode("overwrite").parquet(f"{root}/snapshots/upto={batch_id:010d}")
    return write


def final_listing_table(spark: SparkSession, root: str, stored: DataFrame, order: list[str] = ["ts", "seq"]) -> DataFrame:
    """The listing table the stream leaves: newest snapshot overlaid with the later logs."""
    schema = spark.read.parquet(f"{root}/updates").drop("batch").schema
    return listing_table_state(spark, root, stored, schema, 1 << 62, order).select(*LISTING_TABLE_COLUMNS)


def price_log_writer(root: str, order: list[str] = ["ts", "seq"]):
    """foreachBatch writer for trailing statistics: the batch's rows and its latest row per name."""
    def write(df: DataFrame, batch_id: int) -> None:
        path = f"{root}/stats/batch={batch_id:010d}"
        df.write.mode("overwrite").parquet(path)
        latest = tt.latest_by_key(tt.price_rows(df.sparkSession.read.parquet(path)), "id", order).select(*PRICE_TABLE_COLUMNS, *order)
        latest.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id:010d}")
    return write


def change_alert_writer(root: str, subs: DataFrame, price_table: DataFrame, rules: MarketRules = DEFAULT_RULES):
    """``on_changes`` callback: alert matching subscriptions on a batch's changed listing rows that are
    cheap against the price table, written to ``root/batch=N`` (overwritten on replay)."""
    def write(changes: DataFrame, batch_id: int) -> None:
        alerts = sb.alerts_on_changes(changes, subs, price_table, rules)
        alerts.write.mode("overwrite").parquet(f"{root}/batch={batch_id:010d}")
    return write


def alert_writer(root: str, subs: DataFrame, rules: MarketRules = DEFAULT_RULES):
    """foreachBatch writer: the batch's deals delivered to matching valid subscriptions."""
    def write(df: DataFrame, batch_id: int) -> None:
        alerts = al.subscription_alerts(subs, al.deals(df, rules).checkpoint(), rules)
        alerts.select("request_id", "client_id", "seq", "ts", "cleanName", "price", "avgPrice", "STD") \
              .write.mode("overwrite").parquet(f"{root}/batch={batch_id:010d}")
    return write


#: Columns that neither the listing table nor an alert has a place for.
NOT_IN_TABLE = ("extra", "stashID")

#: What a deal needs for its purchase message and picture.
SHOWN = ("typeLine", "accountName", "note", "league", "stashName", "x", "y", "icon")


def alert_feed_job(stream: ListingStream, root: str, subs: DataFrame):
    """foreachBatch writer: each client's newest alerts, as the alert page shows them.

    ``root/batch=N`` is the whole feed after batch N: the feed before it and the batch's alerts, cut to the
    newest ``feed_length`` a client.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark, rules = df.sparkSession, stream.rules
        checkpoint_root(spark)
        clean = stream.eligible(df.drop(*NOT_IN_TABLE), batch_id)
        deals = al.deals(stream.price_stats(clean, batch_id, SHOWN), rules)
        alerts = ls.with_message(al.subscription_alerts(subs, deals, rules, names=clean))
        alerts = alerts.select("client_id", "request_id", "seq", "ts", "privateMessage", "icon")
        before = f"{root}/batch={batch_id - 1:010d}"
        if exists(spark, before):
            alerts = alerts.unionByName(spark.read.parquet(before).drop("rank"))
        batch_folder_sink(root)(al.recent_feed(alerts, rules.feed_length), batch_id)
    return write


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed after the newest batch."""
    newest = versions_like(spark, root, "batch=")[-1]
    return spark.read.parquet(f"{root}/{newest}").withColumn("rank", F.col("rank").cast("int"))


# -- pages and topic ----------------------------------------------------------------------------

def page_messages_stream(pages: DataFrame) -> DataFrame:
    """Topic messages of pages as they land (stateless)."""
    return pg.to_messages(pages)


def page_quarantine_stream(pages: DataFrame) -> DataFrame:
    return pg.quarantine(pages)


def page_archive_writer(root: str):
    """foreachBatch writer for the page archive: each batch's latest fetch and fetch count per cursor.

    ``root/batch=N`` is overwritten if batch N is replayed, so counts stay exact.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        pg.latest_fetch_per_cursor(df).write.mode("overwrite").parquet(f"{root}/batch={batch_id:010d}")
    return write


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive the stream leaves: per cursor the latest fetch over all batches and the total count."""
    schema = StructType.fromDDL("cursor string, fetched_at timestamp, body string, fetch_count bigint")
    rows = read_batches(spark, root, schema)
    return (rows.groupBy("cursor")
            .agg(F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("_p"),
                 F.sum("fetch_count").alias("fetch_count"))
            .select("cursor", "_p.fetched_at", "_p.body", "fetch_count"))


TOPIC_ORDER = ("ts", "partition", "offset")


def from_topic(write, quarantine_root: str):
    """foreachBatch writer over topic messages: decodes them for ``write`` and sets bad ones aside."""
    def decoded(df: DataFrame, batch_id: int) -> None:
        batch_folder_sink(quarantine_root)(tp.quarantine(df), batch_id)
        write(tp.decode(df), batch_id)
    return decoded
