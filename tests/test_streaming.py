"""Streams against their batch operators on in-order input, run over a stop and a restart.

Rows are generated with a hot item name, equal times, unpriced and malformed
notes, missing leagues and repeated identities, then landed as files in
arrival order. On input whose time never goes backwards in arrival order, the
stream's "as known when it arrived" statistics equal the batch trailing ones.
"""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from stashflow.operators import dedup as dd
from stashflow.operators import listings as ls
from stashflow.operators import tables as tt
from stashflow.operators import windows as wn
from stashflow.sources.tables import LISTING_COLUMNS, LISTING_TABLE_COLUMNS
from stashflow.streaming import jobs as sj

from tests.helpers import T0, listing, listings_df

NOTES = ["~b/o 10 chaos", "~b/o 1 exa", "~price 3 chaos", "~b/o 24 jeweller", "~b/o 5 fusing", "~b/o x chaos",
         "~b/o 2.5 alchemy", "~b/o 7 divine", None, "~b/o 0 chaos", "~b/o 12 chaos"]
NAMES = [("", "Ring"), ("<<set:MS>><<set:M>><<set:S>>Doom Band", "Ring"), ("", "Amulet"), ("", "Belt")]


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows, t = [], T0
    for seq in range(1, n + 1):
        # Time never goes backwards; equal times are common.
        t = t + dt.timedelta(seconds=rnd.choice([0, 0, 30, 170, 400, 1500]))
        hot = rnd.random() < 0.4
        name, type_line = NAMES[0] if hot else rnd.choice(NAMES)
        rows.append(listing(seq, t, account=rnd.choice(["ann", "bob", None]), item=f"i{rnd.randrange(12)}",
                            note=rnd.choice(NOTES), name=name, type_line=type_line,
                            league=rnd.choice(["Standard", "Hardcore Standard", "Legacy", None])))
    return rows


def _land(spark, rows_df, landing: str, parts: int, leg: range):
    """Append the arrival-order parts in ``leg`` to the landing folder, one file each."""
    top = rows_df.agg(F.max("seq")).first()[0]
    width = math.ceil(top / parts)
    for i in leg:
        part = rows_df.where((F.col("seq") > i * width) & (F.col("seq") <= (i + 1) * width))
        part.coalesce(1).sortWithinPartitions("seq").write.mode("append").parquet(landing)


def _legs(spark, rows_df, root: str, parts: int = 4):
    landing = f"{root}/landing"
    for leg in (range(0, parts // 2), range(parts // 2, parts)):
        _land(spark, rows_df, landing, parts, leg)
        yield sj.read_stream(spark, landing, rows_df.schema, files_per_batch=1)


def _run(spark, rows_df, root: str, write) -> None:
    """Runs a foreachBatch writer over the rows in arrival order, with a stop and a restart."""
    for src in _legs(spark, rows_df, root):
        sj.run_available(src.writeStream.foreachBatch(write), f"{root}/ck")


def test_dedup_stream_keeps_the_batch_survivors(spark, scratch_dir):
    rows = listings_df(spark, _rows(300, 1))
    stream = sj.ListingStream(f"{scratch_dir}/stream")
    _run(spark, rows, scratch_dir, stream.new_sightings)
    got = sorted(r.seq for r in stream.sightings(spark, rows.schema).select("seq").collect())
    want = sorted(r.seq for r in dd.deduplicate(rows).select("seq").collect())
    assert got == want


def test_whole_rows_are_shuffled_once_to_find_first_arrivals(spark):
    """A resent listing, one known from an earlier batch and one without account and note."""
    known = listings_df(spark, [listing(1, T0, account=None, note=None)])
    rows = listings_df(spark, [listing(4, T0, account=None, note=None), listing(3, T0), listing(2, T0), listing(2, T0), listing(5, T0, account=None)])
    found = sj.first_arrivals(rows, known)
    assert sorted(r.seq for r in found.collect()) == [2, 5]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_grouped_rows_do_not_repeat_their_key(spark):
    """The key stands beside the rest of the row in the shuffle; long ids would double there."""
    rows = listings_df(spark, [listing(1, T0), listing(2, T0, item="i2")])
    for found in (sj.first_arrivals(rows, rows.limit(0)), tt.latest_by_key(rows, "id", ["ts", "seq"])):
        assert found.columns == rows.columns
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
        assert "struct(" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and "id, id#" not in plan


def test_the_alert_feed_keeps_only_columns_that_alerts_read(spark, scratch_dir):
    subs = spark.createDataFrame([(1, "c", "ring", T0)], "request_id long, client_id string, pattern string, requested_at timestamp")
    sj.alert_feed_job(sj.ListingStream(f"{scratch_dir}/stream"), f"{scratch_dir}/feed", subs)(listings_df(spark, [listing(1, T0)]), 0)
    kept = spark.read.parquet(f"{scratch_dir}/stream/sightings").columns
    assert "icon" in kept and not {"stashID", "extra"} & set(kept)


def test_clean_stream_matches_eligible_listings(spark, scratch_dir):
    rows = listings_df(spark, _rows(300, 2))
    out = f"{scratch_dir}/clean"
    _run(spark, rows, scratch_dir, sj.clean_writer(sj.ListingStream(f"{scratch_dir}/stream"), out))
    got = spark.read.parquet(out)
    want = ls.eligible(rows)
    cols = [*LISTING_COLUMNS, "cleanName", "price", "price_status"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_trailing_stats_stream_matches_batch(spark, scratch_dir):
    rows = listings_df(spark, _rows(400, 3))
    out = f"{scratch_dir}/prices"
    _run(spark, rows, scratch_dir, sj.listing_job(sj.ListingStream(f"{scratch_dir}/stream"), prices=sj.price_log_writer(out)))
    got = {r.seq: r for r in spark.read.parquet(f"{out}/stats").collect()}
    want = {r.seq: r for r in ls.trailing_price_stats(ls.priced_listings(rows)).collect()}
    assert set(got) == set(want) and len(want) > 50
    for seq, w in want.items():
        g = got[seq]
        assert g.n == w.n, seq
        assert math.isclose(g.avgPrice, w.avgPrice, rel_tol=1e-9, abs_tol=1e-9), seq
        assert math.isclose(g.STD, w.STD, rel_tol=1e-9, abs_tol=1e-7), seq


def test_supply_counts_stream_matches_batch(spark, scratch_dir):
    rows = listings_df(spark, _rows(300, 4))
    out = f"{scratch_dir}/supply"
    _run(spark, rows, scratch_dir, sj.listing_job(sj.ListingStream(f"{scratch_dir}/stream"), supply=sj.batch_folder_sink(out)))
    schema = spark.read.parquet(out).drop("batch").schema
    got = sj.latest_counts(spark, out, schema, ["typeLine", "window_start"])
    want = wn.supply_counts(ls.eligible(rows))
    cols = ["typeLine", "window_start", "window_end", "supply"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


@pytest.mark.parametrize("compact_every", [1, 16])
def test_listing_table_stream_matches_batch_upsert(spark, scratch_dir, compact_every):
    rows = listings_df(spark, _rows(300, 5))
    # A made-up stored table: one id the stream rewrites, one it never sees.
    stored = spark.createDataFrame(
        [("i3", "old", 1, "zed", 0, 0, "~b/o 1 chaos", "icon.png", "Standard", 1.0, "shop", "hi"),
         ("gone", "kept", 2, "zed", None, 1, None, None, "Standard", -1.0, "shop", "hi")],
        "id string, itemName string, count bigint, sellerID string, x int, y int, note string, icon string, "
        "league string, price double, stashName string, privateMessage string")
    out = f"{scratch_dir}/table"
    sink = sj.listing_log_writer(out, stored, compact_every=compact_every)
    _run(spark, rows, scratch_dir, sj.listing_job(sj.ListingStream(f"{scratch_dir}/stream"), listings=sink))
    got = sj.final_listing_table(spark, out, stored)
    updates = tt.listing_updates(tt.listing_rows(ls.enrich(ls.eligible(rows))), ["ts", "seq"])
    want = tt.upsert(stored, updates, "id", LISTING_TABLE_COLUMNS)
    assert sorted(map(tuple, got.select(*LISTING_TABLE_COLUMNS).collect())) == \
        sorted(map(tuple, want.select(*LISTING_TABLE_COLUMNS).collect()))
    assert os.path.isdir(f"{out}/snapshots") == (compact_every == 1)


def test_very_late_rows_count_and_repeated_batches_change_nothing(spark, scratch_dir):
    late = dt.timedelta(days=5)
    batches = [[listing(1, T0 + late), listing(2, T0 + late, item="i2")],
               [listing(3, T0, item="i3"), listing(4, T0, item="i3"), listing(5, T0 + late)],
               [listing(6, T0, item="i3"), listing(7, T0 + dt.timedelta(minutes=7), item="i3")]]
    stream = sj.ListingStream(f"{scratch_dir}/stream")
    out = f"{scratch_dir}/prices"
    write = sj.listing_job(stream, prices=sj.price_log_writer(out))
    for batch_id, rows in enumerate(batches):
        write(listings_df(spark, rows), batch_id)
        write(listings_df(spark, rows), batch_id)  # as after a failure
    got = {r.seq: r.n for r in spark.read.parquet(f"{out}/stats").collect()}
    assert got == {1: 1, 2: 2, 3: 1, 7: 2}
