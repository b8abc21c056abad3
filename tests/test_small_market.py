"""Jobs on a market of three listings, made up so that every result can be written by hand."""

import datetime as dt
import json

import pytest

from stashflow.plans import backtests, catchup, ingest, market, reports, subscribers, watch
from stashflow.sources.tables import LISTING_TABLE_COLUMNS

from tests.helpers import at, listing, listings_df

MARKUP = "<<set:MS>><<set:M>><<set:S>>"
BOARD = ("id string, itemName string, count string, sellerID string, x string, y string, note string, icon string, league string, "
         "price double, stashName string, privateMessage string")
OLD = ("i9", " Belt", "3", "eve", "null", "4", "~b/o 1 chaos", None, "Standard", 1.0, "old", "hello")


def _message(account, name, note):
    return f"@{account} Hi, I would like to buy your {name} listed for {note} in Standard (stash tab shop; position: left 1, top 2)"


ROWS = {  # id: name, supply, seller, note, price, n, mean, deviation
    "i1": (" Ring", 1, "ann", "~b/o 10 chaos", 10.0, 1, 10.0, 0.0),
    "i2": (" Ring", 2, "bob", "~b/o 4 chaos", 4.0, 2, 7.0, 3.0),
    "i3": ("Doom Band", 1, "cat", "~b/o 2 exa", 166.0, 1, 166.0, 0.0),
}
TABLE_ROWS = {i: (i, name, count, seller, 1, 2, note, "icon.png", "Standard", price, "shop", _message(seller, name, note))
              for i, (name, count, seller, note, price, *_) in ROWS.items()}


def _page(cursor, minute, following, *items):
    body = {"next_change_id": following, "stashes": [{"id": "s1", "accountName": "ann", "stash": "shop", "items": [
        {"id": i, "typeLine": "Ring", "note": "~b/o 10 chaos", "league": "Standard", "x": 1, "y": 2} for i in items]}]}
    return cursor, at(11, minute), json.dumps(body)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("market"))
    rows = [listing(1, at(10, 0), item="i1", note="~b/o 10 chaos"), listing(2, at(10, 10), "bob", "i2", "~b/o 4 chaos"),
            listing(3, at(10, 20), "cat", "i3", "~b/o 2 exa", f"{MARKUP}Doom", "Band"),
            listing(4, at(10, 21), "cat", "i4", "~b/o 2 exa", league="Legacy"), listing(5, at(10, 4), item="i1", note="~b/o 10 chaos")]
    landed = listings_df(spark, rows)
    fields = ["accountName", "stashID", "stashName", "id", "name", "typeLine", "note", "league", "x", "y", "icon"]
    messages = [("k", json.dumps({f: r[f] for f in fields}), "raw", 0, r.seq, r.ts, 0) for r in landed.collect()]
    messages += [("k", "{oops", "raw", 0, 8, at(10, 30), 0), ("k", None, "raw", 0, 9, at(10, 30), 0)]
    tables = {
        "listings": landed,
        "topic_records": spark.createDataFrame(messages, "key string, value string, topic string, partition int, offset long, "
                                                         "timestamp timestamp, timestampType int"),
        "item_board": spark.createDataFrame([OLD], BOARD),
        "price_board": spark.createDataFrame([(" Ring", " Ring", 20.0, 5.0, 10.0), (" Belt", " Belt", 2.0, 0.5, 1.0)],
                                             "id string, name string, avgPrice double, STD double, threshold double"),
        "subscriptions": spark.createDataFrame([(1, "c", "RING", at(9, 0)), (2, "d", "(", at(9, 0)), (3, "c", "doom|x", at(9, 0)),
                                                (4, "e", "belt", at(9, 0)), (5, "f", "ring", at(9, 0, day=4))],
                                               "request_id long, client_id string, pattern string, requested_at timestamp"),
        "market_pages": spark.createDataFrame([_page("c1", 0, "c2", "i1", "i2"), _page("c1", 5, "c2", "i2"), _page("c2", 3, "c3", "i1", "i3"),
                                               ("c3", at(11, 9), "{oops")], "cursor string, fetched_at timestamp, body string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_enriched_listings_and_table_rows(spark, folder):
    got = {r.id: r for r in market.enriched_listings(spark, folder).collect()}
    assert {i: (r.cleanName, r["count"], r.accountName, r.note, r.price, r.price_status, r.privateMessage) for i, r in got.items()} == {
        i: (*v[:5], "ok", TABLE_ROWS[i][-1]) for i, v in ROWS.items()}
    assert _rows(market.listing_table_rows(spark, folder), *LISTING_TABLE_COLUMNS) == sorted(TABLE_ROWS.values(), key=str)


def test_alert_records_and_activity(spark, folder):
    got = {(r.request_id, r.seq, r.id): json.loads(r.value) for r in subscribers.alert_records(spark, folder).collect()}
    want = {(q, s, c): dict(zip(LISTING_TABLE_COLUMNS, TABLE_ROWS[f"i{s}"])) for q, s, c in [(1, 1, "c"), (1, 2, "c"), (3, 3, "c"), (5, 1, "f"), (5, 2, "f")]}
    assert got == want
    assert _rows(subscribers.subscription_activity(spark, folder), "request_id", "valid", "names", "alerts") == [
        (1, True, 1, 2), (2, False, 0, 0), (3, True, 1, 1), (4, True, 0, 0), (5, True, 1, 2)]


def test_dedup_for_alert_records_leaves_out_what_it_does_not_read(spark, folder):
    plan = subscribers.alert_records(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    dedup = [line for line in plan.split("\n") if "min_by" in line]
    assert dedup and not any("icon" in line for line in dedup)


def test_published_messages(spark, folder):
    got = {r.offset: json.loads(r.value) for r in watch.publish_enriched_listings(spark, folder).collect()}
    assert {o: (v["id"], v["cleanName"], v["count"], v["price"], v["privateMessage"]) for o, v in got.items()} == {
        o: (f"i{o}", *(ROWS[f"i{o}"][k] for k in (0, 1, 4)), TABLE_ROWS[f"i{o}"][-1]) for o in (1, 2, 3)}
    stats = _rows(watch.publish_price_stats(spark, folder), "offset", "cleanName", "price", "n", "avgPrice", "STD", "threshold")
    assert stats == [(o, v[0], *v[4:], v[6] - 2 * v[7]) for o, v in zip((1, 2, 3), ROWS.values())]


def test_tables_loaded_from_the_topic_and_alerts_on_them(spark, folder):
    old = ("i9", " Belt", 3, "eve", None, 4, "~b/o 1 chaos", None, "Standard", 1.0, "old", "hello")
    assert _rows(watch.listing_table_load(spark, folder), *LISTING_TABLE_COLUMNS) == sorted([*TABLE_ROWS.values(), old], key=str)
    assert _rows(watch.price_table_load(spark, folder), "id", "avgPrice", "STD", "threshold") == [
        (" Belt", 2.0, 0.5, 1.0), (" Ring", 7.0, 3.0, 1.0), ("Doom Band", 166.0, 0.0, 166.0)]
    # Judged by the new prices, only the cheaper ring and the single band are deals.
    assert _rows(watch.batch_market_watch(spark, folder), "request_id", "id") == [(1, "i2"), (3, "i3"), (5, "i2")]


def test_pages_as_tables(spark, folder):
    assert _rows(ingest.page_archive_to_listings(spark, folder), "cursor", "item_pos", "id") == [("c1", 0, "i2"), ("c2", 0, "i1"), ("c2", 1, "i3")]
    assert _rows(ingest.stash_snapshot(spark, folder), "stashID", "stashName", "item_pos", "id") == [("s1", "shop", 0, "i2")]


def test_bad_pages_and_messages_are_set_aside(spark, folder, scratch_dir):
    pages = spark.read.parquet(f"{folder}/market_pages.parquet")
    assert ingest.flatten_job(pages, f"{scratch_dir}/flat").count() == 5
    assert _rows(spark.read.parquet(f"{scratch_dir}/flat/quarantine"), "cursor", "body") == [("c3", "{oops")]
    where = [f"{scratch_dir}/{name}" for name in ("listings", "prices", "alerts", "quarantine")]
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("topic_records", "subscriptions")]
    watch.batch_market_watch_job(tables[0], *where, tables[1])
    assert _rows(spark.read.parquet(where[3]), "offset") == [(8,), (9,)]


def test_an_ingest_leaves_the_cursor_to_resume_from(spark, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(ingest, "work_dir", lambda spark, name: f"{scratch_dir}/{name}")
    got = ingest.ingest_from_cursor(spark, folder, max_pages=1)
    assert _rows(got, "hop", "cursor", "item_pos") == [(1, "c1", 0)]
    assert _rows(spark.read.parquet(f"{scratch_dir}/ingest/resume"), "resume_cursor") == [("c2",)]


def test_quantiles_of_an_hour(spark, folder):
    got = reports.approx_price_quantiles_by_hour(spark, folder).toPandas()
    assert sorted(zip(got["cleanName"], got["n"], got["p50"], got["p90"])) == [(" Ring", 2, 4.0, 10.0), ("Doom Band", 1, 166.0, 166.0)]


def test_hindsight(spark, folder):
    assert _rows(backtests.deal_backtest(spark, folder), "seq", "later_n", "later_avg", "ratio") == [
        (1, 1, 4.0, 0.4), (2, 0, None, None), (3, 0, None, None)]
    # i1 and i3 left their stash at 11:05 and no other shows them; i2 is still there.
    got = {(r.cleanName, r.is_deal): (r["items"], r.sold, r.hours_to_sale) for r in backtests.deal_sales(spark, folder).collect()}
    assert got == {(" Ring", True): (2, 1, pytest.approx(65 / 60)), ("Doom Band", True): (1, 1, pytest.approx(45 / 60))}


def test_far_prices_are_dropped_round_by_round(spark):
    rows = [("a", 1.0)] * 40 + [("a", 2.0)] * 40 + [("a", 30.0), ("a", 5000.0)] + [("b", 7.0)] * 9 + [("b", 900.0)] + [("c", 0.0)]
    got = backtests.without_outliers(spark.createDataFrame(rows, "cleanName string, price double"))
    assert _rows(got, "cleanName", "n", "dropped", "min_price", "max_price") == [
        ("a", 82, 2, 1.0, 2.0), ("b", 10, 0, 7.0, 900.0), ("c", 1, 0, 0.0, 0.0)]


def test_catch_up_delivers_each_change_once(spark, folder, scratch_dir):
    def row(item, price, ts, seq):
        return (item, " Ring", 1, "ann", 1, 2, "n", None, "Standard", price, "shop", "m", ts, seq)

    ddl = ("id string, itemName string, count long, sellerID string, x int, y int, note string, icon string, league string, "
           "price double, stashName string, privateMessage string, ts timestamp, seq long")
    # a changes twice, b changes and changes back, c is new on the last day, d is too dear.
    loads = [row("a", 5.0, at(1, 0), 1), row("b", 5.0, at(1, 0), 2), row("a", 6.0, at(1, 0, day=3), 3), row("b", 9.0, at(1, 0, day=3), 4),
             row("a", 7.0, at(1, 0, day=4), 5), row("b", 5.0, at(1, 0, day=4), 6), row("c", 8.0, at(1, 0, day=4), 7), row("d", 16.0, at(1, 0, day=4), 8)]
    empty = spark.createDataFrame([], ddl).select(*LISTING_TABLE_COLUMNS)
    prices = spark.read.parquet(f"{folder}/price_board.parquet")
    subs = spark.createDataFrame([(1, "x", "ring", at(5, 0, day=1)), (2, "y", "ring", at(5, 0, day=3)), (3, "z", "(", at(5, 0)),
                                  (4, "w", "", at(5, 0, day=9))], "request_id long, client_id string, pattern string, requested_at timestamp")
    versions = catchup.store_versions(spark.createDataFrame(loads, ddl), empty, scratch_dir)
    got = catchup.catch_up(subs, versions, prices, scratch_dir)
    assert _rows(got, "request_id", "id", "old_price", "price") == [
        (1, "a", None, 7.0), (1, "b", None, 5.0), (1, "c", None, 8.0), (2, "a", 5.0, 7.0), (2, "c", None, 8.0)]
    assert {r.since for r in got.where("request_id = 2").collect()} == {dt.datetime(2026, 3, 3)}
    assert catchup.catch_up(subs, versions, prices, scratch_dir).count() == 0
