"""Subscriptions, upserts and the change feed."""

import math

from pyspark.sql import functions as F

from stashflow.operators import alerts as al
from stashflow.operators import tables as tt
from stashflow.sources.tables import LISTING_TABLE_COLUMNS


def test_pattern_validation_and_match(spark):
    subs = spark.createDataFrame(
        [(1, "a", "BOW"), (2, "b", "^long"), (3, "c", "("), (4, "d", "[ring"), (5, "e", ""),
         (6, "f", " bow$"), (7, "g", "ÉDITION"), (8, "h", "^ Long")],
        "request_id bigint, client_id string, pattern string")
    valid = {r.request_id: r.valid for r in al.validate_subscriptions(subs).collect()}
    assert valid == {1: True, 2: True, 3: False, 4: False, 5: True, 6: True, 7: True, 8: True}
    names = spark.createDataFrame([("Storm Long Bow",), ("Mirfen's édition",), (" Long Ring",)], "cleanName string")
    pairs = {(r.request_id, r.cleanName) for r in al.match_names(subs, names).collect()}
    assert (1, "Storm Long Bow") in pairs
    assert not any(rid == 2 for rid, _ in pairs)
    assert not any(rid in (3, 4) for rid, _ in pairs)
    assert {n for rid, n in pairs if rid == 5} == {"Storm Long Bow", "Mirfen's édition", " Long Ring"}
    assert (6, "Storm Long Bow") in pairs
    assert (7, "Mirfen's édition") in pairs
    assert {n for rid, n in pairs if rid == 8} == {" Long Ring"}


def test_deal_rule_and_band(spark):
    rows = [(1, 10.0, 1, 10.0, 0.0), (2, 10.0, 2, 15.0, 5.0), (3, 0.0, 1, 0.0, 0.0), (4, 999.0, 1, 999.0, 0.0),
            (5, 0.5, 1, 0.5, 0.0), (6, 998.9, 1, 998.9, 0.0), (7, 5.0, 3, 6.0, float("nan")), (8, 11.0, 2, 15.0, 5.0)]
    df = spark.createDataFrame(rows, "seq bigint, price double, n bigint, avgPrice double, STD double")
    assert sorted(r.seq for r in al.deals(df).collect()) == [1, 2, 5, 6]
    assert sorted(r.seq for r in al.deals(df, min_samples=2).collect()) == [2]


def _table(spark, rows):
    ddl = ("id string, itemName string, count bigint, sellerID string, x int, y int, note string, icon string, "
           "league string, price double, stashName string, privateMessage string")
    return spark.createDataFrame(rows, ddl)


def _row(i, price, note="n"):
    return (i, "Ring", 1, "ann", 1, 2, note, None, "Standard", price, "shop", "msg")


def test_upsert_and_changes(spark):
    stored = _table(spark, [_row("a", 1.0), _row("b", 2.0)])
    batch = _table(spark, [_row("a", 1.0), _row("b", 3.0), _row("b", 4.0), _row("c", 5.0)]) \
        .withColumn("ts", F.monotonically_increasing_id())
    updates = tt.latest_by_key(batch, "id", ["ts"]).select(*LISTING_TABLE_COLUMNS)
    new = {r.id: r.price for r in tt.upsert(stored, updates, "id", LISTING_TABLE_COLUMNS).collect()}
    assert new == {"a": 1.0, "b": 4.0, "c": 5.0}
    changes = {r.id: r.price for r in tt.changed_rows(stored, updates, "id", LISTING_TABLE_COLUMNS).collect()}
    assert changes == {"b": 4.0, "c": 5.0}
    again = tt.upsert(tt.upsert(stored, updates, "id", LISTING_TABLE_COLUMNS), updates, "id", LISTING_TABLE_COLUMNS)
    assert {r.id: r.price for r in again.collect()} == new


def test_stored_numbers_read_as_integers(spark):
    ddl = ("id string, itemName string, count string, sellerID string, x string, y string, note string, "
           "icon string, league string, price double, stashName string, privateMessage string")
    stored = spark.createDataFrame([("a", "R", "null", "s", "3", "x", "null", None, "Std", -2.0, "t", "m")], ddl)
    r = tt.read_listing_table(stored).first()
    assert r["count"] is None and r.x == 3 and r.y is None and r.note == "null" and r.icon is None


def test_board_deals_skip_nan(spark):
    listings = _table(spark, [_row("a", 1.0), _row("b", 2.0)]).withColumn(
        "itemName", F.when(F.col("id") == "a", "A").otherwise("B"))
    prices = spark.createDataFrame([("A", "A", 1.5, 0.5, 0.5), ("B", "B", 5.0, float("nan"), float("nan"))],
                                   "id string, name string, avgPrice double, STD double, threshold double")
    got = [r.id for r in tt.board_deals(listings, prices).collect()]
    assert got == ["a"]
    assert math.isnan(tt.lookup_prices(listings, prices).where("id = 'b'").first().STD)
