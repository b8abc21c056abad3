"""Per-row rules: prices, clean names and purchase messages, on hand-derived vectors."""

import math

import pytest
from pyspark.sql import functions as F

from stashflow.functions.messages import message_key, purchase_message
from stashflow.functions.names import clean_name
from stashflow.functions.prices import asking_price, currency_of, price_status

PRICES = [
    ("~b/o 120 chaos", 120.0, "ok"),
    ("~B/O 2 EXA", 166.0, "ok"),
    ("~b/o 1.5 exalted", 124.5, "ok"),
    ("~b/o 24 jeweller", 2.0, "ok"),
    ("~b/o 29 fusing", 10.0, "ok"),
    ("~b/o 5 alchemy", 2.0, "ok"),
    ("~b/o 0 chaos", 0.0, "ok"),
    ("~b/o 13 exa", 1079.0, "ok"),
    ("~b/o .5 exa", 415.0, "ok"),
    ("~b/o -5 chaos", 5.0, "ok"),
    ("~b/o 1e2 chaos", 100.0, "ok"),
    ("~b/o 5d chaos", 5.0, "ok"),
    ("chaos ~b/o 2 exa", 2.0, "ok"),
    ("~price 5 chaos", -2.0, "not_buyout"),
    ("~b/o 5 alch", -1.0, "unknown_currency"),
    ("~b/o chaos", -3.0, "bad_amount"),
    ("~b/o 5chaos", -3.0, "bad_amount"),
    ("~b/o 5 chaos each", -3.0, "bad_amount"),
    ("~b/o 5 chaos ", -3.0, "bad_amount"),
    ("~b/o 1,5 chaos", -3.0, "bad_amount"),
    ("~b/o 1/2 exa", -249.0, "bad_amount"),
    ("~b/o x jeweller", -0.25, "bad_amount"),
    ("~b/o 3\tchaos", 3.0, "ok"),
    ("~b/o 7 exa\nchaos", -3.0, "bad_amount"),
    ("~b/o 7\nexa", 581.0, "ok"),
    ("~b/o 2 ÉXA", -1.0, "unknown_currency"),
]


def test_asking_prices(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in PRICES], "note string")
    got = {r.note: (r.price, r.status) for r in
           df.select("note", asking_price("note").alias("price"), price_status("note").alias("status")).collect()}
    for note, price, status in PRICES:
        p, s = got[note]
        assert math.isclose(p, price, rel_tol=0, abs_tol=1e-12), (note, p, price)
        assert s == status, (note, s, status)


def test_null_note_has_no_price(spark):
    df = spark.createDataFrame([(None,)], "note string")
    r = df.select(asking_price("note").alias("p"), price_status("note").alias("s"), currency_of("note").alias("c")).first()
    assert r.p is None and r.s is None and r.c is None


def test_division_matches_plain_division(spark):
    df = spark.createDataFrame([("~b/o 1 fusing",), ("~b/o 3 alchemy",)], "note string")
    got = sorted(r.p for r in df.select(asking_price("note").alias("p")).collect())
    assert got == sorted([1 / 2.9, 3 / 2.5])


TAG = "<<set:MS>><<set:M>><<set:S>>"
NAMES = [
    (f"{TAG}Storm", "Long Bow", "Storm Long Bow"),
    ("Plain", "Ring", "Plain Ring"),
    ("", "Long Bow", " Long Bow"),
    ("", f"{TAG}Quick Flask", "Quick Flask"),
    (f"{TAG}Doom", f"{TAG}Ring", "Ring"),
    ("<<set:M>><<set:S>>A", "B", "<<set:M>><<set:S>>A B"),
    ("A", TAG, f"A {TAG}"),
    (None, "Ring", " Ring"),
]


@pytest.mark.parametrize("name,type_line,expected", NAMES)
def test_clean_names(spark, name, type_line, expected):
    df = spark.createDataFrame([(name, type_line)], "name string, typeLine string")
    assert df.select(clean_name().alias("c")).first().c == expected


def test_purchase_message(spark):
    df = spark.createDataFrame([("ann", "Storm Long Bow", "~b/o 2 exa", "Standard", "shop", 11, 8),
                                (None, "X", None, "Standard", None, None, None)],
                               "accountName string, cleanName string, note string, league string, "
                               "stashName string, x int, y int")
    got = [r.m for r in df.select(purchase_message().alias("m")).collect()]
    assert got[0] == ("@ann Hi, I would like to buy your Storm Long Bow listed for ~b/o 2 exa in Standard "
                      "(stash tab shop; position: left 11, top 8)")
    assert got[1] == ("@null Hi, I would like to buy your X listed for null in Standard "
                      "(stash tab null; position: left null, top null)")


def test_message_key(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, 1, 11, 12, 910542, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, "100-200")], "fetched_at timestamp, next_change_id string")
    assert df.select(message_key().alias("k")).first().k == "02/03/26 01:11:12100-200"


def test_amounts_are_finite_decimals(spark):
    from stashflow.functions.prices import asking_price

    notes = {"~b/o 0x1p3 chaos": -3.0, "~b/o 1e999 chaos": -3.0, "~b/o 2.5 chaos": 2.5, "~b/o 1e2 chaos": 100.0, "~b/o 3. chaos": 3.0}
    df = spark.createDataFrame([(n,) for n in notes], "note string")
    assert {r.note: r.p for r in df.select("note", asking_price("note").alias("p")).collect()} == notes


def test_only_whole_json_documents_parse(spark):
    from pyspark.sql import functions as F
    from stashflow.functions import jsonvals as jv

    texts = {'{"a": "x"}': True, ' {"a": "x"} \n': True, '{"a": "x"} trailing': False, '{"a": "x"}, {"a": "y"}': False,
             '{"a": "x"}] [': False, "": False, '{"a": ': False, "null": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", jv.parse(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_the_moment_of_the_price_table_is_utc(spark, small):
    from stashflow.plans.boards import price_table_as_of

    utc = price_table_as_of(spark, small).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert price_table_as_of(spark, small).count() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
