"""Turnover, sales and expiry from made-up pages, and writers run more than once."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stashflow.plans import ingest, stashes
from stashflow.plans.boards import load_table
from stashflow.sources import store

from tests.helpers import at

PAGE_DDL = "cursor string, fetched_at timestamp, body string"


def _page(cursor, when, **content):
    """A page with one stash per keyword; a stash is a list of (item id, note), or None without an items array."""
    found = []
    for stash, items in content.items():
        own = {"id": stash, "accountName": "ann", "stash": "shop"}
        if items is not None:
            own["items"] = [{"id": i, "name": "", "typeLine": "Ring", "note": n, "league": "Standard"} for i, n in items]
        found.append(own)
    return cursor, when, json.dumps({"next_change_id": "n", "stashes": found})


def _pages(spark):
    return spark.createDataFrame([
        _page("c1", at(1, 0), s=[("a", "~b/o 1 chaos"), ("b", None)], t=[("m", "~b/o 5 chaos")]),
        _page("c2", at(2, 0), s=[("a", "~b/o 2 chaos"), ("b", None), ("c", "x"), ("c", "y")]),
        _page("c3", at(3, 0), s=[("c", "y")], t=[("b", "~b/o 7 chaos")]),
        _page("c4", at(1, 0, day=3), s=None),
        _page("c5", at(2, 0, day=3), s=[("a", "~b/o 2 chaos")]),
        ("c6", at(3, 0, day=3), "{broken"),
    ], PAGE_DDL)


def test_turnover_compares_each_appearance_with_the_one_before(spark):
    got = {(r.stashID, r.day.day): (r.added, r.removed, r.repriced) for r in stashes.turnover(_pages(spark)).collect()}
    assert got == {("s", 2): (1, 2, 1), ("s", 3): (1, 1, 0), ("t", 2): (1, 1, 0)}


def test_sold_items_left_their_stash_for_good(spark):
    rows = {r.id: r for r in stashes.sold(_pages(spark)).collect()}
    # a is back on sale and b is in another stash.
    assert set(rows) == {"c", "m"}
    utc = {r.id: r for r in stashes.sold(_pages(spark)).select(
        "id", *[F.date_format(c, "dd HH").alias(c) for c in ("first_seen", "last_seen", "gone_at")]).collect()}
    assert tuple(utc["c"])[1:] == ("02 02", "02 03", "03 01")
    assert tuple(utc["m"])[1:] == ("02 01", "02 01", "02 03")
    assert (rows["m"].price, rows["m"].stashID, rows["m"].note) == (5.0, "t", "~b/o 5 chaos")


def test_expiry_removes_sold_items_once(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    store.write_next(spark.createDataFrame([("a", 1), ("c", 2), ("never shown", 3)], "id string, x int"), root)
    for _ in range(2):
        assert {r.id for r in stashes.expire_sold(root, _pages(spark)).collect()} == {"a", "never shown"}


def test_archive_counts_fetches_over_several_loads(spark, scratch_dir):
    first = [("a", at(1, 0), "old"), ("a", at(3, 0), "new"), ("a", at(2, 0), "mid")]
    loads = [first, [("b", at(1, 0), "other")], first, [("a", at(0, 0), "oldest")]]
    got = [{r.cursor: (r.body, r.fetch_count) for r in
            ingest.archive_job(spark.createDataFrame(rows, PAGE_DDL), f"{scratch_dir}/archive").collect()} for rows in loads]
    assert got == [{"a": ("new", 3)}, {"a": ("new", 3), "b": ("other", 1)}, {"a": ("new", 3), "b": ("other", 1)},
                   {"a": ("new", 4), "b": ("other", 1)}]


def test_load_creates_the_table_and_a_rerun_changes_nothing(spark, scratch_dir):
    updates = spark.createDataFrame([("a", 2.0), ("c", 3.0)], "id string, price double")
    initial = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "id string, price double")
    root = f"{scratch_dir}/table"
    changes = []
    for _ in range(2):
        path, changed = load_table(updates, root, "id", ["id", "price"], initial)
        assert {tuple(r) for r in spark.read.parquet(path).collect()} == {("a", 2.0), ("b", 1.0), ("c", 3.0)}
        changes.append({r.id for r in changed.collect()})
    assert changes == [{"a", "c"}, set()]
