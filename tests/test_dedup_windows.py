"""Dedup, sliding windows and trailing statistics against hand-derived values and brute force."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stashflow.config import DEFAULT_RULES
from stashflow.operators import dedup as dd
from stashflow.operators import listings as ls
from stashflow.operators import windows as wn
from stashflow.operators.trailing import running_moments, stats_columns

from tests.helpers import at, listing, listings_df


def _dedup_rows(spark):
    # One identity on one day; seq 1..4 are four copies at 10:00:10 (replayed batch).
    rows = [listing(1, at(10, 0, 10))] * 4
    rows += [listing(2, at(10, 3)), listing(3, at(10, 6)), listing(4, at(10, 17)), listing(5, at(10, 31)),
             listing(6, at(10, 55))]
    return listings_df(spark, rows)


def test_dedup_vectors(spark):
    df = _dedup_rows(spark)
    kept = sorted(r.seq for r in dd.deduplicate(df).collect())
    assert kept == [1, 3, 4, 5, 6]
    copies = {r.seq: r.copies for r in dd.dedup_copies(df).collect()}
    assert copies == {1: 4, 2: 0, 3: 1, 4: 2, 5: 3, 6: 4}
    strict = sorted(r.seq for r in dd.dedup_strict(df).collect())
    assert strict == [1, 6]


def test_dedup_identity_is_null_safe_and_exact(spark):
    rows = [listing(1, at(1, 0), account=None), listing(2, at(1, 1), account=None),
            listing(3, at(1, 2), note="~B/O 10 chaos"), listing(4, at(1, 2, 30), note=None),
            listing(5, at(1, 3), note=None)]
    kept = sorted(r.seq for r in dd.deduplicate(listings_df(spark, rows)).collect())
    assert kept == [1, 3, 4]


def _random_rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for seq in range(n):
        ts = at(0, 0) + dt.timedelta(seconds=rnd.randrange(0, 4 * 3600))
        out.append(listing(seq, ts, account=rnd.choice(["a", "b", None]), item=rnd.choice(["i1", "i2"]),
                           note=rnd.choice(["~b/o 1 chaos", "~b/o 2 chaos", None]),
                           type_line=rnd.choice(["Ring", "Bow"])))
    return out


def test_copies_equal_explicit_window_expansion(spark):
    rows = _random_rows()
    got = {r.seq: r.copies for r in dd.dedup_copies(listings_df(spark, rows)).collect()}
    pdf = pd.DataFrame([(r[0], r[1], r[2], r[5], r[8]) for r in rows], columns=["seq", "ts", "acct", "id", "note"])
    pdf["slot"] = pdf.ts.map(lambda t: int(t.timestamp()) // 300)
    pdf = pdf.sort_values(["ts", "seq"])
    expected = {}
    for _, g in pdf.groupby(["acct", "id", "note"], dropna=False):
        for _, r in g.iterrows():
            c = 0
            for start in range(r.slot - 3, r.slot + 1):
                inside = g[(g.slot >= start) & (g.slot < start + 4)]
                if inside.iloc[0].seq == r.seq:
                    c += 1
            expected[r.seq] = c
    assert got == expected
    kept = {r.seq for r in dd.deduplicate(listings_df(spark, rows)).collect()}
    assert kept == {s for s, c in got.items() if c > 0}


def test_dedup_is_idempotent(spark):
    df = listings_df(spark, _random_rows(seed=3))
    once = dd.deduplicate(df)
    twice = dd.deduplicate(once)
    assert sorted(r.seq for r in once.collect()) == sorted(r.seq for r in twice.collect())


def _priced(spark, items):
    rows = [(i, ts, name, float(p)) for i, (name, ts, p) in enumerate(items)]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, cleanName string, price double")


def test_trailing_stats_vectors(spark):
    items = [("A", at(0, 10), 10), ("A", at(1, 10), 20), ("A", at(2, 10), 30), ("A", at(5, 59), 4),
             ("A", at(6, 0), 18), ("B", at(0, 10), 20), ("B", at(0, 20), 10)]
    got = {r.seq: r for r in ls.trailing_price_stats(_priced(spark, items)).collect()}
    expected = [(1, 10, 0, 10), (2, 15, 5, 5), (3, 20, 8.164966, 3.670068), (4, 16, 9.899495, -3.798990),
                (4, 18, 9.273618, -0.547237), (1, 20, 0, 20), (2, 15, 5, 5)]
    for seq, (n, mean, std, thr) in enumerate(expected):
        r = got[seq]
        assert r.n == n
        assert math.isclose(r.avgPrice, mean, abs_tol=1e-6)
        assert math.isclose(r.STD, std, abs_tol=1e-6)
        assert math.isclose(r.threshold, thr, abs_tol=1e-6)


def _brute_trailing(items):
    out = {}
    for i, (name, ts, p) in enumerate(items):
        lo = ts.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=5)
        s = [q for j, (nm, t, q) in enumerate(items)
             if nm == name and t >= lo and (t, j) <= (ts, i)]
        out[i] = (len(s), float(np.mean(s)), float(np.std(s)))
    return out


def test_trailing_stats_match_brute_force(spark):
    rnd = random.Random(11)
    items = []
    for _ in range(500):
        # One hot name, equal prices and equal times to exercise ties.
        name = "hot" if rnd.random() < 0.6 else rnd.choice(["b", "c"])
        ts = at(0, 0) + dt.timedelta(minutes=rnd.randrange(0, 14 * 60))
        items.append((name, ts, rnd.choice([5.0, 5.0, 7.5, 100.0, 0.0])))
    got = {r.seq: r for r in ls.trailing_price_stats(_priced(spark, items)).collect()}
    for i, (n, mean, std) in _brute_trailing(items).items():
        assert got[i].n == n
        assert math.isclose(got[i].avgPrice, mean, abs_tol=1e-9)
        assert math.isclose(got[i].STD, std, abs_tol=1e-9)


def test_equal_prices_have_zero_deviation(spark):
    items = [("A", at(0, m), 0.1) for m in range(0, 60, 3)]
    got = ls.trailing_price_stats(_priced(spark, items)).agg(F.max("STD")).first()[0]
    assert got == 0.0


def test_running_stats_end_in_window_stats(spark):
    rnd = random.Random(5)
    items = [(rnd.choice(["a", "b"]), at(0, 0) + dt.timedelta(minutes=rnd.randrange(0, 600)), rnd.random() * 50)
             for _ in range(300)]
    p = _priced(spark, items)
    run = running_moments(p, "cleanName", "price").select("seq", "cleanName", "ts", "window_start",
                                                         *stats_columns("_m"))
    assert run.count() == 6 * len(items)
    last = (run.groupBy("cleanName", "window_start")
               .agg(F.max_by(F.struct("n", "avgPrice", "STD"), F.struct("ts", "seq")).alias("l")))
    win = wn.window_price_stats(p)
    j = last.join(win, ["cleanName", "window_start"]).collect()
    assert len(j) == win.count()
    for r in j:
        assert r.l.n == r.n
        assert math.isclose(r.l.avgPrice, r.avgPrice, abs_tol=1e-9)
        assert math.isclose(r.l.STD, r.STD, abs_tol=1e-9)


def test_trailing_supply_count_is_oldest_running_count(spark):
    rnd = random.Random(9)
    rows = [listing(i, at(0, 0) + dt.timedelta(minutes=rnd.randrange(0, 500)), type_line=rnd.choice(["R", "S"]))
            for i in range(200)]
    df = listings_df(spark, rows)
    trailing = {r.seq: r["count"] for r in ls.trailing_supply_counts(df).collect()}
    running = wn.running_supply_counts(df)
    oldest = running.groupBy("seq").agg(F.min_by("count", "window_start").alias("c"))
    assert trailing == {r.seq: r.c for r in oldest.collect()}
    assert min(trailing.values()) >= 1


def test_strict_joins_listings_once(spark):
    """The slots alone tell which sightings stay, so listings meet them once, by ``seq``."""
    rows = spark.range(12).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * 600).alias("ts"), F.lit("a").alias("extra"),
        *[F.lit(None).cast("string").alias(c) for c in DEFAULT_RULES.identity])
    kept = dd.dedup_strict(rows)
    assert [r.seq for r in kept.collect()] == [0]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_only_repeated_listings_are_shuffled_whole(spark):
    rows = listings_df(spark, [listing(1, at(1, 0)), listing(2, at(1, 1)), listing(1, at(1, 0)), listing(None, at(1, 2)), listing(None, at(1, 2))])
    found = dd.distinct_whole_rows(rows)
    assert sorted(found.collect(), key=str) == sorted(dd.distinct_sightings(rows).collect(), key=str)
    once = found._jdf.queryExecution().sparkPlan().toString().split("\n")
    assert sum("BroadcastHashJoin" in line for line in once) == 2 and not any("SortMergeJoin" in line for line in once)
    assert sorted(dd.distinct_whole_rows(rows, most_repeated=1).collect(), key=str) == sorted(found.collect(), key=str)
