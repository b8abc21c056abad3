"""Sketch-based reports against exact answers, the alert feed against a brute force and the
topic round trip for exactness, on the stored tables."""

import math

import pandas as pd
from pyspark.sql import functions as F

from stashflow.plans import market, reports, subscribers, watch
from stashflow.sources import tables as tb


def test_distinct_sellers_within_five_percent(spark, medium):
    got = reports.approx_distinct_sellers(spark, medium).toPandas().set_index("cleanName")
    exact = (market.eligible_listings(spark, medium).groupBy("cleanName")
             .agg(F.countDistinct("accountName").alias("sellers"), F.count(F.lit(1)).alias("listings"))
             .toPandas().set_index("cleanName"))
    assert set(got.index) == set(exact.index)
    for name, row in exact.iterrows():
        est = got.loc[name, "sellers_est"]
        assert got.loc[name, "listings"] == row.listings
        if row.sellers == 0:
            assert est == 0
        else:
            assert abs(est - row.sellers) <= 0.05 * row.sellers, name


def test_price_quantiles_within_rank_bound(spark, medium):
    got = reports.approx_price_quantiles(spark, medium).toPandas().set_index("cleanName")
    prices = market.priced_listings(spark, medium).select("cleanName", "price").toPandas()
    assert set(got.index) == set(prices["cleanName"].unique())
    for name, grp in prices.groupby("cleanName"):
        ordered = sorted(grp["price"])
        n = len(ordered)
        row = got.loc[name]
        assert row["n"] == n and row["p50"] <= row["p90"]
        slack = n // 100
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            # Ranks (1 = cheapest) at which the reported price sits; ties may take any of them.
            ranks = [i + 1 for i, p in enumerate(ordered) if p == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (name, q)


def test_hourly_distinct_items_within_two_percent(spark, medium):
    got = reports.approx_hourly_distinct_items(spark, medium).toPandas()
    rows = tb.listings(spark, medium).select("ts", "id").toPandas()
    rows["hour"] = rows["ts"].dt.floor("h")
    exact = rows.groupby("hour").agg(items=("id", "nunique"), rows=("id", "size"))
    got["hour"] = pd.to_datetime(got["hour"])
    got = got.set_index("hour")
    assert len(got) == len(exact)
    for hour, row in exact.iterrows():
        assert got.loc[hour, "rows"] == row["rows"]
        assert abs(got.loc[hour, "items_est"] - row["items"]) <= 0.02 * row["items"], hour


def test_recent_alert_feed_is_the_nine_newest_per_client(spark, small):
    feed = subscribers.recent_alert_feed(spark, small).toPandas()
    alerts = subscribers.subscription_alerts(spark, small).toPandas()
    want = (alerts.sort_values(["ts", "seq", "request_id"], ascending=False)
            .groupby("client_id").head(9))
    got_keys = sorted(zip(feed["client_id"], feed["request_id"], feed["seq"]))
    want_keys = sorted(zip(want["client_id"], want["request_id"], want["seq"]))
    assert got_keys == want_keys
    for _, grp in feed.groupby("client_id"):
        assert sorted(grp["rank"]) == list(range(1, len(grp) + 1))
        newest_first = grp.sort_values("rank")
        assert list(newest_first["ts"]) == sorted(newest_first["ts"], reverse=True)


def test_topic_roundtrip_is_exact(spark, small):
    back = watch.topic_roundtrip(spark, small)
    source = tb.listings(spark, small).dropDuplicates(["seq"]).drop("extra")
    assert back.count() == source.count() == back.select("seq").distinct().count()
    assert back.where(~F.col("extra_equal")).count() == 0
    cols = source.columns
    got = sorted(map(tuple, back.select(*cols).collect()))
    want = sorted(map(tuple, source.collect()))
    assert got == want
