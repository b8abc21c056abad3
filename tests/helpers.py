"""Small builders for test rows."""

from __future__ import annotations

import datetime as dt

from stashflow.sources.tables import LISTING_COLUMNS

LISTING_DDL = ("seq bigint, ts timestamp, accountName string, stashID string, stashName string, id string, "
               "name string, typeLine string, note string, league string, x int, y int, icon string, extra string")

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(hh: int, mm: int, ss: int = 0, day: int = 2) -> dt.datetime:
    return dt.datetime(2026, 3, day, hh, mm, ss, tzinfo=dt.timezone.utc)


def listing(seq, ts, account="ann", item="i1", note="~b/o 10 chaos", name="", type_line="Ring",
            league="Standard", x=1, y=2, stash_name="shop", extra="{}"):
    return (seq, ts, account, "stash1", stash_name, item, name, type_line, note, league, x, y, "icon.png", extra)


def listings_df(spark, rows):
    return spark.createDataFrame(rows, LISTING_DDL).select(*LISTING_COLUMNS)
