"""Epoch-aligned time buckets computed from microseconds (independent of session time zone)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS = 1_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(ts, seconds: int) -> Column:
    """floor(epoch seconds of ts / seconds) as a bigint."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(seconds * MICROS)).cast("bigint")


def bucket_start(index: Column, seconds: int) -> Column:
    """Timestamp at which bucket ``index`` of the given width starts."""
    return F.timestamp_micros(index * F.lit(seconds * MICROS))


def truncate(ts, seconds: int) -> Column:
    """ts truncated to a multiple of ``seconds`` since the epoch (hour: 3600, day: 86400)."""
    return bucket_start(bucket(ts, seconds), seconds)
