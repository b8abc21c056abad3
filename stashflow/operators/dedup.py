"""Windowed dedup of listing sightings.

A sighting is new in each 20-minute window (sliding by 5 minutes) in which
it is the first of its identity. Every window that holds a
5-minute slot's first sighting passes it, so the survivors are exactly the
first sighting per identity and slot; ``copies`` says in how many of the four
windows that happened, and ``strict`` keeps the rows that passed all four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules
from stashflow.operators.timebuckets import bucket


def distinct_sightings(df: DataFrame) -> DataFrame:
    """Collapse replayed copies: rows with the same seq are one row."""
    return df.dropDuplicates(["seq"])


def distinct_whole_rows(df: DataFrame, most_repeated: int = 500_000) -> DataFrame:
    """As ``distinct_sightings``, for wide rows: only those whose seq occurs again are shuffled whole.

    With more than ``most_repeated`` such seqs, too many to send to every task, all rows are shuffled.
    """
    repeated = df.groupBy("seq").count().where("count > 1").select("seq").checkpoint()
    if repeated.count() > most_repeated:
        return distinct_sightings(df)
    rows, again = df.alias("a"), F.broadcast(repeated).alias("b")
    same = F.col("a.seq").eqNullSafe(F.col("b.seq"))
    return rows.join(again, same, "left_anti").unionByName(distinct_sightings(rows.join(again, same, "left_semi")))


def with_slot(df: DataFrame, rules: MarketRules = DEFAULT_RULES, name: str = "slot") -> DataFrame:
    return df.withColumn(name, bucket("ts", rules.dedup_slot_seconds))


def deduplicate(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """First sighting, by (ts, seq), of each identity in each slot; columns unchanged.

    A grouped min_by aggregates partially before the shuffle, so a hot
    identity is combined on the map side instead of filling one task.
    """
    cols = df.columns
    ident = list(rules.identity)
    first = (with_slot(df, rules, "_slot")
             .groupBy(*ident, "_slot")
             .agg(F.min_by(F.struct(*cols), F.struct("ts", "seq")).alias("_row")))
    return first.select("_row.*")


def _slots(rows: DataFrame, ident: list[str]) -> DataFrame:
    """Each identity's slots with their first sighting and the slot before.

    The previous slot of an identity is taken over its distinct slots, whose
    number is bounded by the time span, not by the data volume.
    """
    slots = (rows.groupBy(*ident, "slot")
             .agg(F.min(F.struct("ts", "seq")).alias("first")))
    return slots.withColumn(
        "prev_slot", F.lag("slot").over(Window.partitionBy(*ident).orderBy("slot")))


def dedup_copies(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Per sighting: slot and the number of windows that pass it as new."""
    ident = list(rules.identity)
    rows = with_slot(distinct_sightings(df).select("seq", "ts", *ident), rules)
    r = rows.alias("r")
    s = _slots(rows, ident).alias("s")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ident] + [F.col("r.slot") == F.col("s.slot")]
    w = rules.dedup_window_slots
    is_first = F.struct(F.col("r.ts"), F.col("r.seq")) == F.col("s.first")
    copies = F.when(is_first, F.coalesce(F.least(F.lit(w).cast("bigint"), F.col("r.slot") - F.col("s.prev_slot")),
                                         F.lit(w).cast("bigint"))).otherwise(F.lit(0))
    return r.join(s, cond, "inner").select(
        F.col("r.seq").alias("seq"), F.col("r.ts").alias("ts"),
        *[F.col(f"r.{c}").alias(c) for c in ident],
        F.col("r.slot").alias("slot"), copies.cast("int").alias("copies"))


def dedup_strict(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Sightings new in every one of the windows covering them (copies equal to the window count).

    Only a slot's first sighting can be, so the slots alone tell which to keep.
    """
    ident = list(rules.identity)
    slots = _slots(with_slot(distinct_sightings(df).select("seq", "ts", *ident), rules), ident)
    new = F.col("prev_slot").isNull() | (F.col("slot") - F.col("prev_slot") >= rules.dedup_window_slots)
    keep = slots.where(F.col("slot").isNotNull() & new).select("first.seq")
    return distinct_sightings(df).join(keep, "seq", "left_semi")
