"""Bounds on what is held at once: broadcast tables, and texts sent to Python; and rows kept out of shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def broadcast_if_small(table: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Marks a checkpointed table of narrow rows for broadcast if it has few enough, else for a merge.

    Left alone, Spark might broadcast a large one, as it can only guess the size of a checkpointed table.
    """
    return table.hint("broadcast" if table.limit(most_rows + 1).count() <= most_rows else "merge")


#: Size of the filter that ``split_by_members`` broadcasts: 8 MB at most.
FILTER_BITS = 1 << 26


def split_by_members(rows: DataFrame, members: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a partner in ``members``, and those that surely have none, told apart without a shuffle.

    ``members`` sets one bit for each hashed key. The bits have a fixed size however many
    members there are; with very many, more rows without a partner are in the first part.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1
    bits = (members.select(place.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))).checkpoint()
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left")
    member = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return marked.filter(member).select(*rows.columns), marked.filter(~member).select(*rows.columns)


def limit_batches(spark: SparkSession) -> None:
    """Lets Spark send texts to Python in batches of a few megabytes.

    Its default of 10,000 rows suits numbers. With whole texts, buffers of that many
    rows on both sides take a good part of a small executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
