"""Benchmark items found inside training texts, with DataFrame operations only.

An item leaks into a text if the text holds at least ``threshold`` of the item's
distinct five-word shingles. Items are short and texts can be long, so plain
MinHash similarity between them is near zero. The search is for containment:

* An item of n shingles may miss n - ceil(threshold x n) of them. It is sketched
  by one more than that of its smallest hashes: a text that contains the item
  holds at least one of them, so none is lost.
* Items are partitioned by size: class c holds those of 2^c to 2^(c+1) - 1 shingles.
  Each class has its own cut, the largest hash in its sketches. A text is looked up
  in a class by its shingle hashes up to that cut, and only if it is long enough
  to hold an item of the class. Matching hashes give candidate pairs.
* Candidates are verified by exact containment of the shingles' words.

Words are runs of letters and digits, in lower case. Items of fewer than five
words have no shingle and match nothing; null texts hold nothing. A row given
twice is reported twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stashflow.llm.sized import broadcast_if_small

SHINGLE = 5
THRESHOLD = 0.8


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _hashes(words: str) -> Column:
    """A hash of every shingle of a column of words."""
    last = F.size(words) - SHINGLE + 1
    own = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])
    return F.when(last > 0, F.transform(F.sequence(F.lit(0), last - 1), own)).otherwise(F.array().cast("array<long>"))


def _shingles(words: str) -> Column:
    """The distinct shingles themselves, as strings: Spark compares arrays of arrays pair by pair.

    Never null, or Spark would look for nulls in every text first.
    """
    last = F.size(words) - SHINGLE + 1
    own = lambda i: F.array_join(F.slice(words, i + 1, SHINGLE), " ")
    found = F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(0), last - 1), own)))
    return F.coalesce(found, F.array().cast("array<string>"))


def item_sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``item_id, size_class, h``: the smallest hashes of every item, enough to lose none."""
    hashed = items.select("item_id", F.array_sort(F.array_distinct(_hashes("words"))).alias("hashes"))
    missing = F.size("hashes") - F.ceil(F.size("hashes") * threshold - 1e-9).cast("int")
    return hashed.filter(F.size("hashes") > 0).select(
        "item_id", F.floor(F.log2(F.size("hashes"))).cast("int").alias("size_class"),
        F.explode(F.slice("hashes", F.lit(1), missing + 1)).alias("h"))


def _classes_to_search(sketches: DataFrame, threshold: float) -> Column:
    """The size classes in which a hash ``h`` of a text of ``n`` shingles can find an item.

    There are at most 31 classes, as an array holds fewer than 2^31 shingles.
    """
    cuts = sketches.groupBy("size_class").agg(F.max("h").alias("cut")).orderBy("size_class").collect()
    found = [F.when((F.col("h") <= c.cut) & (F.col("n") >= threshold * 2**c.size_class - 1e-9), F.lit(c.size_class)) for c in cuts]
    return F.array_compact(F.array(*found).cast("array<int>"))


def text_hashes(texts: DataFrame) -> DataFrame:
    """``doc_id, sig, n, h``: every shingle hash of a text, with their number.

    The hashes are made where they are exploded. As a column of their own, Spark would also filter
    by their number below the split into words, and split the whole text again for every hash.
    """
    words = texts.select("doc_id", "sig", _words("text").alias("words"))
    return words.select("doc_id", "sig", (F.size("words") - SHINGLE + 1).alias("n"), F.explode(_hashes("words")).alias("h"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment`` of every item that leaks into a text."""
    items = benchmark.select("item_id", _words("text").alias("words")).distinct().checkpoint()
    sketches = item_sketches(items, threshold).checkpoint()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("sig"), F.col(text_col).alias("text"))
    near = text_hashes(texts)
    near = near.select("doc_id", "sig", "h", F.explode(_classes_to_search(sketches, threshold)).alias("size_class"))
    found = (near.join(broadcast_if_small(sketches), ["size_class", "h"])
             .groupBy("doc_id", "sig").agg(F.collect_set("item_id").alias("items"), F.max(F.lit(1)).alias("one"))
             .checkpoint())
    pairs = (texts.alias("t").join(broadcast_if_small(found).alias("f"),
                                   F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("t.sig") == F.col("f.sig")))
             .select("t.doc_id", _words("t.text").alias("words"), "items")
             .select("doc_id", _shingles("words").alias("have"), F.explode("items").alias("item_id")))
    wanted = items.select("item_id", _shingles("words").alias("want")).filter(F.size("want") > 0)
    both = pairs.join(wanted, "item_id").select(
        "doc_id", "item_id", F.size("want").alias("n_shingles"), F.size(F.array_intersect("want", "have")).alias("n_found"))
    return (both.withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .filter(F.col("containment") >= threshold - 1e-9))
