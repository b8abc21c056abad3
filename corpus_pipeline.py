"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``. ``run`` writes each stage's result as
Parquet below the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stashflow.llm.jobs import read, tokenizer_path
from stashflow.llm.language import UNKNOWN, predict_language, train_languages
from stashflow.llm.leaks import find_leaks
from stashflow.llm.packing import pack
from stashflow.llm.passages import remove_passages
from stashflow.llm.pieces import token_pieces
from stashflow.llm.simhash import simhash_groups
from stashflow.llm.sized import broadcast_if_small, limit_batches
from stashflow.session import work_dir


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops null texts and texts without a letter, and names a missing language if any could be learned."""
    limit_batches(spark)
    found = predict_language(F.col("text"), train_languages(docs))["lang_pred"]
    known = docs.filter(F.rlike("text", F.lit(r"\p{L}"))).select(F.struct("*").alias("doc"), found.alias("found"))
    lang = F.coalesce("doc.lang", F.nullif("found", F.lit(UNKNOWN)))
    return known.select(*[lang.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one of smallest id, or any if none has an id."""
    limit_batches(spark)
    # Ids may repeat or be null. The keys are written out, so that every later read finds the same ones.
    keyed = f"{work_dir(spark, 'keyed')}/rows"
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key")).write.parquet(keyed)
    rows = spark.read.parquet(keyed)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "key")
    groups = simhash_groups(rows.select(order.alias("place"), "doc.text"), "place")
    others = groups.filter("doc_id.key <> component_id.key").select("doc_id.key").checkpoint()
    return rows.join(broadcast_if_small(others), "key", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages of over 50 words that occur more than once; a document may end up empty, but stays."""
    limit_batches(spark)
    kept = remove_passages(docs, words=51)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    # Whether a row leaks depends on its text alone, so the text's digest is the key; ids may repeat or be null.
    rows = docs.select(F.struct("*").alias("doc"), F.sha2("text", 256).alias("key"))
    leaked = find_leaks(rows.select("key", "doc.text"), read(spark, data_dir, "benchmark"), id_col="key").select(F.col("doc_id").alias("key"))
    return rows.join(broadcast_if_small(leaked.distinct().checkpoint()), "key", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    limit_batches(spark)
    return pack(token_pieces(docs, tokenizer_path()).drop("ids"))


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences."""
    root = work_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
