"""The operators applied to the tables of a corpus folder, with production settings.

Each job takes (spark, data_dir) and reads ``documents``, ``labels``,
``benchmark`` or ``embeddings`` there as Parquet.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stashflow.llm.centroids import cluster_vectors
from stashflow.llm.chat import format_conversations, read_turns, unescape
from stashflow.llm.language import predict_language, train_languages
from stashflow.llm.leaks import find_leaks
from stashflow.llm.licences import known_licences, scan_licences
from stashflow.llm.neighbours import nearest
from stashflow.llm.packing import pack
from stashflow.llm.pieces import token_pieces
from stashflow.llm.quality import quality_score, train_quality
from stashflow.llm.repeats import remaining_text, remove_repeats
from stashflow.llm.simhash import simhash_groups
from stashflow.llm.sized import limit_batches
from stashflow.llm.toxicity import toxicity_score, train_toxicity
from stashflow.session import checkpoint_root

#: Texts scoring at least this much are called toxic.
TOXIC_FROM = 0.7
#: Texts scoring at least this much are good enough to keep.
GOOD_FROM = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's definition in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by id, is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = train_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings: sizes, a digest and the text."""
    found = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("repeats.kept")).alias("n_removed"),
                        F.size("repeats.removed").cast("long").alias("n_spans"),
                        F.sha2("repeats.kept", 256).alias("kept_sha256"), remaining_text(F.col("text"), F.col("repeats")).alias("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of them, by id, is held out of the training."""
    docs, held_out = read(spark, data_dir, "documents"), _fold(3) == 1
    weights = train_toxicity(docs.filter(~held_out), read(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them, by id, is held out of the training."""
    docs, held_out, about = read(spark, data_dir, "documents"), _fold(5) == 0, ("n_chars",)
    machine = train_quality(docs.filter(~held_out), read(spark, data_dir, "labels").filter(~held_out), about)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), machine, about).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash_groups(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    pieces = token_pieces(read(spark, data_dir, "documents"), tokenizer_path(), cache_words=1_200_000)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that a document is as a whole, and those that its lines name."""
    return scan_licences(read(spark, data_dir, "documents"), known_licences(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector after three rounds with 16 centroids."""
    return cluster_vectors(read(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id").drop("centroid")


_DIGESTS = T.StructType([T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
                         T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType())])


@F.arrow_udf(_DIGESTS)
def _read_back(formatted: pa.Array, loss: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(formatted, loss):
        turns, data = read_turns(text.as_py()), text.as_py().encode()
        learned = "".join(unescape(data[s["low"]:s["high"]].decode()) for s in spans.as_py())
        rows.append({"n_turns": len(turns), "loss_chars": len(learned),
                     "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                     "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                     ("loss_sha256", pa.string())]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted text and its loss mask."""
    found = format_conversations(turns).select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                                               _read_back("formatted", "loss").alias("d"))
    return found.select("conv_id", "d.*", "formatted_chars")
