"""Document lengths in flat token files that have no index.

A file is a plain stream of token ids in which a separator ends every document.
Blocks are searched for separators independently, in NumPy. A document may span
any number of blocks: a running sum over one short row per block gives each
block's place in its file, and a running maximum the last separator before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

BLOCK_BYTES = 4 << 20
#: Bytes that a task reads, block by block, unless that takes more than ``MOST_TASKS``.
TASK_BYTES = 8 * BLOCK_BYTES
MOST_TASKS = 10_000


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


def _read_ranges(block_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, size in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "size"))):
                files, at = file_system(path)
                with files.open_input_file(at) as file:
                    ids = file.read_at(size, block * block_bytes)
                if len(ids) != size:
                    raise OSError(f"{path} changed while it was read")
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block], pa.int64()), pa.array([ids], pa.binary())],
                                                 names=["file", "block", "ids"])
    return read


def token_file_blocks(spark: SparkSession, path: str | list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block, ids`` of raw token files; ``block_bytes`` must be a multiple of the id width.

    Every block is a byte range read by itself, so a file of any size is spread over tasks.
    """
    # Only names and sizes are asked for, so Spark opens no file here.
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    last = F.greatest(F.ceil(F.col("length") / block_bytes) - 1, F.lit(0)).cast("long")
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    blocks = blocks.select("file", "block", F.least(F.lit(block_bytes), F.col("length") - F.col("block") * block_bytes).alias("size"))
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, min(-(-total // TASK_BYTES), MOST_TASKS))
    return blocks.repartition(tasks).mapInArrow(_read_ranges(block_bytes), "file string, block long, ids binary")


def document_lengths(blocks: DataFrame, end_id: int, id_type: str = "<u4") -> DataFrame:
    """``file, document, start, n_tokens, closed`` of every document, separators not counted.

    ``blocks`` holds ``file, block, ids``; blocks of a file follow each other by
    number, and none splits an id. Null or empty blocks hold nothing. Ids after
    the last separator of a file are a document that is not ``closed``.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b.as_py() or b"", id_type) for b in batch.column("ids")]
            ends = [np.flatnonzero(i == end_id) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], names=["file", "block", "n", "ends"])

    found = blocks.select("file", F.col("block").cast("long").alias("block"), "ids").mapInArrow(
        scan, "file string, block long, n long, ends array<long>").checkpoint()
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per block: place of the block, documents ended before it, and where the open one starts.
    rows = found.select("file", "block", "n", F.size("ends").alias("ended"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    rows = rows.withColumn("at", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    rows = rows.select("file", "block", "at", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before"),
                       F.coalesce(F.max(F.col("at") + F.col("last") + 1).over(earlier), F.lit(0)).alias("open"))
    same = found.alias("f").join(rows.alias("r"), F.col("f.file").eqNullSafe(F.col("r.file")) & (F.col("f.block") == F.col("r.block")))
    closed = same.select("f.file", "before", "at", "open", "ends", F.posexplode("ends").alias("k", "end")).select(
        "file", (F.col("before") + F.col("k")).alias("document"),
        F.when(F.col("k") == 0, F.col("open")).otherwise(F.col("at") + F.get("ends", F.col("k") - 1) + 1).alias("start"),
        (F.col("at") + F.col("end")).alias("end"), F.lit(True).alias("closed"))
    whole = same.groupBy("f.file").agg(
        F.sum(F.size("ends")).alias("document"),
        F.coalesce(F.max(F.col("at") + F.try_element_at("ends", F.lit(-1)) + 1), F.lit(0)).alias("start"), F.sum("n").alias("end"))
    rest = whole.filter("end > start").withColumn("closed", F.lit(False))
    return closed.unionByName(rest).select("file", F.col("document").cast("long").alias("document"), "start",
                                           (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
