"""Removal of long passages that occur more than once in a corpus.

Texts are UTF-8 bytes. Every byte covered by a ``window``-byte string that also
starts anywhere else (in the same text or another) is removed; strings are
judged on the input, not on what is left, so all occurrences go.

How it scales: each text is cut into runs of windows keyed by content
(``anchors``), so equal windows share a key. A run whose bytes occur twice as a
whole is settled by its hash. Only runs that share a key but not their bytes are
compared: one copy of each goes to a run-length index (``rlindex``), which
streams the match lengths. A key with more than ``group_limit`` different runs
(a passage quoted in very many contexts) is compared window by window in a
distributed count instead, so that no task holds it whole.

Defined results: a null text counts as empty; texts shorter than the window
lose nothing; a row given twice loses every window it has, as each occurs again
in its copy. Rows are told apart by id and text, so ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, functions as F, types as T

from stashflow.llm.anchors import window_runs
from stashflow.llm.rlindex import match_lengths
from stashflow.llm.sized import split_by_members

WINDOW = 400
GROUP_LIMIT = 4000
#: Bytes of snippets indexed together; a key's snippets always share an index.
INDEX_BYTES = 1 << 20


#: Turns a text's UTF-8 bytes into those to search.
Encoder = Callable[[bytes], bytes]


def _runs(window: int, encode: Encoder):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut_runs = [window_runs(encode(t), window) for t in batch.column("_text").to_pylist()]
            ends = np.cumsum([0] + [len(r[0]) for r in cut_runs])
            parts = [np.concatenate(c) if cut_runs else np.empty(0, np.int64) for c in zip(*cut_runs)]
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(p.astype(t)))
                     for p, t in zip(parts, (np.int32, np.int32, np.int64, np.int64, np.bool_))]
            if cut_runs:
                yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_sig"), *lists],
                                                 names=["_id", "_sig", "start", "size", "key", "content", "periodic"])
    return cut


def _snippets(window: int, encode: Encoder):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, contents, parts = [], [], []
            for packed, wanted in zip(batch.column("packed").to_pylist(), batch.column("wanted").to_pylist()):
                text = encode(zstandard.decompress(packed))
                for w in wanted:
                    keys.append(w["key"])
                    contents.append(w["content"])
                    parts.append(text[w["start"]:w["start"] + w["size"] + window - 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(contents, pa.int64()), pa.array(parts, pa.binary())],
                names=["key", "content", "part"])
    return cut


def _index(window: int, index_bytes: int):
    """Matches of snippets sorted by key: (key, content, first and end window start) of each stretch."""
    names = ["key", "content", "low", "high"]

    def stretches(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        lengths = np.array([len(r[2]) for r in rows])
        # 0xff never occurs in UTF-8, so a window inside a snippet only matches inside snippets.
        found = match_lengths(np.frombuffer(b"\xff".join(r[2] for r in rows), np.uint8)) >= window
        first = np.cumsum(lengths + 1) - lengths - 1
        inside = np.zeros(len(found) + 1, np.int8)
        inside[first] = 1
        inside[first + lengths - window + 1] -= 1
        found &= np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        edge = np.diff(found.astype(np.int8), prepend=0, append=0)
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(first, low, side="right") - 1
        keys = np.array([r[0] for r in rows], np.int64)[row]
        contents = np.array([r[1] for r in rows], np.int64)[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(contents), pa.array((low - first[row]).astype(np.int32)),
             pa.array((high - first[row]).astype(np.int32))], names=names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "part"))):
                if row[0] != last and size >= index_bytes:
                    yield stretches(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) + 1
                last = row[0]
        if held:
            yield stretches(held)
    return scan


def _window_hashes(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, part in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "part"))):
                view, n = memoryview(part), len(part) - window + 1
                digests = [xxhash.xxh3_128_digest(view[i:i + window]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n, pa.int64()), pa.array([content] * n, pa.int64()),
                     pa.array(range(n), pa.int32()), pa.array(digests, pa.binary())],
                    names=["key", "content", "low", "digest"])
    return cut


def _merged(spans: list[dict] | None) -> list[list[int]]:
    out: list[list[int]] = []
    for s in sorted((s["low"], s["high"]) for s in spans or ()):
        if out and s[0] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s[1])
        else:
            out.append(list(s))
    return out


@F.arrow_udf(T.BinaryType())
def _packed(text: pa.Array) -> pa.Array:
    """Texts as they travel: shuffling them is most of what this operator writes."""
    pack = zstandard.ZstdCompressor(level=3)
    return pa.array([pack.compress(t.as_py()) for t in text], pa.binary())


_SPANS = T.ArrayType(T.StructType([T.StructField("low", T.IntegerType()), T.StructField("high", T.IntegerType())]))


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("removed", _SPANS)]))
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed = [], []
    for t, s in zip(text.to_pylist(), spans.to_pylist()):
        merged = _merged(s)
        at, parts = 0, []
        for low, high in merged:
            parts.append(t[at:low])
            at = high
        kept.append(b"".join([*parts, t[at:]]))
        removed.append([{"low": a, "high": b} for a, b in merged])
    span = pa.struct([("low", pa.int32()), ("high", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
                                      names=["kept", "removed"])


@F.arrow_udf(T.StringType())
def _decoded(kept: pa.Array) -> pa.Array:
    return pa.array([k.as_py().decode(errors="ignore") for k in kept], pa.string())


def remaining_text(text: Column, repeats: Column) -> Column:
    """The text that is left; characters that a cut went through are gone. Untouched texts stay as they are."""
    return F.when(F.size(repeats["removed"]) == 0, text).otherwise(_decoded(repeats["kept"]))


def _identity(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_sig")]


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}._id").eqNullSafe(F.col(f"{b}._id")) & (F.col(f"{a}._sig") == F.col(f"{b}._sig"))


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, a row of ``docs``, and its ``spans``, null if it has none. Texts without spans are not shuffled."""
    spans = spans.checkpoint()
    some, others = split_by_members(docs.select(F.struct("*").alias("doc"), *_identity(id_col, text_col)), spans, "_id", "_sig")
    found = some.alias("l").join(spans.alias("r"), _same("l", "r"), "left").select("doc", "spans")
    return found.union(others.select("doc", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")))


def _bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def repeated_spans(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   group_limit: int = GROUP_LIMIT, index_bytes: int = INDEX_BYTES, encode: Encoder = bytes) -> DataFrame:
    """Spans of bytes that repeat: ``_id``, ``_sig`` (hash of the text) and ``spans`` (low, high).

    ``encode`` may give other bytes to search than those of the text; it runs inside the tasks, so texts travel as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(*_identity(id_col, text_col), _bytes(text_col).alias("_text"))
    by_text = texts.filter(F.length("_text") >= (window if encode is bytes else 1)).mapInArrow(
        _runs(window, encode), f"_id {id_type}, _sig long, start array<int>, size array<int>, key array<long>, "
                       "content array<long>, periodic array<boolean>").checkpoint()
    runs = by_text.select("_id", "_sig", F.inline(F.arrays_zip("start", "size", "key", "content", "periodic")))
    shared = (runs.groupBy("key")
              .agg(F.count("*").alias("n"), ((F.min("content") != F.max("content")) | F.max("periodic")).alias("mixed"))
              .filter("n > 1 or mixed").select("key", "mixed"))
    runs = runs.drop("periodic").join(shared, "key").checkpoint()
    groups = runs.groupBy("key", "content").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"),
        F.min(F.struct("_id", "_sig", "start", "size")).alias("one")).checkpoint()
    mixed = groups.filter("mixed")
    crowded = mixed.groupBy("key").count().filter(F.col("count") > group_limit).select("key")

    wanted = (mixed.groupBy("one._id", "one._sig")
              .agg(F.collect_list(F.struct("one.start", "one.size", "key", "content")).alias("wanted"))).checkpoint()
    # Only texts with a wanted run travel, compressed.
    source = docs.select(*_identity(id_col, text_col), F.col(text_col).alias("_source"))
    held, _ = split_by_members(source, wanted, "_id", "_sig")
    held = held.select("_id", "_sig", _bytes("_source").alias("_text"))
    packed = held.select("_id", "_sig", _packed("_text").alias("packed"))
    parts = (packed.alias("t").join(wanted.alias("w"), _same("t", "w")).select("packed", "wanted")
             .mapInArrow(_snippets(window, encode), "key long, content long, part binary"))
    if crowded.isEmpty():
        dense = None
    else:
        parts = parts.checkpoint()
        rows = parts.join(crowded, "key", "left_semi").mapInArrow(
            _window_hashes(window), "key long, content long, low int, digest binary")
        again = rows.groupBy("digest").count().filter("count > 1").select("digest")
        dense = rows.join(again, "digest", "left_semi").select("key", "content", "low", (F.col("low") + 1).alias("high"))
        parts = parts.join(crowded, "key", "left_anti")
    found = (parts.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_index(window, index_bytes), "key long, content long, low int, high int"))
    found = found if dense is None else found.unionByName(dense)
    whole = groups.filter("n > 1").select("key", "content", F.lit(0).alias("low"), F.col("one.size").alias("high"))
    return (runs.join(found.unionByName(whole), ["key", "content"])
            .groupBy("_id", "_sig")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"),
                                         (F.col("start") + F.col("high") + window - 1).alias("high"))).alias("spans")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   **limits: int) -> DataFrame:
    """The rows and columns of ``docs`` plus ``repeats``: kept bytes and removed spans of each text."""
    joined = with_spans(docs, repeated_spans(docs, window, id_col, text_col, **limits), id_col, text_col)
    text = F.coalesce(F.col("doc").getField(text_col).cast("binary"), F.lit(b""))
    out = joined.select("doc", _cut(text, "spans").alias("repeats"))
    return out.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns], "repeats")
