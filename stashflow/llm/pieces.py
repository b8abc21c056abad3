"""Token ids of whole texts, cut into pieces no longer than a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Words whose ids a worker keeps at hand, from task to task. There are two tables of half that size: when the
#: new one is full it replaces the old one, so words that keep coming up stay and others go.
CACHE_WORDS = 400_000
#: Longer stretches without a space are encoded anew each time.
CACHE_LENGTH = 64
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 200
ID_BYTES = 4
#: A character that ordinary words lack; the tokenizer must give it one id.
MARK = "\0"


@lru_cache(maxsize=1)
def _encoder(definition: str, quoted: bool, cache_words: int):
    # One core per task: the library must not start threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer, cache, old = Tokenizer.from_str(definition), {}, {}
    tokenizer.encode_special_tokens = quoted

    mark_id, = tokenizer.encode(MARK, add_special_tokens=False).ids

    def new_words(words: list[str]) -> None:
        """Encodes many words as one text, with a mark between them to tell their ids apart."""
        plain = [w for w in words if MARK not in w]
        parts = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        for part, found in zip(parts, tokenizer.encode_batch_fast([f" {MARK} ".join(p) for p in parts],
                                                                  add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == mark_id), len(ids)) * ID_BYTES
            data, starts = ids.tobytes(), [0, *(ends[:-1] + ID_BYTES).tolist()]
            cache.update((w, data[i:k]) for w, i, k in zip(part, starts, ends.tolist()))
        for word in set(words).difference(plain):
            cache[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text.

        The tokenizer drops white space and never looks across it, so a text's
        ids are those of its words, and most words have been seen before.
        """
        nonlocal cache, old
        if len(cache) > cache_words // 2:
            cache, old = {}, cache
        split = [t.replace("\n", " ").split(" ") for t in texts]
        missing = {w for words in split for w in words if w not in cache}
        known = missing & old.keys()
        cache.update((w, old[w]) for w in known)
        missing = list(missing - known)
        new_words(missing)
        out = [b"".join([cache[w] for w in words]) for words in split]
        for w in missing:
            if len(w) > CACHE_LENGTH:
                del cache[w]
        return out

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", quoted: bool = False, cache_words: int = CACHE_WORDS) -> DataFrame:
    """Pieces of every text: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a definition whose pre-tokenizer splits at white
    space; it is read here and sent to the tasks. ``end_id`` ends every text. Only texts
    of over ``limit`` ids are cut. With ``quoted``, a special token written out in a text is plain text.
    A worker needs about 200 bytes for each of ``cache_words``. A null text is empty: one piece holding ``end_id``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition, quoted, cache_words)
        for batch in batches:
            rows = iter(zip(batch.column(0).to_pylist(), batch.column(1)))
            while part := list(islice(rows, TEXTS_AT_ONCE)):
                out = []
                for (doc, _), ids in zip(part, encode([t.as_py() for _, t in part])):
                    ids += end
                    step = limit * ID_BYTES
                    out += [(doc, k, at // ID_BYTES, len(p := ids[at:at + step]) // ID_BYTES, p)
                            for k, at in enumerate(range(0, len(ids), step))]
                kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")
