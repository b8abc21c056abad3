"""Removal of passages of many words that occur more than once in a corpus.

Every word is replaced by a code of ``CODE_BYTES`` bytes, so passages of a given
number of words all have the same length and are found as repeated byte strings
(``repeats``), however long their words are. White space between words does not
count. In scripts written without spaces every character is a word.

Defined results: all occurrences of a passage go, with the white space behind
them. Null texts stay null.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from stashflow.llm.repeats import repeated_spans, with_spans

CODE_BYTES = 8
#: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = r"฀-໿က-႟ក-៿⺀-⿿、-鿿豈-﫿"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def word_codes(text: bytes) -> bytes:
    """The codes of the words of a text in UTF-8; no byte is 0xff, which separates texts in the index."""
    hashes = [xxhash.xxh3_64_intdigest(w) for w in _WORD.findall(text.decode())]
    return (np.array(hashes, "<u8") & np.uint64(0x7F7F7F7F7F7F7F7F)).tobytes()


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of each span (first, end); spans may overlap."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    parts, at = [], 0
    for low, high in sorted(spans):
        parts.append(text[at:max(at, starts[low])])
        at = max(at, starts[high])
    return "".join([*parts, text[at:]])


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([t.as_py() if not s.is_valid else
                     without_words(t.as_py(), [(x["low"] // CODE_BYTES, x["high"] // CODE_BYTES) for x in s.as_py()])
                     for t, s in zip(texts, spans)], pa.string())


def remove_passages(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``docs`` without the passages of at least ``words`` words that occur more than once."""
    spans = repeated_spans(docs, words * CODE_BYTES, id_col, text_col, encode=word_codes, **limits)
    joined = with_spans(docs, spans, id_col, text_col)
    left = F.when(F.col("spans").isNull(), F.col("doc").getField(text_col)).otherwise(_cut(F.col("doc").getField(text_col), F.col("spans")))
    out = joined.select("doc", left.alias("left"))
    return out.select(*[F.col("left" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns])
