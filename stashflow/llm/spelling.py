"""Spelling variants: words that differ by one edit, grouped under their most common form.

Two words one edit apart agree before and after the edit. So every word is filed by what
is left of it without ``GAP`` neighbouring code points, once for each place of the gap and
for itself as the longer and as the shorter word of a pair. Words filed together differ in two
code points at most, which bounds such a group by the alphabet, however many
words there are. Groups become padded matrices of code points, which are compared block by
block: the common beginning and the common end of a pair together reach the longer length
minus one exactly when one edit separates them.

A pair is found once, in the group whose gap holds the first difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

GAP = 2
BLOCK = 128
#: Pairs compared at once.
TILE = 1 << 19


def _padded(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, filled up with zeros on the right."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def one_edit_pairs(words: list[str], start: np.ndarray, size: np.ndarray, longer: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of the words one edit apart inside each group.

    Group g is ``words[start[g]:start[g] + size[g]]``; the longer word of a pair has
    ``longer[g]`` code points and the pair first differs at ``gap[g]`` or within ``GAP`` after it.
    """
    width = max(map(len, words), default=0) + 1
    front, back = _padded(words, width), _padded([w[::-1] for w in words], width)
    length = np.fromiter(map(len, words), np.int64, len(words))
    found = [(np.zeros(0, np.int64),) * 2]
    for n in np.unique(size):
        groups = np.flatnonzero(size == n)
        blocks = [np.arange(at, min(at + BLOCK, n)) for at in range(0, n, BLOCK)]
        step = max(1, TILE // min(n, BLOCK) ** 2)
        for at in range(0, len(groups), step):
            g = groups[at:at + step]
            for i, left in enumerate(blocks):
                for right in blocks[i:]:
                    a, b = (start[g][:, None] + left)[:, :, None], (start[g][:, None] + right)[:, None, :]
                    prefix = (front[a] != front[b]).argmax(-1)
                    suffix = (back[a] != back[b]).argmax(-1)
                    top = longer[g][:, None, None]
                    edit = np.minimum(prefix, top - 1) - gap[g][:, None, None]
                    hit = ((prefix + suffix >= top - 1) & (a < b) & (np.maximum(length[a], length[b]) == top)
                           & (edit >= 0) & (edit < GAP))
                    a, b = np.broadcast_arrays(a, b)
                    found.append((a[hit], b[hit]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group = batch.column("words")
        if not len(group):
            continue
        words, n = group.flatten().field("word").to_pylist(), group.flatten().field("n").to_numpy()
        size = group.value_lengths().to_numpy().astype(np.int64)
        a, b = one_edit_pairs(words, np.cumsum(size) - size, size, *(batch.column(c).to_numpy().astype(np.int64) for c in ("longer", "gap")))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        text = pa.array(words, pa.string())
        yield pa.RecordBatch.from_arrays([text.take(pa.array(a)), text.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of every pair of ``words`` (word, n; each word once) one edit apart."""
    size = F.char_length("word")
    filed = (words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
             .select("word", "n", "longer", F.explode(F.sequence(F.lit(0), F.col("longer") - 1, F.lit(GAP))).alias("gap")))
    after = F.greatest(F.col("longer") - F.col("gap") - GAP, F.lit(0))
    rest = F.concat(F.substring("word", F.lit(1), F.col("gap")), F.right("word", after))
    groups = (filed.groupBy("longer", "gap", rest.alias("rest")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
              .filter(F.size("words") > 1))
    return groups.select("longer", "gap", "words").mapInArrow(_links, "word string, near string, near_n long")


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that each word of ``forms`` (word, form) leads to, by doubling the steps."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(onward, "root", "left")
        if not longer.filter("next is not null").limit(1).count():
            return steps
        steps = longer.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (word, n; each word once, n > 0).

    ``form`` is the most common word one edit away (ties: the smallest), if it is at least ``times`` as
    common; ``root`` is where following the forms ends, the word itself if it has none.
    A form is more common than its word, so forms lead to an end.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("b")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("b.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("b.form")).alias("form"), F.when(common, -F.col("b.less")).alias("form_n")).checkpoint()
    roots = _follow(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_of(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id, word``: a row for each run of Latin letters in a text with at least ``shortest`` of them, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", capitals, capitals.lower()).alias("word"))


def frequent_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: the words with at least ``shortest`` code points and ``least`` rows."""
    return (words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least))
