"""Repeated passages against a brute force over all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from stashflow.llm.repeats import remove_repeats
from stashflow.llm.rlindex import match_lengths


def brute(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


def corpus(rng):
    """Invented texts with shared passages, copies, periodic text and odd rows."""
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(3)]
    texts = [prose(30) + " " + rng.choice(shared)[rng.randint(0, 40):] + " " + prose(40) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1][:-5] + "x", None, "", "short", "ab" * 400, "é" * 300, shared[0] * 2]
    return texts


@pytest.mark.parametrize("limit", [4000, 1])
def test_kept_bytes_equal_brute_force(spark, limit):
    texts = corpus(random.Random(limit))
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int")
    got = remove_repeats(docs, window=160, group_limit=limit, index_bytes=3000).collect()
    want = brute(texts, 160)
    assert len(got) == len(texts)
    for r in got:
        i = r.doc_id or 0
        assert bytes(r.repeats.kept) == want[i], i
        assert sum(s.high - s.low for s in r.repeats.removed) == len((texts[i] or "").encode()) - len(want[i])
        assert all(a.high < b.low for a, b in zip(r.repeats.removed, r.repeats.removed[1:]))
        assert r.spans == "x"


def test_a_row_given_twice_and_an_empty_table(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text[::-1])], "doc_id long, text string")
    kept = sorted(len(r.repeats.kept) for r in remove_repeats(docs, window=200).collect())
    assert kept == [0, 0, 500]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_match_lengths_equal_brute_force():
    rng = random.Random(5)
    for _ in range(150):
        block = bytes(rng.choice(b"ab\0\xff") for _ in range(rng.randint(0, 40)))
        block += block[: len(block) // 2]
        n = len(block)
        want = [max((next((k for k in range(n) if max(i, j) + k >= n or block[i + k] != block[j + k]), n)
                     for j in range(n) if j != i), default=0) for i in range(n)]
        assert match_lengths(np.frombuffer(block, np.uint8)).tolist() == want
