"""Fingerprints bit by bit, and groups against all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stashflow.llm.components import connected_components
from stashflow.llm.simhash import fingerprint_of, near_prints, simhash_groups


def slow_print(text):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_bit_by_bit():
    for text in ["", " \t\n", "One", "a b c d", "A b C d e", "é \x1c x\x0by z w " * 3, "the same " * 50]:
        assert fingerprint_of(text.encode()) % (1 << 64) == slow_print(text)


def groups_by_all_pairs(prints, distance=4):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & ((1 << 64) - 1)).bit_count() <= distance:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("crowd", [2000, 3])
def test_groups_equal_all_pairs(spark, crowd):
    rng = random.Random(crowd)
    prints = []
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(12):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.append(seed)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = near_prints(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, crowd)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = groups_by_all_pairs(prints)
    assert [roots.get(p, p) for p in prints] == [prints[w] for w in want]


def test_groups_of_odd_rows(spark):
    rng = np.random.default_rng(1)
    prose = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eps"], 200)) for _ in range(4)]
    rows = [(9, prose[0]), (3, prose[0]), (3, prose[0]), (None, prose[0]), (5, None), (4, " "), (7, prose[1]), (None, prose[2])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str)
    assert got == sorted([(9, 3), (3, 3), (3, 3), (None, 3), (5, 4), (4, 4), (7, 7), (None, None)], key=str)
    assert simhash_groups(docs.filter(F.lit(False))).count() == 0


@pytest.mark.parametrize("crowd", [2000, 1])
def test_keys_do_not_pass_through_the_driver(spark, crowd):
    prints = spark.createDataFrame([(0,), (1,), (1 << 40,)], "fp long")
    plan = near_prints(prints, 4, crowd)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
