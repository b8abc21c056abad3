"""Leaked items against a comparison of every item with every text."""

import random
import re

from pyspark.sql import functions as F

from stashflow.llm.leaks import find_leaks, item_sketches, text_hashes


def grams(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_equal_all_pairs(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n))
    items = [prose(rng.randint(3, 60)) for _ in range(40)] + [None, "", "one two three four five"]
    texts = []
    for _ in range(120):
        words = rng.choice([t for t in items if t]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "zz"
        texts.append(f"{prose(200)} {' '.join(words).upper()}, {prose(300)}")
    texts += [None, "", "One, two; three four FIVE!", prose(5000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, texts[0], 5)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(d, i) for d, t in [*enumerate(texts), (None, texts[0])] for i, q in enumerate(items)
            if grams(q) and len(grams(q) & grams(t)) >= 0.8 * len(grams(q))}
    got = [(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 20
    assert find_leaks(docs, bench.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), bench).count() == 0


def test_each_size_class_has_its_own_cut(spark):
    """Items are found in texts hardly longer than themselves, and a class's cut does not depend on other classes."""
    words = [f"w{i}" for i in range(400)]
    items = {n: " ".join(words[n:n + n + 4]) for n in (1, 2, 3, 4, 7, 8, 15, 16, 31, 32, 100)}  # n shingles each
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = spark.createDataFrame([(n, t) for n, t in items.items()] + [(-1, "w1 w2 w3 w4"), (-2, items[100].rsplit(" ", 20)[0])],
                                 "doc_id long, text string")
    want = {(d.doc_id, i) for d in docs.collect() for i, q in items.items() if len(grams(q) & grams(d.text)) >= 0.8 * len(grams(q))}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == want and {(n, n) for n in items} | {(-2, 100)} <= want

    def cuts(kept):
        sketched = item_sketches(bench.filter(kept).select("item_id", F.split("text", " ").alias("words")))
        return {r.size_class: r.cut for r in sketched.groupBy("size_class").agg(F.max("h").alias("cut")).collect()}

    assert cuts("item_id >= 8").items() <= cuts("true").items()


def test_texts_are_split_once(spark):
    texts = spark.createDataFrame([(1, 2, "One two three four five six"), (2, 3, "too short"), (3, 4, None)], "doc_id long, sig long, text string")
    hashes = text_hashes(texts)
    assert [(r.doc_id, r.n) for r in hashes.collect()] == [(1, 2), (1, 2)]
    assert hashes._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
