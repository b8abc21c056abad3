"""Stages of the corpus pipeline on rows with repeated and missing ids."""

import random

import corpus_pipeline as pipeline
from stashflow.llm.sized import broadcast_if_small

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays_whole(spark):
    a, b, c, d = map(prose, range(4))
    docs = table(spark, [(1, a), (1, a), (None, a), (2, a), (2, b), (None, c), (None, c), (3, d)])
    one = pipeline.keep_one_near_duplicate(spark, docs, "")
    want = sorted([(1, a), (2, b), (None, c), (3, d)], key=str)
    assert kept(one) == want
    assert kept(pipeline.cut_repeated_passages(spark, one, "")) == want


def test_only_rows_with_a_benchmark_item_go(spark, scratch_dir):
    item = prose(9, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [(1, prose(1) + " " + item), (1, prose(2)), (None, item + " " + prose(3)), (None, prose(4))])
    assert kept(pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)) == sorted([(1, prose(2)), (None, prose(4))], key=str)


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "Plain words."), (2, "été"), (3, "12 + 3"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "made up", 0) for i, t in rows], SCHEMA)
    got = pipeline.keep_known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(1, "Plain words.", None), (2, "été", None)]


def test_shared_passages_of_over_fifty_words_go(spark):
    short = " ".join(random.Random(5).choices("abcdefghij", k=51))  # 101 bytes
    fifty = " ".join(prose(6).split()[:50])
    signs = "".join(chr(0x4E00 + i * 37) for i in range(60))
    rows = [(1, f"{prose(1)} {short} end"), (2, f"{short}\n{prose(2)}"), (None, f"{prose(3)} {fifty} {signs}"),
            (3, f"{fifty} {prose(4)} {signs} end"), (4, "")]
    want = [(1, f"{prose(1)} end"), (2, prose(2)), (None, f"{prose(3)} {fifty} "), (3, f"{fifty} {prose(4)} end"), (4, "")]
    assert kept(pipeline.cut_repeated_passages(spark, table(spark, rows), "")) == sorted(want, key=str)


def test_only_few_rows_are_broadcast(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "key long")
    for most, how in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        left = rows.join(broadcast_if_small(rows.filter("key > 0").checkpoint(), most), "key", "left_anti")
        assert how in left._jdf.queryExecution().sparkPlan().toString() and left.count() == 0
