"""Language and toxicity on small invented tables: plain results, repeated ids and empty input."""

import random

from pyspark.sql import functions as F

from stashflow.llm.language import predict_language, train_languages
from stashflow.llm.toxicity import toxicity_score, train_toxicity

WORDS = {"en": "the and that with from this which there would about".split(), "de": "der und nicht auch eine werden über sich noch durch".split(),
         "fr": "les des dans une pour que sont avec cette être".split()}


def _text(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_languages_of_unseen_texts_and_repeated_ids(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 30)]
    ddl = "doc_id long, text string, lang string"
    repeated = spark.createDataFrame([(7, _text(rng, "en"), "en")] * 3000, ddl)
    assert train_languages(repeated).families
    model = train_languages(spark.createDataFrame(rows, ddl).union(repeated))
    new = spark.createDataFrame([(lang, _text(rng, lang)) for lang in list(WORDS) * 10] + [("und", None), ("und", ""), ("und", "12 + 3")], "want string, text string")
    got = new.select("want", predict_language(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang_pred == r.want and 0 <= r.p.score <= 1 for r in got)


def test_toxic_words_are_learned_and_repeated_ids_count_once(spark):
    """The bad words are made up."""
    rng, bad = random.Random(2), ["grobnak", "snarvel", "druzzig"]
    texts = {i: _text(rng, "en") + (" " + " ".join(rng.choices(bad, k=8)) if i % 5 == 0 else "") for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()) + [(1, texts[1])] * 3000 + [(None, "x"), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    weights = train_toxicity(docs.filter("doc_id < 400"), labels)
    score = {r.doc_id: r.s for r in docs.filter("doc_id >= 400").select("doc_id", toxicity_score(F.col("text"), weights).alias("s")).collect()}
    assert min(score[i] for i in range(400, 600, 5)) > max(score[i] for i in score if i % 5 or i >= 900)
