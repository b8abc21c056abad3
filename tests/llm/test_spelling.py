"""Spelling variants against all pairs."""

import numpy as np

from stashflow.llm.spelling import frequent_words, group_variants, one_edit_pairs, words_of


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abé"), rng.integers(7, 10))): int(10 ** rng.uniform(0.3, 4)) for _ in range(900)}
    got = group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    form, near = {}, {w: [v for v in words if _one_edit(w, v)] for w in words}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    assert len(got) == len(words) and any(form.values())
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form[r.word], root, words[r.word], len(near[r.word]), words.get(form[r.word])), r.word


def test_blocks_of_a_large_group():
    words = [f"{i:04d}" for i in range(700)]
    got = set(zip(*one_edit_pairs(words, *(np.array([x]) for x in (0, 700, 4, 2)))))
    assert got == {(a, b) for a in range(700) for b in range(a + 1, 700) if words[a][:2] == words[b][:2] and _one_edit(words[a], words[b])}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÄPFELchen x1234567 abcdefG, ABCDEFG"), (1, None), (None, "abcdefg kurz"), (2, "")],
                                 "doc_id long, text string")
    got = {(r.word, r.n) for r in frequent_words(words_of(docs), least=1).collect()}
    assert got == {("straßen", 1), ("Äpfelchen", 1), ("abcdefg", 3)}
    assert group_variants(frequent_words(words_of(docs.limit(0)))).count() == 0
