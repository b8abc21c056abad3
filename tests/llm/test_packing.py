"""Pieces against whole-text encoding, and the packing's promises."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stashflow.llm.packing import pack, plan_fillings
from stashflow.llm.pieces import token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_whole_text(spark):
    rng = random.Random(2)
    parts = ["Hello", "don't", " ", "\n", "\t", "\x1c", "　", "é", "́", "ΑΣ", "<|endoftext|>", "<|end", "ß", "\0", "12", "!?", "x" * 90]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", "one two " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = defaultdict(list)
    for r in sorted(token_pieces(docs, PATH, limit=500).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 500 * r.piece and r.length == len(r.ids) // 4 <= 500
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    whole = Tokenizer.from_file(PATH)
    assert dict(got) == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_plan_uses_every_piece_once():
    rng = random.Random(4)
    for _ in range(60):
        counts = {rng.randint(1, 50): rng.randint(1, 9) for _ in range(rng.randint(1, 20))}
        used = defaultdict(int)
        plan = plan_fillings(counts, 50)
        for filling, times in plan:
            assert sum(filling) <= 50 and times > 0
            for length in filling:
                used[length] += times
        assert used == counts
    # 6 + 4 fill ten; greedy alone would put 6 and 3 together and leave a four over.
    assert sum(n for _, n in plan_fillings({7: 1, 2: 1, 3: 1}, 10)) == 2


def test_sequences_are_gapless(spark):
    rng = random.Random(6)
    rows = [(i % 400, rng.choice([1, 2, 3, 40, 64, 63, 30, 100]), "x") for i in range(900)]
    rows += [(1, None, "x"), (1, 0, "x"), (1, 101, "x")]
    df = spark.createDataFrame(rows, "doc_id int, length int, part string")
    got = pack(df, capacity=100).collect()
    assert sorted((r.doc_id, r.length or 0, r.part) for r in got) == sorted((a, b or 0, c) for a, b, c in rows)
    bins = defaultdict(list)
    for r in got:
        if r.length and r.length <= 100:
            bins[r.sequence_id].append((r.offset, r.length))
        else:
            assert r.sequence_id is None
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= 100
    sizes = [n for b in bins.values() for _, n in b]
    least = sum(n > 50 for n in sizes) + sum(n == 40 for n in sizes) / 2  # no other pieces can share with these
    assert least <= len(bins) <= 1.03 * least
    assert pack(df.limit(0)).count() == 0
