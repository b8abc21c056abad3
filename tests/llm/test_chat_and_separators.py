"""Formatted conversations read back, and separator scans against a plain walk."""

import random

import numpy as np
from pyspark.sql import functions as F

from stashflow.llm.chat import format_conversations, read_turns, unescape
from stashflow.llm.separators import document_lengths, token_file_blocks


def test_conversations_read_back(spark):
    # The turns are made up for the test; they imitate control strings on purpose.
    rng = random.Random(1)
    bits = ["<turn>", "</turn>", "\\", "\n", "<", "</turn>\n", "é", "😀", "user", " ", "ok", "</turn", "\\<turn>"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a\nb\\", None]),
             rng.choice([None, "", "".join(rng.choices(bits, k=rng.randint(1, 12)))]), 1)
            for c in [*range(60), None] for t in range(rng.randint(1, 6))]
    rows += [(0, 0, "user", "again", 1), (0, None, "user", "first", 1), (0, 0, "user", "again", 1)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")).collect()
    assert len(got) == 61
    for r in got:
        own = sorted(((t is not None, t or 0), role or "", text or "") for c, t, role, text, _ in rows if c == r.conv_id)
        assert read_turns(r.formatted) == [(role, text) for _, role, text in own]
        data = r.formatted.encode()
        assert [unescape(data[s.low:s.high].decode()) for s in r.loss] == [t for _, role, t in own if role == "assistant"]


def test_lengths_equal_a_walk(spark, tmp_path):
    rng = random.Random(2)
    want = set()
    for name in "abcd":
        ids = rng.choices([0, 1, 2, 3], k=rng.randint(0, 900)) if name != "d" else [1] * 500
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u2").tobytes())
        start = number = 0
        for end, i in enumerate([*ids, None]):
            if i == 0 or (i is None and end > start):
                want.add((f"{name}.bin", number, start, end - start, i == 0))
                start, number = end + 1, number + 1
    blocks = token_file_blocks(spark, f"file://{tmp_path}", block_bytes=64)
    got = [(r.file.split("/")[-1], r.document, r.start, r.n_tokens, r.closed) for r in document_lengths(blocks, 0, "<u2").collect()]
    assert len(got) == len(want) and set(got) == want
    assert document_lengths(blocks.limit(0), 0).count() == 0


def test_a_file_of_over_two_gigabytes_is_read_in_ranges(spark, tmp_path):
    size = (2 << 30) + 12  # a sparse file: it takes no room on disk
    with open(tmp_path / "large.bin", "wb") as file:
        file.truncate(size)
    blocks = token_file_blocks(spark, f"file://{tmp_path}", block_bytes=64 << 20)
    assert blocks.rdd.getNumPartitions() > 8
    sizes = blocks.filter("block >= 31").select("block", F.octet_length("ids").alias("n")).collect()
    assert sorted(map(tuple, sizes)) == [(31, 64 << 20), (32, 12)]
