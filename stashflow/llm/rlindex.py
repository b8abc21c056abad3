"""Run-length index of one block of text: which positions start a string that occurs twice.

The Burrows-Wheeler transform of a repetitive block has few runs. Only the text
positions at run starts and run ends keep their match length with the suffix
before and after them in suffix order. Between samples the match lengths fall by
one per byte, so the matching statistics of the whole block stream out of the
samples in text order.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position as one big-endian number; zeros follow the text."""
    out = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for shift in (1, 2, 4):
        out = (out[:-shift] << np.uint64(8 * shift)) | out[shift:]
    return out[: len(data)]


def suffix_array(data: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
    """Suffix order by prefix doubling; a round sorts only suffixes that still tie."""
    n = len(data)
    words = _words(data) if words is None else words
    order = np.argsort(words)
    ordered = words[order]
    head = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    open_ = np.flatnonzero(~(head & np.append(head[1:], True)))
    width = 8
    while len(open_):
        at = order[open_]
        group = rank[at]
        # A suffix that ends inside the compared width comes before its longer namesakes.
        past = at + width - n
        tail = np.where(past < 0, rank[np.minimum(at + width, n)], -past) + width
        sub = np.argsort(group * (n + width + 1) + tail)
        at, group, tail = at[sub], group[sub], tail[sub]
        order[open_] = at
        fresh = np.concatenate(([True], (group[1:] != group[:-1]) | (tail[1:] != tail[:-1])))
        rank[at] = np.maximum.accumulate(np.where(fresh, open_, 0)) + 1
        open_ = open_[~(fresh & np.append(fresh[1:], True))]
        width *= 2
    return order


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and at ``b``."""
    n = len(words)
    length = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    while len(live):
        p, q = a[live] + length[live], b[live] + length[live]
        inside = np.maximum(p, q) < n
        live, p, q = live[inside], p[inside], q[inside]
        differ = words[p] ^ words[q]
        same = differ == 0
        part = live[~same]
        high = np.frexp((differ[~same] >> np.uint64(8)).astype(np.float64))[1]
        # The highest differing bit tells how many of the eight bytes agree.
        length[part] += np.where(high == 0, 7, 7 - (high + 7) // 8)
        live = live[same]
        length[live] += 8
    return np.minimum(length, n - np.maximum(a, b))


def match_lengths(data: np.ndarray) -> np.ndarray:
    """For each position, the longest string starting there that also starts elsewhere in ``data``."""
    n = len(data)
    if n < 2:
        return np.zeros(n, np.int64)
    words = _words(data)
    order = suffix_array(data, words)
    before = np.where(order > 0, data[order - 1].astype(np.int16), -1)  # the transform
    turn = np.flatnonzero(before[1:] != before[:-1]) + 1
    heads, ends = np.concatenate(([0], turn)), np.concatenate((turn - 1, [n - 1]))
    best = np.zeros(n, np.int64)
    for runs, step in ((heads, -1), (ends, 1)):
        sample = order[runs]
        near = runs + step
        held = (near >= 0) & (near < n)
        length = np.zeros(len(runs), np.int64)
        length[held] = _common(words, sample[held], order[near[held]])
        # Streams in text order: each position follows the last sample at or before it.
        reach = np.zeros(n, np.int64)
        reach[sample] = length
        last = np.zeros(n, np.int64)
        last[sample] = sample
        last = np.maximum.accumulate(last)
        best = np.maximum(best, reach[last] - (np.arange(n) - last))
    return best
