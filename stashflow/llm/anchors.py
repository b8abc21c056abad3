"""Content-defined runs of byte windows, so that equal windows of different texts meet.

Every window of ``window`` bytes is keyed by the smallest hash among its
``GRAM``-byte strings. The key depends only on the window's bytes, so equal
windows have equal keys wherever they stand; neighbouring windows mostly share
their key and are kept as one run.
"""

from __future__ import annotations

import numpy as np
import xxhash

GRAM = 128
#: Window starts handled at once; bounds memory for very long texts.
BLOCK = 1 << 18
_rng = np.random.default_rng(20_24)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _rng.integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``GRAM``-byte string of ``data`` (uint8), by doubling."""
    h, width, level = _BYTE[data], 1, 0
    while width < GRAM:
        h = h[:-width] * _STEP[level] + h[width:]
        h ^= h >> np.uint64(29)
        width, level = 2 * width, level + 1
    return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by doubling."""
    low, have = values, 1
    while 2 * have <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    return low if have == width else np.minimum(low[: len(values) - width + 1], low[width - have:])


def _periodic(grams: np.ndarray, first: np.ndarray, counts: np.ndarray, keys: np.ndarray, reach: int) -> np.ndarray:
    """Runs holding their key twice: only those can hold equal windows."""
    ordered = np.sort(grams)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(len(first), bool)
    return np.array([np.count_nonzero(grams[a:a + n + reach] == k) > 1 for a, n, k in zip(first, counts, keys)])


def window_runs(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """(first window start, number of windows, key, content hash, periodic) of each run of a text.

    Runs cover every window of the text once, in order. Runs with equal content
    hash and key hold the same bytes.
    """
    starts, counts, keys, periodic = [], [], [], []
    total = len(text) - window + 1
    for at in range(0, max(total, 0), BLOCK):
        size = min(BLOCK, total - at)
        grams = gram_hashes(np.frombuffer(text, np.uint8, size + window - 1, at))
        low = sliding_min(grams, window - GRAM + 1)
        first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        starts.append(first + at)
        counts.append(np.diff(first, append=size))
        keys.append(low[first])
        periodic.append(_periodic(grams, first, counts[-1], keys[-1], window - GRAM))
    if not starts:
        none = np.empty(0, np.int64)
        return none, none, none, none, none
    start, count, key = np.concatenate(starts), np.concatenate(counts), np.concatenate(keys).view(np.int64)
    view = memoryview(text)
    content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                           zip(start.tolist(), (start + count + window - 1).tolist())), np.uint64, len(start))
    return start, count, key, content.view(np.int64), np.concatenate(periodic)
