"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        for k, base in enumerate((_BASE, _BACK)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, words being parted by blanks, tabs and line breaks."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    gap = np.concatenate([[True], _SPACE[raw], [True]])
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    power, back = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * power[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle; a text without words, or null, has none.
    """
    hashes = word_hashes(text or "")
    width = min(words, len(hashes))
    if not width:
        return hashes
    rows = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        rows = rows * np.uint64(_BASE) + hashes[k : k + len(rows)]
    return np.unique(mix(rows))
