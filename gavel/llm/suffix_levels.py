"""Sorted suffix arrays of text blocks, kept in levels that merge geometrically.

Only suffixes that start at anchors are kept. An anchor is the smallest hash among
the 24-byte strings of a 50-byte window, so two equal windows have the same anchor
and meet in the arrays. Suffixes are ordered by fingerprints instead of letters:
equal strings still stand side by side, which is all that finding matches needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gavel.llm.shingles import mix

#: Bytes of a match, and of the strings that anchors are chosen from.
MATCH, SEED = 50, 24
_BASE = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 30) - 1)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 2**64))


def _string_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the SEED and MATCH bytes from each position, by doubling lengths."""
    h, by = text + np.uint64(1), {}
    for n in (1, 2, 4, 8, 16):
        h = h[:-n] * _power(n) + h[n:]
        by[2 * n] = h
    seed = by[16][: len(text) - SEED + 1] * _power(8) + by[8][16:]
    n = len(text) - MATCH + 1
    match = (by[32][:n] * _power(16) + by[16][32 : 32 + n]) * _power(2) + by[2][48 : 48 + n]
    return mix(seed), mix(match)


@dataclass
class Anchored:
    """The windows of a block of texts, in runs that share an anchor.

    Run r has ``count[r]`` windows from byte ``start[r]`` on and lies in text
    ``text[r]``. ``key`` has the anchor's fingerprint in its upper half and that of
    all bytes of the run in its lower half; ``spread`` deals anchors to shards.
    """

    start: np.ndarray
    count: np.ndarray
    text: np.ndarray
    key: np.ndarray
    spread: np.ndarray
    match: np.ndarray

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bytes of all windows of the chosen runs, and the run of each."""
        count = self.count[runs]
        run = np.repeat(runs, count)
        inside = np.arange(len(run)) - np.repeat(count.cumsum() - count, count)
        return self.start[run] + inside, run


def anchor(block: np.ndarray, sizes: np.ndarray) -> Anchored:
    """Find the runs of the texts of ``sizes`` bytes that lie end to end in ``block``."""
    none = np.zeros(0, np.int64)
    if len(block) < MATCH:
        return Anchored(none, none, none, none.astype(np.uint64), none, none.astype(np.uint64))
    seed, match = _string_hashes(block)
    best, reach, width = (seed & ~_POSITION) | np.arange(len(seed), dtype=np.uint64), 1, MATCH - SEED + 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    at = (best & _POSITION).astype(np.int64)
    ends, text = np.repeat(sizes.cumsum(), sizes), np.repeat(np.arange(len(sizes)), sizes)
    window = np.flatnonzero(np.arange(len(at)) + MATCH <= ends[: len(at)])
    if not len(window):
        return Anchored(none, none, none, none.astype(np.uint64), none, none.astype(np.uint64))
    at, text = at[window], text[window]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[first, len(window)])
    start, found = window[first], seed[at[first]]
    whole = mix(match[start] * _power(3) + match[start + count - 1] + count.astype(np.uint64))
    low = np.uint64(0xFFFFFFFF)
    key = (found & ~low) | (whole & low)
    return Anchored(start, count, text[first], key, (found & low).astype(np.int64), match)


class SuffixLevels:
    """Sorted keys with the smallest document of each, in levels of growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Put in a sorted batch, merging levels as long as the next is not twice as large."""
        self.levels.append((keys, docs))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()

    def _merge(self) -> None:
        (a, docs_a), (b, docs_b) = self.levels.pop(), self.levels.pop()
        keys, docs = np.concatenate([b, a]), np.concatenate([docs_b, docs_a])
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.levels.append((keys[first], np.minimum.reduceat(docs, first)))

    def smallest(self, keys: np.ndarray) -> np.ndarray:
        """The smallest document of each key, from a scan of all levels."""
        found = np.full(len(keys), np.iinfo(np.int64).max)
        for level, docs in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            found = np.where(level[at] == keys, np.minimum(found, docs[at]), found)
        return found

    def shared_anchors(self, keys: np.ndarray) -> np.ndarray:
        """Which keys have an anchor that also stands in other surroundings."""
        while len(self.levels) > 1:
            self._merge()
        anchors = self.levels[0][0] >> np.uint64(32)
        own = keys >> np.uint64(32)
        return np.searchsorted(anchors, own, "right") - np.searchsorted(anchors, own) > 1
