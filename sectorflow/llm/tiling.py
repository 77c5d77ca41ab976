"""Greedy string tiling of two token sequences.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
Tokens are unsigned 64-bit hashes, and all arithmetic on them is modulo 2**64.
"""

from typing import NamedTuple

import numpy as np

# Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A contiguous run of tokens common to the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class RollingHash:
    """Computes Karp-Rabin hashes for sliding windows of any width from one prefix sum."""

    def __init__(self, tokens: np.ndarray):
        weighted = tokens * np.cumprod(np.full(len(tokens), HASH_BASE, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._shifts = np.cumprod(np.full(len(tokens), HASH_BASE_INVERSE, np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full window of ``width`` tokens."""
        window_sums = self._sums[width:] - self._sums[:-width]
        return window_sums * self._shifts[: len(window_sums)]


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.hash = RollingHash(tokens)
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        n_marked = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(n_marked[width:] == n_marked[:-width])
        return starts, self.hash.windows(width)[starts]


def _find_first_match(
    pattern: _MarkedSequence, text: _MarkedSequence, width: int
) -> Tile | None:
    """Find the earliest common unmarked window, comparing tokens to rule out hash collisions."""
    pattern_starts, pattern_hashes = pattern.free_windows(width)
    text_starts, text_hashes = text.free_windows(width)
    if not len(text_hashes):
        return None
    sorted_hashes = np.sort(text_hashes)
    candidate_hashes = sorted_hashes.take(
        np.searchsorted(sorted_hashes, pattern_hashes), mode="clip"
    )
    for i in np.flatnonzero(candidate_hashes == pattern_hashes):
        pattern_start = pattern_starts[i]
        for text_start in text_starts[text_hashes == pattern_hashes[i]]:
            if np.array_equal(
                pattern.tokens[pattern_start:][:width], text.tokens[text_start:][:width]
            ):
                return Tile(int(pattern_start), int(text_start), width)
    return None


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens until none reaches ``min_length``.

    Ties are broken by the earliest position in the pattern, then in the text. Tiles may appear in
    any order in the text, so reordered passages are still detected.
    """
    sequences = (_MarkedSequence(pattern), _MarkedSequence(text))
    tiles = []
    max_length = n_unmarked = min(len(pattern), len(text))
    while max_length >= min_length:
        # No match can be longer than the previous tile, so try that length before binary searching.
        best = _find_first_match(*sequences, max_length)
        low = min_length
        high = max_length - 1
        while low <= high and (best is None or best.length < max_length):
            mid = (low + high) // 2
            if match := _find_first_match(*sequences, mid):
                best, low = match, mid + 1
            else:
                high = mid - 1
        if best is None:
            break
        for sequence, start in zip(sequences, best):
            sequence.marked[start : start + best.length] = True
        tiles.append(best)
        n_unmarked -= best.length
        max_length = min(best.length, n_unmarked)
    return tiles
