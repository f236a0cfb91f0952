"""Wu-Manber multi-pattern search over arrays of token IDs (Wu and Manber, 1994).

Each cursor hashes only the last block of tokens in its window. The shift table gives the distance
it can advance without missing a match, which for most blocks is nearly the full window. When the
shift is zero, candidate patterns are looked up by hash bucket and verified by direct comparison.
"""

from collections.abc import Iterator

import numpy as np

from enrichflow.llm.texts import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The input is split into lanes of this many tokens, whose cursors advance in one vectorised step.
_LANE_LENGTH = 128
_COMPARISONS_PER_BATCH = 1 << 16


class PatternSet:
    """A set of distinct, equal-length patterns, stored as the rows of a token ID matrix.

    Use a separate set for each pattern length, since the shortest pattern limits every shift.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        # Sixteen or more slots per block keep hash collisions rare; they only shorten shifts.
        self.bits = min(26, max(12, (16 * patterns.size).bit_length()))

        max_shift = min(self.length - self.block + 1, np.iinfo(np.uint8).max)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        tokens = patterns.ravel()
        ends = np.arange(self.length - 1, patterns.size, self.length)
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hashes(tokens, ends - shift)] = shift

        buckets = self._buckets(tokens, ends)
        self.by_bucket = np.argsort(buckets)
        self.buckets = buckets[self.by_bucket]

    def search(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlaps, in batches of (start offsets, pattern indices)."""
        ends = self._possible_ends(tokens)
        buckets = self._buckets(tokens, ends)
        bucket_starts = np.searchsorted(self.buckets, buckets)
        counts = np.searchsorted(self.buckets, buckets, "right") - bucket_starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARISONS_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(ends)), split_points):
            starts = np.repeat(ends[batch] - self.length + 1, counts[batch])
            pattern_indices = self.by_bucket[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            windows = tokens[starts[:, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[pattern_indices]).all(axis=1)
            yield starts[is_match], pattern_indices[is_match]

    def _possible_ends(self, tokens: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(tokens), _LANE_LENGTH)
        limits = np.minimum(cursors + _LANE_LENGTH, len(tokens))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(tokens, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def _buckets(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine each window's suffix and prefix hashes, so common suffixes span many buckets."""
        prefix_hashes = self._block_hashes(tokens, ends - self.length + self.block)
        return self._block_hashes(tokens, ends) << self.bits | prefix_hashes

    def _block_hashes(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + tokens[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)
