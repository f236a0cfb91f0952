"""Compute MinHash signatures for all passages of a text without enumerating the passages.

In the Cartesian tree of a text's token hashes, a node at ``centre`` whose subtree covers the tokens
``left:right`` is a compact window: every subsequence inside it that contains the centre has the
centre as its MinHash. Only nodes at least as wide as a passage are needed, and a text of n tokens
has about 2n / width of them (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from enrichflow.llm.texts import splitmix64

# Ties between equal tokens are broken by position times this multiplier, which keeps the tree
# shallow on long runs. The modular inverse recovers the position from a rank's low 32 bits.
_PERMUTE_MULTIPLIER = np.uint32(0x9E3779B1)
_INVERSE_MULTIPLIER = np.uint32(pow(int(_PERMUTE_MULTIPLIER), -1, 2**32))
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)


class Intervals(NamedTuple):
    """Ranges of passage start positions, ``firsts`` to ``lasts`` inclusive, with one signature each."""

    firsts: np.ndarray
    lasts: np.ndarray
    signatures: np.ndarray


def find_compact_windows(
    hashes: np.ndarray, text_spans: np.ndarray, width: int
) -> np.ndarray:
    """Return the tree nodes covering at least ``width`` tokens, as sorted (left, centre, right) rows.

    ``text_spans`` has one (left, right) row per text. All trees are built together, level by level.
    """
    ranks = (hashes & _HIGH_32_BITS_MASK) | (
        np.arange(len(hashes), dtype=np.uint32) * _PERMUTE_MULTIPLIER
    )
    windows_by_level = [np.empty((0, 3), np.int64)]
    spans = text_spans
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        lefts, rights = spans.T
        min_ranks = np.minimum.reduceat(ranks[: rights[-1]], spans.ravel()[:-1])[::2]
        centres = (min_ranks.astype(np.uint32) * _INVERSE_MULTIPLIER).astype(np.int64)
        windows_by_level.append(np.column_stack([lefts, centres, rights]))
        spans = np.column_stack([lefts, centres, centres + 1, rights]).reshape(-1, 2)
    windows = np.concatenate(windows_by_level)
    return windows[np.argsort(windows[:, 1])]


def compute_min_hash_intervals(
    tokens: np.ndarray, text_spans: np.ndarray, width: int, seed: int
) -> Intervals:
    """Group all passages of ``width`` tokens by their MinHash under one hash function."""
    hashes = splitmix64(tokens, seed)
    lefts, centres, rights = find_compact_windows(hashes, text_spans, width).T
    firsts = np.maximum(lefts, centres - width + 1)
    lasts = np.minimum(centres, rights - width)
    return Intervals(firsts, lasts, hashes[centres])


def intersect_intervals(interval_sets: Sequence[Intervals]) -> Intervals:
    """Intersect interval sets over the same passages, giving intervals that share every MinHash."""
    firsts = reduce(np.union1d, (intervals.firsts for intervals in interval_sets))
    lasts = np.full(len(firsts), np.iinfo(np.int64).max)
    signatures = np.zeros_like(firsts, "u8")
    for intervals in interval_sets:
        enclosing_indices = np.searchsorted(intervals.firsts, firsts, "right") - 1
        lasts = np.minimum(lasts, intervals.lasts[enclosing_indices])
        signatures = splitmix64(signatures ^ intervals.signatures[enclosing_indices], 0)

    # Repeated tokens can give adjacent intervals the same signature, so merge those intervals.
    is_boundary = np.ones(len(firsts) + 1, bool)
    is_boundary[1:-1] = (signatures[1:] != signatures[:-1]) | (
        firsts[1:] != lasts[:-1] + 1
    )
    return Intervals(
        firsts[is_boundary[:-1]], lasts[is_boundary[1:]], signatures[is_boundary[:-1]]
    )
