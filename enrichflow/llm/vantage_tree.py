"""Vantage-point trees over 64-bit fingerprints, using Hamming distance.

A node partitions points by their distance from a vantage point. By the triangle inequality, these
distances differ by at most ``reach`` for two points within ``reach`` of each other. Each point is a
*primary* on its own side, only points near the boundary are copied to the other side as *replicas*,
and every other branch is pruned.

Distances over all 64 bits concentrate around 32, which puts most points near any boundary. There is
therefore one tree per *projection*, a subset of the bits with its own small ``reach``. Fingerprints
that are close overall are within ``reach`` in at least one projection, so the search stays exact.

Distance bounds cannot prune a dense cluster of near-duplicates. However, most of its points join one
connected component after a few comparisons, and are then compared only with points outside it.
"""

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1
_VANTAGE_CANDIDATES = 4
_SPLIT_SAMPLE_SIZE = 512
_LEAF_SIZE = 256
_INITIAL_BATCH_CELLS = 1 << 13
_MAX_BATCH_CELLS = 1 << 20

# Within a task, a node is split only if at most this fraction of its pairs remains to be compared.
_MAX_SPLIT_COST = 0.9

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
ComponentLookup = Callable[[np.ndarray], np.ndarray]


class BitProjection(NamedTuple):
    """A bit subset for finding pairs within ``reach`` under ``mask`` and ``max_distance`` overall."""

    mask: int
    reach: int
    max_distance: int


class Split(NamedTuple):
    """A node's split rule: points within ``radius`` of ``vantage`` under ``mask`` are inside."""

    vantage: int
    mask: int
    reach: int
    radius: int

    def divide(
        self, points: np.ndarray, primaries: np.ndarray, replicas: np.ndarray
    ) -> list[tuple]:
        """Return (primaries, replicas) for the inside and the outside, as indices into ``points``.

        A pair that crosses the boundary only needs to be compared once, so inside primaries are
        never replicated to the outside.
        """
        primary_margins, replica_margins = (
            np.bitwise_count(
                (points[indices] ^ np.uint64(self.vantage)) & np.uint64(self.mask)
            ).astype(np.int16)
            - self.radius
            for indices in (primaries, replicas)
        )
        new_replicas = primaries[
            (primary_margins > 0) & (primary_margins <= self.reach)
        ]
        inside = primaries[primary_margins <= 0], np.concatenate(
            [replicas[replica_margins <= self.reach], new_replicas]
        )
        return [
            inside,
            (primaries[primary_margins > 0], replicas[replica_margins > -self.reach]),
        ]


class Branch(NamedTuple):
    """An internal node of the shard tree. Leaves are shard IDs."""

    split: Split
    inside: "Branch | int"
    outside: "Branch | int"


def build_projections(max_distance: int) -> list[BitProjection]:
    """Partition the bits so that any pair within ``max_distance`` is within ``reach`` in some part."""
    thresholds = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bit_groups = np.array_split(np.arange(64), len(thresholds))
    masks = [sum(1 << bit for bit in group.tolist()) for group in bit_groups]
    return [
        BitProjection(mask, threshold, max_distance)
        for mask, threshold in zip(masks, thresholds)
    ]


def build_shard_tree(
    sample: np.ndarray, projection: BitProjection, per_shard: int
) -> Branch | int:
    """Split a sample of distinct points until each shard has at most ``per_shard`` primaries."""
    shard_ids = count()

    def build_subtree(primaries: np.ndarray) -> Branch | int:
        if len(primaries) <= per_shard:
            return next(shard_ids)
        split, _ = _find_best_split(sample[primaries], projection)
        return Branch(
            split,
            *(
                build_subtree(side)
                for side, _ in split.divide(sample, primaries, primaries[:0])
            )
        )

    return build_subtree(np.arange(len(sample)))


def route_to_shards(
    points: np.ndarray, tree: Branch | int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard the points are routed to, with the indices of its primaries and replicas."""
    stack = [(tree, np.arange(len(points)), np.arange(0))]
    while stack:
        node, primaries, replicas = stack.pop()
        if isinstance(node, int):
            yield node, primaries, replicas
        elif len(primaries) or len(replicas):
            inside, outside = node.split.divide(points, primaries, replicas)
            stack += [(node.inside, *inside), (node.outside, *outside)]


def find_close_pairs(
    points: np.ndarray,
    primaries: np.ndarray,
    replicas: np.ndarray,
    projection: BitProjection,
    component_lookup: ComponentLookup = np.asarray,
) -> Pairs:
    """Yield a shard's pairs within ``max_distance`` as index arrays. Each pair includes a primary.

    A caller that merges components incrementally can pass ``component_lookup`` to map each index to
    its current component. Pairs within one component may then be skipped. By default, every pair
    is yielded.
    """
    stack = [(primaries, replicas)] if len(primaries) else []
    while stack:
        primaries, replicas = stack.pop()
        if len(primaries) > _LEAF_SIZE:
            split, pair_fraction = _find_best_split(points[primaries], projection)
            if pair_fraction <= _MAX_SPLIT_COST:
                stack += split.divide(points, primaries, replicas)
                continue
        yield from _search_leaf(
            points, primaries, replicas, projection.max_distance, component_lookup
        )


def _search_leaf(
    points: np.ndarray,
    primaries: np.ndarray,
    replicas: np.ndarray,
    max_distance: int,
    component_lookup: ComponentLookup,
) -> Pairs:
    """Compare a leaf's points with its primaries, doubling the batch size on each iteration.

    Members of the largest component are processed first so that it grows quickly. They are never
    compared with each other, and any other point needs only one edge to join the component.
    """
    pending = np.concatenate([primaries, replicas])
    batch_size = 1 + _INITIAL_BATCH_CELLS // len(primaries)
    while len(pending):
        components = component_lookup(primaries)
        component_ids, sizes = np.unique(components, return_counts=True)
        largest_id = component_ids[sizes.argmax()]
        member_primaries = primaries[components == largest_id]
        other_primaries = primaries[components != largest_id]
        is_member = component_lookup(pending) == largest_id
        members = pending[is_member]
        non_members = pending[~is_member]
        free_slots = max(0, batch_size - len(members))
        yield from _compare_points(
            points, other_primaries, members[:batch_size], max_distance, once=True
        )
        yield from _compare_points(
            points, non_members[:free_slots], member_primaries, max_distance, once=True
        )
        yield from _compare_points(
            points, non_members[:free_slots], other_primaries, max_distance, once=False
        )
        pending = np.concatenate([members[batch_size:], non_members[free_slots:]])
        batch_size = 2 * batch_size


def _compare_points(
    points: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    max_distance: int,
    once: bool,
) -> Pairs:
    """Pair each query with every other target within ``max_distance``, or at most one if ``once``."""
    if not len(targets):
        return
    batch_size = 1 + _MAX_BATCH_CELLS // len(targets)
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        is_close = (
            np.bitwise_count(points[query_batch, None] ^ points[targets])
            <= max_distance
        )
        if once:
            rows = np.flatnonzero(is_close.any(axis=1))
            columns = is_close[rows].argmax(axis=1)
        else:
            rows, columns = np.divmod(np.flatnonzero(is_close), len(targets))
        is_distinct = query_batch[rows] != targets[columns]
        yield query_batch[rows[is_distinct]], targets[columns[is_distinct]]


def _find_best_split(
    points: np.ndarray, projection: BitProjection
) -> tuple[Split, float]:
    """Return the cheapest of a few candidate splits and the fraction of pairs it leaves to compare.

    The points must be distinct. Those that the projection cannot separate are split by their
    distance over all bits.
    """
    sample = points[:: 1 + len(points) // _SPLIT_SAMPLE_SIZE]
    candidates = []
    for mask, threshold in (
        (projection.mask, projection.reach),
        (_ALL_BITS, projection.max_distance),
    ):
        for vantage in sample[:: 1 + len(sample) // _VANTAGE_CANDIDATES]:
            distances = np.bitwise_count((sample ^ vantage) & np.uint64(mask))
            distance_cdf = np.cumsum(
                np.bincount(distances, minlength=65 + threshold)
            ) / len(sample)
            inside_fractions = distance_cdf[:65]
            replica_fractions = distance_cdf[threshold:] - distance_cdf[:65]
            same_side_fractions = inside_fractions**2 + (1 - inside_fractions) ** 2
            pair_fractions = (
                same_side_fractions + 2 * inside_fractions * replica_fractions
            )
            # When nothing can be pruned, prefer the most balanced split.
            costs = pair_fractions + same_side_fractions / 10
            radius = int(np.argmin(costs))
            split = Split(int(vantage), mask, threshold, radius)
            candidates.append((costs[radius], split, pair_fractions[radius]))
    return min(candidates)[1:]
