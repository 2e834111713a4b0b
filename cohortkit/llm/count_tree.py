"""An R-tree over group counts of shingle sets.

The shingles of a set are hashed into a fixed number of groups, and the counts per
group are the set's point.  Two sets share at most the sum of the smaller of their
two counts in each group, and no set below a tree node shares more than the sum
against the node's upper corner, so a search skips every node that falls short.
"""

from __future__ import annotations

import numpy as np

#: A set has about a group for every so many shingles, and at least LEAST_GROUPS.
GROUP_SHINGLES = 8
LEAST_GROUPS = 64
FANOUT = 16
COUNT = np.dtype("<u2")


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """The set's shingles counted per group; the number of groups is a power of two."""
    groups = LEAST_GROUPS
    while groups * GROUP_SHINGLES < len(shingles):
        groups *= 2
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(COUNT)


def points(counts: list[np.ndarray]) -> np.ndarray:
    """One row per set, all in the groups of the set that has the fewest: halving the number of
    groups adds the counts of the upper half to the lower."""
    groups = min(map(len, counts))
    return np.stack([row.reshape(-1, groups).sum(axis=0, dtype=np.int32) for row in counts])


class CountTree:
    """Bulk-loaded tree of the points; ``percent`` is the least Jaccard similarity."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.percent = points, percent
        self.sizes = points.sum(axis=1)
        spread = np.argsort(-points.var(axis=0), kind="stable")[:3]
        self.order = np.lexsort((*points[:, spread[::-1]].T, self.sizes))
        upper, least, most = points[self.order], self.sizes[self.order], self.sizes[self.order]
        self.levels = [(upper, least, most)]
        while len(upper) > FANOUT:
            cuts = np.arange(0, len(upper), FANOUT)
            upper = np.maximum.reduceat(upper, cuts)
            least, most = np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)
            self.levels.append((upper, least, most))

    def search(self, i: int) -> np.ndarray:
        """Points that may be similar enough to point ``i`` (itself among them)."""
        point, size, p = self.points[i], self.sizes[i], self.percent
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least, most = (x[nodes] for x in self.levels[depth])
            shared = np.minimum(upper, point).sum(axis=1)
            # J >= p/100 needs an overlap of p / (100 + p) of both sizes together
            fits = shared * (100 + p) >= p * (size + least)
            fits &= (least * p <= 100 * size) & (most * 100 >= p * size)
            nodes = nodes[fits]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def with_partners(counts: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets with these group counts may be similar enough to any other."""
    tree = CountTree(points(counts), percent)
    found = np.zeros(len(counts), dtype=bool)
    for i in range(len(counts)):
        if not found[i]:
            near = tree.search(i)
            found[near] |= len(near) > 1
    return found


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join exactly the sets connected by pairs of Jaccard similarity of at
    least ``percent``: pairs that earlier links already connect are skipped."""
    tree = CountTree(points([group_counts(own) for own in sets]), percent)
    member = np.arange(len(sets))
    ends = np.cumsum([len(s) for s in sets])
    starts = ends - [len(s) for s in sets]
    values = np.concatenate(sets)
    links = []
    for i, own in enumerate(sets):
        near = tree.search(i)
        near = near[member[near] != member[i]]
        if not len(near):
            continue
        lengths = ends[near] - starts[near]
        offsets = np.cumsum(lengths) - lengths
        at = np.repeat(starts[near] - offsets, lengths) + np.arange(lengths.sum())
        theirs = values[at]
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found.astype(np.int64), offsets)
        for j in near[100 * shared >= percent * (len(own) + lengths - shared)]:
            if member[j] != member[i]:
                links.append((i, int(j)))
                member[member == member[j]] = member[i]
    return links
