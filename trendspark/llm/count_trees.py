"""R-trees over group counts of sets, which bound how many elements two sets can share."""

from __future__ import annotations

import numpy as np

#: Groups that the elements of a small set are hashed to, and sizes from which sets have four times as many again.
GROUPS, STEPS = 128, 1_600 * 4 ** np.arange(12)
#: Points of a leaf, and nodes under one node.
LEAF_POINTS, FANOUT = 32, 8


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Number of the class of set sizes whose counts have equally many groups.

    Counts of too few groups would look alike for all large sets.
    """
    return np.searchsorted(STEPS, sizes, side="right")


def packed_counts(hashes: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Elements of each set by group, one byte each, and the unit of each set's counts.

    Large counts are rounded up to the set's unit, so that they are never too small.
    """
    sizes = np.diff(offsets)
    classes, packed, units = size_class(sizes), [b""] * len(sizes), np.ones(len(sizes), dtype=np.int64)
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    for number in np.unique(classes).tolist():
        rows, groups = np.flatnonzero(classes == number), GROUPS * 4**number
        mine = classes[row_of] == number
        places = np.searchsorted(rows, row_of[mine]) * groups + ((hashes[mine] >> np.uint64(24)) % np.uint64(groups)).astype(np.int64)
        counts = np.bincount(places, minlength=len(rows) * groups).reshape(-1, groups)
        units[rows] = np.maximum(1, -(-counts.max(axis=1, initial=0) // 255))
        for row, values in zip(rows.tolist(), -(-counts // units[rows][:, None]).astype(np.uint8)):
            packed[row] = values.tobytes()
    return packed, units


def unpacked_counts(packed: list[bytes], units: np.ndarray) -> np.ndarray:
    """Counts of some sets as a matrix, with as many groups as the set that has the fewest."""
    groups = min(map(len, packed))
    return np.array([np.frombuffer(x, dtype=np.uint8).reshape(-1, groups).sum(axis=0, dtype=np.int64) for x in packed]) * units[:, None]


class CountTree:
    """An R-tree whose points are the group counts of some sets.

    Every node holds the largest count of each group below it.  Two sets can
    share at most the sum of the smaller counts, and a set and any below a node
    at most the sum of the smaller of its counts and the node's.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.counts, self.sizes, self.percent = counts, sizes, percent
        self.order = self._packed(np.arange(len(counts)))
        starts = np.arange(0, len(counts), LEAF_POINTS)
        self.levels = [(np.maximum.reduceat(counts[self.order], starts), np.minimum.reduceat(sizes[self.order], starts))]
        while len(self.levels[-1][0]) > FANOUT:
            most, least = self.levels[-1]
            starts = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def _packed(self, rows: np.ndarray) -> np.ndarray:
        """Rows in leaf order: halved at the group whose counts differ most, into whole leaves."""
        if len(rows) <= LEAF_POINTS:
            return rows
        own = self.counts[rows]
        half = -(-len(rows) // LEAF_POINTS) // 2 * LEAF_POINTS
        order = rows[np.argpartition(own[:, int(own.var(axis=0).argmax())], half)]
        return np.concatenate([self._packed(order[:half]), self._packed(order[half:])])

    def _enough(self, i: int, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        shared = np.minimum(counts, self.counts[i]).sum(axis=1)
        return (100 + self.percent) * shared >= self.percent * (sizes + self.sizes[i])

    def near(self, i: int, alive: np.ndarray) -> np.ndarray:
        """Rows marked in ``alive`` whose similarity to row i may reach the percentage."""
        if len(self.order) <= LEAF_POINTS:
            rows = np.flatnonzero(alive)
        else:
            nodes = np.arange(len(self.levels[-1][0]))
            for depth, (most, least) in enumerate(reversed(self.levels)):
                if depth:
                    nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    nodes = nodes[nodes < len(most)]
                nodes = nodes[self._enough(i, most[nodes], least[nodes])]
            places = (nodes[:, None] * LEAF_POINTS + np.arange(LEAF_POINTS)).ravel()
            rows = self.order[places[places < len(self.order)]]
            rows = rows[alive[rows]]
        return rows[self._enough(i, self.counts[rows], self.sizes[rows])]
