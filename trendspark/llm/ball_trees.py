"""Metric trees over integer points, built middle-out from anchors, for exact nearest-entry searches."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

#: Points up to which a ball is not divided further.
LEAF_POINTS = 32


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and entries, one row per point.

    Worked out as floats where these hold every sum exactly, else as 64-bit
    integers, which the distances must fit.
    """
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * largest * largest * max(1, points.shape[1]) < 2**53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)[None, :]


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Rows of about sqrt(n) groups, each around an anchor.

    Every new anchor is the point farthest from its own one.  It takes over
    the points that are nearer to it; those closer to their anchor than half
    the way between both anchors cannot be, and are not looked at.
    """
    chosen = [0]
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    owner = np.zeros(len(points), dtype=np.int64)
    for number in range(1, int(np.sqrt(len(points))) + 1):
        far = int(away.argmax())
        if away[far] == 0:
            break
        between = np.sqrt(((points[chosen] - points[far]) ** 2).sum(axis=1))
        maybe = np.flatnonzero(away > between[owner] / 2)
        new = np.sqrt(((points[maybe] - points[far]) ** 2).sum(axis=1))
        won = new < away[maybe]
        owner[maybe[won]], away[maybe[won]] = number, new[won]
        chosen.append(far)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.cumsum(np.bincount(owner))[:-1])


def _joined(points: np.ndarray, groups: list[np.ndarray]):
    """Groups joined in pairs, always the two that fit into the smallest ball, until one nested pair is left."""
    nodes: list = list(groups)
    sizes = np.array([len(g) for g in groups], dtype=float)
    centres = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    reach = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(reach, np.inf)
    for _ in range(len(groups) - 1):
        a, b = np.unravel_index(reach.argmin(), reach.shape)
        nodes[a] = (nodes[a], nodes[b])
        share = sizes[b] / (sizes[a] + sizes[b])
        centre = centres[a] * (1 - share) + centres[b] * share
        radii[a] = max(np.linalg.norm(centres[i] - centre) + radii[i] for i in (a, b))
        centres[a], sizes[a] = centre, sizes[a] + sizes[b]
        reach[b], reach[:, b], radii[b] = np.inf, np.inf, np.inf
        row = np.sqrt(((centres - centre) ** 2).sum(axis=1)) + radii + radii[a]
        row[np.isinf(radii)] = np.inf
        row[a] = np.inf
        reach[a], reach[:, a] = row, row
        last = a
    return nodes[last] if len(groups) > 1 else nodes[0]


@dataclass
class BallTree:
    """Balls from the root down; each holds a stretch of the points, and caches their sum and number."""

    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    parents: np.ndarray
    levels: np.ndarray
    leaves: np.ndarray
    radii: np.ndarray
    sums: np.ndarray

    def pack(self) -> dict[str, bytes]:
        return {f.name: getattr(self, f.name).tobytes() for f in fields(self)}

    @staticmethod
    def unpack(packed: dict[str, bytes], width: int) -> BallTree:
        kinds = {"leaves": np.bool_, "radii": np.float64}
        held = {name: np.frombuffer(data, dtype=kinds.get(name, np.int64)) for name, data in packed.items()}
        held["sums"] = held["sums"].reshape(-1, width)
        return BallTree(**held)


def build_tree(whole: np.ndarray) -> BallTree:
    """The tree of some integer points, one row each; there must be at least one."""
    points = whole.astype(np.float64)
    order: list[np.ndarray] = []
    balls: list[list] = []

    def add(node, parent: int, level: int) -> np.ndarray:
        number = len(balls)
        balls.append([sum(map(len, order)), 0, parent, level, False, 0.0])
        if isinstance(node, np.ndarray) and len(node) > LEAF_POINTS:
            groups = _anchors(points[node])
            if len(groups) > 1:
                node = _joined(points, [node[g] for g in groups])
        if isinstance(node, tuple):
            rows = np.concatenate([add(child, number, level + 1) for child in node])
        else:
            rows = node
            order.append(rows)
            balls[number][4] = True
        centre = whole[rows].sum(axis=0) / len(rows)
        balls[number][1] = balls[number][0] + len(rows)
        balls[number][5] = float(np.sqrt(((points[rows] - centre) ** 2).sum(axis=1).max()))
        return rows

    add(np.arange(len(whole)), 0, 0)
    starts, ends, parents, levels, leaves, radii = map(np.array, zip(*balls))
    placed = np.concatenate(order)
    until = np.zeros((len(whole) + 1, whole.shape[1]), dtype=np.int64)
    np.cumsum(whole[placed], axis=0, out=until[1:])
    return BallTree(placed, starts, ends, parents, levels, leaves, radii, until[ends] - until[starts])


def owned_balls(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls whose points all have the same nearest entry, and the entries that may be nearest in the other leaves.

    Each ball takes over the list of its parent and strikes off the entries
    that are farther from all its points than the best one.  When one is left
    the ball is wholly owned, and is not divided further.  Of equal entries
    only the first can win.  Returns the owned balls, their entries, the open
    leaves, and for each of these a row that marks the entries left.
    """
    first = np.zeros(len(entries), dtype=bool)
    first[np.unique(entries, axis=0, return_index=True)[1]] = True
    centres = tree.sums / (tree.ends - tree.starts)[:, None]
    lists = np.zeros((len(tree.starts), len(entries)), dtype=bool)
    waiting = np.zeros(len(tree.starts), dtype=bool)
    owned, owners, open_leaves = [], [], []
    for level in range(int(tree.levels.max()) + 1):
        here = np.flatnonzero((tree.levels == level) & ((level == 0) | waiting[tree.parents]))
        if not len(here):
            break
        inherited = lists[tree.parents[here]] if level else np.tile(first, (len(here), 1))
        away = np.sqrt(((centres[here][:, None] - entries[None]) ** 2).sum(axis=2))
        away[~inherited] = np.inf
        bound = away.min(axis=1) + 2 * tree.radii[here]
        left = away <= (bound * (1 + 1e-9) + 1e-6)[:, None]
        single = left.sum(axis=1) == 1
        owned.append(here[single])
        owners.append(left[single].argmax(axis=1))
        rest = here[~single]
        lists[rest], waiting[rest] = left[~single], ~tree.leaves[rest]
        open_leaves.append(rest[tree.leaves[rest]])
    leaves = np.concatenate(open_leaves)
    return np.concatenate(owned), np.concatenate(owners), leaves, lists[leaves]


def _stretches(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some stretches, and the number of the stretch of each."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of], of


def _nearest_in_leaves(tree: BallTree, points: np.ndarray, entries: np.ndarray, leaves: np.ndarray,
                       lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the points in open leaves, and the entry nearest to each (ties: the first)."""
    places, leaf = _stretches(tree.starts[leaves], tree.ends[leaves])
    rows = tree.order[places]
    away = squared_distances(points[rows], entries)
    away[~lists[leaf]] = np.iinfo(np.int64).max
    return rows, away.argmin(axis=1)


def nearest_entries(tree: BallTree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Number of the entry nearest to each point (ties: the first)."""
    balls, owners, leaves, lists = owned_balls(tree, entries)
    nearest = np.zeros(len(points), dtype=np.int64)
    places, ball = _stretches(tree.starts[balls], tree.ends[balls])
    nearest[tree.order[places]] = owners[ball]
    rows, found = _nearest_in_leaves(tree, points, entries, leaves, lists)
    nearest[rows] = found
    return nearest


def sums_by_entry(tree: BallTree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each entry the sum and, in the last column, the number of the points nearest to it.

    Wholly owned balls add what they cache; only points of open leaves are looked at.
    """
    balls, owners, leaves, lists = owned_balls(tree, entries)
    totals = np.zeros((len(entries), points.shape[1] + 1), dtype=np.int64)
    np.add.at(totals, owners, np.column_stack([tree.sums[balls], tree.ends[balls] - tree.starts[balls]]))
    rows, found = _nearest_in_leaves(tree, points, entries, leaves, lists)
    np.add.at(totals, found, np.column_stack([points[rows], np.ones(len(rows), dtype=np.int64)]))
    return totals
