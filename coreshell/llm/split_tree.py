"""A multiway hyperplane tree over vectors, with distance ranges between sibling subtrees.

Every node has up to ``FANOUT`` split points, and a vector belongs to the subtree of the
nearest one.  For every split point the node stores the smallest and largest distance to
the vectors of every sibling subtree.  A search for vectors at certain distances from a
query needs one look at these ranges to rule out most subtrees: by the triangle
inequality, a subtree holds nothing of interest if its range misses the ring around the
split point in which vectors at such distances lie.

Split points come from a bounded sample.  The ranges are measured over all vectors, so
what the tree rules out holds for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

FANOUT = 16


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for whole-number vectors, in the type of a double."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def spread_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each the farthest from those before it."""
    chosen = [0]
    near = squared_distances(points, points[:1])[:, 0]
    while len(chosen) < count and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squared_distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


@dataclass
class SplitTree:
    """``children[n][c]`` is the node under split point ``c`` of node ``n``, or ``~leaf``."""

    split_points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    # Smallest and largest distance from split point i to subtree c, by (node, i, c), and
    # in the last row of i the smallest and largest vector length there; empty: inf, -inf.
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, leaves: int) -> SplitTree:
        """A tree whose leaves hold about ``1 / leaves`` of the sample each, or less."""
        tree = cls()
        tree._grow(sample.astype(float), max(1, len(sample) // leaves))
        return tree

    def _grow(self, points: np.ndarray, enough: int) -> int:
        # Far-out points make poor split points, so only a few are candidates.
        split = spread_points(points[: 3 * FANOUT], FANOUT) if len(points) > enough else points[:0]
        if len(split) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.split_points)
        self.split_points.append(split)
        self.children.append([])
        nearest = squared_distances(points, split).argmin(axis=1)
        self.children[node] = [self._grow(points[nearest == c], enough) for c in range(len(split))]
        return node

    def place(self, x: np.ndarray, ranges: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The leaf of every vector; with ``ranges``, widen them to take the vectors in."""
        x = x.astype(float)
        leaf = np.zeros(len(x), np.int64)
        waiting = [(0, np.arange(len(x)))] if self.split_points else []
        while waiting:
            node, rows = waiting.pop()
            away = squared_distances(x[rows], self.split_points[node])
            nearest = away.argmin(axis=1)
            for c, child in enumerate(self.children[node]):
                own = nearest == c
                if not own.any():
                    continue
                if ranges is not None:
                    length = (x[rows[own]] ** 2).sum(axis=1)[:, None]
                    seen = np.sqrt(np.hstack([away[own], length]))
                    at = [*range(len(self.split_points[node])), FANOUT]
                    ranges[0][node, at, c] = np.minimum(ranges[0][node, at, c], seen.min(axis=0))
                    ranges[1][node, at, c] = np.maximum(ranges[1][node, at, c], seen.max(axis=0))
                if child < 0:
                    leaf[rows[own]] = ~child
                else:
                    waiting.append((child, rows[own]))
        return leaf

    def no_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(self.split_points), FANOUT + 1, FANOUT)
        return np.full(shape, np.inf), np.full(shape, -np.inf)

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of every query with every leaf's vectors.

        A leaf without vectors has inf and -inf.
        """
        q = queries.astype(float)
        length = (q * q).sum(axis=1)[:, None]
        lowest, highest = np.full((2, len(q), self.leaves), [[[-np.inf]], [[np.inf]]])
        waiting = [(0, np.full(len(q), -np.inf), np.full(len(q), np.inf))] if self.split_points else []
        while waiting:
            node, above_low, above_high = waiting.pop()
            split = self.split_points[node]
            near, far = self.low[node, : len(split)], self.high[node, : len(split)]
            shortest, longest = self.low[node, FANOUT], self.high[node, FANOUT]
            away = np.sqrt(np.maximum(squared_distances(q, split), 0))
            for c, child in enumerate(self.children[node]):
                if shortest[c] > longest[c]:
                    low, high = np.full(len(q), np.inf), np.full(len(q), -np.inf)
                else:
                    closest = np.maximum(away - far[:, c], near[:, c] - away).max(axis=1).clip(0)
                    farthest = (away + far[:, c]).min(axis=1)
                    # One is added for the rounding of square roots.
                    low = (length[:, 0] + shortest[c] ** 2 - farthest**2) / 2 - 1
                    high = (length[:, 0] + longest[c] ** 2 - closest**2) / 2 + 1
                    low, high = np.maximum(low, above_low), np.minimum(high, above_high)
                if child < 0:
                    lowest[:, ~child], highest[:, ~child] = low, high
                else:
                    waiting.append((child, low, high))
        return lowest, highest
