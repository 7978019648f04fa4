"""All pairs of unit vectors within a distance, by walking two cover trees at once.

Each node covers its vectors with a ball around one of them, and its children have at most half
its radius.  A pair of nodes whose balls are too far apart is dropped whole, one whose balls
lie close enough together is taken whole, and any other is split further.
"""

from __future__ import annotations

import numpy as np

#: Nodes with so few vectors are not split; pairs of nodes with so few pairs are compared directly.
LEAF, DIRECT = 32, 65_536
#: A pair of nodes costs about as much as comparing this many pairs of vectors.
STEP = 10_000
#: Room for rounding in distances; pairs this near the bound are compared directly.
MARGIN = 1e-6
_ROWS = 1024


def radius_of(least: float) -> float:
    """The distance of unit vectors with this cosine."""
    return float(np.sqrt(max(0.0, 2 - 2 * least)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def bounds(apart: np.ndarray, a: np.ndarray, b: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of balls are wholly within ``reach``, and which may be in part.

    ``apart`` holds the distances of their centres, and ``a`` and ``b`` their radii.
    """
    both = a[:, None] + b
    whole = apart + both < reach - MARGIN
    return whole, (apart - both <= reach + MARGIN) & ~whole


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest one it is connected with by the edges from ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


class Node:
    """The vectors numbered ``members``, all within ``radius`` of the first one."""

    __slots__ = ("members", "radius", "_level", "_children", "centres", "radii")

    def __init__(self, members: np.ndarray, radius: float, level: float):
        self.members, self.radius, self._level, self._children = members, radius, level, None

    def children(self, vectors: np.ndarray) -> list[Node]:
        """Nodes with at most half the radius; made when first needed."""
        if self._children is None:
            parts = [self]
            while len(parts) == 1 and len(self.members) > LEAF and self._level > MARGIN:
                self._level /= 2
                parts = _net(vectors, self.members, self._level)
            self._children = parts
            self.centres = vectors[[node.members[0] for node in parts]]
            self.radii = np.array([node.radius for node in parts])
        return self._children


def _net(vectors: np.ndarray, members: np.ndarray, level: float) -> list[Node]:
    """Nodes around members that are more than ``level`` apart, which cover all members."""
    nodes, left = [], members
    while len(left):
        apart = distances(vectors[left[:256]], vectors[left])
        np.fill_diagonal(apart, 0)
        free = np.ones(len(left), bool)
        for place, row in enumerate(apart):
            if free[place]:
                covered = free & (row <= level)
                free &= ~covered
                covered[place] = False
                group = np.concatenate([left[place : place + 1], left[covered]])
                nodes.append(Node(group, float(row[covered].max(initial=0)), level))
        left = left[free]
    return nodes


class Links:
    """How many vectors each one is linked with, and edges that connect all that are linked.

    ``copies`` tells how often each vector counts.
    """

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, least: float):
        self.vectors, self.copies, self.least, self.reach = vectors, copies, least, radius_of(least)
        self.counts = np.zeros(len(vectors), "i8")
        self._edges, self._n_edges = [], 0

    def tree(self, members: np.ndarray) -> Node:
        return Node(members, 2.0, 2.0)

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        self._edges.append((a, b))
        self._n_edges += len(a)
        if self._n_edges > 4 * len(self.vectors) + 1_000_000:
            root = self.roots()
            self._edges, self._n_edges = [(np.arange(len(root)), root)], len(root)

    def roots(self) -> np.ndarray:
        """For each vector the first one that it is connected with."""
        a, b = (np.concatenate(ends) for ends in zip(*self._edges)) if self._edges else (np.zeros(0, "i8"),) * 2
        return roots(a, b, len(self.vectors))

    def _take_whole(self, a: np.ndarray, b: np.ndarray) -> None:
        if a is b:
            self.counts[a] += self.copies[a].sum() - self.copies[a]
        else:
            self.counts[a] += self.copies[b].sum()
            self.counts[b] += self.copies[a].sum()
            self._connect(b, np.full(len(b), a[0]))
        self._connect(a, np.full(len(a), b[0]))

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        for start in range(0, len(a), _ROWS):
            rows = a[start : start + _ROWS]
            close = self.vectors[rows] @ self.vectors[b].T >= self.least
            if a is b:
                close[np.arange(len(rows)), np.arange(start, start + len(rows))] = False
            if close.any():
                self.counts[rows] += close @ self.copies[b]
                if a is not b:
                    self.counts[b] += self.copies[rows] @ close
                left, right = np.nonzero(close)
                self._connect(rows[left], b[right])

    def join(self, a: Node, b: Node) -> None:
        """Finds the links between the vectors of two nodes, or within one if it is given twice."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            if a is b and 2 * a.radius < self.reach - MARGIN:
                self._take_whole(a.members, a.members)
            elif len(a.members) * len(b.members) <= DIRECT:
                self._compare(a.members, b.members)
            else:
                open_pairs += self._split(a, b)

    def _split(self, a: Node, b: Node) -> list[tuple[Node, Node]]:
        """Takes or drops pairs of children, and returns the rest; compares all if that is no more work."""
        ones, others = a.children(self.vectors), b.children(self.vectors)
        sizes = np.array([len(node.members) for node in others])
        whole, rest, work = [], [], 0
        for start in range(0, len(ones), _ROWS):
            apart = distances(a.centres[start : start + _ROWS], b.centres)
            inside, may = bounds(apart, a.radii[start : start + _ROWS], b.radii, self.reach)
            if a is b:  # each pair once, and each node with itself if it has more than one vector
                later = np.arange(len(others)) > np.arange(start, start + len(apart))[:, None]
                inside, may = inside & later, may & later
                places = np.arange(start, start + len(apart))
                may[np.arange(len(apart)), places] = sizes[places] > 1
            whole.append(np.argwhere(inside) + [start, 0])
            rest.append(np.argwhere(may) + [start, 0])
            own = np.array([len(node.members) for node in ones[start : start + _ROWS]])
            work += int(own @ (inside | may) @ sizes)
        if 4 * work + STEP * sum(map(len, whole + rest)) > len(a.members) * len(b.members):
            self._compare(a.members, b.members)
            return []
        for i, j in np.concatenate(whole):
            self._take_whole(ones[i].members, others[j].members)
        return [(ones[i], others[j]) for i, j in np.concatenate(rest)]
