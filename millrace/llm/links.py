"""Union-find for reducing the edges that a task finds to at most one per node."""

from __future__ import annotations

import numpy as np

from millrace.llm.tasks import Columns

EDGE_SCHEMA = "a long, b long"


class UnionFind:
    """Track the connected components of a task's nodes, which are addressed by index."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._root = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self._root[left], self._root[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def edges(self) -> Columns:
        """Return one edge from each non-root node to the root of its component."""
        leaves = np.flatnonzero(self._root != np.arange(len(self._root)))
        return {"a": self._nodes[leaves], "b": self._nodes[self._root[leaves]]}
