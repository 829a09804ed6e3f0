"""An isolation forest: rows that few random splits set apart from the usual ones are odd.

Its trees grow a level at a time, on all rows. `ranges` looks at some of the rows
and tells where each open node's values lie; `grow` takes that from all rows
together and splits the nodes. So tasks can share the rows among them.

Known odd rows may come along. They widen the range in which a split may fall,
so that statistics which usual rows never vary in are split too, but path lengths
count usual rows alone.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

TREES, HEIGHT = 200, 8
SIZE = 2 ** (HEIGHT + 1)  # each tree is a complete one: children of i are 2i and 2i + 1


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """The mean path length of an unsuccessful search among n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    def __init__(self, seed: int = 11):
        self.random = np.random.default_rng(seed)
        self.level = self.usual = 0
        self.column = np.full((TREES, SIZE), -1)
        self.value = np.zeros((TREES, SIZE))
        self.depth = np.zeros((TREES, SIZE))

    def _node(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """The node of the tree that each row has come to."""
        node, at = np.ones(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self.level):
            column = self.column[tree, node]
            right = rows[at, np.maximum(column, 0)] > self.value[tree, node]
            node = np.where(column >= 0, 2 * node + right, node)
        return node

    def ranges(self, parts: Iterable[tuple[np.ndarray, np.ndarray]], columns: int) -> tuple[np.ndarray, ...]:
        """Of the open nodes that some row is in: tree * SIZE + node, usual rows, least and greatest values.

        parts: rows, and which of them are usual.
        """
        width = 2 ** self.level
        many, usual_rows = np.zeros(TREES * width, np.int64), np.zeros(TREES * width, np.int64)
        low, high = np.full((TREES * width, columns), np.inf), np.full((TREES * width, columns), -np.inf)
        for rows, usual in parts:
            for tree in range(TREES):
                at = self._node(tree, rows) - width
                here = at >= 0
                at = at[here] + tree * width
                many += np.bincount(at, minlength=len(many))
                usual_rows += np.bincount(at[usual[here]], minlength=len(many))
                np.minimum.at(low, at, rows[here])
                np.maximum.at(high, at, rows[here])
        found = np.flatnonzero(many)
        return found // width * SIZE + width + found % width, usual_rows[found], low[found], high[found]

    def grow(self, node: np.ndarray, usual: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Split the open nodes, each of which comes once, in ascending order."""
        if self.level == 0:
            self.usual = int(usual[0])
        tree, node = np.divmod(node, SIZE)
        wide = (low < high) & (usual > 0)[:, None] & (self.level < HEIGHT)
        column = np.where(wide, self.random.random(wide.shape), -1).argmax(axis=1)
        at = np.arange(len(node))
        self.column[tree, node] = np.where(wide.any(axis=1), column, -1)
        self.value[tree, node] = self.random.uniform(low[at, column], high[at, column])
        self.depth[tree, node] = self.level + _usual_depth(usual)
        self.level += self.level < HEIGHT

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher is odder."""
        total = np.zeros(len(rows))
        for tree in range(TREES):
            total += self.depth[tree, self._node(tree, rows)]
        return 2.0 ** (-total / TREES / max(float(_usual_depth(self.usual)), 1e-9))
