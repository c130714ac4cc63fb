"""Trees as balanced parentheses, with the lowest excess of each block to find closing ones."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A tree in depth-first order: each node opens, holds its subtree and closes.

    The excess is the number of nodes open after a position. A tree over the blocks' lowest excess finds where a
    node closes without reading what lies between.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = -(-len(opens) // BLOCK)
        self.leaves = 1 << max(blocks - 1, 0).bit_length()
        self.low = np.full(2 * self.leaves, np.iinfo(np.int64).max)
        padded = np.pad(self.excess, (0, blocks * BLOCK - len(opens)), constant_values=self.low[0])
        self.low[self.leaves:self.leaves + blocks] = padded.reshape(-1, BLOCK).min(axis=1)
        self.padded = padded
        for size in (1 << k for k in range(self.leaves.bit_length() - 2, -1, -1)):
            self.low[size:2 * size] = self.low[2 * size:4 * size].reshape(-1, 2).min(axis=1)

    def _scan(self, at: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first position from ``at`` to the end of its block whose excess is below ``below``, else -1."""
        found = np.full(len(at), -1)
        left = np.arange(len(at))
        at = at.copy()
        while len(left):
            hit = self.padded[at[left]] < below[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] % BLOCK != 0]
        return found

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the nodes that open at ``at`` close."""
        level = self.excess[at]
        closes = self._scan(at, level)
        far = np.flatnonzero(closes < 0)
        node, below = at[far] // BLOCK + self.leaves, level[far]
        climbing = np.arange(len(far))
        while len(climbing):  # to the next subtree on the right that falls low enough
            right = node[climbing] & 1 == 1
            node[climbing] = np.where(right, node[climbing] >> 1, node[climbing] + 1)
            climbing = climbing[right | (self.low[node[climbing]] >= below[climbing])]
        while np.any(node < self.leaves):  # down to its first such block
            inner = np.flatnonzero(node < self.leaves)
            left = 2 * node[inner]
            node[inner] = np.where(self.low[left] < below[inner], left, left + 1)
        closes[far] = self._scan((node - self.leaves) * BLOCK, below)
        return closes

    def childless_before(self) -> np.ndarray:
        """For each position, and the end, how many nodes without children open before it."""
        pairs = self.opens & ~np.append(self.opens[1:], True)
        return np.concatenate([[0], np.cumsum(pairs)])
