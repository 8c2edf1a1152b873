"""Leaf values of small trees for many rows at once, by table lookups instead of walks from the root.

Each input is first turned into the number of the ensemble's thresholds below it.  For every
tree and input, a table gives for each such number the leaves that it allows, one bit a leaf.
The leaf of a row is the only one that all its inputs allow.
"""

from __future__ import annotations

import numpy as np

#: Trees with more leaves are walked from the root.
MOST_LEAVES = 16
#: Rows looked up at once, so that they stay in the processor's cache.
CHUNK_ROWS = 1 << 13


class LeafMasks:
    """Lookup tables of an ensemble given as flat node arrays; no tree has more than MOST_LEAVES leaves."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray,
                 value: np.ndarray, start: np.ndarray):
        self.cuts = {int(f): np.unique(threshold[feature == f]) for f in np.unique(feature[feature >= 0])}
        place = np.zeros(len(feature), np.int64)
        for f, cuts in self.cuts.items():
            place[feature == f] = np.searchsorted(cuts, threshold[feature == f])
        nodes = [a.tolist() for a in (feature, place, left, right, value)]
        self.trees = [self._tables(*nodes, int(first)) for first in start]

    def _tables(self, feature, place, left, right, value, first: int):
        leaves, masks = np.zeros(MOST_LEAVES), {}
        open_nodes, n = [(first, {})], 0
        while open_nodes:
            node, limits = open_nodes.pop()
            f = feature[node]
            if f >= 0:
                low, high = limits.get(f, (0, len(self.cuts[f])))
                open_nodes.append((first + left[node], limits | {f: (low, min(high, place[node]))}))
                open_nodes.append((first + right[node], limits | {f: (max(low, place[node] + 1), high)}))
                continue
            leaves[n] = value[node]
            for f, (low, high) in limits.items():
                # A leaf is allowed everywhere until a limit of its own rules numbers out.
                table = masks.setdefault(f, np.full(len(self.cuts[f]) + 1, (1 << MOST_LEAVES) - 1, np.uint16))
                table[:low] &= ~np.uint16(1 << n)
                table[high + 1:] &= ~np.uint16(1 << n)
            n += 1
        values = np.zeros((2, 256))
        for leaf in range(n):
            values[leaf // 8, 1 << leaf % 8] = leaves[leaf]
        used = np.uint16((1 << n) - 1)
        return [(f, table & used) for f, table in masks.items()], values if n > 8 else values[:1], leaves[0]

    def numbers(self, x: np.ndarray) -> np.ndarray:
        """Per input and row, how many of the input's thresholds lie below the row's value."""
        kind = np.min_scalar_type(max(map(len, self.cuts.values()), default=0))
        found = np.zeros((x.shape[1], len(x)), kind)
        for f, cuts in self.cuts.items():
            found[f] = np.searchsorted(cuts, x[:, f], side="left")
        return found

    def add(self, total: np.ndarray, numbers: np.ndarray, tree: int) -> None:
        """Add a tree's leaf value to each row's total."""
        masks, values, only = self.trees[tree]
        if not masks:
            total += only
            return
        for first in range(0, len(total), CHUNK_ROWS):
            rows = slice(first, first + CHUNK_ROWS)
            leaf = masks[0][1].take(numbers[masks[0][0], rows])
            for f, table in masks[1:]:
                leaf &= table.take(numbers[f, rows])
            step = values[0].take(leaf & 255)
            if len(values) > 1:
                step += values[1].take(leaf >> 8)
            total[rows] += step
