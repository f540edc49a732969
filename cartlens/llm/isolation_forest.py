"""An isolation forest over numeric rows: anomalies are isolated by few random splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 20


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (float(np.log(n - 1)) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class IsolationForest:
    """Trees in one table of nodes; ``roots`` are their first nodes.

    ``feature`` is -1 at a leaf, where ``value`` is the path length of a row
    ending there.  Otherwise rows above ``value`` go to ``right``, others to the next node.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, usual: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, rows: int = 256,
            seed: int = 7) -> IsolationForest:
        """Fit every tree on ``rows`` random rows of the ``usual`` data.

        Splits are drawn over the whole box from ``low`` to ``high``, not just where usual rows lie,
        so a row unlike any of them is soon alone on its side of a split.
        """
        rng = np.random.default_rng(seed)
        roots: list[int] = []
        nodes: list[list[float]] = []

        def grow(part: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> None:
            wide = np.flatnonzero(high > low)
            if len(part) < 2 or depth == LEVELS or not len(wide):
                nodes.append([-1, depth + _expected_path(len(part)), 0])
                return
            chosen = int(rng.choice(wide))
            cut = rng.uniform(low[chosen], high[chosen])
            node = [chosen, cut, 0]
            nodes.append(node)
            left = part[:, chosen] <= cut
            below, above = high.copy(), low.copy()
            below[chosen] = above[chosen] = cut
            grow(part[left], low, below, depth + 1)
            node[2] = len(nodes)
            grow(part[~left], above, high, depth + 1)

        for _ in range(trees):
            roots.append(len(nodes))
            grow(usual[rng.choice(len(usual), min(rows, len(usual)), replace=False)], low, high, 0)
        table = np.array(nodes)
        return cls(np.array(roots), table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int))

    def path_length(self, data: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row; short for anomalies."""
        total = np.zeros(len(data))
        for root in self.roots:
            node = np.full(len(data), root)
            going = np.arange(len(data))
            while len(going):
                at = node[going]
                feature = self.feature[at]
                going, at, feature = going[feature >= 0], at[feature >= 0], feature[feature >= 0]
                node[going] = np.where(data[going, feature] > self.value[at], self.right[at], at + 1)
            total += self.value[node]
        return total / len(self.roots)
