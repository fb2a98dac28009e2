"""Small gradient-boosted trees for two classes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of depth two: each is (feature, cut) at the root and at both sides, and four leaf values."""

    prior: float = 0.0
    trees: list[tuple] = field(default_factory=list)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.prior)
        for (f, cut), sides, leaves in self.trees:
            right = rows[:, f] > cut
            deep = np.where(right, rows[:, sides[1][0]] > sides[1][1], rows[:, sides[0][0]] > sides[0][1])
            total += np.array(leaves)[2 * right + deep]
        return total


def _best_split(rows: np.ndarray, error: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and cut that lower the loss most."""
    best, split = -1.0, (0, np.inf)
    for f in range(rows.shape[1]):
        values, group = np.unique(rows[:, f], return_inverse=True)
        if len(values) < 2:
            continue
        g, h = np.cumsum(np.bincount(group, error))[:-1], np.cumsum(np.bincount(group, curve))[:-1]
        gain = g ** 2 / (h + 1) + (error.sum() - g) ** 2 / (curve.sum() - h + 1)
        if gain.max() > best:
            best, at = gain.max(), int(gain.argmax())
            split = (f, float(values[at] + values[at + 1]) / 2)
    return split


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, rate: float = 0.3) -> BoostedTrees:
    """Boost trees on feature rows labelled 0 or 1, by Newton steps on the logistic loss."""
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    odds = np.full(len(rows), model.prior)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        error, curve = labels - p, p * (1 - p)
        root = _best_split(rows, error, curve)
        right = rows[:, root[0]] > root[1]
        sides = [_best_split(rows[part], error[part], curve[part]) if part.any() else (0, np.inf) for part in (~right, right)]
        deep = np.where(right, rows[:, sides[1][0]] > sides[1][1], rows[:, sides[0][0]] > sides[0][1])
        leaf = 2 * right + deep
        leaves = rate * np.bincount(leaf, error, 4) / (np.bincount(leaf, curve, 4) + 1)
        model.trees.append((root, sides, leaves.tolist()))
        odds += leaves[leaf]
    return model
