"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins at its quantiles. Boosting visits the features in
turn, over and over; each visit fits a shallow tree on that feature alone to the
current residuals and adds a small share of it to the feature's lookup table.
Afterwards the feature pairs that explain most of what is left get
two-dimensional tables in the same way. A score is the sum of one table entry
per feature and pair, so scoring a batch is a few vectorised additions, and
every table can be read and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    features: list[str]
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    intercept: float
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[b[k]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[b[i] // COARSE, b[j] // COARSE]
        return 1 / (1 + np.exp(-total))


#: Neighbouring bins that a pair's table takes together.
COARSE = 4


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Leaf values over the bins of one feature, splitting greedily where the gain is highest."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    cuts = [0, len(gradient)]
    value = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + smooth)
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                m = np.arange(a + 1, b)
                gain = value(a, m) + value(m, b) - value(a, b)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (float(gain[k]), int(m[k]))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + smooth)
    return out


def fit(
    x: np.ndarray,
    label: np.ndarray,
    features: list[str],
    n_bins: int = 32,
    rounds: int = 150,
    n_pairs: int = 5,
    pair_rounds: int = 60,
    rate: float = 0.1,
    leaves: int = 3,
    smooth: float = 1.0,
) -> AdditiveModel:
    """Fit on rows of features and 0/1 labels; with no rows, every score is 0.5."""
    y = np.asarray(label, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, k], quantiles)) if len(x) else np.empty(0) for k in range(len(features))]
    model = AdditiveModel(features, edges, [np.zeros(n_bins) for _ in features], float(np.log(share / (1 - share))))
    if not len(x):
        return model
    b = model.bins(x)
    total = np.full(len(x), model.intercept)
    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            p = 1 / (1 + np.exp(-total))
            gradient = np.bincount(b[k], y - p, n_bins)
            step = rate * _tree(gradient, np.bincount(b[k], p * (1 - p), n_bins), leaves, smooth)
            table += step
            total += step[b[k]]
    side = -(-n_bins // COARSE)
    cell = lambda i, j: (b[i] // COARSE) * side + b[j] // COARSE

    def strength(pair: tuple[int, int]) -> float:
        p, c = 1 / (1 + np.exp(-total)), cell(*pair)
        g, w = np.bincount(c, y - p, side * side), np.bincount(c, p * (1 - p), side * side)
        return float((g**2 / (w + smooth)).sum())

    model.pairs = sorted(combinations(range(len(features)), 2), key=strength, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(pair_rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            p, c = 1 / (1 + np.exp(-total)), cell(*pair)
            g, w = np.bincount(c, y - p, side * side), np.bincount(c, p * (1 - p), side * side)
            step = rate * g / (w + smooth)
            table += step.reshape(side, side)
            total += step[c]
    return model
