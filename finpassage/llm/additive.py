"""Generalised additive model with pairwise interactions, fitted by cyclic boosting.

Every feature is cut into quantile bins. Each round visits all features in turn and adds one
shallow tree over that feature's bins, so each feature ends up with its own lookup table. The
strongest pairs of features then get small two-way tables in the same way. A score is a sum
of table entries, and each entry can be read and questioned on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

RIDGE = 5.0


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    #: (first feature, second feature, table by their coarse bins)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        score = np.full(len(x), self.intercept)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            score += table[np.searchsorted(edges, column, side="right")]
        coarse = [np.searchsorted(edges, column, side="right") for column, edges in zip(x.T, self.pair_edges)]
        for a, b, table in self.pairs:
            score += table[coarse[a], coarse[b]]
        return _logistic(score)


def _logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _quantile_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, cuts)) for column in x.T]


def _tree(slope: np.ndarray, curve: np.ndarray, splits: int = 2) -> np.ndarray:
    """Newton steps of a tree with ``splits`` cuts over ordered bins: one value per bin."""
    slope_sum, curve_sum = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(curve))

    def part(lo, hi):
        return slope_sum[hi] - slope_sum[lo], curve_sum[hi] - curve_sum[lo] + RIDGE

    def gain(lo, hi):
        g, h = part(lo, hi)
        return g * g / h

    cuts = [0, len(slope)]
    for _ in range(min(splits, len(slope) - 1)):
        options = []
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo > 1:
                at = np.arange(lo + 1, hi)
                gains = gain(lo, at) + gain(at, hi) - gain(lo, hi)
                options.append((gains.max(), int(at[gains.argmax()])))
        cuts = sorted([*cuts, max(options)[1]])
    step = np.zeros(len(slope))
    for lo, hi in zip(cuts, cuts[1:]):
        g, h = part(lo, hi)
        step[lo:hi] = g / h
    return step


def _cross_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Best tree with one cut on either axis of a two-way table: its gain and its steps."""
    g, h = slope.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)
    if min(g.shape) < 2:
        return 0.0, np.zeros_like(slope)

    def quarters(t):
        near = t[:-1, :-1]
        right, below = t[:-1, -1:] - near, t[-1:, :-1] - near
        return near, right, below, t[-1, -1] - near - right - below

    gains = sum(a * a / (b + RIDGE) for a, b in zip(quarters(g), quarters(h)))
    row, col = np.unravel_index(gains.argmax(), gains.shape)
    step = np.empty_like(slope, dtype=float)
    for rows in (slice(0, row + 1), slice(row + 1, None)):
        for cols in (slice(0, col + 1), slice(col + 1, None)):
            step[rows, cols] = slope[rows, cols].sum() / (curve[rows, cols].sum() + RIDGE)
    return float(gains[row, col]), step


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15,
        pair_bins: int = 8, n_pairs: int = 6, pair_rounds: int = 40) -> AdditiveModel:
    """Fit on a feature matrix and 0/1 labels.

    With no rows every score is 0.5; with one label only, the scores lean towards that label
    whatever the features are.
    """
    positives = float(y.sum()) if len(y) else 0.0
    model = AdditiveModel(float(np.log((positives + 0.5) / (len(y) - positives + 0.5))))
    if not 0 < positives < len(y):
        return model
    model.edges, model.pair_edges = _quantile_edges(x, bins), _quantile_edges(x, pair_bins)
    codes = [np.searchsorted(e, column, side="right") for column, e in zip(x.T, model.edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    score = np.full(len(y), model.intercept)
    for _ in range(rounds):
        for code, table in zip(codes, model.tables):
            p = _logistic(score)
            step = rate * _tree(np.bincount(code, y - p, len(table)), np.bincount(code, p * (1 - p), len(table)))
            table += step
            score += step[code]

    coarse = [np.searchsorted(e, column, side="right") for column, e in zip(x.T, model.pair_edges)]
    sizes = [len(e) + 1 for e in model.pair_edges]

    def tree_of(a: int, b: int) -> tuple[float, np.ndarray]:
        p, shape = _logistic(score), (sizes[a], sizes[b])
        code = coarse[a] * sizes[b] + coarse[b]
        return _cross_tree(np.bincount(code, y - p, shape[0] * shape[1]).reshape(shape),
                           np.bincount(code, p * (1 - p), shape[0] * shape[1]).reshape(shape))

    gains = {(a, b): tree_of(a, b)[0] for a in range(len(sizes)) for b in range(a + 1, len(sizes))}
    model.pairs = [(a, b, np.zeros((sizes[a], sizes[b]))) for a, b in sorted(gains, key=gains.get)[-n_pairs:]]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            step = rate * tree_of(a, b)[1]
            table += step
            score += step[coarse[a], coarse[b]]
    return model
