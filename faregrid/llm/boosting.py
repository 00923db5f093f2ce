"""Small gradient-boosted trees that are fitted on a sample and run as Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """``feature <= threshold`` leads to ``low``, anything else to ``high``."""

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def tree_sql(tree: Tree) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    return f"IF({tree.feature} <= {tree.threshold!r}D, {tree_sql(tree.low)}, {tree_sql(tree.high)})"


def tree_scores(tree: Tree, rows: dict[str, np.ndarray], size: int) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(size, tree)
    low = rows[tree.feature] <= tree.threshold
    return np.where(low, tree_scores(tree.low, rows, size), tree_scores(tree.high, rows, size))


def grow(rows: dict[str, np.ndarray], slope: np.ndarray, bend: np.ndarray, depth: int, least: float, cuts: int) -> Tree:
    """A regression tree for the log-loss with gradients ``slope`` and second derivatives ``bend``."""

    def worth(s: np.ndarray, b: np.ndarray) -> np.ndarray:
        return s * s / (b + 1.0)

    leaf = float(-slope.sum() / (bend.sum() + 1.0))
    if not depth:
        return leaf
    best, chosen = 1e-6, None
    for name, values in rows.items():
        distinct = np.unique(values)
        middles = (distinct[1:] + distinct[:-1]) / 2
        if len(middles) > cuts:
            middles = np.unique(np.quantile(middles, np.linspace(0, 1, cuts)))
        if not len(middles):
            continue
        order = np.argsort(values, kind="stable")
        at = np.searchsorted(values[order], middles, side="right")
        low_slope, low_bend = np.r_[0, np.cumsum(slope[order])][at], np.r_[0, np.cumsum(bend[order])][at]
        high_slope, high_bend = slope.sum() - low_slope, bend.sum() - low_bend
        gain = worth(low_slope, low_bend) + worth(high_slope, high_bend) - worth(slope.sum(), bend.sum())
        gain[(low_bend < least) | (high_bend < least)] = 0
        if gain.max() > best:
            best, chosen = float(gain.max()), (name, float(middles[int(gain.argmax())]))
    if not chosen:
        return leaf
    low = rows[chosen[0]] <= chosen[1]
    sides = [
        grow({k: v[side] for k, v in rows.items()}, slope[side], bend[side], depth - 1, least, cuts) for side in (low, ~low)
    ]
    return Split(*chosen, *sides)


@dataclass(frozen=True)
class BoostedTrees:
    start: float
    trees: tuple[Tree, ...]

    def scores(self, rows: dict[str, np.ndarray], size: int) -> np.ndarray:
        """Log-odds of the rows."""
        return self.start + sum((tree_scores(tree, rows, size) for tree in self.trees), np.zeros(size))

    def sql(self) -> str:
        """The log-odds as an SQL expression over the features' names."""
        return " + ".join([f"{self.start!r}D", *map(tree_sql, self.trees)])


def fit(
    rows: dict[str, np.ndarray], positive: np.ndarray, rounds: int = 20, depth: int = 3, rate: float = 0.3, least: float = 1.0, cuts: int = 64
) -> BoostedTrees:
    """Boost ``rounds`` trees on the log-loss; with one class only, the model is a constant."""
    share = (positive.sum() + 0.5) / (len(positive) + 1)
    start, trees = float(np.log(share / (1 - share))), []
    score = np.full(len(positive), start)
    while len(trees) < rounds and positive.any() and not positive.all():
        chance = 1 / (1 + np.exp(-score))
        tree = scaled(grow(rows, chance - positive, chance * (1 - chance), depth, least, cuts), rate)
        trees.append(tree)
        score += tree_scores(tree, rows, len(positive))
    return BoostedTrees(start, tuple(trees))


def scaled(tree: Tree, rate: float) -> Tree:
    if isinstance(tree, float):
        return tree * rate
    return Split(tree.feature, tree.threshold, scaled(tree.low, rate), scaled(tree.high, rate))
