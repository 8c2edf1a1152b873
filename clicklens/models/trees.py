"""Decision-tree ensembles fitted inside one task on a bounded table of rows.

The learners here take plain numpy arrays: a matrix of features without missing
values, 0/1 labels and, for boosting, settings.  Splits compare raw feature values
with thresholds, so a fitted ensemble scores new rows without any other state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from clicklens.models.leaf_masks import MOST_LEAVES, LeafMasks


@dataclass(frozen=True)
class BoostSettings:
    """Logistic-loss boosting; leaf values are Newton steps.

    ``least_squares`` picks splits by fit to the gradients instead of Newton gain.
    """

    rounds: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    l1: float = 0.0
    l2: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    min_weight: float = 0.0
    min_rows: int = 1
    max_leaves: int | None = None
    max_step: float = 0.0
    positive_weight: float = 1.0
    max_bins: int = 256
    seed: int = 0
    least_squares: bool = False


@dataclass
class Ensemble:
    """Trees as rows of flat node arrays; ``feature`` is -1 at leaves.

    ``start`` holds each tree's first node, and children are offsets from it.
    The score of a row is ``base`` plus the sum of its leaf values.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: np.ndarray
    base: float = 0.0

    @property
    def n_trees(self) -> int:
        return len(self.start)

    @cached_property
    def _steps(self) -> tuple[np.ndarray, ...]:
        """Per node its input and threshold, and its two children one after the other; a leaf leads to itself."""
        inner, own = self.feature >= 0, np.arange(len(self.feature))
        first = np.repeat(self.start, np.diff(np.append(self.start, len(own))))
        children = np.stack([np.where(inner, first + self.left, own), np.where(inner, first + self.right, own)], 1)
        return inner, np.where(inner, self.feature, 0), np.where(inner, self.threshold, np.inf), children.ravel()

    def leaf_values(self, x: np.ndarray, tree: int) -> np.ndarray:
        inner, feature, threshold, children = self._steps
        cells, leaf = np.ascontiguousarray(x).ravel(), np.full(len(x), self.start[tree])
        rows = np.arange(len(x))
        node, row_start = leaf.copy(), rows * x.shape[1]
        while len(rows):
            # Rows at a leaf stay there, so they are taken out only now and then.
            for _ in range(4):
                goes_right = ~(cells.take(feature.take(node) + row_start) <= threshold.take(node))
                node = children.take(2 * node + goes_right)
            leaf[rows] = node
            open_rows = inner.take(node)
            rows, node, row_start = rows[open_rows], node[open_rows], row_start[open_rows]
        return self.value[leaf]

    @cached_property
    def masks(self) -> LeafMasks | None:
        """Lookup tables for scoring, if all trees are small."""
        inner = np.add.reduceat(self.feature >= 0, self.start, dtype=np.int64)
        if inner.max() >= MOST_LEAVES:
            return None
        return LeafMasks(self.feature, self.threshold, self.left, self.right, self.value, self.start)

    def prepared(self, x: np.ndarray) -> np.ndarray:
        """The rows, one per column, in the smallest form that gives the same scores."""
        return self.masks.numbers(x) if self.masks else x.T

    def running_scores(self, prepared: np.ndarray) -> Iterator[np.ndarray]:
        """The rows' scores after each tree, in one array that the next tree changes."""
        total = np.full(prepared.shape[1], self.base)
        for tree in range(self.n_trees):
            if self.masks:
                self.masks.add(total, prepared, tree)
            else:
                total += self.leaf_values(prepared.T, tree)
            yield total

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for total in self.running_scores(self.prepared(x)):
            pass
        return total

    def first(self, trees: int) -> Ensemble:
        """The ensemble cut to its first trees."""
        end = self.start[trees] if trees < self.n_trees else len(self.feature)
        return Ensemble(self.feature[:end], self.threshold[:end], self.left[:end], self.right[:end],
                        self.value[:end], self.start[:trees], self.base)


def _stack(trees: list[dict[str, np.ndarray]], base: float = 0.0) -> Ensemble:
    sizes = [len(t["feature"]) for t in trees]
    joined = {k: np.concatenate([t[k] for t in trees]) for k in ("feature", "threshold", "left", "right", "value")}
    return Ensemble(**joined, start=np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64), base=base)


def logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def cut_points(x: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Per feature, thresholds between its distinct values, at most ``max_bins`` - 1, at even quantiles."""
    edges = []
    for column in x.T:
        values = np.unique(column)
        if len(values) > max_bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, max_bins), method="lower"))
        edges.append(values[:-1])
    return edges


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Feature-major bin numbers: how many cut points lie below each value."""
    kind = np.min_scalar_type(max(map(len, edges)))
    return np.stack([np.searchsorted(e, column, side="left").astype(kind) for e, column in zip(edges, x.T)])


class _Nodes:
    """Nodes of a tree under construction."""

    def __init__(self):
        self.rows: list[list[float]] = []

    def add(self, value: float) -> int:
        self.rows.append([-1, 0.0, 0, 0, value])
        return len(self.rows) - 1

    def split(self, node: int, feature: int, threshold: float, left: int, right: int) -> None:
        self.rows[node][:4] = [feature, threshold, left, right]

    def arrays(self) -> dict[str, np.ndarray]:
        table = np.array(self.rows, float).T
        names = ("feature", "threshold", "left", "right", "value")
        return {n: c.astype(np.int64) if n in ("feature", "left", "right") else c for n, c in zip(names, table)}


def _grow(bins: np.ndarray, edges: list[np.ndarray], g: np.ndarray, h: np.ndarray, s: BoostSettings,
          rng: np.random.Generator, columns: np.ndarray, per_node: int | None = None
          ) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """One tree on the rows with their gradients and weights, level by level; its leaf value for each row.

    ``per_node`` features are drawn at random for each node; None allows all ``columns``.
    """
    def leaf(gradient, weight):
        step = -np.sign(gradient) * np.maximum(np.abs(gradient) - s.l1, 0) / np.maximum(weight + s.l2, 1e-12)
        return s.learning_rate * (np.clip(step, -s.max_step, s.max_step) if s.max_step else step)

    def gain(gradient, weight):
        return np.maximum(np.abs(gradient) - s.l1, 0) ** 2 / np.maximum(weight + s.l2, 1e-12)

    nodes = _Nodes()
    out = np.full(bins.shape[1], leaf(g.sum(), h.sum()))
    rows, place, open_nodes, leaves = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.int64), [nodes.add(out[0])], 1
    for _ in range(s.depth):
        k = len(open_nodes)
        if not k or leaves == s.max_leaves:
            break
        own_g, own_h = g[rows], h[rows]
        total_g, total_h = np.bincount(place, own_g, k), np.bincount(place, own_h, k)
        total_n = np.bincount(place, minlength=k)
        unsplit = None if s.least_squares else gain(total_g, total_h)[:, None]
        allowed = None
        if per_node is not None:
            allowed = np.zeros((len(columns), k), bool)
            np.put_along_axis(allowed, rng.random(allowed.shape).argsort(0)[:per_node], True, 0)
        best = np.full(k, 1e-9)
        feature, cut = np.full(k, -1), np.zeros(k, np.int64)
        for c, column in enumerate(columns):
            if not len(edges[column]):
                continue
            if allowed is not None and not allowed[c].any():
                continue
            width = len(edges[column]) + 1
            cell = place * width + bins[column]
            left_g = np.bincount(cell, own_g, k * width).reshape(k, width).cumsum(1)[:, :-1]
            left_h = np.bincount(cell, own_h, k * width).reshape(k, width).cumsum(1)[:, :-1]
            left_n = np.bincount(cell, minlength=k * width).reshape(k, width).cumsum(1)[:, :-1]
            right_g, right_h, right_n = total_g[:, None] - left_g, total_h[:, None] - left_h, total_n[:, None] - left_n
            if s.least_squares:
                value = left_g ** 2 / np.maximum(left_n, 1) + right_g ** 2 / np.maximum(right_n, 1) \
                    - (total_g ** 2 / np.maximum(total_n, 1))[:, None]
            else:
                value = gain(left_g, left_h) + gain(right_g, right_h) - unsplit
            fits = (np.minimum(left_n, right_n) >= s.min_rows) & (np.minimum(left_h, right_h) >= s.min_weight)
            value = np.where(fits, value, -np.inf)
            at = value.argmax(1)
            value = value[np.arange(k), at]
            better = value > best if allowed is None else (value > best) & allowed[c]
            best[better], feature[better], cut[better] = value[better], column, at[better]
        chosen = np.flatnonzero(feature >= 0)
        if s.max_leaves and leaves + len(chosen) > s.max_leaves:
            chosen = np.sort(chosen[np.argsort(-best[chosen], kind="stable")[:s.max_leaves - leaves]])
        leaves += len(chosen)
        if not len(chosen):
            break
        child = np.full(k, -1)
        child[chosen] = 2 * np.arange(len(chosen))
        split = child[place] >= 0
        if not split.all():
            rows, place, bins = rows[split], place[split], bins.compress(split, 1)
        place = child[place] + (bins[feature[place], np.arange(len(rows))] > cut[place])
        values = leaf(np.bincount(place, g[rows], 2 * len(chosen)), np.bincount(place, h[rows], 2 * len(chosen)))
        out[rows] = values[place]
        fresh = [nodes.add(v) for v in values]
        for i, node in enumerate(chosen):
            nodes.split(open_nodes[node], feature[node], edges[feature[node]][cut[node]], fresh[2 * i], fresh[2 * i + 1])
        open_nodes = fresh
    return nodes.arrays(), out


def fit_boosted(x: np.ndarray, y: np.ndarray, s: BoostSettings) -> Ensemble:
    """Gradient boosting with logistic loss; scores are log-odds."""
    rng = np.random.default_rng(s.seed)
    edges = cut_points(x, s.max_bins)
    bins, weight = to_bins(x, edges), np.where(y > 0, s.positive_weight, 1.0)
    share = np.clip((weight * y).sum() / max(weight.sum(), 1e-12), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin, trees = np.full(len(y), base), []
    n_columns = max(1, round(s.column_share * x.shape[1]))
    for _ in range(s.rounds):
        p = logistic(margin)
        g, h = weight * (p - y), weight * p * (1 - p)
        columns = np.sort(rng.permutation(x.shape[1])[:n_columns]) if n_columns < x.shape[1] else np.arange(x.shape[1])
        if s.row_share < 1:
            is_drawn = rng.random(len(y)) < s.row_share
            drawn, others = np.flatnonzero(is_drawn), np.flatnonzero(~is_drawn)
            # Unlike an index, take keeps the bins of a feature together in memory.
            tree, step = _grow(bins.take(drawn, 1), edges, g[drawn], h[drawn], s, rng, columns)
            margin[drawn] += step
            margin[others] += _stack([tree]).leaf_values(x[others], 0)
        else:
            tree, step = _grow(bins, edges, g, h, s, rng, columns)
            margin += step
        trees.append(tree)
    return _stack(trees, base)


#: Fewest rows in a leaf of a forest; smaller leaves only repeat the chance outcome of a few clicks.
LEAF_ROWS = 20
#: Trees that are grown until their leaves are pure, or cannot be split.
_FULL = BoostSettings(depth=64, learning_rate=1.0, l2=0.0, min_rows=LEAF_ROWS)


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int, seed: int) -> Ensemble:
    """Random forest: bootstrap rows, the best split among sqrt(features) per node; scores are probabilities."""
    rng = np.random.default_rng(seed)
    edges = cut_points(x, 256)
    bins, grown = to_bins(x, edges), []
    for _ in range(trees):
        drawn = rng.integers(0, len(y), len(y))
        tree, _ = _grow(bins.take(drawn, 1), edges, -y[drawn].astype(float), np.ones(len(y)), _FULL, rng,
                        np.arange(x.shape[1]), per_node=max(1, int(np.sqrt(x.shape[1]))))
        grown.append(tree | {"value": tree["value"] / trees})
    return _stack(grown)


def fit_extra_trees(x: np.ndarray, y: np.ndarray, trees: int, seed: int) -> Ensemble:
    """Extremely randomized trees: all rows, one random threshold for each of three quarters of the features per node."""
    rng = np.random.default_rng(seed)
    per_node = max(1, round(0.75 * x.shape[1]))
    return _stack([_random_tree(x, y.astype(float), per_node, rng, trees) for _ in range(trees)])


def _random_tree(x: np.ndarray, y: np.ndarray, per_node: int, rng: np.random.Generator,
                 trees: int) -> dict[str, np.ndarray]:
    nodes = _Nodes()
    rows, place, open_nodes = np.arange(len(y)), np.zeros(len(y), np.int64), [nodes.add(y.mean() / trees)]
    while len(open_nodes):
        k = len(open_nodes)
        order = np.argsort(place, kind="stable")
        rows, place = rows[order], place[order]
        first = np.searchsorted(place, np.arange(k))
        total, n = np.bincount(place, y[rows], k), np.bincount(place, minlength=k)
        low, high = np.minimum.reduceat(x[rows], first), np.maximum.reduceat(x[rows], first)
        # Features that vary in the node come first, in random order.
        ranked = np.where(high > low, rng.random(low.shape), 2).argsort(1)[:, :per_node]
        best, feature, cut = np.full(k, -np.inf), np.full(k, -1), np.zeros(k)
        for column in ranked.T:
            a, b = low[np.arange(k), column], high[np.arange(k), column]
            threshold = np.minimum(a + rng.random(k) * (b - a), np.nextafter(b, a))
            goes_left = x[rows, column[place]] <= threshold[place]
            left, left_n = np.bincount(place, y[rows] * goes_left, k), np.bincount(place, goes_left, k)
            value = left ** 2 / np.maximum(left_n, 1) + (total - left) ** 2 / np.maximum(n - left_n, 1)
            better = (b > a) & (total > 0) & (total < n) & (value > best) \
                & (np.minimum(left_n, n - left_n) >= LEAF_ROWS)
            best[better], feature[better], cut[better] = value[better], column[better], threshold[better]
        chosen = np.flatnonzero(feature >= 0)
        child = np.full(k, -1)
        child[chosen] = 2 * np.arange(len(chosen))
        split = child[place] >= 0
        rows, place = rows[split], place[split]
        place = child[place] + (x[rows, feature[place]] > cut[place])
        count = np.bincount(place, minlength=2 * len(chosen))
        fresh = [nodes.add(v) for v in np.bincount(place, y[rows], 2 * len(chosen)) / np.maximum(count, 1) / trees]
        for i, node in enumerate(chosen):
            nodes.split(open_nodes[node], feature[node], cut[node], fresh[2 * i], fresh[2 * i + 1])
        open_nodes = fresh
    return nodes.arrays()


def fit_adaboost(x: np.ndarray, y: np.ndarray, rounds: int) -> Ensemble:
    """Discrete AdaBoost over stumps; the score is the weighted vote share for class 1."""
    edges = cut_points(x, 256)
    bins, sign = to_bins(x, edges), np.where(y > 0, 1.0, -1.0)
    weight, stumps, votes = np.full(len(y), 1 / len(y)), [], []
    stump = replace(_FULL, depth=1)
    for _ in range(rounds):
        tree, value = _grow(bins, edges, -weight * sign, weight, stump, np.random.default_rng(0),
                            np.arange(x.shape[1]))
        wrong = (value > 0) != (sign > 0)
        error = np.clip(weight[wrong].sum(), 1e-10, 1 - 1e-10)
        votes.append(np.log((1 - error) / error))
        stumps.append(tree | {"value": (tree["value"] > 0).astype(float)})
        if not 1e-10 < error < 0.5:
            break
        weight *= np.exp(votes[-1] * wrong)
        weight /= weight.sum()
    votes = np.maximum(votes, 1e-10)
    return _stack([t | {"value": t["value"] * v / votes.sum()} for t, v in zip(stumps, votes)])
