"""The NumPy step inside a fitting task: regression trees for a few series at once.

Gradient boosting (Friedman 2001) on binned features, keeping the best splits first (Ke et al.
2017), and bagging (Breiman 2001). One series has too few rows to keep NumPy busy, so the series
of a task grow their trees side by side. No series' model depends on its companions.

A *cell* numbers one bin of one feature, and a *cut* sends the rows up to that cell to the left.
A feature has only as many cells as it fills; ``starts`` says where those of each begin.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

_MIN_BIN_ROWS = 3
_CELLS_IN_CACHE = 32_768
_RESIDUAL_STEPS = 1 << 30


class TreeSettings(NamedTuple):
    """How a tree model is fitted. ``bagged`` gives a random forest instead of boosting."""

    n_trees: int = 500
    max_leaves: int = 31
    max_depth: int = -1
    learning_rate: float = 0.05
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    min_leaf_rows: int = 20
    n_bins: int = 255
    bagged: bool = False
    seed: int = 42


class Trees(NamedTuple):
    """A model's nodes, tree after tree. Children are positions; a leaf has ``feature`` -1."""

    base_score: float
    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        # Every row walks down all trees at once, so a few rows fill the cache.
        step = max(1, _CELLS_IN_CACHE // max(len(self.roots), 1))
        if len(x) > step:
            parts = np.split(x, range(step, len(x), step))
            return np.concatenate([self.predict(part) for part in parts])
        node = np.tile(self.roots, len(x))
        walking = np.flatnonzero(self.feature[node] >= 0)
        while len(walking):
            at = node[walking]
            goes_left = (
                x[walking // len(self.roots), self.feature[at]] <= self.threshold[at]
            )
            node[walking] = at = np.where(goes_left, self.left[at], self.right[at])
            walking = walking[self.feature[at] >= 0]
        return self.base_score + self.value[node].reshape(len(x), len(self.roots)).sum(
            axis=1
        )


def fit_trees(
    inputs: Sequence[np.ndarray], labels: Sequence[np.ndarray], settings: TreeSettings
) -> list[Trees]:
    """Fit one squared-error model to each pair of feature matrix and label vector."""
    models = [_build_constant_model(y.mean(), settings.n_trees) for y in labels]
    if varied := [at for at, y in enumerate(labels) if (y != y.mean()).any()]:
        x = [inputs[at] for at in varied]
        y = [labels[at] for at in varied]
        for at, trees in zip(varied, _fit_batch(x, y, settings)):
            models[at] = trees
    return models


def _build_constant_model(score: float, n_trees: int) -> Trees:
    """What a label without residuals grows to: no cut gains anything, so each tree is one leaf."""
    nodes = np.arange(n_trees)
    zeros = np.zeros(n_trees)
    return Trees(
        score, nodes, np.full(n_trees, -1), zeros, nodes, nodes + 1, zeros, nodes
    )


def _fit_batch(inputs, labels, settings) -> list[Trees]:
    # Once it has freed a block this large, the allocator keeps scratch memory instead of returning
    # it to the system after every level of every tree.
    np.empty(30 << 20, np.uint8)

    n_features = inputs[0].shape[1]
    n_bins = settings.n_bins
    edges, binned = zip(*(bin_features(x, n_bins) for x in inputs))
    edges = np.array(edges)
    bins = np.vstack(binned).astype(np.min_scalar_type(n_features * n_bins))
    widths = bins.max(axis=0).astype(int) + 1
    sizes = [len(y) for y in labels]
    series = np.repeat(np.arange(len(sizes)), sizes)
    base_scores = np.array([y.mean() for y in labels])
    residual = np.concatenate(labels) - base_scores[series]

    row_draws = [np.random.default_rng(settings.seed) for _ in sizes]
    first_row = np.searchsorted(series, series)
    grown = []
    for tree_no, used in enumerate(sample_features(n_features, settings)):
        if tree_no == 0 or len(used) < n_features:
            starts = np.append(0, widths[used].cumsum())
            cells = bins.take(used, axis=1) + starts[:-1].astype(bins.dtype)
        if settings.bagged:
            drawn = [draws.integers(n, size=n) for draws, n in zip(row_draws, sizes)]
            rows = first_row + np.concatenate(drawn)
            owner, cut, child, leaf = _grow(
                cells[rows], starts, series, residual[rows], settings
            )
            value = (
                _compute_leaf_values(leaf, residual[rows], len(cut), settings)
                / settings.n_trees
            )
        else:
            owner, cut, child, leaf = _grow(cells, starts, series, residual, settings)
            value = (
                _compute_leaf_values(leaf, residual, len(cut), settings)
                * settings.learning_rate
            )
            residual -= value[leaf]
        column = np.searchsorted(starts[1:], cut, side="right")
        feature = np.where(cut < 0, -1, used[column])
        to_child = child - np.arange(len(cut))
        threshold = edges[owner, feature, cut - starts[column]]
        grown.append(
            (owner, np.full(len(cut), tree_no), feature, threshold, to_child, value)
        )
    return _split_nodes_by_series(base_scores, *map(np.concatenate, zip(*grown)))


def _split_nodes_by_series(
    base_scores, owner, tree, feature, threshold, to_child, value
) -> list[Trees]:
    """Sort the nodes that grew side by side into one model per series."""
    models = []
    for number, base_score in enumerate(base_scores):
        own = np.flatnonzero(owner == number)
        left = np.searchsorted(own, own + to_child[own])
        roots = np.searchsorted(tree[own], np.arange(tree[-1] + 1))
        splits = (tree[own], feature[own], threshold[own], left, left + 1)
        models.append(Trees(base_score, *splits, value[own], roots))
    return models


def sample_features(n_features: int, settings: TreeSettings) -> Iterator[np.ndarray]:
    """For each tree, the features that it may cut."""
    n_used = max(1, round(settings.feature_share * n_features))
    draws = np.random.default_rng(settings.seed)
    return (
        np.sort(draws.permutation(n_features)[:n_used]) for _ in range(settings.n_trees)
    )


def bin_features(x: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The upper edges of each feature's bins, and the bin of every value of ``x``."""
    edges = np.array([_compute_bin_edges(column, n_bins) for column in x.T])
    return edges, np.column_stack(list(map(np.searchsorted, edges, x.T)))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Upper edges of about equally filled bins, halfway between neighbouring values."""
    values, counts = np.unique(column, return_counts=True)
    below = np.arange(len(values) - 1)
    n_filled = min(n_bins, max(len(column) // _MIN_BIN_ROWS, 2))
    if len(values) > n_filled:
        filled = np.minimum(counts, len(column) / n_filled).cumsum()
        marks = filled[-1] * np.arange(1, n_filled) / n_filled
        below = np.flatnonzero(
            np.bincount(np.searchsorted(filled, marks))[: len(below)]
        )
    edges = np.full(n_bins, np.inf)
    edges[: len(below)] = (values[below] + values[below + 1]) / 2
    return edges


def _grow(cells, starts, series, residual, settings):
    """Grow one tree per series, level by level, and keep the splits a best-first search takes.

    Returns each node's series, cut (-1 for a leaf) and left child, and each row's leaf. The right
    child follows the left one. A split's priority is the least gain on the path down to it.
    """
    n_nodes = series[-1] + 1
    room = n_nodes + 2 * (len(series) // settings.min_leaf_rows)
    # The roots come first, and each is its own parent.
    owner, parent, cut, child = np.tile(np.arange(room), (4, 1))
    priority = np.where(np.arange(room) < n_nodes, np.inf, 0)

    # One whole number carries two sums: its low half counts rows, its high half adds residuals.
    unit = (np.bincount(series, np.abs(residual)) + 1e-12) / _RESIDUAL_STEPS
    weight = (np.rint(residual / unit[series]).astype(np.int64) << 32) + 1

    # ``nodes`` may still split, ``rows`` lie in one of them, and ``slot`` says in which.
    nodes = np.arange(n_nodes)
    rows = np.arange(len(series))
    slot = series
    sums = list(_cumulative_histograms(cells, starts, weight, rows, slot, n_nodes))
    node_of_row = series.copy()
    for depth in count(1):
        gain, best, sizes = _find_best_splits(
            sums, settings.l1 / unit[owner[nodes]], settings
        )
        priority[nodes] = np.minimum(gain, priority[parent[nodes]])
        _prune_splits(priority[:n_nodes], owner[:n_nodes], settings.max_leaves - 1)
        splits = priority[nodes] > 0
        parents = nodes[splits]
        born = np.arange(n_nodes, n_nodes + 2 * len(parents))
        cut[nodes], child[parents] = best, born[::2]
        parent[born], owner[born] = parents.repeat(2), owner[parents].repeat(2)
        n_nodes += len(born)

        # The node in slot s has the sides 2s and 2s + 1.
        column = np.searchsorted(starts[1:], best, side="right")
        tested = cells.take(rows * cells.shape[1] + column[slot])
        side = 2 * slot + (tested > best[slot])
        reached = np.where(
            splits[:, None], child[nodes, None] + (0, 1), nodes[:, None]
        ).ravel()
        node_of_row[rows] = reached[side]
        is_open = splits[:, None] & (sizes >= 2 * settings.min_leaf_rows)
        if depth == settings.max_depth or not is_open.any():
            break

        # Only the smaller child is counted; the larger one is its parent minus its sibling.
        carried = np.flatnonzero(is_open.any(axis=1))
        smaller = 2 * carried + sizes[carried].argmin(axis=1)
        counted = _select_rows_on_sides(smaller, rows, side, len(reached))
        sums, both_open = [sums[at] for at in carried.tolist()], is_open.ravel()[
            smaller
        ]
        for at, small in enumerate(
            _cumulative_histograms(cells, starts, weight, *counted, len(smaller))
        ):
            sums[at] -= small
            if both_open[at]:
                sums.append(small)
        opened = np.concatenate([smaller ^ 1, smaller[both_open]])
        nodes, (rows, slot) = reached[opened], _select_rows_on_sides(
            opened, rows, side, len(reached)
        )

    # Rows below a split that better ones displaced climb back to the nearest node that remains.
    is_split = priority[:n_nodes] > 0
    parent = parent[:n_nodes]
    remains = is_split[parent] | (parent == np.arange(n_nodes))
    while (stranded := ~remains[node_of_row]).any():
        node_of_row[stranded] = parent[node_of_row[stranded]]
    kept = np.flatnonzero(remains)
    position = remains.cumsum() - 1
    cut = np.where(is_split[kept], cut[kept], -1)
    return owner[kept], cut, position[child[kept]], position[node_of_row]


def _cumulative_histograms(cells, starts, weight, rows, slot, n_slots):
    """For each slot in turn, the number and the residuals of the rows left of each cut."""
    n_features, width = cells.shape[1], starts[-1]
    step = max(1, _CELLS_IN_CACHE // width)
    order = np.argsort(slot.astype(np.min_scalar_type(n_slots)), kind="stable")
    rows, slot = rows[order], slot[order]
    bounds = np.searchsorted(slot, np.arange(n_slots + 1))
    offsets = (slot % step * width)[:, None]
    cells = cells.take(rows, axis=0)
    weight = weight[rows]
    totals = np.add.reduceat(weight, bounds[:-1])[:, None]
    for first in range(0, n_slots, step):
        end = min(first + step, n_slots)
        own = slice(bounds[first], bounds[end])
        sums = np.zeros((end - first, width), "<i8")
        index = cells[own].astype(np.intp)
        index += offsets[own]
        np.add.at(sums.ravel(), index.ravel(), weight[own].repeat(n_features))
        # Every feature's cells add up to the total, so taking that off restarts the running sum.
        sums[:, starts[1:-1]] -= totals[first:end]
        halves = sums.cumsum(axis=1).view("<i4").reshape(-1, width, 2)
        for pair in halves:
            yield pair.T.copy()


def _compute_leaf_values(leaf, residual, n_nodes, settings):
    total = _shrink(np.bincount(leaf, residual, n_nodes), settings.l1)
    return total / np.maximum(np.bincount(leaf, minlength=n_nodes) + settings.l2, 1)


def _find_best_splits(sums, l1, settings):
    """Each node's greatest gain, the cut that gives it, and the rows on either side of it."""
    step = max(1, _CELLS_IN_CACHE // sums[0].shape[1])
    parts = [slice(first, first + step) for first in range(0, len(sums), step)]
    best = np.concatenate(
        [_score_splits(sums[at], l1[at], settings).argmax(axis=1) for at in parts]
    )
    n_left, left = np.array(
        [node[:, cut] for node, cut in zip(sums, best.tolist())], float
    ).T
    n_all, total = np.array([node[:, -1] for node in sums], float).T

    def worth(part, n):
        return _shrink(part, l1) ** 2 / (n + settings.l2 + 1e-9)

    sizes = np.column_stack([n_left, n_all - n_left])
    gain = (
        worth(left, n_left)
        + worth(total - left, sizes[:, 1])
        - (1 + 1e-5) * worth(total, n_all)
    )
    return np.where(sizes.min(axis=1) >= settings.min_leaf_rows, gain, 0), best, sizes


def _score_splits(sums, l1, settings):
    """Numbers that order each node's cuts as their gains do; 0 where a side is too small."""
    n_left, left = both = np.empty((2, len(sums), sums[0].shape[1]), np.float32)
    for at, node in enumerate(sums):
        both[:, at] = node
    n_all, total = both[:, :, -1:].copy()
    n_right = n_all - n_left
    allowed = n_left >= settings.min_leaf_rows
    allowed &= n_right >= settings.min_leaf_rows
    if settings.l1:
        l1 = l1[:, None].astype(np.float32)
        right = total - left
        for part, n in ((left, n_left), (right, n_right)):
            # Exactly twice the size of the shrunk sum, by steps that NumPy vectorizes.
            np.abs(part, out=part)
            part -= l1
            part += np.abs(part)
            n += settings.l2 + 1e-9
            part *= part
            part /= n
        left += right
    else:
        # Without shrinking, the gain grows with how far the left side is from its even share.
        if settings.l2:
            n_left += settings.l2
            n_right += settings.l2
        n_right *= n_left
        n_right += 1e-9
        n_left *= total / (n_all + 2 * settings.l2)
        left -= n_left
        left *= left
        left /= n_right
    left *= allowed
    return left


def _prune_splits(priority, owner, n_splits):
    """Withdraw all but each tree's best splits. A split never outranks its parent."""
    splits = np.flatnonzero(priority > 0)
    if len(splits) and np.bincount(owner[splits]).max() > n_splits:
        splits = splits[np.lexsort((-priority[splits], owner[splits]))]
        place = np.arange(len(splits)) - np.searchsorted(owner[splits], owner[splits])
        priority[splits[place >= n_splits]] = 0


def _select_rows_on_sides(sides, rows, side, n_sides):
    """The rows that lie on one of ``sides``, and on which of them."""
    slot_of_side = np.full(n_sides, -1)
    slot_of_side[sides] = np.arange(len(sides))
    slot = slot_of_side[side]
    found = np.flatnonzero(slot >= 0)
    return rows[found], slot[found]


def _shrink(total, l1):
    return total - np.minimum(np.maximum(total, -l1), l1)
