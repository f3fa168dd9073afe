"""Tests for tree fitting against a reference implementation that tries every split threshold."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from wattspan.operators import trees as tree_fitting
from wattspan.operators.model_rows import Model
from wattspan.operators.trees import TreeSettings, fit_trees


def sample(seed: int, n_rows: int, n_levels: int = 12):
    rng = np.random.default_rng(seed)
    x = rng.integers(n_levels, size=(n_rows, 4)) / n_levels
    return x, np.sin(5 * x[:, 0]) + 2 * x[:, 1] * x[:, 2] + rng.normal(0, 0.1, n_rows)


def reference_boosting(x, y, settings: TreeSettings) -> np.ndarray:
    def soft_threshold_sum(values):
        return np.sign(values.sum()) * max(abs(values.sum()) - settings.l1, 0)

    def score(values):
        return soft_threshold_sum(values) ** 2 / (len(values) + settings.l2)

    fitted = np.full(len(y), y.mean())
    for _ in range(settings.n_trees):
        residual, leaves = y - fitted, [(np.arange(len(y)), 0)]
        while len(leaves) < settings.max_leaves:
            splits = [
                (
                    score(residual[left])
                    + score(residual[right])
                    - score(residual[rows]),
                    leaf_idx,
                    left,
                    right,
                )
                for leaf_idx, (rows, depth) in enumerate(leaves)
                if depth != settings.max_depth
                for column in x[rows].T
                for left, right in (
                    (rows[column <= v], rows[column > v]) for v in np.unique(column)
                )
                if min(len(left), len(right)) >= settings.min_leaf_rows
            ]
            gain, leaf_idx, left, right = max(
                splits, key=lambda split: split[0], default=[0] * 4
            )
            if gain <= 1e-12:
                break
            depth = leaves.pop(leaf_idx)[1] + 1
            leaves += [(left, depth), (right, depth)]
        for rows, _ in leaves:
            leaf_value = soft_threshold_sum(residual[rows]) / (len(rows) + settings.l2)
            fitted[rows] += settings.learning_rate * leaf_value
    return fitted


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"max_leaves": 2},
        {"max_leaves": 5},
        {"max_leaves": 9},
        {"max_depth": 2},
        {"l1": 0.5},
        {"l2": 3.0},
    ],
)
@pytest.mark.parametrize("seed", range(3))
def test_boosting_matches_exhaustive_best_first_search(changes, seed):
    x, y = sample(seed, 300)
    settings = TreeSettings(n_trees=6, learning_rate=0.4, min_leaf_rows=15, **changes)
    (trees,) = fit_trees([x], [y], settings)
    assert trees.predict(x) == pytest.approx(reference_boosting(x, y, settings))


@pytest.mark.parametrize(
    "changes", [{}, {"feature_share": 0.6, "l1": 0.1}, {"bagged": True}]
)
def test_batched_fit_matches_individual_fits(changes):
    settings = TreeSettings(n_trees=30, max_leaves=8, **changes)
    series = [
        sample(seed, n_rows, 500) for seed, n_rows in enumerate([400, 1, 90, 39, 700])
    ]
    batched_models = fit_trees(*zip(*series), settings)
    for (x, y), batched_model in zip(series, batched_models):
        (individual_model,) = fit_trees([x], [y], settings)
        assert np.array_equal(individual_model.predict(x), batched_model.predict(x))


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(60, 99, min_leaf_rows=3, bagged=True)]
)
def test_models_generalize_and_respect_tree_and_leaf_limits(settings):
    (x_train, y_train), (x_test, y_test) = sample(1, 1500, 1000), sample(2, 500, 1000)
    (trees,) = fit_trees([x_train], [y_train], settings)
    assert np.std(trees.predict(x_test) - y_test) < 0.25 * np.std(y_test)
    leaf_counts = np.bincount(trees.tree[trees.feature < 0])
    assert (len(leaf_counts), leaf_counts.max()) == (
        settings.n_trees,
        settings.max_leaves,
    )


def test_constant_label_is_predicted_exactly():
    x, _ = sample(1, 100)
    (trees,) = fit_trees([x], [np.ones(100)], TreeSettings(n_trees=5))
    assert trees.predict(x).tolist() == [1] * 100


def test_model_row_round_trip_preserves_predictions():
    x, y = sample(3, 300, 1000)
    (trees,) = fit_trees([x], [y], TreeSettings(n_trees=20))
    model = Model(list("abcd"), np.full(4, 0.25), np.full(4, 0.5), trees)
    assert np.array_equal(
        Model.from_row(pa.table(model.as_row()), 0).score(x), model.score(x)
    )


def test_default_bins_resolve_step_missed_by_coarse_bins():
    x = np.repeat(np.arange(250.0), 4)[:, None]
    y = (x[:, 0] > 104) * 1.0
    stump = TreeSettings(n_trees=1, max_leaves=2, learning_rate=1.0)
    fine, coarse = (
        fit_trees([x], [y], cfg)[0] for cfg in (stump, stump._replace(n_bins=32))
    )
    assert fine.predict(x) == pytest.approx(y)
    assert np.abs(coarse.predict(x) - y).max() > 0.9


def test_constant_label_skips_split_search(monkeypatch):
    def grow_spy(cells, *args):
        input_sizes.append(len(cells))
        return original_grow(cells, *args)

    (x, y), original_grow, input_sizes = sample(1, 100), tree_fitting._grow, []
    monkeypatch.setattr(tree_fitting, "_grow", grow_spy)
    actual, _ = fit_trees([x, x], [np.ones(100), y], TreeSettings(n_trees=5))
    assert input_sizes == [100] * 5
    (expected,) = tree_fitting._fit_batch([x], [np.ones(100)], TreeSettings(n_trees=5))
    rows = [
        Model(list("abcd"), np.zeros(4), np.ones(4), t).as_row()
        for t in (actual, expected)
    ]
    assert pa.table(rows[0]).equals(pa.table(rows[1]))


def test_regularized_split_search_avoids_soft_thresholding_full_histograms(monkeypatch):
    def checked_shrink(total, l1):
        assert total.ndim == 1
        return original_shrink(total, l1)

    (x, y), original_shrink = sample(4, 300), tree_fitting._shrink
    monkeypatch.setattr(tree_fitting, "_shrink", checked_shrink)
    settings = TreeSettings(
        n_trees=6, learning_rate=0.4, min_leaf_rows=15, l1=2.0, l2=0.5
    )
    (trees,) = fit_trees([x], [y], settings)
    assert trees.predict(x) == pytest.approx(reference_boosting(x, y, settings))


def test_predict_on_large_input_has_bounded_peak_memory():
    x = np.random.default_rng(0).normal(size=(20_000, 3))
    (model,) = fit_trees([x[:200]], [x[:200].sum(axis=1)], TreeSettings(n_trees=100))
    tracemalloc.start()
    predictions = model.predict(x)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 << 20
    assert predictions[::97].tolist() == [
        model.predict(row[None])[0] for row in x[::97]
    ]
