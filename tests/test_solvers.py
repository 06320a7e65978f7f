"""Check the executor-side solvers against optimality conditions and a brute-force gradient boosting reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicspark.forecast.hinges import HingeRegression, get_changepoint_indices
from civicspark.forecast.trees import grow_forests


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(3, 400),
    penalty=st.sampled_from([1e-4, 0.01, 0.2, 50]),
)
def test_hinge_regression_satisfies_kkt_conditions(seed, n_rows, penalty):
    rng = np.random.default_rng(seed)
    days = np.cumsum(rng.choice([1, 1, 1, 2, 60], n_rows))
    t = (days - days[0]) / (days[-1] - days[0])
    target = np.cumsum(rng.normal(0, 0.1, n_rows))
    base_features = np.column_stack([np.ones(n_rows), t])
    knots = t[get_changepoint_indices(n_rows)]
    regression = HingeRegression(base_features, t, target)
    regression.solve(1.0)
    regression.solve(penalty)

    hinges = np.maximum(t[:, None] - knots, 0)
    deltas = regression.deltas
    residuals = target - base_features @ regression.coefficients - hinges @ deltas
    np.testing.assert_allclose(regression.residuals, residuals, atol=1e-8)
    np.testing.assert_allclose(base_features.T @ residuals, 0, atol=1e-7)
    correlations = hinges.T @ residuals
    assert np.all(np.abs(correlations) <= penalty + 1e-7)
    np.testing.assert_allclose(
        correlations[deltas != 0], penalty * np.sign(deltas[deltas != 0]), atol=1e-7
    )


def test_changepoints_are_in_first_80_percent_of_history():
    assert get_changepoint_indices(101).tolist() == [j * 79 // 25 for j in range(1, 26)]
    assert get_changepoint_indices(10).tolist() == list(range(1, 8))


def brute_force_tree(x, residuals, depth):
    """Fit a regression tree by exhaustive split search and return its predictions on the training rows."""

    def score(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + 1)

    split_masks = (
        [column <= value for column in x.T for value in np.unique(column)[:-1]]
        if depth
        else []
    )
    left_mask = max(
        split_masks, key=lambda mask: score(mask) + score(~mask), default=None
    )
    if left_mask is None or score(left_mask) + score(~left_mask) <= score(
        np.ones(len(x), bool)
    ):
        return np.full(len(x), residuals.sum() / (len(x) + 1))
    predictions = np.empty(len(x))
    for mask in (left_mask, ~left_mask):
        predictions[mask] = brute_force_tree(x[mask], residuals[mask], depth - 1)
    return predictions


def sample(rng, n_rows, n_features=2):
    features = rng.integers(0, 12, (n_rows, n_features)).astype(float)
    return np.column_stack([features, features[:, 0] ** 2 + rng.normal(0, 20, n_rows)])


@pytest.mark.parametrize(("depth", "n_features"), [(1, 1), (3, 3), (6, 2)])
def test_batch_trained_forests_match_brute_force(depth, n_features):
    rng = np.random.default_rng(depth)
    samples = [sample(rng, n, n_features) for n in (1, 2, 17, 60, 35)]
    learning_rates = np.array([0.3, 0.3, 0.1, 0.3, 0.01])
    for rows, learning_rate, forest in zip(
        samples,
        learning_rates,
        grow_forests(samples, learning_rates, 6, depth),
        strict=True,
    ):
        x, y = rows[:, :-1], rows[:, -1]
        expected = np.full(len(y), y.mean())
        for staged_predictions in forest.predict(x).T:
            expected += learning_rate * brute_force_tree(x, y - expected, depth)
            np.testing.assert_allclose(staged_predictions, expected, atol=1e-4)


def test_forest_is_independent_of_others_in_its_batch():
    rng = np.random.default_rng(0)
    rows = sample(rng, 80)
    other_rows = sample(rng, 50) * 1e9
    (single_forest,) = grow_forests([rows], np.array([0.3]), 40, 6)
    _, batched_forest, _ = grow_forests(
        [other_rows, rows, other_rows], np.array([0.1, 0.3, 0.5]), 40, 6
    )
    np.testing.assert_equal(tuple(single_forest), tuple(batched_forest))


def test_sample_weights_are_equivalent_to_repeated_rows():
    rng = np.random.default_rng(1)
    rows = sample(rng, 40)
    weights = rng.integers(1, 9, 40)
    learning_rates = np.array([0.3])
    (weighted,) = grow_forests([rows], learning_rates, 8, 3, weights)
    (repeated,) = grow_forests([np.repeat(rows, weights, axis=0)], learning_rates, 8, 3)
    np.testing.assert_allclose(
        weighted.predict(rows[:, :-1]), repeated.predict(rows[:, :-1]), atol=1e-4
    )


def test_forest_handles_constant_labels_and_extreme_features():
    rows = np.array([[1e300, np.nan, 7], [-np.inf, 0, 7], [np.inf, 1, 7], [0, 2, 7]])
    (forest,) = grow_forests([rows], np.array([0.3]), 3, 6)
    assert forest.predict(rows[:, :-1]).tolist() == [[7] * 3] * 4
