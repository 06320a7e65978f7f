"""Piecewise-linear least squares for a single series, with an L1 penalty on slope changes."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# Number of candidate changepoints, and the leading fraction of the series over which they are evenly spaced.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = Fraction(4, 5)

_MAX_STEPS = 1000
_TOLERANCE = 1e-11


def get_changepoint_indices(n_rows: int) -> np.ndarray:
    """Return the row indices of the candidate changepoints. Short series get fewer than ``N_CHANGEPOINTS``."""
    indices = np.unique(
        np.arange(1, N_CHANGEPOINTS + 1)
        * (int(n_rows * CHANGEPOINT_RANGE) - 1)
        // N_CHANGEPOINTS
    )
    return indices[indices > 0]


class HingeRegression:
    """Regression of ``target`` on the ``base`` columns plus one hinge term ``max(t - knot, 0)`` per changepoint.

    After ``solve``, ``coefficients`` holds the base coefficients and ``deltas`` the hinge coefficients. Later calls
    warm-start from the previous solution. ``residuals`` are scaled by the square roots of the sample ``weights``.
    """

    def __init__(
        self,
        base: np.ndarray,
        t: np.ndarray,
        target: np.ndarray,
        weights: np.ndarray | float = 1.0,
    ):
        self.knots = t[get_changepoint_indices(len(t))]
        self._columns = np.column_stack(
            [base, np.maximum(t[:, None] - self.knots, 0), target]
        )
        self._columns *= np.sqrt(weights).reshape(-1, 1)
        self._moments = self._columns.T @ self._columns
        self.coefficients, self.deltas = np.zeros(base.shape[1]), np.zeros(
            len(self.knots)
        )

    @property
    def residuals(self) -> np.ndarray:
        return self._columns @ np.concatenate([-self.coefficients, -self.deltas, [1]])

    def solve(self, penalty: float, ridge: np.ndarray | float = 0.0) -> None:
        """Minimize half the squared error plus an L1 ``penalty`` on the deltas and an optional ``ridge`` term.

        The ridge term applies to the base coefficients. Projecting out the base columns reduces the problem to a
        small lasso over the deltas.
        """
        n_base = len(self.coefficients)
        cross_moments = self._moments[:n_base, n_base:]
        projection_coefs = np.linalg.solve(
            self._moments[:n_base, :n_base] + ridge * np.eye(n_base), cross_moments
        )
        schur_complement = (
            self._moments[n_base:, n_base:] - cross_moments.T @ projection_coefs
        )
        gram = schur_complement[:-1, :-1] + _TOLERANCE * np.eye(len(self.deltas))
        self.deltas = _solve_lasso(
            gram, schur_complement[:-1, -1], penalty, self.deltas
        )
        self.coefficients = (
            projection_coefs[:, -1] - projection_coefs[:, :-1] @ self.deltas
        )


def _solve_lasso(
    gram: np.ndarray, linear_term: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """Return the ``x`` that minimizes ``x' gram x / 2 - linear_term' x + penalty |x|``.

    Adjacent hinge terms are nearly collinear, so gradient and coordinate descent converge slowly. This
    active-set method (Osborne, Presnell and Turlach, 2000) reaches the exact optimum in a few iterations.
    """
    x, signs = start.copy(), np.sign(start)
    for _ in range(_MAX_STEPS):
        active = np.flatnonzero(signs)
        candidate = np.linalg.solve(
            gram[active][:, active], linear_term[active] - penalty * signs[active]
        )
        sign_flipped = candidate * signs[active] < 0
        if sign_flipped.any():
            # Step towards the candidate until the first coefficient reaches zero, then drop it from the active set.
            current = x[active]
            step_sizes = current[sign_flipped] / (current - candidate)[sign_flipped]
            x[active] = current + step_sizes.min() * (candidate - current)
            leaving_index = active[sign_flipped][step_sizes.argmin()]
            x[leaving_index] = signs[leaving_index] = 0
            continue
        x[active] = candidate
        neg_gradient = linear_term - gram @ x
        neg_gradient[active] = 0
        if np.abs(neg_gradient).max(initial=0) <= penalty + _TOLERANCE:
            return x
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise np.linalg.LinAlgError("the changes of slope did not converge")
