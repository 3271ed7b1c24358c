"""Small dense linear algebra routines that run inside tasks on a single Arrow batch, diary or summary."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative to a column's magnitude, variation below this is rounding noise.
_NUMERICAL_TOLERANCE = 1e-10
_DAMPING, _REFINEMENTS = 1e-14, 4
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class Summary:
    """Upper-triangular factor R from the QR factorisation of any number of ``[1, features, target]`` rows.

    R is sufficient for least squares, and two factors merge into one of the same size. Unlike the
    normal equations, it does not square the condition number. That matters here because features
    range from binary flags to step counts, and each delta is exactly its value minus its mean.
    """

    triangle: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Summary":
        """Summarise rows of features and target."""
        return cls.merge([np.column_stack([np.ones(len(rows)), require_finite(rows)])])

    @classmethod
    def merge(cls, blocks: Sequence[np.ndarray]) -> "Summary":
        """Merge R factors into a single summary of all their underlying rows."""
        n_cols = blocks[0].shape[1]
        return cls(
            np.linalg.qr(np.vstack([*blocks, np.zeros((n_cols, n_cols))]), mode="r")
        )

    @property
    def n_rows(self) -> int:
        return round(self.triangle[0, 0] ** 2)

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the target mean."""
        return self.triangle[0, 1:] / self.triangle[0, 0]

    def feature_variances(self) -> np.ndarray:
        """Return the population variance of each feature."""
        return np.sum(self.triangle[1:, 1:-1] ** 2, axis=0) / self.n_rows

    def least_squares(self) -> tuple[float, np.ndarray]:
        """Return the intercept and the least-squares coefficients with minimum norm in unscaled units.

        Fits a linearly independent subset of the features, each scaled separately so that an extreme
        value in one cannot dominate the others, then redistributes the weights across the collinear features.
        """
        scale = np.maximum(
            np.abs(self.triangle[:, 1:-1]).max(axis=0), abs(self.triangle[0, 0])
        )
        centred = self.triangle[1:, 1:-1] / scale
        is_independent = _independent_columns(centred)
        solution = np.linalg.lstsq(
            centred[:, is_independent],
            np.column_stack([centred[:, ~is_independent], self.triangle[1:, -1]]),
        )[0]
        coefficients = np.zeros(len(scale))
        if self._target_spread > self._target_noise:
            coefficients[is_independent] = solution[:, -1] / scale[is_independent]

        # Null space basis: adding any column to the coefficients leaves the predictions unchanged.
        null_basis = np.eye(len(scale))[:, ~is_independent]
        dependency_weights = np.where(
            np.abs(solution[:, :-1]) > _NUMERICAL_TOLERANCE, solution[:, :-1], 0.0
        )
        null_basis[is_independent] = (
            -dependency_weights * scale[~is_independent] / scale[is_independent, None]
        )
        coefficients = _minimize_norm(coefficients, null_basis)

        return float(self.means[-1] - self.means[:-1] @ coefficients), coefficients

    def squared_error(self, intercept: float, coefficients: Sequence[float]) -> float:
        """Return the sum of squared errors of a linear model over the summarised rows."""
        return float(
            np.sum((self.triangle @ np.r_[intercept, coefficients, -1.0]) ** 2)
        )

    def r_squared(
        self, intercept: float, coefficients: Sequence[float]
    ) -> float | None:
        """Return R-squared, or None for fewer than two rows. A constant target gives 1 for a perfect fit, else 0."""
        if self.n_rows < 2:
            return None
        error = self.squared_error(intercept, coefficients)
        if self._target_spread > self._target_noise:
            return 1 - error / self._target_spread
        return float(error <= self._target_noise)

    @property
    def _target_spread(self) -> float:
        """The total sum of squares around the target's mean."""
        return float(np.sum(self.triangle[1:, -1] ** 2))

    @property
    def _target_noise(self) -> float:
        """The largest sum of squares attributable to rounding error."""
        return _NUMERICAL_TOLERANCE**2 * max(
            float(np.sum(self.triangle[:, -1] ** 2)), self.n_rows
        )


def require_finite(values: np.ndarray) -> np.ndarray:
    """Return ``values``, raising if any is non-finite: these cannot be fitted and must not be silently skipped."""
    if not np.isfinite(values).all():
        raise ValueError(
            "a day has a feature that is not finite; set it aside with jobs.training.usable_days"
        )
    return values


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the log probabilities of the classes (columns) for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.logaddexp.reduce(shifted, axis=1, keepdims=True)


def find_optimal_changepoints(values: np.ndarray, min_size: int) -> list[int]:
    """Return the segment boundaries of positive ``values`` that minimise the penalised squared error.

    Uses optimal partitioning. The boundaries include 0 and the series length. Segments have at least
    ``min_size`` values, so that many end positions can be evaluated in each vectorised step.
    """
    n_values = len(values)
    if n_values < 2 * min_size or values.min() == values.max():
        return [0, n_values]
    scaled = (values - values.min()) / np.ptp(values)
    prefix_sums = np.append(0, np.cumsum((scaled - scaled.mean()) / scaled.std()))
    # The total sum of squares is the same for any segmentation, so a segment's cost is its negated explained sum of squares.
    costs = np.append(0, np.full(n_values, np.inf))
    backpointers = np.zeros(n_values + 1, int)
    for block_start in range(min_size, n_values + 1, min_size):
        ends = np.arange(block_start, min(block_start + min_size, n_values + 1))
        lengths = ends[:, None] - np.arange(block_start)
        explained = (prefix_sums[ends, None] - prefix_sums[:block_start]) ** 2 / lengths
        candidate_costs = np.where(
            lengths >= min_size, costs[:block_start] - explained, np.inf
        )
        costs[ends], backpointers[ends] = candidate_costs.min(axis=1) + 2 * np.log(
            n_values
        ), candidate_costs.argmin(axis=1)
    bounds = [n_values]
    while bounds[-1]:
        bounds.append(int(backpointers[bounds[-1]]))
    return bounds[::-1]


def largest_coefficients(
    names: Sequence[str], coefficients: Sequence[float], top_n: int
) -> list[tuple[str, int, float]]:
    """Return (name, rank, value) for the top coefficients by magnitude. Ties at six significant digits sort by name."""
    ranked = sorted(
        zip(names, coefficients, strict=True),
        key=lambda pair: (-float(f"{abs(pair[1]):.5e}"), pair[0]),
    )
    return [
        (name, rank, float(value))
        for rank, (name, value) in enumerate(ranked[:top_n], start=1)
    ]


def fit_predict_logistic(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit one diary's logistic regression and return the most probable label code for each test row.

    Newton's method minimises the total log loss plus half the sum of squared unscaled coefficients.
    A binary model has one coefficient vector, equivalent to a two-class softmax with twice the penalty.
    """
    n_classes = y_train.max() + 1
    centre = np.median(x_train, axis=0)
    scale = np.abs(x_train - centre).max(axis=0, initial=1.0)
    design = np.column_stack([np.ones(len(x_train)), (x_train - centre) / scale])
    penalty = np.r_[0.0, (2.0 if n_classes == 2 else 1.0) / scale**2]
    one_hot = np.eye(n_classes)[y_train]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(design @ weights.T)
        return 0.5 * np.sum(penalty * weights**2) - np.sum(
            one_hot * log_probs
        ), np.exp(log_probs)

    weights = np.zeros((n_classes, design.shape[1]))
    loss, probs = evaluate(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = (probs - one_hot).T @ design + penalty * weights
        step = _newton_step(design, probs, penalty, gradient)
        expected_decrease = -np.sum(gradient * step)
        while (
            expected_decrease > _NUMERICAL_TOLERANCE
            and evaluate(weights + step)[0] > loss - 1e-4 * expected_decrease
        ):
            step = step / 2
            expected_decrease = expected_decrease / 2
        if not expected_decrease > _NUMERICAL_TOLERANCE:
            break
        weights += step
        loss, probs = evaluate(weights)
    return np.argmax(
        weights[:, 0] + (x_test - centre) / scale @ weights[:, 1:].T, axis=1
    )


def _independent_columns(matrix: np.ndarray) -> np.ndarray:
    """Return a mask of columns that form a basis, using Gram-Schmidt pivoted on the largest residual norm."""
    selected = np.zeros(matrix.shape[1], dtype=bool)
    residual = matrix
    while (norms := np.linalg.norm(residual, axis=0)).max() > _NUMERICAL_TOLERANCE:
        pivot = norms.argmax()
        selected[pivot] = True
        direction = residual[:, pivot] / norms[pivot]
        residual = residual - np.outer(direction, direction @ residual)
    return selected


def _minimize_norm(vector: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Minimise the norm of ``vector`` by adding a linear combination of ``directions``.

    Damping keeps the system solvable when the directions are nearly parallel; iterative refinement removes its bias.
    """
    gram = directions.T @ directions
    damped_gram = gram + _DAMPING * np.diag(gram.diagonal())
    for _ in range(_REFINEMENTS):
        vector = vector - directions @ np.linalg.solve(
            damped_gram, directions.T @ vector
        )
    return vector


def _newton_step(
    design: np.ndarray, probs: np.ndarray, penalty: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the step without forming the Hessian, whose size is quadratic in the number of classes."""
    damped_penalty = penalty + _NUMERICAL_TOLERANCE
    class_hessians = np.stack(
        [(design.T * variance) @ design for variance in (probs * (1 - probs)).T]
    )
    inverses = np.linalg.inv(class_hessians + np.diag(damped_penalty))

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        shifts = probs * (design @ direction.T)
        return (
            shifts - probs * shifts.sum(axis=1, keepdims=True)
        ).T @ design + damped_penalty * direction

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned = (inverses @ residual[:, :, None])[:, :, 0]
        return preconditioned - preconditioned.mean(axis=0)

    return _conjugate_gradients(apply_hessian, precondition, -gradient)


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    rho = initial_rho = np.sum(residual * direction)
    for _ in range(rhs.size):
        if not rho > 1e-4 * abs(initial_rho):
            break
        product = matvec(direction)
        step_size = rho / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        previous_rho = rho
        rho = np.sum(residual * preconditioned)
        direction = preconditioned + rho / previous_rho * direction
    return solution
