"""L2-regularised logistic regression for many rows and few features.

With a few dozen features the Hessian is tiny, so Newton's method converges in about five passes over the data, whereas
a first-order solver needs dozens of passes and the data in memory. All fold models are fitted in the same passes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plyscope.models.matrices import aggregate, feature_matrix

_MAX_PASSES = 60


class LogisticFit(NamedTuple):
    """A fitted model. ``weights`` is unstandardised, intercept first; ``mean`` and ``std`` are feature statistics."""

    rows: int
    errors: int
    mean: np.ndarray
    std: np.ndarray
    weights: np.ndarray


def fit_logistic(
    examples: DataFrame,
    width: int,
    penalty: float,
    tolerance: float,
    folds: int | None = None,
) -> list[LogisticFit]:
    """Minimise the mean log loss of ``is_error`` plus ``penalty`` times the squared standardised weights.

    With ``folds``, one model is fitted per value of ``fold``, trained on the other folds. Fitting stops after a step
    whose predicted loss reduction is below ``tolerance``. Constant features get zero weight.
    """
    examples = examples.select("features", "is_error", *(["fold"] if folds else []))
    derivatives = _compute_derivatives(examples, np.zeros((folds or 1, width + 1)))
    solvers = [
        _NewtonSolver(initial_derivatives, penalty, tolerance)
        for initial_derivatives in derivatives
    ]
    for _ in range(_MAX_PASSES):
        for solver, fold_derivatives in zip(solvers, derivatives):
            solver.step(fold_derivatives)
        if all(solver.finished for solver in solvers):
            return [solver.fit for solver in solvers]
        derivatives = _compute_derivatives(
            examples, np.array([solver.fit.weights for solver in solvers])
        )
    raise RuntimeError(
        f"The logistic regression did not converge in {_MAX_PASSES} passes."
    )


def _compute_derivatives(examples: DataFrame, model_weights: np.ndarray) -> np.ndarray:
    """Return one matrix per row of ``model_weights``: the summed Hessian, then a gradient row, then a loss row."""

    def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.insert(feature_matrix(batch), 0, 1, axis=1)
        labels = batch["is_error"].to_numpy()
        derivatives = []
        for fold, weights in enumerate(model_weights):
            train_mask = (
                batch["fold"].to_numpy() != fold
                if "fold" in batch.schema.names
                else slice(None)
            )
            x = design_matrix[train_mask]
            y = labels[train_mask]
            log_odds = x @ weights
            log_normaliser = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - log_normaliser)
            weighted_x = x * np.sqrt(probability * (1 - probability))[:, None]
            loss = np.full_like(weights, log_normaliser.sum() - y @ log_odds)
            derivatives.append(
                np.vstack([weighted_x.T @ weighted_x, (probability - y) @ x, loss])
            )
        return np.array(derivatives)

    num_models, num_weights = model_weights.shape
    return aggregate(
        examples, summarise_batch, np.zeros((num_models, num_weights + 2, num_weights))
    )


class _NewtonSolver:
    """Newton's method for one model in standardised coordinates, with step halving when the loss increases."""

    def __init__(
        self, initial_derivatives: np.ndarray, penalty: float, tolerance: float
    ):
        # With all weights at 0 every probability is 0.5, so the Hessian is a quarter of the Gram matrix.
        gram = 4 * initial_derivatives[:-2]
        num_rows = round(gram[0, 0])
        mean = gram[0, 1:] / max(num_rows, 1)
        sum_squares = gram.diagonal()[1:]
        scatter = sum_squares - num_rows * mean**2
        has_variance = scatter > 1e-11 * sum_squares
        std = np.sqrt(np.where(has_variance, scatter, 0) / max(num_rows - 1, 1))
        self.fit = LogisticFit(
            num_rows,
            round(num_rows / 2 - initial_derivatives[-2, 0]),
            mean,
            std,
            np.zeros(len(gram)),
        )
        self._to_raw = np.diag(np.append(1, 1 / np.where(has_variance, std, np.inf)))
        self._to_raw[0, 1:] = -mean * self._to_raw.diagonal()[1:]
        self._penalties = np.append(0, np.full_like(mean, penalty))
        self._point = self._best_point = np.zeros(len(gram))
        self._best_loss = np.inf
        self._tolerance = tolerance
        self.finished = not 0 < self.fit.errors < num_rows
        if self.finished:
            # With a single class only the base rate can be estimated. Laplace smoothing keeps it away from 0 and 1.
            self.fit.weights[0] = np.log(
                (self.fit.errors + 1) / (num_rows - self.fit.errors + 1)
            )

    def step(self, derivatives: np.ndarray) -> None:
        """Take a step using ``derivatives`` at the current weights. A no-op once finished, even if other folds run."""
        if self.finished:
            return
        means = derivatives / self.fit.rows
        loss = means[-1, 0] + self._penalties @ self._point**2
        if loss > self._best_loss + 1e-12:
            self._point = (self._point + self._best_point) / 2
        else:
            gradient = means[-2] @ self._to_raw + 2 * self._penalties * self._point
            newton_step = np.linalg.solve(
                self._to_raw.T @ means[:-2] @ self._to_raw
                + np.diag(2 * self._penalties),
                gradient,
            )
            self._best_point, self._best_loss = self._point, loss
            self._point, self.finished = (
                self._point - newton_step,
                gradient @ newton_step / 2 < self._tolerance,
            )
        self.fit = self.fit._replace(weights=self._to_raw @ self._point)
