"""NumPy reference implementations of the models and metrics, for small inputs."""

import numpy as np
import pandas as pd

from millwright.columns import MEASUREMENTS

PROBABILITY_THRESHOLDS = [(10 + step) / 200 for step in range(181)]


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels, scores) -> float:
    """Compute average precision, using each positive example's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def find_best_threshold(labels, scores, thresholds=PROBABILITY_THRESHOLDS) -> float:
    """Return the first threshold that maximises F1."""
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores)
    predictions = scores >= np.asarray(thresholds)[:, None]
    f1 = (
        2
        * (predictions & is_positive).sum(axis=1)
        / (predictions.sum(axis=1) + is_positive.sum())
    )
    return thresholds[np.argmax(f1)]


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularised logistic regression on the measurements, fitted with Newton's method."""

    def __init__(self, rows: pd.DataFrame):
        features = _extract_finite_measurements(rows)
        labels = rows["label"].to_numpy()
        self.median = features.median()
        imputed = features.fillna(self.median)
        self.mean = imputed.mean()
        self.scale = imputed.std(ddof=0)
        design_matrix = self._inputs(rows)
        sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
        penalty = np.diag([1.0] * len(MEASUREMENTS) + [0.0])
        self.coefficients = np.zeros(design_matrix.shape[1])
        for _ in range(30):
            probabilities = self.predict(rows)
            gradient = (
                design_matrix.T @ (sample_weights * (probabilities - labels))
                + penalty @ self.coefficients
            )
            hessian = (
                design_matrix.T * sample_weights * probabilities * (1 - probabilities)
            ) @ design_matrix + penalty
            self.coefficients -= np.linalg.solve(hessian, gradient)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        """Return the predicted failure probability for each row."""
        return 1 / (1 + np.exp(-self._inputs(rows) @ self.coefficients))

    def _inputs(self, rows: pd.DataFrame) -> np.ndarray:
        return (
            (
                (_extract_finite_measurements(rows).fillna(self.median) - self.mean)
                / self.scale
            )
            .assign(intercept=1.0)
            .to_numpy()
        )


def _extract_finite_measurements(rows: pd.DataFrame) -> pd.DataFrame:
    measurements = rows[list(MEASUREMENTS)].astype(float)
    return measurements.where(np.isfinite(measurements))
