"""Calibrate classifier margins to probabilities with Platt scaling (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_RIDGE = 1e-3


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SigmoidCalibrator:
    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return logistic(self.slope * margins + self.intercept)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> SigmoidCalibrator:
    """Fit a calibrator to boolean `labels` and `margins` from rows held out of model training.

    The targets are smoothed away from 0 and 1, so that separable classes still give a finite slope.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _RIDGE * (params @ params) / 2
        )

    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = logistic(design @ coefficients)
        gradient = design.T @ (probs - targets) + _RIDGE * coefficients
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) + 1e-9:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-7:
            break
    return SigmoidCalibrator(*coefficients.tolist())
