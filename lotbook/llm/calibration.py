"""Probability calibration for classifier margins."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


class Calibration(NamedTuple):
    """Platt scaling, which maps a margin to the probability ``sigmoid(slope * margin + offset)``."""

    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out examples, or return the default calibration if either class is missing.

        Uses Platt's label smoothing so that the slope stays finite even when the margins
        separate the classes perfectly.
        """
        positives = np.sum(labels == 1)
        negatives = np.sum(labels == 0)
        if not (positives and negatives):
            return cls()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            params -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return cls(*params.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each margin."""
        return sigmoid(self.slope * margins + self.offset)
