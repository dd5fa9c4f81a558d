"""Probability calibration for raw classifier scores."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NEWTON_STEPS = 50
_MAX_STEP_HALVINGS = 30


@dataclass(frozen=True)
class Sigmoid:
    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.slope * np.asarray(scores, float) + self.intercept) / 2
        )

    @classmethod
    def fit(cls, scores: np.ndarray, is_positive: np.ndarray) -> Self:
        """Fit with Platt scaling (1999). Smoothed targets keep the slope finite when the classes are separable."""
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(parameters: np.ndarray) -> float:
            logits = inputs @ parameters
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        parameters = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probabilities = cls(*parameters)(scores)
            hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
            step = np.linalg.pinv(hessian) @ (inputs.T @ (targets - probabilities))
            candidates, current_loss = (
                parameters + step / 2**n for n in range(_MAX_STEP_HALVINGS)
            ), loss(parameters)
            next_parameters = next(
                (
                    candidate
                    for candidate in candidates
                    if loss(candidate) < current_loss - 1e-9
                ),
                None,
            )
            if next_parameters is None:
                break
            parameters = next_parameters
        return cls(*parameters.tolist())
