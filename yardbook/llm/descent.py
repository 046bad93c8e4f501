"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Sequence

import numpy as np

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.95


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.rate = rate
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step to each parameter."""
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**self._steps)) + 1e-8
            param -= self.rate / (1 - _MOMENTUM**self._steps) * first_moment / scale
