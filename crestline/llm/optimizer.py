"""Gradient-based optimizer shared by the NumPy models."""

from dataclasses import dataclass

import numpy as np


@dataclass
class Adam:
    """Adam optimizer, which scales updates by running gradient moments (Kingma and Ba, 2015)."""

    rate: float
    mean_decay: float = 0.9
    square_decay: float = 0.95
    _mean: np.ndarray | float = 0.0
    _square: np.ndarray | float = 0.0
    _steps: int = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the parameters."""
        self._steps += 1
        self._mean += (1 - self.mean_decay) * (gradient - self._mean)
        self._square += (1 - self.square_decay) * (gradient**2 - self._square)
        first_moment = self._mean / (1 - self.mean_decay**self._steps)
        second_moment = self._square / (1 - self.square_decay**self._steps)
        return self.rate * first_moment / (np.sqrt(second_moment) + 1e-12)
