"""Regularised quadratic discriminant for two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Gaussian:
    """One class: its mean, and the inverse Cholesky factor of its shrunk covariance."""

    mean: np.ndarray
    whiten: np.ndarray
    log_det: float

    @classmethod
    def fit(cls, data: np.ndarray, shrinkage: float) -> Gaussian:
        """Covariance drawn towards the identity, in units of the standardised features."""
        centred = data - data.mean(axis=0)
        covariance = centred.T @ centred / max(len(data), 1)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * np.eye(data.shape[1]))
        return cls(data.mean(axis=0), np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum()))

    def log_density(self, data: np.ndarray) -> np.ndarray:
        """Log density without the constant that all classes share."""
        return -0.5 * (((data - self.mean) @ self.whiten.T) ** 2).sum(axis=1) - 0.5 * self.log_det


@dataclass
class QuadraticDiscriminant:
    """Probability of class 1 from the difference of two Gaussian log densities."""

    centre: np.ndarray
    spread: np.ndarray
    classes: tuple[Gaussian, Gaussian]
    log_odds: float

    @classmethod
    def fit(cls, data: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> QuadraticDiscriminant:
        """Fit on rows of both classes; ``labels`` are 0 or 1."""
        centre, spread = data.mean(axis=0), data.std(axis=0) + 1e-6
        scaled = (data - centre) / spread
        parts = scaled[labels == 0], scaled[labels == 1]
        return cls(centre, spread, (Gaussian.fit(parts[0], shrinkage), Gaussian.fit(parts[1], shrinkage)),
                   float(np.log(len(parts[1]) / len(parts[0]))))

    def score(self, data: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        scaled = (data - self.centre) / self.spread
        bad, good = (c.log_density(scaled) for c in self.classes)
        return 1 / (1 + np.exp(-np.clip(good - bad + self.log_odds, -700, 700)))
