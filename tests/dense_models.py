"""In-memory reference implementations of probit and logit, used to verify the distributed fits."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2, otypes=[float])


def normal_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def logistic_cdf(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def logistic_pdf(x: np.ndarray) -> np.ndarray:
    return logistic_cdf(x) * logistic_cdf(-x)


def numerical_jacobian(func, point: np.ndarray, step_sizes: np.ndarray) -> np.ndarray:
    """Approximate the Jacobian of `func` at `point` using central differences."""
    return np.column_stack(
        [
            (func(point + step) - func(point - step)) / (2 * step.sum())
            for step in np.diag(step_sizes)
        ]
    )


@dataclass
class DenseModel:
    """A probit or logit model fitted by iteratively reweighted least squares, with a numerical Hessian."""

    x: np.ndarray
    y: np.ndarray
    w: np.ndarray
    logit: bool = False

    def __post_init__(self):
        self.cdf, self.pdf = (
            (logistic_cdf, logistic_pdf) if self.logit else (normal_cdf, normal_pdf)
        )
        self.steps = 1e-5 / np.abs(self.x).max(axis=0).clip(min=1e-9)
        self.coef, self.converged = np.zeros(self.x.shape[1]), False
        for _ in range(20):
            linear_pred = np.clip(self.x @ self.coef, -20, 20)
            sqrt_weights = self.pdf(linear_pred) * np.sqrt(
                self.w / (self.cdf(linear_pred) * self.cdf(-linear_pred))
            )
            step = np.linalg.lstsq(
                self.x * sqrt_weights[:, None],
                (self.y - self.cdf(linear_pred)) / self.pdf(linear_pred) * sqrt_weights,
            )[0]
            self.coef += step
        self.converged = np.abs(step).max() < 1e-7 and np.linalg.matrix_rank(
            self.x[self.w > 0]
        ) == len(self.coef)

    @classmethod
    def of(cls, df: pd.DataFrame) -> DenseModel:
        return cls(
            np.stack(df.features), df.asis_esc_bin.to_numpy(), df.factor.to_numpy()
        )

    def scores(self, coef: np.ndarray) -> np.ndarray:
        linear_pred = self.x @ coef
        residual = np.where(
            self.y == 1, 1 / self.cdf(linear_pred), -1 / self.cdf(-linear_pred)
        ) * self.pdf(linear_pred)
        return self.x * (self.w * residual)[:, None]

    def sandwich(self, meat: np.ndarray) -> np.ndarray:
        bread = np.linalg.inv(
            numerical_jacobian(
                lambda coef: -self.scores(coef).sum(axis=0), self.coef, self.steps
            )
        )
        return bread @ meat @ bread.T

    def clustered_covariance(self, clusters: pd.Series) -> np.ndarray:
        cluster_scores = (
            pd.DataFrame(self.scores(self.coef))
            .groupby(clusters.to_numpy())
            .sum()
            .to_numpy()
        )
        (num_rows, num_params), num_clusters = self.x.shape, len(cluster_scores)
        return (
            num_clusters
            / (num_clusters - 1)
            * (num_rows - 1)
            / (num_rows - num_params)
            * self.sandwich(cluster_scores.T @ cluster_scores)
        )

    def effects(self, coef: np.ndarray) -> np.ndarray:
        return coef * self.pdf(self.x @ coef).mean()

    def rate(self, x: np.ndarray) -> float:
        return np.average(self.cdf(x @ self.coef), weights=self.w)
