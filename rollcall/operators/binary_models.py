"""Weighted probit and logit models, fitted by Newton's method.

All models in a design are fitted together: each iteration is a single pass over the rows, regardless
of the number of models, and collects only each model's score and information matrix. MLlib fits
one model per pass, and provides neither the observed information nor a test for separation.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from rollcall.functions.distributions import log_normal_cdf_array, log_normal_pdf_array
from rollcall.operators.design import INTERCEPT, Design, Sample
from rollcall.operators.vector_sums import Kernel, sum_vectors

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# The fit has converged once a step would change the linear index by less than this, on average.
STEP_TOLERANCE = 1e-8

# Relative eigenvalues below this threshold are treated as zero.
SINGULAR = 1e-11

# Failure reasons for a sample, other than separation.
NO_WEIGHT = "no row has a positive weight"
COLLINEAR = "the terms are collinear"

# Takes the linear index, negated where the outcome is 0. Returns the log-probability of the
# observed outcome, its first derivative, and its negative second derivative.
LinkFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def probit(index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_probability = log_normal_cdf_array(index)
    slope = np.exp(log_normal_pdf_array(index) - log_probability)
    return log_probability, slope, slope * (slope + index)


def logit(index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_probability = -np.logaddexp(0, -index)
    slope = -np.expm1(log_probability)
    return log_probability, slope, slope * np.exp(log_probability)


@dataclass(frozen=True)
class PassAggregates:
    """Aggregates from one pass over a model's rows. Only `rows`, `successes` and the densities are unweighted."""

    rows: float
    successes: float
    weight: float
    success_weight: float
    log_likelihood: float
    pearson: float
    density: float
    density_gradient: np.ndarray
    score: np.ndarray
    absolute_score: np.ndarray
    information: np.ndarray

    @classmethod
    def of_block(
        cls,
        y: np.ndarray,
        w: np.ndarray,
        x: np.ndarray,
        coef: np.ndarray,
        link: LinkFunction,
    ) -> PassAggregates:
        sign = 2 * y - 1
        log_probability, slope, curvature = link(sign * (x @ coef))
        probability = np.exp(log_probability)
        return cls(
            rows=len(y),
            successes=y.sum(),
            weight=w.sum(),
            success_weight=w @ y,
            log_likelihood=w @ log_probability,
            pearson=w @ np.expm1(np.minimum(-log_probability, 600)),
            density=probability @ slope,
            density_gradient=(sign * probability * (slope * slope - curvature)) @ x,
            score=(sign * w * slope) @ x,
            absolute_score=(w * slope) @ np.abs(x),
            information=(x.T * (w * curvature)) @ x,
        )

    def to_vector(self) -> np.ndarray:
        return np.concatenate([np.ravel(value) for value in vars(self).values()])

    @classmethod
    def from_vector(cls, vector: np.ndarray | None, n_terms: int) -> PassAggregates:
        if vector is None:
            return cls.of_block(
                np.empty(0),
                np.empty(0),
                np.empty((0, n_terms)),
                np.zeros(n_terms),
                logit,
            )
        scalars = vector[: -n_terms * (n_terms + 3)]
        arrays = vector[-n_terms * (n_terms + 3) :].reshape(-1, n_terms)
        return cls(*scalars.tolist(), *arrays[:3], arrays[3:])


@dataclass(frozen=True)
class FitResult:
    """A fitted model. If `problem` is set, the coefficients and all values derived from them are NaN."""

    sample: Sample
    link: LinkFunction
    coef: np.ndarray
    sums: PassAggregates
    iterations: int
    problem: str | None

    def sandwich(self, score_covariance: np.ndarray) -> np.ndarray:
        """Return the sandwich covariance of the coefficients, given the covariance of the score."""
        if self.problem:
            return np.full_like(score_covariance, np.nan)
        scale = _unit_scale(self.sums.information)
        inverse = np.linalg.inv(self.sums.information / scale) / scale
        return inverse @ score_covariance @ inverse


def fit_models(
    design: Design,
    link: LinkFunction = probit,
    guesses: Mapping[tuple, np.ndarray] | None = None,
) -> list[FitResult]:
    """Fit one model per sample. Models with no unique finite maximum are logged without stopping the others.

    `guesses` maps sample labels to warm-start coefficients. Reusing an earlier fit saves most passes.
    """
    solvers = [
        _NewtonSolver(sample, link, (guesses or {}).get(sample.labels))
        for sample in design.samples
    ]
    matrix = design.matrix().persist()
    try:
        while trial_coefs := {
            model_id: solver.trial
            for model_id, solver in enumerate(solvers)
            if not solver.fit
        }:
            totals = sum_vectors(matrix, _build_kernel(design, trial_coefs, link))
            for model_id, coef in trial_coefs.items():
                solvers[model_id].advance(
                    PassAggregates.from_vector(totals.get(model_id), len(coef))
                )
    finally:
        matrix.unpersist()
    fits = [solver.fit for solver in solvers]
    for fit in fits:
        if fit.problem:
            log.warning(
                "No model for %s: %s",
                dict(zip(design.by, fit.sample.labels)),
                fit.problem,
            )
    return fits


def is_singular(matrix: np.ndarray) -> bool:
    """Return whether a covariance-like matrix is numerically singular, regardless of the scale of its terms."""
    if not np.isfinite(matrix).all() or (np.diag(matrix) <= 0).any():
        return True
    return np.linalg.eigvalsh(matrix / _unit_scale(matrix))[0] < SINGULAR


def _unit_scale(matrix: np.ndarray) -> np.ndarray:
    sqrt_diagonal = np.sqrt(np.diag(matrix))
    return np.outer(sqrt_diagonal, sqrt_diagonal)


def _build_kernel(
    design: Design, trial_coefs: dict[int, np.ndarray], link: LinkFunction
) -> Kernel:
    """Build a kernel that aggregates a block of one sample's rows for each model still training on it."""
    sample_ids = {
        sample.labels: sample_id for sample_id, sample in enumerate(design.samples)
    }
    positions = design.term_positions()
    models_by_sample: dict[int, list[int]] = {}
    for model_id in trial_coefs:
        sample = design.samples[model_id]
        for labels in (
            [sample.labels] if sample.trained_on is None else sample.trained_on
        ):
            models_by_sample.setdefault(sample_ids[labels], []).append(model_id)

    def kernel(sample_id: int, block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        y, w, x = block[:, 0], block[:, 1], block[:, 2:]
        for model_id in models_by_sample.get(sample_id, []):
            yield model_id, PassAggregates.of_block(
                y, w, x[:, positions[model_id]], trial_coefs[model_id], link
            ).to_vector()

    return kernel


class _NewtonSolver:
    """Solver state for one model. `trial` holds the next coefficients to evaluate, until `fit` is set."""

    def __init__(
        self, sample: Sample, link: LinkFunction, initial_guess: np.ndarray | None
    ):
        self.sample = sample
        self.link = link
        self._guess = initial_guess
        self.trial = np.zeros(len(sample.terms))
        self.fit: FitResult | None = None
        self._iterations = 0
        self._start: PassAggregates | None = None
        self._best = self.trial
        self._best_likelihood = -np.inf

    def advance(self, sums: PassAggregates) -> None:
        """Use the aggregates evaluated at `trial` to either finish the fit or choose the next coefficients."""
        self._iterations += 1
        self._start = self._start or sums
        if sums is self._start and (problem := self._evident_problem(sums)):
            self._finish(sums, problem)
        elif self._iterations >= MAX_ITERATIONS:
            self._finish(sums, f"no convergence in {MAX_ITERATIONS} iterations")
        elif self._overshot(sums):
            self.trial = (self.trial + self._best) / 2
        elif self._information_left(sums) < SINGULAR:
            self._finish(
                sums, "a combination of terms predicts some outcomes perfectly"
            )
        else:
            step = np.linalg.solve(sums.information, sums.score)
            self._best, self._best_likelihood = self.trial, sums.log_likelihood
            self.trial = self.trial + step
            if step @ self._start.information @ step < STEP_TOLERANCE**2 * sums.weight:
                self._finish(sums, None)
            elif (
                sums is self._start
                and self._guess is not None
                and self._guess @ sums.score > 0
            ):
                self.trial = self._guess

    def _overshot(self, sums: PassAggregates) -> bool:
        """Return whether the log-likelihood is NaN or decreased by more than floating-point summation error."""
        return not sums.log_likelihood >= self._best_likelihood * (1 + 1e-10)

    def _evident_problem(self, initial_sums: PassAggregates) -> str | None:
        if initial_sums.weight <= 0:
            return NO_WEIGHT
        if is_singular(initial_sums.information):
            return COLLINEAR
        # If all rows' contributions to a term's score have the same sign, its coefficient diverges (separation).
        separation_mask = np.abs(initial_sums.score) >= initial_sums.absolute_score * (
            1 - 1e-13
        )
        separating_terms = [
            term
            for term, is_separating in zip(self.sample.terms, separation_mask)
            if is_separating
        ]
        if INTERCEPT in separating_terms:
            return "all rows have the same outcome"
        return (
            f"{', '.join(separating_terms)} predicts the outcome perfectly"
            if separating_terms
            else None
        )

    def _information_left(self, sums: PassAggregates) -> float:
        """Return the smallest ratio of current to initial information in any direction. Separation drives it to 0."""
        whitening = np.linalg.inv(np.linalg.cholesky(self._start.information))
        return np.linalg.eigvalsh(whitening @ sums.information @ whitening.T)[0]

    def _finish(self, sums: PassAggregates, problem: str | None) -> None:
        coef = np.full_like(self.trial, np.nan) if problem else self.trial
        self.fit = FitResult(
            self.sample, self.link, coef, sums, self._iterations, problem
        )
