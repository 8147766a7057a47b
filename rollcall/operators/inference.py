"""Result tables for fitted models. Models that failed to fit are included with null estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rollcall.functions.distributions import Z_95, chi2_upper_tail, two_sided_p_value
from rollcall.operators.binary_models import (
    COLLINEAR,
    NO_WEIGHT,
    FitResult,
    is_singular,
)
from rollcall.operators.covariance import Estimate
from rollcall.operators.design import INTERCEPT, Design, split_term

_TEST_COLUMNS = (
    "std_err double, z double, p_value double, ci_low double, ci_high double"
)


def standard_errors(covariance: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.diag(covariance), 0))


def _compute_z_tests(
    fit: FitResult, values: np.ndarray, covariance: np.ndarray
) -> list[tuple]:
    """Return one row per term with its estimate, standard error, z-statistic, p-value and 95% confidence interval."""
    rows = []
    for term, value, std_err in zip(
        fit.sample.terms, values, standard_errors(covariance)
    ):
        z = value / std_err if std_err > 0 else math.nan
        interval = (value - Z_95 * std_err, value + Z_95 * std_err)
        rows.append(
            (
                *fit.sample.labels,
                term,
                value,
                std_err,
                z,
                two_sided_p_value(z),
                *interval,
            )
        )
    return rows


def coefficient_table(design: Design, estimates: Sequence[Estimate]) -> DataFrame:
    rows = [
        row
        for estimate in estimates
        for row in _compute_z_tests(
            estimate.fit, estimate.fit.coef, estimate.covariance
        )
    ]
    return design.table(rows, f"term string, coef double, {_TEST_COLUMNS}")


def average_marginal_effects(fit: FitResult) -> np.ndarray:
    """Return the derivative of the probability with respect to each term, as an unweighted mean over rows."""
    return fit.coef * fit.sums.density / fit.sums.rows


def marginal_effect_table(design: Design, estimates: Sequence[Estimate]) -> DataFrame:
    """Return average marginal effects with delta-method standard errors. Dummies are treated as continuous."""
    rows = []
    for estimate in estimates:
        fit, sums = estimate.fit, estimate.fit.sums
        jacobian = (
            sums.density * np.eye(len(fit.coef))
            + np.outer(fit.coef, sums.density_gradient)
        ) / sums.rows
        rows += _compute_z_tests(
            fit,
            average_marginal_effects(fit),
            jacobian @ estimate.covariance @ jacobian.T,
        )
    return design.table(rows, f"term string, effect double, {_TEST_COLUMNS}").filter(
        f"term != '{INTERCEPT}'"
    )


def fit_statistics_table(design: Design, estimates: Sequence[Estimate]) -> DataFrame:
    """Return goodness-of-fit statistics using frequency weights. `pseudo_r2` is Cox-Snell, based on the row count."""
    rows = []
    for estimate in estimates:
        fit, sums = estimate.fit, estimate.fit.sums
        outcome_weights = (sums.success_weight, sums.weight - sums.success_weight)
        null_loglik = sum(
            weight * math.log(weight / sums.weight)
            for weight in outcome_weights
            if weight > 0
        )
        # Prevent rounding error from putting a model with no explanatory power below the null model.
        loglik = (
            null_loglik
            if math.isclose(sums.log_likelihood, null_loglik, rel_tol=1e-12)
            else sums.log_likelihood
        )
        fit_stats = (None, None) if fit.problem else (loglik, sums.pearson)
        sizes = (int(sums.rows), estimate.clusters, sums.weight, len(fit.coef))
        rows.append(
            (*fit.sample.labels, *sizes, null_loglik, *fit_stats, fit.iterations)
        )
    schema = (
        "n_rows bigint, clusters bigint, weight_sum double, terms int, "
        "null_log_likelihood double, log_likelihood double, pearson_chi2 double, iterations int"
    )
    return design.table(rows, schema).selectExpr(
        *design.by,
        *(
            "n_rows",
            "clusters",
            "weight_sum",
            "terms - 1 AS df_model",
            "weight_sum - terms AS df_resid",
        ),
        *(
            "log_likelihood",
            "null_log_likelihood",
            "-2 * log_likelihood AS deviance",
            "pearson_chi2",
        ),
        "-expm1(2 * (null_log_likelihood - log_likelihood) / n_rows) AS pseudo_r2",
        "1 - try_divide(log_likelihood, null_log_likelihood) AS mcfadden_r2",
        "iterations",
    )


def wald_test_table(
    design: Design, estimates: Sequence[Estimate], factors: Sequence[str]
) -> DataFrame:
    """Return joint Wald tests of zero coefficients for each factor's dummies and for all non-intercept terms."""
    rows = []
    for estimate in estimates:
        variables = np.array(
            [split_term(term)[0] for term in estimate.fit.sample.terms]
        )
        term_masks = {factor: variables == factor for factor in factors} | {
            "all": variables != INTERCEPT
        }
        for name, mask in term_masks.items():
            if mask.any():
                test_result = _wald_test(
                    estimate.fit.coef[mask], estimate.covariance[np.ix_(mask, mask)]
                )
                rows.append(
                    (*estimate.fit.sample.labels, name, int(mask.sum()), *test_result)
                )
    return design.table(rows, "block string, df int, wald_chi2 double, p_value double")


def _wald_test(
    coef: np.ndarray, covariance: np.ndarray
) -> tuple[float | None, float | None]:
    if is_singular(covariance):
        return None, None
    statistic = float(coef @ np.linalg.solve(covariance, coef))
    return statistic, chi2_upper_tail(statistic, len(coef))


def status_table(design: Design, estimates: Sequence[Estimate]) -> DataFrame:
    """Return each sample's row, cluster and term counts, fit `status`, and failure reason (`problem`), if any."""
    rows = []
    for estimate in estimates:
        fit = estimate.fit
        status_conditions = {
            "empty": fit.problem == NO_WEIGHT,
            "one_cluster": estimate.clusters == 1,
            "collinear": fit.problem == COLLINEAR,
            "separated": fit.problem is not None,
        }
        status = next(
            (name for name, applies in status_conditions.items() if applies), "fitted"
        )
        rows.append(
            (
                *fit.sample.labels,
                int(fit.sums.rows),
                estimate.clusters,
                len(fit.coef),
                status,
                fit.problem,
            )
        )
    return design.table(
        rows,
        "n_rows bigint, clusters bigint, n_terms int, status string, problem string",
    )
