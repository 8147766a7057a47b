"""Attendance models: a weighted probit for each wave and cohort, plus derived statistics.

A sample that can't be fitted is logged and reported with null estimates; the other samples are still fitted.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rollcall.functions.weighted import has_positive_weight
from rollcall.operators import analytic, households, inference, samples
from rollcall.operators.binary_models import FitResult, fit_models, logit
from rollcall.operators.covariance import (
    Estimate,
    estimate_cluster_robust_covariance,
    estimate_design_based_covariance,
)
from rollcall.operators.design import Design, build_design
from rollcall.operators.joins import join_to_parent, broadcast_if_small
from rollcall.operators.persons import filter_youth_cohorts
from rollcall.operators.samples import SAMPLE_KEY
from rollcall.operators.survey_design import stratum_sizes
from rollcall.session import together
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.sources.store import Store
from rollcall.tables import BASE_TABLES, HOUSEHOLD_KEY, SCHOOL_SUPPLY

log = logging.getLogger(__name__)

COEFFICIENTS = "probit_coefficients"
FIT_STATISTICS = "probit_fit_statistics"
MARGINAL_EFFECTS = "probit_marginal_effects"
MODEL_STATUS = "probit_status"
SAMPLE_ROWS = "probit_samples"

MODEL_INPUTS = (*BASE_TABLES, SCHOOL_SUPPLY)

CLUSTER = ["upm"]

LABOR_MARKET_TERMS = ("tasa_desempleo_ent", "tasa_cuenta_propia_ent")
LOGIT_TERMS = (
    "ln_sacrificio",
    *LABOR_MARKET_TERMS,
    "ln_ingreso",
    "edad",
    "hombre",
    "urbano",
    "anio_2024",
)

STATE_MODEL_TERMS = ("edad", "hombre", "ln_ingreso")

# Minimum rows in each outcome class (attending and not attending) required to fit a state's model.
STATE_MODEL_MIN_COUNT = 10


def write_models(
    source: Store, store: Store, shared_inputs: analytic.SharedInputs | None = None
) -> Design:
    """Fit the models, and publish their samples, coefficients, fit statistics, marginal effects and status."""
    versions = source.versions(MODEL_INPUTS)
    samples_entry = store.stage(
        SAMPLE_ROWS, samples.trimmed_rows(Microdata(source.read), shared=shared_inputs)
    )
    design = samples.build_attendance_design(store.scan(samples_entry))
    estimates = estimate_cluster_robust_covariance(design, fit_models(design), CLUSTER)
    status = (
        samples.all_samples(store.spark)
        .join(
            store.scan(samples_entry)
            .groupBy(SAMPLE_KEY)
            .agg(count("*").alias("sample_size")),
            SAMPLE_KEY,
            "left",
        )
        .join(inference.status_table(design, estimates), SAMPLE_KEY, "left")
        .withColumn(
            "problem", expr("if(n_rows IS NULL, 'the sample is empty', problem)")
        )
    )
    tables = {
        COEFFICIENTS: inference.coefficient_table(design, estimates),
        FIT_STATISTICS: inference.fit_statistics_table(design, estimates),
        MARGINAL_EFFECTS: inference.marginal_effect_table(design, estimates),
        MODEL_STATUS: status.fillna(0).fillna({"status": "empty"}),
    }
    store.publish(
        *(
            entry.after(*versions)
            for entry in [samples_entry, *store.stage_all(tables).values()]
        )
    )
    log.info(
        "Sample sizes: %s",
        {
            estimate.fit.sample.labels: int(estimate.fit.sums.rows)
            for estimate in estimates
        },
    )
    return design


def load_or_fit_models(
    spark: SparkSession, location: str
) -> tuple[Design, list[FitResult]]:
    """Fit the models on a store's tables. Up-to-date stored coefficients give a warm start that converges in two passes."""
    design = load_or_build_design(spark, location)
    store = Store(spark, location)
    if not store.is_current(COEFFICIENTS, store.versions(MODEL_INPUTS)):
        return design, fit_models(design)
    stored_coefs = {
        (row.anio, row.cohort, row.term): row.coef or 0.0
        for row in store.read(COEFFICIENTS).collect()
    }
    initial_coefs = {
        sample.labels: np.array(
            [stored_coefs[*sample.labels, term] for term in sample.terms]
        )
        for sample in design.samples
    }
    return design, fit_models(design, guesses=initial_coefs)


def load_or_build_design(spark: SparkSession, location: str) -> Design:
    """Build the design from the stored samples, or recompute the samples if an input table has changed."""
    store = Store(spark, location)
    if store.is_current(SAMPLE_ROWS, store.versions(MODEL_INPUTS)):
        return samples.build_attendance_design(store.read(SAMPLE_ROWS))
    return samples.attendance_design(Microdata(store.read))


def _estimates(spark: SparkSession, location: str) -> tuple[Design, list[Estimate]]:
    design, fits = load_or_fit_models(spark, location)
    return design, estimate_cluster_robust_covariance(design, fits, CLUSTER)


def attendance_probit_models(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Fit the attendance models, write all their output tables, and return the coefficients."""
    store = Store.at(spark, target)
    write_models(Store(spark, location), store)
    return store.read(COEFFICIENTS)


def probit_status(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Report each model's sample sizes and status: fitted, empty, single-cluster, collinear or separated."""
    store = source = Store(spark, location)
    if not source.is_current(MODEL_STATUS, source.versions(MODEL_INPUTS)):
        store = Store.at(spark, target)
        write_models(source, store)
    return store.read(MODEL_STATUS).drop("problem")


def probit_fit_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Return goodness-of-fit statistics for each attendance model."""
    return inference.fit_statistics_table(*_estimates(spark, location))


def probit_marginal_effects(spark: SparkSession, location: str) -> DataFrame:
    """Report each term's average marginal effect on attendance probability, with cluster-robust standard errors."""
    return inference.marginal_effect_table(*_estimates(spark, location))


def probit_joint_tests(spark: SparkSession, location: str) -> DataFrame:
    """Run Wald tests of joint significance for parental education, region, and all terms in each model."""
    return inference.wald_test_table(*_estimates(spark, location), samples.FACTORS)


def probit_design_errors(spark: SparkSession, location: str) -> DataFrame:
    """Compare each coefficient's cluster-robust standard error with its stratified, design-based standard error.

    Sampling units and strata come from the year's full survey, since each model sample is only a subpopulation.
    """
    data = Microdata.at(spark, location)
    design, fits = load_or_fit_models(spark, location)
    households_with_members = data.persons.select(HOUSEHOLD_KEY).distinct()
    surveyed_households = (
        households.join_dwellings(data.households, data.dwellings)
        .filter(has_positive_weight())
        .join(households_with_members, HOUSEHOLD_KEY)
    )
    estimates, covariances = together(
        spark,
        lambda: estimate_cluster_robust_covariance(design, fits, CLUSTER),
        lambda: estimate_design_based_covariance(
            design, fits, stratum_sizes(surveyed_households)
        ),
    )
    rows = []
    for estimate, covariance in zip(estimates, covariances):
        std_errors = map(inference.standard_errors, (estimate.covariance, covariance))
        rows += [
            (*estimate.fit.sample.labels, *values)
            for values in zip(estimate.fit.sample.terms, estimate.fit.coef, *std_errors)
        ]
    return design.table(
        rows, "term string, coef double, cluster_std_err double, design_std_err double"
    )


def opportunity_cost_logit(spark: SparkSession, location: str) -> DataFrame:
    """Fit a logit per cohort, pooling both waves, to test whether a state's opportunity cost ratio explains attendance."""
    trimmed = samples.trimmed_rows(
        Microdata.at(spark, location), ["ratio_sacrificio_crudo", *LABOR_MARKET_TERMS]
    )
    pooled = (
        materialize(trimmed.filter("complete"), "samples")
        .selectExpr(
            "*",
            "ln(ratio_sacrificio_crudo) AS ln_sacrificio",
            "int(anio = 2024) AS anio_2024",
        )
        .dropna(subset=LOGIT_TERMS)
    )
    design = build_design(pooled, ["cohort"], lambda _: LOGIT_TERMS)
    rows = []
    for estimate in estimate_cluster_robust_covariance(
        design, fit_models(design, logit), ["anio", *CLUSTER]
    ):
        fit = estimate.fit
        std_errors = inference.standard_errors(estimate.covariance)
        for term, coef, std_error in zip(fit.sample.terms, fit.coef, std_errors):
            rows.append(
                (
                    *fit.sample.labels,
                    term,
                    int(fit.sums.rows),
                    coef,
                    np.exp(coef),
                    std_error,
                )
            )
    return design.table(
        rows,
        "term string, n_rows bigint, coef double, odds_ratio double, std_err double",
    )


def state_attendance_probits(spark: SparkSession, location: str) -> DataFrame:
    """Fit a reduced youth attendance probit per state, to compare the effect of household income across states."""
    data = Microdata.at(spark, location)
    variables = analytic.member_variables(
        filter_youth_cohorts(data.persons), analytic.households_with_resources(data)
    )
    complete_cases = (
        variables.filter(has_positive_weight())
        .select("entidad", "asis_esc_bin", "factor", *STATE_MODEL_TERMS)
        .dropna()
    )
    complete_cases = materialize(complete_cases, "state-samples")
    states = complete_cases.groupBy("entidad").agg(
        count("*").alias("n_rows"), F.sum("asis_esc_bin").alias("attenders")
    )
    states = states.withColumn(
        "eligible",
        expr(f"least(attenders, n_rows - attenders) >= {STATE_MODEL_MIN_COUNT}"),
    )
    states = materialize(states, "states")

    eligible_cases = join_to_parent(
        complete_cases,
        broadcast_if_small(states.filter("eligible")),
        ["entidad"],
        "left_semi",
    )
    design = build_design(eligible_cases, ["entidad"], lambda _: STATE_MODEL_TERMS)
    rows = [
        (
            *fit.sample.labels,
            *fit.coef,
            inference.average_marginal_effects(fit)[
                fit.sample.terms.index("ln_ingreso")
            ],
        )
        for fit in fit_models(design)
    ]
    result_cols = [
        "intercept",
        *(f"coef_{term}" for term in STATE_MODEL_TERMS),
        "income_effect",
    ]
    return states.join(
        design.table(rows, ", ".join(f"{name} double" for name in result_cols)),
        "entidad",
        "left",
    )
