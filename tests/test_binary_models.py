"""Tests for binary model fitting, including degenerate samples and invalid input."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import array_repeat, col, explode, expr, lit

from rollcall.frames import union_all
from rollcall.operators import inference, scoring
from rollcall.operators.binary_models import fit_models, logit, probit
from rollcall.operators.covariance import Estimate, estimate_cluster_robust_covariance
from rollcall.operators.design import build_design


@pytest.fixture(scope="module")
def people(spark):
    return spark.range(0, 600, 1, 5).selectExpr(
        "randn(1) AS x",
        "element_at(array('a', 'b', \"c'd\"), int(id % 3) + 1) AS level",
        "int(0.3 + 0.8 * x + randn(2) > 0) AS asis_esc_bin",
        "double(1 + id % 4) AS factor",
        "string(id % 41) AS upm",
    )


def make_design(samples: dict):
    df = union_all(
        sample_df.withColumn("name", lit(name)) for name, sample_df in samples.items()
    )
    return build_design(df, ["name"], lambda _: ["x"], ["level"])


def fit_estimates(samples: dict) -> dict:
    design = make_design(samples)
    return {
        estimate.fit.sample.labels[0]: estimate
        for estimate in estimate_cluster_robust_covariance(
            design, fit_models(design), ["upm"]
        )
    }


def test_intercept_only_fit_equals_normal_quantile_of_weighted_mean(spark):
    df = spark.createDataFrame(
        [(1, 1, 3.0), (1, 0, 1.0)], "name int, asis_esc_bin int, factor double"
    )

    (fit,) = fit_models(build_design(df, ["name"], lambda _: []))

    assert fit.coef == pytest.approx([0.674490], abs=1e-6)


@pytest.mark.parametrize("link", [probit, logit])
def test_coefficients_match_mllib(people, link):
    regression = GeneralizedLinearRegression(
        family="binomial",
        link=link.__name__,
        labelCol="asis_esc_bin",
        weightCol="factor",
        tol=1e-11,
    )
    model = regression.fit(
        VectorAssembler(inputCols=["x"], outputCol="features").transform(people)
    )

    (fit,) = fit_models(
        build_design(people.withColumn("name", lit(1)), ["name"], lambda _: ["x"]), link
    )

    assert fit.coef == pytest.approx([model.intercept, *model.coefficients], abs=1e-8)


def test_fit_is_invariant_to_weight_scale_partitioning_and_row_replication(people):
    unit_weights = explode(array_repeat(lit(1.0), col("factor").cast("int")))
    estimates = fit_estimates(
        {
            "plain": people.coalesce(1),
            "scaled": people.withColumn("factor", col("factor") * 1e9).repartition(7),
            "repeated": people.withColumn("factor", unit_weights),
        }
    )

    assert estimates["plain"].fit.sample.terms == (
        "Intercept",
        "x",
        "level=b",
        "level=c'd",
    )
    assert estimates["scaled"].fit.coef == pytest.approx(estimates["plain"].fit.coef)
    assert estimates["scaled"].covariance == pytest.approx(
        estimates["plain"].covariance
    )
    assert estimates["repeated"].fit.coef == pytest.approx(estimates["plain"].fit.coef)


def test_initial_guess_changes_iteration_count_but_not_fit(people):
    design = make_design({"all": people})
    (default_fit,) = fit_models(design)

    (good_guess_fit,), (bad_guess_fit,) = (
        fit_models(design, guesses={("all",): default_fit.coef * scale})
        for scale in (1, -3)
    )

    assert good_guess_fit.coef == pytest.approx(
        default_fit.coef
    ) and bad_guess_fit.coef == pytest.approx(default_fit.coef)
    assert good_guess_fit.sums.information == pytest.approx(
        default_fit.sums.information
    )
    assert good_guess_fit.iterations == 2 < default_fit.iterations


def test_diagnoses_degenerate_samples_and_fits_valid_sample(people):
    def replace_column(name: str, expression: str):
        return people.withColumn(name, expr(expression)).coalesce(1)

    estimates = fit_estimates(
        {
            "sound": people.coalesce(1),
            "one cluster": replace_column("upm", "'1'"),
            "positive weight": replace_column("factor", "0D"),
            "same outcome": replace_column("asis_esc_bin", "1"),
            "collinear": replace_column("x", "2.5D"),
            "level=b predicts": replace_column(
                "asis_esc_bin", "if(level = 'b', 1, asis_esc_bin)"
            ),
            "a combination": replace_column(
                "asis_esc_bin", "if(level = 'a', 1, asis_esc_bin)"
            ),
        }
    )

    valid = estimates.pop("sound")
    single_cluster = estimates.pop("one cluster")
    assert valid.fit.problem is None and np.isfinite(valid.covariance).all()
    assert (
        single_cluster.fit.coef == pytest.approx(valid.fit.coef)
        and np.isnan(single_cluster.covariance).all()
    )
    for expected_message, estimate in estimates.items():
        assert expected_message in estimate.fit.problem
        assert np.isnan(estimate.fit.coef).all() and estimate.clusters == 41


def test_unfitted_samples_keep_their_rows_with_nulls(people):
    design = make_design({"hopeless": people.withColumn("asis_esc_bin", lit(0))})
    fits = fit_models(design)
    estimates = estimate_cluster_robust_covariance(design, fits, ["upm"])

    assert (
        inference.coefficient_table(design, estimates)
        .select("coef", "p_value")
        .collect()
        == [(None, None)] * 4
    )
    assert inference.fit_statistics_table(design, estimates).select(
        "n_rows", "mcfadden_r2"
    ).collect() == [(600, None)]
    assert inference.wald_test_table(design, estimates, ["level"]).select(
        "df", "wald_chi2"
    ).collect() == [(2, None), (3, None)]
    scored_df = scoring.with_probability(
        scoring.with_linear_index(
            design.rows, design.by, scoring.models_from_fits(fits)
        )
    )
    assert scored_df.select("probability").distinct().collect() == [(None,)]


def test_unseen_level_is_scored_as_reference_level(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "new"), (2, "b")], "name int, level string"
    )

    scored_df = scoring.with_linear_index(
        df, ["name"], {(1,): {"Intercept": 0.5, "level=b": 2.0}}
    )

    assert [row.linear_index for row in scored_df.collect()] == [0.5, 2.5, 0.5, None]


def test_rejects_high_cardinality_factors(people):
    with pytest.raises(ValueError, match="levels"):
        build_design(people.withColumn("name", lit(1)), ["name"], lambda _: [], ["x"])
    with pytest.raises(ValueError, match="2 levels"):
        build_design(
            people.withColumn("name", lit(1)),
            ["name"],
            lambda _: [],
            ["level"],
            max_levels=2,
        )


def test_rejects_null_sample_labels(people):
    with pytest.raises(ValueError, match="null in name"):
        build_design(
            people.withColumn("name", expr("nullif(level, 'a')")),
            ["name"],
            lambda _: ["x"],
        )


def test_mcfadden_r2_is_negative_when_fit_is_worse_than_null_model(people):
    design = make_design({"all": people.coalesce(1)})
    (fit,) = fit_models(design)
    degraded_fit = replace(fit, sums=replace(fit.sums, log_likelihood=-1e6))

    assert (
        inference.fit_statistics_table(design, [Estimate(degraded_fit, 41, np.eye(4))])
        .first()
        .mcfadden_r2
        < 0
    )
