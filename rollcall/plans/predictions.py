"""Attendance model predictions: risk scores, counterfactual rates and out-of-sample accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
)

from rollcall.functions.distributions import normal_cdf
from rollcall.functions.weighted import weighted_mean
from rollcall.operators import scoring
from rollcall.operators.binary_models import fit_models
from rollcall.operators.samples import SAMPLE_KEY
from rollcall.plans.models import load_or_build_design, load_or_fit_models
from rollcall.sources.store import Store
from rollcall.tables import PERSON_KEY, WAVES

SAVED_MODELS = "attendance_models"
RISK_SCORES = "attendance_risk_scores"

TRAITS = ("discapacidad", "internet", "hombre", "indigena", "urbano")


def attendance_risk_scores(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Save the fitted models and write each sampled person's predicted risk of being out of school."""
    store = Store.at(spark, target)
    design, fits = load_or_fit_models(spark, location)
    models = scoring.models_to_table(design, scoring.models_from_fits(fits))
    staged_models = store.stage(SAVED_MODELS, models)
    store.publish(
        staged_models,
        store.stage(RISK_SCORES, risk_scores(design.rows, store.scan(staged_models))),
    )
    return store.read(RISK_SCORES)


def risk_scores(df: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each row with the saved model for its wave and cohort. `df` must contain the model variables."""
    with_index = scoring.with_linear_index(
        df, SAMPLE_KEY, scoring.models_from_table(saved_models, SAMPLE_KEY)
    )
    risk = normal_cdf(-col("linear_index"), col("log_tail"))
    return scoring.with_probability(with_index).select(
        *PERSON_KEY,
        "cohort",
        "asis_esc_bin",
        "factor",
        "linear_index",
        "probability",
        risk.alias("risk"),
    )


def probit_discrete_effects(spark: SparkSession, location: str) -> DataFrame:
    """Predict attendance with each binary trait (e.g. home internet) set to 0 and to 1 for every person."""
    design, fits = load_or_fit_models(spark, location)
    models = scoring.models_from_fits(fits)
    trait_coefficients = design.table(
        [
            (*labels, [model[trait] for trait in TRAITS])
            for labels, model in models.items()
        ],
        "coef array<double>",
    )
    # Setting a trait only shifts the linear index, so each row can be exploded directly into its
    # scenarios: the baseline first, then each trait set to 0 and to 1.
    shifts = [
        "0D",
        *(
            f"({value} - {trait}) * coef[{i}]"
            for i, trait in enumerate(TRAITS)
            for value in (0, 1)
        ),
    ]
    scenarios = (
        scoring.with_linear_index(design.rows, SAMPLE_KEY, models)
        .join(broadcast(trait_coefficients), SAMPLE_KEY)
        .selectExpr(
            *SAMPLE_KEY,
            "factor",
            "linear_index",
            f"posexplode(array({', '.join(shifts)})) AS (scenario, shift)",
        )
        .withColumn("linear_index", expr("linear_index + shift"))
    )
    rates = (
        scoring.with_probability(scenarios)
        .groupBy(*SAMPLE_KEY, "scenario")
        .agg(weighted_mean(col("probability")).alias("rate"))
        .groupBy(SAMPLE_KEY)
        .agg(expr("map_from_entries(collect_list((scenario, rate))) AS rates"))
    )
    return (
        rates.select("*", posexplode(lit(list(TRAITS))).alias("i", "term"))
        .selectExpr(
            *SAMPLE_KEY, "term", "rates[0]", "rates[2 * i + 1]", "rates[2 * i + 2]"
        )
        .toDF(*SAMPLE_KEY, "term", "rate_as_is", "rate_if_0", "rate_if_1")
        .withColumn("effect", expr("rate_if_1 - rate_if_0"))
    )


def probit_cross_validation(
    spark: SparkSession, location: str, folds: int = 5
) -> DataFrame:
    """Evaluate the models with k-fold cross-validation, grouping folds by primary sampling unit."""
    design = scoring.split_into_folds(
        load_or_build_design(spark, location), "upm", folds
    )
    held_out = scoring.with_linear_index(
        design.rows, design.by, scoring.models_from_fits(fit_models(design))
    )
    return scoring.compute_prediction_metrics(
        scoring.with_probability(held_out), design.by, design.outcome, design.weight
    )


def attendance_change_decomposition(spark: SparkSession, location: str) -> DataFrame:
    """Decompose the change in attendance between waves into composition and behavior effects.

    The counterfactual scores the last wave's sample with the first wave's model.
    """
    first_wave, last_wave = WAVES[0], WAVES[-1]
    design, fits = load_or_fit_models(spark, location)
    with_model_year = design.rows.withColumn(
        "model_year", explode(array_distinct(array("anio", lit(first_wave))))
    )
    scored = scoring.with_linear_index(
        with_model_year, ["model_year", "cohort"], scoring.models_from_fits(fits)
    )
    rate_specs = {
        f"observed_{first_wave}": ("asis_esc_bin", first_wave, first_wave),
        f"observed_{last_wave}": ("asis_esc_bin", last_wave, last_wave),
        f"predicted_{first_wave}": ("probability", first_wave, first_wave),
        f"predicted_{last_wave}": ("probability", last_wave, last_wave),
        "counterfactual": ("probability", last_wave, first_wave),
    }
    rates = [
        weighted_mean(
            col(column), expr(f"anio = {sample_year} AND model_year = {model_year}")
        ).alias(name)
        for name, (column, sample_year, model_year) in rate_specs.items()
    ]
    return (
        scoring.with_probability(scored)
        .groupBy("cohort")
        .agg(*rates, expr("min(anio) < max(anio) AS in_both_waves"))
        .filter("in_both_waves")
        .selectExpr(
            "cohort",
            *rate_specs,
            f"counterfactual - predicted_{first_wave} AS composition",
            f"predicted_{last_wave} - counterfactual AS behavior",
        )
    )
