"""Score rows with probit coefficients and evaluate the predictions, using only column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get

from rollcall.functions.distributions import log_normal_cdf, log_normal_tail, normal_cdf
from rollcall.operators.binary_models import FitResult
from rollcall.operators.design import (
    Design,
    Sample,
    matrix_literal,
    label_index,
    split_term,
    term_sql,
)
from rollcall.operators.joins import join_to_parent
from rollcall.operators.ranking import with_row_positions, with_running_totals
from rollcall.sources.scratch import materialize

# Maps a sample's labels to its model's coefficients by term. Coefficients are None if the fit failed.
Models = Mapping[tuple, Mapping[str, float | None]]


def models_from_fits(fits: Sequence[FitResult]) -> Models:
    models = {}
    for fit in fits:
        terms = fit.sample.terms
        models[fit.sample.labels] = (
            dict.fromkeys(terms) if fit.problem else dict(zip(terms, fit.coef.tolist()))
        )
    return models


def models_to_table(design: Design, models: Models) -> DataFrame:
    """Serialize models to a DataFrame with one row per term, including its variable and level."""
    rows = [
        (*labels, position, term, *split_term(term), coef)
        for labels, model in models.items()
        for position, (term, coef) in enumerate(model.items())
    ]
    return design.table(
        rows, "position int, term string, variable string, level string, coef double"
    )


def models_from_table(models_df: DataFrame, group_cols: list[str]) -> Models:
    models: dict[tuple, dict[str, float | None]] = {}
    for *labels, _, term, coef in sorted(
        models_df.select(*group_cols, "position", "term", "coef").collect()
    ):
        models.setdefault(tuple(labels), {})[term] = coef
    return models


def with_linear_index(
    df: DataFrame, group_cols: list[str], models: Models
) -> DataFrame:
    """Add `linear_index` using the model for the row's `group_cols` values, or null if there is no model.

    Terms are matched by name, so a level with no dummy in the model is treated as the baseline.
    """
    terms = list(dict.fromkeys(term for model in models.values() for term in model))
    coef_matrix = matrix_literal(
        ([model.get(term, 0.0) for term in terms] for model in models.values()),
        "double",
    )
    products = [
        f"if(_coef[{i}] = 0, 0D, _coef[{i}] * {term_sql(term)})"
        for i, term in enumerate(terms)
    ]
    return (
        df.withColumn("_coef", get(coef_matrix, label_index(group_cols, list(models))))
        .withColumn("linear_index", expr(" + ".join(products) or "double(NULL)"))
        .drop("_coef")
    )


def with_probability(df: DataFrame) -> DataFrame:
    """Add the predicted `probability` for `linear_index`, and the `log_tail` it is computed from."""
    log_tail_df = df.withColumn("log_tail", log_normal_tail("linear_index"))
    return log_tail_df.withColumn(
        "probability", normal_cdf(col("linear_index"), col("log_tail"))
    )


def split_into_folds(design: Design, cluster_col: str, num_folds: int) -> Design:
    """Assign each sample's sorted clusters to folds round-robin. Each `fold` gets a model trained on the rest."""
    join_keys = [*design.by, cluster_col]
    clusters = with_row_positions(
        design.rows.select(join_keys).distinct(), design.by, cluster_col
    )
    folds_df = join_to_parent(
        design.rows,
        clusters.selectExpr(*join_keys, f"int(position % {num_folds}) AS fold"),
        join_keys,
    )
    samples = []
    for sample in design.samples:
        fold_keys = [(*sample.labels, fold) for fold in range(num_folds)]
        samples += [
            Sample(
                held_out,
                sample.terms,
                tuple(key for key in fold_keys if key != held_out),
            )
            for held_out in fold_keys
        ]
    return replace(
        design,
        rows=materialize(folds_df, "folds"),
        by=[*design.by, "fold"],
        samples=samples,
    )


def compute_prediction_metrics(
    scored_df: DataFrame, group_cols: list[str], outcome_col: str, weight_col: str
) -> DataFrame:
    """Compute weighted log loss, Brier score and AUC per group from `with_probability` output.

    The AUC uses the cumulative weight of failures below each score, so no self-join is needed.
    """
    y = col(outcome_col)
    w = col(weight_col)
    linear_index = col("linear_index")
    histogram = scored_df.groupBy(*group_cols, "linear_index").agg(
        count("*").alias("n"),
        F.sum(w * y).alias("successes"),
        F.sum(w * (1 - y)).alias("failures"),
        F.sum(-w * log_normal_cdf((2 * y - 1) * linear_index, col("log_tail"))).alias(
            "loss"
        ),
        F.sum(w * (y - col("probability")) ** 2).alias("squared_error"),
    )
    concordant = "sum(successes * (failures_before + failures / 2)) FILTER (WHERE linear_index IS NOT NULL)"
    return (
        with_running_totals(histogram, group_cols, "linear_index", ["failures"])
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            expr("try_divide(sum(loss), sum(successes + failures)) AS log_loss"),
            expr("try_divide(sum(squared_error), sum(successes + failures)) AS brier"),
            expr(f"try_divide({concordant}, sum(successes) * sum(failures)) AS auc"),
        )
    )
