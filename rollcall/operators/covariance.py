"""Cluster-robust (Liang and Zeger 1986) and design-based (Binder 1983) sandwich covariances of fitted models.

Scores are pre-aggregated per cluster before the shuffle, and their outer products per task after it,
so neither a very large cluster nor a very large number of clusters overloads a single node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, grouping, lit

from rollcall.operators.binary_models import FitResult
from rollcall.operators.design import Design
from rollcall.operators.joins import join_to_parent
from rollcall.operators.survey_design import STRATUM_KEY, SAMPLING_UNIT_KEY
from rollcall.operators.vector_sums import as_matrix, iter_group_indices, sum_vectors


@dataclass(frozen=True)
class Estimate:
    """A fitted model with its cluster-robust covariance, which is NaN if there is only one cluster."""

    fit: FitResult
    clusters: int
    covariance: np.ndarray


def estimate_cluster_robust_covariance(
    design: Design, fits: Sequence[FitResult], cluster_key: list[str]
) -> list[Estimate]:
    """Estimate covariances robust to within-cluster correlation, with the standard small-sample correction."""
    scores = _sum_scores_by_cluster(design, fits, cluster_key).withColumn(
        "multiplier", lit(1.0)
    )
    estimates = []
    for fit, (n_clusters, outer_products) in zip(
        fits, _outer_product_sums(design, scores)
    ):
        n_rows, n_terms = fit.sums.rows, len(fit.coef)
        is_estimable = n_clusters > 1 and n_rows > n_terms
        correction = (
            n_clusters / (n_clusters - 1) * (n_rows - 1) / (n_rows - n_terms)
            if is_estimable
            else np.nan
        )
        estimates.append(
            Estimate(fit, n_clusters, correction * fit.sandwich(outer_products))
        )
    return estimates


def estimate_design_based_covariance(
    design: Design, fits: Sequence[FitResult], strata: DataFrame
) -> list[np.ndarray]:
    """Estimate covariances under stratified sampling. `strata` provides the number of `units` per stratum.

    The scatter of unit scores around their stratum mean is the sum of their outer products minus the
    scaled outer product of their total, so units with no rows in the sample can be omitted.
    """
    score_cols = _score_columns(design)
    grouping_sets = [["sample", *SAMPLING_UNIT_KEY], ["sample", *STRATUM_KEY]]
    totals = (
        _sum_scores_by_cluster(design, fits, SAMPLING_UNIT_KEY)
        .groupingSets(grouping_sets, "sample", *SAMPLING_UNIT_KEY)
        .agg(
            (grouping(SAMPLING_UNIT_KEY[-1]) == 1).alias("is_stratum"),
            *(expr(f"sum({name}) AS {name}") for name in score_cols),
        )
    )
    multiplier = expr("if(is_stratum, -1, units) / (units - 1)")
    weighted_totals = join_to_parent(
        totals, strata.filter("units > 1"), STRATUM_KEY
    ).withColumn("multiplier", multiplier)
    return [
        fit.sandwich(outer_products)
        for fit, (_, outer_products) in zip(
            fits, _outer_product_sums(design, weighted_totals)
        )
    ]


def _score_columns(design: Design) -> list[str]:
    return [f"score{i}" for i in range(len(design.terms))]


def _sum_scores_by_cluster(
    design: Design, fits: Sequence[FitResult], cluster_key: list[str]
) -> DataFrame:
    """Sum the weighted scores at the fitted coefficients per sample and cluster."""
    score_cols = _score_columns(design)
    positions = design.term_positions()
    models = [(np.nan_to_num(fit.coef), fit.link) for fit in fits]

    def compute_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.drop_columns(cluster_key))
            scores = np.zeros((len(score_cols), len(matrix)))
            for sample_id, row_indices in iter_group_indices(matrix[:, 0]):
                (coef, link), block = models[sample_id], matrix[row_indices]
                sign = 2 * block[:, 1] - 1
                w = block[:, 2]
                x = block[:, 3:][:, positions[sample_id]]
                _, slope, _ = link(sign * (x @ coef))
                scores[np.ix_(positions[sample_id], row_indices)] = x.T * (
                    sign * w * slope
                )
            yield pa.record_batch(
                [*batch.select(["sample", *cluster_key]).columns, *scores],
                ["sample", *cluster_key, *score_cols],
            )

    matrix = design.matrix(*cluster_key)
    key_schema = matrix.select("sample", *cluster_key).schema.toNullable().toDDL()
    row_scores = matrix.mapInArrow(
        compute_scores,
        ", ".join([key_schema, *(f"{name} double" for name in score_cols)]),
    )
    return row_scores.groupBy("sample", *cluster_key).agg(
        count("*"), *(expr(f"sum({name}) AS {name}") for name in score_cols)
    )


def _outer_product_sums(
    design: Design, scores: DataFrame
) -> list[tuple[int, np.ndarray]]:
    """Return each sample's number of score rows and the sum of their outer products, weighted by `multiplier`."""
    positions = design.term_positions()

    def kernel(sample_id: int, block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        multiplier = block[:, 0]
        sample_scores = block[:, 1:][:, positions[sample_id]]
        yield sample_id, np.append(
            len(block), (sample_scores.T * multiplier) @ sample_scores
        )

    totals = sum_vectors(
        scores.select("sample", "multiplier", *_score_columns(design)), kernel
    )
    sums = []
    for sample_id, term_indices in enumerate(positions):
        total = totals.get(sample_id, np.zeros(1 + len(term_indices) ** 2))
        sums.append(
            (int(total[0]), total[1:].reshape(len(term_indices), len(term_indices)))
        )
    return sums
