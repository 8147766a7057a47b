"""Shared utilities for trained operators: bounded samples, bounded count tables and logistic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollcall.frames import union_all
from rollcall.llm.rows import doc_id, uniform
from rollcall.sources.scratch import materialize

ColumnArrays = dict[str, np.ndarray]


def sample_labels(
    labels: DataFrame, docs: DataFrame, per_class: int, seed: int
) -> DataFrame:
    """Sample up to `per_class` ids from `docs` for each `label` (0 and 1), with an inverse-probability `weight`.

    Null and other labels are ignored, and an id that has both labels counts as 1.
    """
    eligible = labels.select("doc_id", col("label").cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    eligible = eligible.groupBy("doc_id").agg(F.max("label").alias("label"))
    eligible = eligible.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    eligible = materialize(
        eligible.withColumn("draw", uniform(seed, doc_id())), "labels"
    )
    class_counts = dict(eligible.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        weight = max(class_counts.get(label, 0) / per_class, 1.0)
        candidates = eligible.filter(
            (col("label") == label) & (col("draw") < 2 / weight)
        )
        return (
            candidates.orderBy("draw", "doc_id")
            .limit(per_class)
            .drop("draw")
            .withColumn("weight", lit(weight))
        )

    return materialize(union_all([sample_class(0), sample_class(1)]), "sample")


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest threshold such that at most `max_rows` rows have a `count` above it.

    N occurrences yield fewer than sqrt(2N) distinct counts, so the histogram is always small enough to collect.
    """
    cumulative_rows = 0
    for count, frequency in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += frequency
        if cumulative_rows > max_rows:
            return count
    return 0


def as_arrays(table: pa.Table) -> ColumnArrays:
    return {name: table[name].to_numpy() for name in table.column_names}


def as_struct(fields: ColumnArrays) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class LogisticModel(NamedTuple):
    slopes: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slopes + self.intercept


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit ridge logistic regression with damped Newton steps. If either class is missing, the model predicts 0.5.

    Targets are smoothed away from 0 and 1 as in Platt scaling, so separable classes give a finite fit.
    """
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    if not (num_positive and num_negative):
        return LogisticModel(np.zeros(features.shape[1]), 0.0)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    weights = weights / weights.mean()
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-9)

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge @ coefs**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probabilities - targets)) + ridge * coefs
        weighted_design = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
    return LogisticModel(coefs[:-1], float(coefs[-1]))
