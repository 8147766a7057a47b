"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses only content features, and the other only page metadata features. In each round,
both score all unlabelled documents, and each adds its most confident predictions to the other's training
set as pseudo-labels. A labelled holdout set is used to calibrate them and to fit the ensemble weights.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, struct, xxhash64

from rollcall.frames import create_local_dataframe, union_all
from rollcall.llm.learning import LogisticModel, fit_logistic, sample_labels
from rollcall.llm.quality_views import (
    VIEW_DIMENSIONS,
    extract_features,
    unpack_features,
)
from rollcall.sources.scratch import materialize

log = logging.getLogger(__name__)

VIEWS = tuple(VIEW_DIMENSIONS)
_EXAMPLE_COLUMNS = ["key", *VIEWS, "label", "weight"]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. The labelled sample has at most `per_class` documents per class.

    In each of the `rounds`, a view pseudo-labels up to about `per_round` documents, following the class
    distribution of the labelled data. Only predictions with a probability of at least `confidence` qualify.
    """

    per_class: int = 5_000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.9
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their ensemble weights, and the number of pseudo-labels each received."""

    classifiers: Mapping[str, LogisticModel]
    vote: LogisticModel
    pseudo_labels: Mapping[str, int]

    def score(self, features_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score`, `predicted`, `kept` and per-view scores for each row from `extract_features`."""
        weighted_log_odds = (
            col(view) * float(slope) for view, slope in zip(VIEWS, self.vote.slopes)
        )
        score = _probability(sum(weighted_log_odds, lit(self.vote.intercept)))
        return _predict_log_odds(features_df, "doc_id", self.classifiers).select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).cast("int").alias("predicted"),
            (score >= threshold).alias("kept"),
            *(_probability(col(view)).alias(f"{view}_score") for view in VIEWS),
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train on `docs` and score every row. `labels` provides a `label` (1 for good) for a subset of them.

    The metadata view uses the values of `metadata_cols`, with null as its own category, plus page size
    and line layout. Empty texts, duplicate rows and rows with a null id are scored like any other row.
    If either class has fewer than two labelled documents, every score is 0.5 and all rows are kept.
    """
    features_df = materialize(extract_features(docs, metadata_cols), "views")
    return co_train(features_df, labels, training).score(features_df)


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train both views on the materialized output of `extract_features`. Confidence ties are broken by hash."""
    keyed_df = features_df.withColumn("key", xxhash64("doc_id", *VIEWS))
    sample_df = broadcast(
        sample_labels(labels, features_df, training.per_class, training.seed)
    )
    labelled = _collect_distinct_examples(
        keyed_df.join(sample_df, "doc_id"), one_per=["doc_id"]
    )
    unlabelled_df = keyed_df.join(sample_df, "doc_id", "left_anti")

    is_holdout = np.zeros(len(labelled), bool)
    for label in (0, 1):
        is_holdout[np.flatnonzero(labelled["label"].to_numpy() == label)[1::3]] = True
    examples = dict.fromkeys(
        VIEWS, labelled.filter(~is_holdout).select(_EXAMPLE_COLUMNS)
    )
    holdout = labelled.filter(is_holdout)
    classifiers = {
        view: _train_calibrated_classifier(view, examples[view], holdout)
        for view in VIEWS
    }

    weights = labelled["weight"].to_numpy()
    positive_rate = weights @ labelled["label"].to_numpy() / max(weights.sum(), 1)
    for _ in range(training.rounds):
        pseudo_labels = _select_pseudo_labels(
            unlabelled_df, classifiers, positive_rate, training
        )
        if not len(pseudo_labels):
            break
        for view in VIEWS:
            from_other_view = pseudo_labels.filter(pc.field("teacher") != view).select(
                _EXAMPLE_COLUMNS
            )
            examples[view] = pa.concat_tables([examples[view], from_other_view])
        classifiers = {
            view: _train_calibrated_classifier(view, examples[view], holdout)
            for view in VIEWS
        }
        used_keys_df = create_local_dataframe(
            unlabelled_df.sparkSession,
            zip(pseudo_labels["key"].to_pylist()),
            "key bigint",
        )
        unlabelled_df = unlabelled_df.join(broadcast(used_keys_df), "key", "left_anti")

    pseudo_label_counts = {
        view: len(examples[view]) + len(holdout) - len(labelled) for view in VIEWS
    }
    log.info(
        "Co-training began with %d labelled documents and added %s",
        len(labelled),
        pseudo_label_counts,
    )
    holdout_log_odds = np.column_stack(
        [classifiers[view].log_odds(unpack_features(holdout, view)) for view in VIEWS]
    )
    return QualityModel(
        classifiers,
        _fit_classifier(holdout_log_odds, holdout, penalty=0.1),
        pseudo_label_counts,
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _collect_distinct_examples(examples_df: DataFrame, one_per: list[str]) -> pa.Table:
    """Deduplicate examples on the `one_per` columns and collect them in a deterministic order."""
    extra_cols = [name for name in examples_df.columns if name not in _EXAMPLE_COLUMNS]
    deduped_df = examples_df.groupBy(one_per).agg(
        F.min(struct(*_EXAMPLE_COLUMNS, *extra_cols)).alias("example")
    )
    return deduped_df.select("example.*").toArrow().sort_by("key")


def _fit_classifier(
    features: np.ndarray, examples: pa.Table, penalty: float
) -> LogisticModel:
    return fit_logistic(
        features, examples["label"].to_numpy(), examples["weight"].to_numpy(), penalty
    )


def _train_calibrated_classifier(
    view: str, examples: pa.Table, holdout: pa.Table
) -> LogisticModel:
    """Train a view's classifier, fit Platt scaling on the holdout set, and fold it into the coefficients."""
    base_model = _fit_classifier(unpack_features(examples, view), examples, penalty=1.0)
    (slope,), intercept = _fit_classifier(
        base_model.log_odds(unpack_features(holdout, view))[:, None],
        holdout,
        penalty=0.01,
    )
    return LogisticModel(
        base_model.slopes * slope, float(base_model.intercept * slope + intercept)
    )


def _predict_log_odds(
    features_df: DataFrame, id_col: str, classifiers: Mapping[str, LogisticModel]
) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = [
                classifiers[view].log_odds(unpack_features(batch, view))
                for view in VIEWS
            ]
            yield pa.record_batch([batch[id_col], *log_odds], [id_col, *VIEWS])

    return features_df.select(id_col, *VIEWS).mapInArrow(
        predict_batches, f"{id_col} bigint, content double, metadata double"
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: Mapping[str, LogisticModel],
    positive_rate: float,
    training: CoTrainingConfig,
) -> pa.Table:
    """Select each view's most confident predictions across all unlabelled rows, recording the view as `teacher`."""
    predictions_df = materialize(
        _predict_log_odds(unlabelled_df, "key", classifiers), "judged"
    )
    min_log_odds = math.log(training.confidence / (1 - training.confidence))

    def select_most_confident(view: str, label: int) -> DataFrame:
        label_log_odds = col(view) if label else -col(view)
        quota = math.ceil(
            training.per_round * (positive_rate if label else 1 - positive_rate)
        )
        top_df = (
            predictions_df.filter(label_log_odds >= min_log_odds)
            .orderBy(label_log_odds.desc(), "key")
            .limit(quota)
        )
        return top_df.select(
            "key",
            lit(view).alias("teacher"),
            lit(label).alias("label"),
            lit(1.0).alias("weight"),
        )

    selected_df = union_all(
        select_most_confident(view, label) for view in VIEWS for label in (0, 1)
    )
    return _collect_distinct_examples(
        unlabelled_df.join(broadcast(selected_df), "key"), one_per=["key", "teacher"]
    )
