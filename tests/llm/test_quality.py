from __future__ import annotations

from collections import Counter

import pandas as pd

from rollcall.llm import jobs
from rollcall.llm.quality import CoTrainingConfig, co_train, score_quality
from rollcall.llm.quality_views import extract_features
from rollcall.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    prose,
    row_multiset,
    with_conflicting_columns,
)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose while preserving its length and layout."""
    return prose(seed).replace("a", "$").replace("o", "#").replace("k", "K")


def test_content_and_metadata_views_are_independent(spark):
    rows = [(1, prose(1), "a"), (2, prose(1), "b"), (3, junk(1), "a")]

    baseline, other_source, corrupted = (
        extract_features(documents(spark, rows), ["source"]).orderBy("doc_id").collect()
    )

    assert baseline.content == other_source.content != corrupted.content
    assert baseline.metadata == corrupted.metadata != other_source.metadata


def test_metadata_view_learns_unlabelled_sources_from_content_view(spark):
    sources = [["spam", "library"], ["more spam", "archive"]]
    rows = [
        (doc_id, (junk, prose)[doc_id % 2](doc_id), sources[doc_id >= 120][doc_id % 2])
        for doc_id in range(400)
    ]
    features_df = materialize(
        extract_features(documents(spark, rows), ["source"]), "views"
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])

    def compute_metadata_score_gap(model) -> float:
        scores = model.score(features_df).where("doc_id >= 120").toPandas()
        assert (scores.predicted == scores.doc_id % 2).all()
        return scores.groupby(scores.doc_id % 2).metadata_score.mean().diff()[1]

    baseline_model = co_train(features_df, labels_df, CoTrainingConfig(rounds=0))
    co_trained_model = co_train(
        features_df, labels_df, CoTrainingConfig(rounds=2, per_round=60)
    )

    assert (
        compute_metadata_score_gap(baseline_model) < 0.1
        and compute_metadata_score_gap(co_trained_model) > 0.8
    )
    assert baseline_model.pseudo_labels == {"content": 0, "metadata": 0}
    assert all(0 < count <= 120 for count in co_trained_model.pseudo_labels.values())


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, typical):
    scores = jobs.quality_scores(spark, typical).toPandas()

    held_out = scores.merge(pd.read_parquet(f"{typical}/labels.parquet")).query(
        "held_out"
    )
    assert len(scores) == len(pd.read_parquet(f"{typical}/documents.parquet"))
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_scores_edge_case_rows(spark, odd_docs):
    typical_df = documents(
        spark,
        [(doc_id, (junk, prose)[doc_id % 2](doc_id)) for doc_id in range(100, 140)],
    )
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(100, 140)),
        (1, 0),
        (10, 1),
        (10, 1),
        (None, 1),
        (4, None),
    ]
    docs_df = odd_docs.union(with_conflicting_columns(typical_df))

    scores = score_quality(
        docs_df, labels(spark, label_rows), training=CoTrainingConfig(rounds=1)
    ).collect()

    assert Counter((row.doc_id,) for row in scores) == row_multiset(docs_df, "doc_id")
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.kept for row in scores if row.doc_id == 10] == [True, True]


def test_keeps_all_documents_when_labels_are_empty(spark, odd_docs, no_docs):
    assert row_multiset(
        score_quality(odd_docs, labels(spark, [])), "score", "kept"
    ) == {(0.5, True): len(EDGE_CASE_ROWS)}
    assert score_quality(no_docs, labels(spark, [(1, 1)])).collect() == []
