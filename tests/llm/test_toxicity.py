from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rollcall.frames import create_local_dataframe
from rollcall.llm import jobs, toxicity
from rollcall.llm.text import tokenize
from rollcall.llm.toxicity import DISCOUNT, ClassModels, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    labels,
    prose,
    row_multiset,
)

QUOTED = prose(77)
NEUTRAL = [
    ("new york", 0),
    ("new york", 1),
    ("in new york", 0),
    ("in york", 1),
    ("a new day", 0),
    ("a day", 1),
]


def corpus(doc_ids: range) -> list[tuple]:
    return [
        (doc_id, (prose if doc_id % 5 else insulting)(doc_id, 60 + doc_id % 200))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = corpus(range(100, 400)) + [
        (doc_id, f"oaf {QUOTED} dolt {doc_id} dunce") for doc_id in range(400, 600, 5)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows),
        (1, 0),
        (2, None),
        (None, 1),
        (10, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        per_class=200,
    )


def test_classifies_unseen_documents(spark, model):
    scores = model.score(documents(spark, corpus(range(1000, 1200)))).toPandas()

    assert (scores.predicted == (scores.doc_id % 5 == 0)).mean() > 0.99
    assert (scores.predicted == (scores.score >= 0.7)).all()


def test_edge_case_rows_are_scored_and_retained(model, odd_docs, no_docs):
    scores = model.score(odd_docs).collect()

    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.7 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    assert row_multiset(model.drop_toxic(odd_docs)) == row_multiset(odd_docs)
    assert model.score(no_docs).collect() == []


def test_passage_quoted_by_toxic_near_duplicates_is_not_flagged(spark, model):
    assert model.score(documents(spark, [(1, QUOTED)])).first().score < 0.1


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [(1, f"{prose(1, 20_000)} {insulting(2, 40_000)}"), (2, prose(1, 60_000))]

    assert row_multiset(model.drop_toxic(documents(spark, rows)), "doc_id") == {(2,): 1}


@pytest.mark.parametrize(
    "given", [[], [(4, 1), (10, 1)]], ids=["no labels", "one label"]
)
def test_scores_are_neutral_when_a_class_is_missing(spark, odd_docs, given):
    scores = fit_toxicity(odd_docs, labels(spark, given)).score(odd_docs)

    assert row_multiset(scores, "score", "predicted") == {(0.5, 0): len(EDGE_CASE_ROWS)}


def counted(spark, labelled_texts: list[tuple]) -> tuple[dict, dict]:
    return toxicity._count_ngrams(
        create_local_dataframe(spark, labelled_texts, "text string, label int"),
        model_size=100,
    )


def test_both_models_match_standard_kneser_ney_on_neutral_corpus(spark):
    models = ClassModels(*counted(spark, NEUTRAL), toxic_rate=0.5)
    new, york = tokenize(pa.array(["new york"])).hashes[:, None]

    # "new" starts 4 bigrams: 3 with "york" and 1 with a rare word. Of the 9 distinct bigrams, 2 end in "york".
    expected = (3 - DISCOUNT) / 4 + (DISCOUNT + 1) / 4 * 2 / (9 + 1)
    assert models.probabilities(new, york)[0] == pytest.approx([expected] * 2, abs=1e-4)


def test_both_models_stay_normalized_with_toxic_word(spark):
    unigrams, bigrams = counted(spark, NEUTRAL + [(f"w{i} oaf", 1) for i in range(40)])
    models = ClassModels(unigrams, bigrams, toxic_rate=0.5)
    new, oaf, unseen = tokenize(pa.array(["new oaf unseen"])).hashes[:, None]

    non_toxic_prob, toxic_prob = models.probabilities(unseen, oaf)[0]
    assert toxic_prob > 20 * non_toxic_prob
    vocabulary = np.append(unigrams["word"][:-1], unseen)
    for context in (new, oaf, unseen):
        assert models.probabilities(context.repeat(len(vocabulary)), vocabulary).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, typical, tmp_path
):
    ground_truth = pd.read_parquet(f"{typical}/labels.parquet")
    held_out = ground_truth.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    ground_truth.assign(
        toxic=ground_truth.toxic.where(~held_out, 1 - ground_truth.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{typical}/documents.parquet")

    scores = ground_truth.merge(jobs.toxicity_scores(spark, tmp_path).toPandas())

    assert (scores.held_out == held_out).all()
    assert scores[held_out & (scores.toxic == 0)].predicted.mean() < 0.02
    assert scores[held_out & (scores.toxic == 1)].predicted.mean() > 0.6
