from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.pseudo_likelihood import fit_masked_model
from rollcall.llm.text import tokenize
from rollcall.llm.window_network import WindowNetwork
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

SMALL_NETWORK = WindowNetwork(reach=1, width=8, hidden=32, branches=4)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(SMALL_NETWORK.initial_weights(np.ones(16), 0)))
    windows = rng.integers(17, size=(50, 2))
    targets = np.sort(rng.integers(16, size=50))

    gradient = SMALL_NETWORK.gradient(weights, windows, targets)

    for step in rng.normal(0, 1e-7, (10, len(weights))):
        log_prob_plus, log_prob_minus = (
            SMALL_NETWORK.log_probabilities(weights + delta, windows, targets).sum()
            for delta in (step, -step)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_network_learns_targets_requiring_bidirectional_context():
    windows = np.random.default_rng(0).integers(4, size=(600_000, 2))
    targets = 4 * windows[:, 0] + windows[:, 1]

    weights, num_examples = SMALL_NETWORK.train(
        SMALL_NETWORK.initial_weights(np.ones(16), 0), [(windows, targets)], rate=0.01
    )

    assert num_examples == len(targets)
    assert SMALL_NETWORK.log_probabilities(
        weights, windows[:500], targets[:500]
    ).min() > math.log(0.95)
    class_probs = np.exp(
        SMALL_NETWORK.log_probabilities(weights, windows[[0] * 16], np.arange(16))
    )
    assert class_probs.sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_per_token_reference_using_full_corpus_counts(spark):
    texts = [prose(seed) for seed in range(30)]
    model = fit_masked_model(
        documents(spark, enumerate(texts)), SMALL_NETWORK, merges=1, known_tokens=40
    )
    corpus_tokens = tokenize(pa.array(texts))
    token_counts = Counter(corpus_tokens.hashes)
    class_counts = Counter(
        [
            *model.vocabulary.classes[model.vocabulary.places(corpus_tokens)],
            SMALL_NETWORK.classes - 1,
        ]
    )

    def reference_log_likelihood(text: str) -> float:
        tokens, total = tokenize(pa.array([text])), 0.0
        padded = [
            SMALL_NETWORK.classes,
            *model.vocabulary.classes[model.vocabulary.places(tokens)],
            SMALL_NETWORK.classes,
        ]
        for token, prev_class, token_class, next_class in zip(
            tokens.hashes, padded, padded[1:], padded[2:]
        ):
            total += SMALL_NETWORK.log_probabilities(
                model.weights,
                np.array([[prev_class, next_class]]),
                np.array([token_class]),
            )[0]
            total += math.log(token_counts.get(token, 1) / class_counts[token_class])
        return total

    eval_texts = [*texts[:3], "never seen before"]
    scores = (
        model.score(documents(spark, enumerate(eval_texts))).orderBy("doc_id").collect()
    )

    assert model.rare_counts.count() > 100
    assert [row.log_likelihood for row in scores] == pytest.approx(
        list(map(reference_log_likelihood, eval_texts)), rel=1e-5
    )


def test_ordered_text_has_lower_perplexity_than_shuffled_text(spark):
    def make_cyclic_tokens(seed: int) -> list[str]:
        return [f"n{(seed + step) % 12}" for step in range(1500)]

    model = fit_masked_model(
        documents(
            spark, [(seed, " ".join(make_cyclic_tokens(seed))) for seed in range(300)]
        ),
        SMALL_NETWORK,
    )
    eval_tokens = [
        make_cyclic_tokens(1001),
        random.Random(0).sample(make_cyclic_tokens(1001), 1500),
    ]

    ordered, shuffled = (
        model.score(documents(spark, enumerate(map(" ".join, eval_tokens))))
        .orderBy("doc_id")
        .collect()
    )

    assert ordered.pseudo_perplexity < 2 and shuffled.pseudo_perplexity > 12


def test_scores_edge_case_rows(odd_docs):
    scores = fit_masked_model(odd_docs, known_tokens=100).score().collect()

    doc_lengths = tokenize(
        pa.array([text or "" for _, text, _ in EDGE_CASE_ROWS])
    ).counts()
    assert Counter(row[:2] for row in scores) == Counter(
        zip((row[0] for row in EDGE_CASE_ROWS), doc_lengths)
    )
    assert all(
        row.pseudo_perplexity > 1 if row.n_tokens else row[2:] == (0, None)
        for row in scores
    )
    first, second = (row.log_likelihood for row in scores if row.doc_id == 10)
    assert first == pytest.approx(second)


def test_empty_input_returns_no_scores(no_docs):
    assert fit_masked_model(no_docs, merges=1).score().collect() == []


def test_job_outperforms_unigram_baseline(spark, typical):
    texts = (
        jobs.read_table(spark, typical, "documents").toArrow()["text"].combine_chunks()
    )
    counts = np.unique(tokenize(texts).hashes, return_counts=True)[1]

    scores = jobs.likelihood_scores(spark, typical).toPandas()

    assert len(scores) == len(texts) and scores.n_tokens.sum() == counts.sum()
    assert (
        scores.log_likelihood.sum()
        > counts @ np.log(counts / counts.sum()) + 0.1 * counts.sum()
    )
