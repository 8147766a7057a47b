"""Score toxicity with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Independently trained models would differ mostly by sampling noise, since each sees different rare
n-grams. Both are therefore built from the same pooled counts. A unigram or bigram keeps its observed
class split only if it is significantly skewed toward the toxic class. Otherwise it backs off to the
pooled count, divided between the classes in the expected proportions. The score is the per-word
log-likelihood ratio of the two models, calibrated to a probability by logistic regression. It measures
how toxic a text is overall, so a single insult does not flag a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, zeroifnull

from rollcall.frames import union_all
from rollcall.llm.learning import (
    ColumnArrays,
    LogisticModel,
    as_arrays,
    as_struct,
    find_count_threshold,
    fit_logistic,
    sample_labels,
    sigmoid,
)
from rollcall.llm.text import (
    Tokens,
    limit_arrow_batch_size,
    map_texts,
    splitmix64_finalize,
    iter_text_slices,
    tokenize,
    sanitized_text,
)
from rollcall.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7
DISCOUNT = 0.75

# An n-gram gets class-specific counts once its observed split is e^8 (about 3,000) times likelier than the expected one.
EVIDENCE_THRESHOLD = 8.0

# The calibration is linear in the log-likelihood ratio up to about this many nats per word, and logarithmic beyond.
RATIO_SCALE = 0.01

# Shrinkage prior: a text is scored as if it contained this many additional ordinary words.
PRIOR_WORDS = 20

# Sentinel contexts for a unigram and for the first word of a text.
_ALONE, _START = 0, 1

_METRICS_SCHEMA = (
    "n_words bigint, ordinary_log_likelihood double, toxic_log_likelihood double"
)


class ClassModels:
    """Interpolated Kneser-Ney models for both classes. Probability tables have two columns: ordinary and toxic.

    `unigrams` and `bigrams` hold each n-gram's document `count`, its `toxic` document count, and a `settings`
    bitmap of its neighborhoods in toxic documents. Unigrams also have their number of distinct `contexts` and
    `starts`, the total count of bigrams that begin with them. The last unigram is the out-of-vocabulary entry,
    and pruned bigrams add to the backoff mass. With `leave_out`, one document of that label is subtracted from
    every count, which gives leave-one-out estimates for training documents.
    """

    def __init__(
        self,
        unigrams: ColumnArrays,
        bigrams: ColumnArrays,
        toxic_rate: float,
        leave_out: int | None = None,
    ):
        self._words = pd.Index(unigrams["word"][:-1])
        self._pairs = pd.Index(_pair_keys(bigrams["context"], bigrams["word"]))
        context_idx = self._places(bigrams["context"])
        word_idx = self._places(bigrams["word"])

        prior = np.log(toxic_rate / (1 - toxic_rate))
        unigram_log_odds = prior + _log_odds_shift(unigrams, prior, leave_out)
        bigram_log_odds = (
            unigram_log_odds[context_idx] + unigram_log_odds[word_idx] - prior
        )
        bigram_log_odds += _log_odds_shift(bigrams, bigram_log_odds, leave_out)
        unigram_shares, bigram_shares = (
            sigmoid(np.column_stack([-log_odds, log_odds]))
            for log_odds in (unigram_log_odds, bigram_log_odds)
        )

        continuations = unigrams["contexts"][:, None] * unigram_shares
        self._continuation = continuations / continuations.sum(axis=0)

        # A class with class-specific vocabulary gets proportionally more backoff mass.
        backoff_scale = (
            continuations.sum(axis=0)
            / continuations.sum()
            / [1 - toxic_rate, toxic_rate]
        )
        discounted_counts = bigrams["count"] - DISCOUNT
        backoff_mass = np.maximum(unigrams["starts"], 1) - np.bincount(
            context_idx, discounted_counts, len(unigram_shares)
        )
        discounted = discounted_counts[:, None] * bigram_shares
        backoff = backoff_mass[:, None] * unigram_shares * backoff_scale
        totals = backoff.copy()
        np.add.at(totals, context_idx, discounted)
        self._backoff = backoff / totals
        self._discounted = np.vstack([discounted / totals[context_idx], np.zeros(2)])

    def _places(self, words: np.ndarray) -> np.ndarray:
        return self._words.get_indexer(words) % (len(self._words) + 1)

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the probability of each word given its context, for both classes."""
        discounted = self._discounted[
            self._pairs.get_indexer(_pair_keys(contexts, words))
        ]
        return (
            discounted
            + self._backoff[self._places(contexts)]
            * self._continuation[self._places(words)]
        )

    def measure(self, texts: pa.Array) -> ColumnArrays:
        """Compute each text's word count and per-word log-likelihood under both classes (see `_METRICS_SCHEMA`)."""
        words = tokenize(texts).words()
        log_probs = np.log(self.probabilities(_contexts(words), words.hashes))
        ordinary, toxic = (
            words.sums(column) / np.maximum(words.counts(), 1) for column in log_probs.T
        )
        return {
            "n_words": words.counts(),
            "ordinary_log_likelihood": ordinary,
            "toxic_log_likelihood": toxic,
        }


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents without a shuffle. A score depends only on the document's text."""

    classes: ClassModels
    usual_ratio: float
    calibration: LogisticModel

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's `doc_id`, `score` from 0 to 1, `predicted` label, word count and per-word log-likelihoods.

        A text without words has no evidence either way, and scores like a typical ordinary text.
        Duplicate rows and rows with a null id are scored like any other row.
        """
        scored = docs.select("doc_id", self._judgement().alias("judgement")).select(
            "doc_id", "judgement.*"
        )
        predicted = (col("score") >= threshold).cast("int")
        return scored.select(
            "doc_id", "score", predicted.alias("predicted"), *scored.columns[2:]
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.where(self._judgement()["score"] < threshold)

    def _judgement(self) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            metrics = self.classes.measure(texts)
            score = sigmoid(
                self.calibration.log_odds(
                    _calibration_feature(metrics, self.usual_ratio)
                )
            )
            return as_struct({"score": score, **metrics})

        return map_texts(score_batch, f"score double, {_METRICS_SCHEMA}")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 10_000,
    model_size: int = 200_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a `label` (1 for toxic) in `labels`.

    At most `per_class` documents are sampled per label, and identical texts are deduplicated. The models
    keep at most `model_size` unigrams and as many bigrams, and rarer ones are handled by smoothing. Unless
    both labels occur, there is nothing to compare, and every text scores 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sampled_labels = broadcast(sample_labels(labels, docs, per_class, seed))
        sample = (
            docs.select("doc_id", sanitized_text().alias("text"))
            .join(sampled_labels, "doc_id")
            .drop("doc_id")
            .distinct()
        )
        return _fit_to_sample(materialize(sample, "toxicity-sample"), model_size)


def _fit_to_sample(sample: DataFrame, model_size: int) -> ToxicityModel:
    label_counts = dict(sample.groupBy("label").count().collect())
    toxic_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    unigrams, bigrams = _count_ngrams(sample, model_size)

    def compute_leave_one_out_metrics(label: int) -> DataFrame:
        models = ClassModels(unigrams, bigrams, toxic_rate, leave_out=label)
        metrics = map_texts(
            lambda texts: as_struct(models.measure(texts)), _METRICS_SCHEMA
        )
        return sample.where(col("label") == label).select(
            "label", "weight", metrics.alias("measures")
        )

    held_out = as_arrays(
        union_all(map(compute_leave_one_out_metrics, (0, 1)))
        .select("label", "weight", "measures.*")
        .toArrow()
    )
    baseline_ratio = (
        float(np.median(_log_likelihood_ratios(held_out)[held_out["label"] == 0]))
        if 0 in label_counts
        else 0.0
    )
    calibration = fit_logistic(
        _calibration_feature(held_out, baseline_ratio),
        held_out["label"],
        held_out["weight"],
        penalty=0.01,
    )
    return ToxicityModel(
        ClassModels(unigrams, bigrams, toxic_rate), baseline_ratio, calibration
    )


def _log_likelihood_ratios(metrics: ColumnArrays) -> np.ndarray:
    return metrics["toxic_log_likelihood"] - metrics["ordinary_log_likelihood"]


def _calibration_feature(metrics: ColumnArrays, baseline_ratio: float) -> np.ndarray:
    """Compute the calibration input: the log-likelihood ratio above the ordinary baseline, shrunk for short texts."""
    shrinkage_factor = metrics["n_words"] / (metrics["n_words"] + PRIOR_WORDS)
    return np.arcsinh(
        (_log_likelihood_ratios(metrics) - baseline_ratio)
        * shrinkage_factor
        / RATIO_SCALE
    )[:, None]


def _contexts(words: Tokens) -> np.ndarray:
    return words.neighbors(words.hashes, -1, _START)


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64_finalize(contexts.view(np.uint64)).view(np.int64) ^ words


def _log_odds_shift(
    counts: ColumnArrays, expected: np.ndarray, leave_out: int | None
) -> np.ndarray:
    """Return how far each n-gram's toxic log-odds exceed the expected log-odds, weighted by G-test evidence.

    Near-duplicate documents repeat an n-gram in the same neighborhood and are not independent observations.
    The toxic count is therefore capped at the number of distinct neighborhoods, estimated by linear counting.
    """
    unset_fraction = 1 - np.bitwise_count(counts["settings"].view(np.uint64)) / 64
    num_neighborhoods = -64 * np.log(
        unset_fraction,
        out=np.full_like(unset_fraction, -np.inf),
        where=unset_fraction > 0,
    )
    toxic = np.maximum(
        np.minimum(counts["toxic"], num_neighborhoods) - (leave_out == 1), 0
    )
    ordinary = np.maximum(counts["count"] - counts["toxic"] - (leave_out == 0), 0)
    evidence = sum(
        count
        * np.log(
            np.maximum(count, 1e-9)
            / np.maximum(toxic + ordinary, 1e-9)
            / sigmoid(log_odds)
        )
        for count, log_odds in ((toxic, expected), (ordinary, -expected))
    )
    observed = np.log((toxic + sigmoid(expected)) / (ordinary + sigmoid(-expected)))
    return sigmoid(evidence - EVIDENCE_THRESHOLD) * np.maximum(observed - expected, 0)


def _count_ngrams(
    sample: DataFrame, model_size: int
) -> tuple[ColumnArrays, ColumnArrays]:
    """Count the sample's unigrams and bigrams, and collect the most frequent. See `ClassModels` for the columns."""
    partial_counts = sample.mapInArrow(
        _count_batch_ngrams,
        "context bigint, word bigint, count bigint, toxic bigint, settings bigint",
    )
    agg_funcs = {
        "count": F.sum,
        "toxic": F.sum,
        "settings": bit_or,
        "contexts": F.sum,
        "starts": F.sum,
    }
    agg_exprs = [
        zeroifnull(agg_func(name)).alias(name) for name, agg_func in agg_funcs.items()
    ]
    ngrams = materialize(
        partial_counts.groupBy("context", "word").agg(*agg_exprs[:3]), "expressions"
    )
    bigrams = ngrams.where(col("context") != _ALONE)

    unigram_stats = [
        ngrams.where(col("context") == _ALONE).drop("context"),
        bigrams.selectExpr("word", "1 AS contexts"),
        bigrams.selectExpr("context AS word", "count AS starts"),
    ]
    unigrams = materialize(
        union_all(unigram_stats).groupBy("word").agg(*agg_exprs), "words"
    )

    in_vocab = (col("count") > max(find_count_threshold(unigrams, model_size), 1)) | (
        col("word") == _START
    )
    oov_totals = unigrams.where(~in_vocab).agg(*agg_exprs).first()
    oov_entry = dict.fromkeys(unigrams.columns, 0) | {
        "contexts": oov_totals.contexts + 1
    }
    vocab = as_arrays(unigrams.where(in_vocab).toArrow())
    vocab = {name: np.append(values, oov_entry[name]) for name, values in vocab.items()}

    top_bigrams = as_arrays(
        bigrams.where(
            col("count") > max(find_count_threshold(bigrams, model_size), 1)
        ).toArrow()
    )
    both_in_vocab = np.isin(top_bigrams["context"], vocab["word"]) & np.isin(
        top_bigrams["word"], vocab["word"]
    )
    return vocab, {name: values[both_in_vocab] for name, values in top_bigrams.items()}


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                yield from _count_slice_ngrams(tokenize(texts).words(), label)


def _count_slice_ngrams(words: Tokens, label: int) -> Iterator[pa.RecordBatch]:
    """Yield n-gram document frequencies for a slice of texts. A neighborhood is a hash of the three surrounding words."""
    previous, (second_previous, following) = _contexts(words), (
        words.neighbors(words.hashes, offset, _START) for offset in (-2, 1)
    )
    neighborhood_bits = (
        label << _pair_keys(_pair_keys(second_previous, previous), following) % 64
    )
    for contexts in (np.full_like(previous, _ALONE), previous):
        keys = _pair_keys(contexts, words.hashes)
        deduped_idx = words.first_in_text(keys)
        deduped_idx = deduped_idx[np.argsort(keys[deduped_idx])]
        _, group_starts, counts = np.unique(
            keys[deduped_idx], return_index=True, return_counts=True
        )
        ngrams = {
            "context": contexts[deduped_idx[group_starts]],
            "word": words.hashes[deduped_idx[group_starts]],
        }
        bitmaps = np.bitwise_or.reduceat(neighborhood_bits[deduped_idx], group_starts)
        yield pa.record_batch(
            ngrams | {"count": counts, "toxic": counts * label, "settings": bitmaps}
        )
