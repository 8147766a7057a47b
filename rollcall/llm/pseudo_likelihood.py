"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), with a model trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context. The network predicts a token
class: frequent tokens get their own class, and the rest are bucketed by frequency. Within a class, a token's
probability is its relative corpus frequency, so the vocabulary is open and every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    explode,
    expr,
    floor,
    log,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)

from rollcall.llm.learning import as_arrays, as_struct, find_count_threshold
from rollcall.llm.rows import doc_id, uniform
from rollcall.llm.text import (
    TokenPositions,
    Tokens,
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
    tokenize,
    sanitized_text,
)
from rollcall.llm.window_network import WindowNetwork
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.sources.scratch import materialize

_CLASS_TYPE = np.dtype("<u2")
_SLICE_TOKENS = 200_000


class Vocabulary:
    """The token-to-class mapping shipped to tasks. Rarer tokens and one unseen token share the last class."""

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, corpus_size: int, classes: int
    ):
        order = np.lexsort((tokens, -counts))
        counts = counts[order]
        num_singletons = min(len(order), classes * 3 // 4)
        prefix_sums = np.cumsum(counts[num_singletons:]) - counts[num_singletons:]
        buckets = (
            prefix_sums
            * (classes - 1 - num_singletons)
            // max(counts[num_singletons:].sum(), 1)
        )
        counts = np.append(counts, corpus_size - counts.sum() + 1)

        self._tokens = pd.Index(tokens[order])
        self.classes = np.r_[
            :num_singletons, num_singletons + buckets, classes - 1
        ].astype(_CLASS_TYPE)
        self.class_counts = np.bincount(self.classes, counts, classes)
        # Assume a count of 1 for rare tokens here. Their true counts are joined in during scoring.
        self.log_shares = np.log(
            np.append(counts[:-1], 1) / self.class_counts[self.classes]
        )

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return each token's index into `classes` and `log_shares`, or -1 for rare tokens."""
        return self._tokens.get_indexer(tokens.hashes)


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its vocabulary, out-of-vocabulary token counts and encoded training corpus."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: Vocabulary
    rare_counts: DataFrame
    corpus: DataFrame

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `n_tokens`, total `log_likelihood` and `pseudo_perplexity` for each row.

        If `docs` is omitted, the training corpus is scored without tokenizing it again. A text with no
        tokens has log-likelihood 0 and null perplexity. Tokens absent from the corpus get a count
        of 1. Duplicate rows and rows with a null id are scored independently.
        """
        encoded = (
            self.corpus if docs is None else _encode_documents(docs, self.vocabulary)
        )
        network, weights = self.network, self.weights

        def predict(texts: pa.Array) -> pa.Array:
            log_prob_sums = [
                tokens.sums(network.log_probabilities(weights, windows, targets))
                for tokens, windows, targets in _iter_examples(network, texts)
            ]
            return pa.array(np.concatenate(log_prob_sums))

        predicted = encoded.withColumn(
            "predicted", arrow_udf(predict, "double")("classes")
        ).drop("classes", "rare")
        rare = join_to_parent(
            encoded.select("serial", explode("rare").alias("token")),
            self.rare_counts,
            ["token"],
        )
        rare_log_counts = rare.groupBy("serial").agg(
            F.sum(log("count")).alias("counted")
        )
        log_likelihood = col("predicted") + col("log_shares") + zeroifnull("counted")
        return sort_merge_join(predicted, rare_log_counts, ["serial"], "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    merges: int = 3,
    learning_rate: float = 0.01,
    known_tokens: int = 300_000,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens in `docs` and train the network on them for `epochs` epochs.

    Each epoch splits the documents into `merges` subsets. For each subset in turn, every task trains a
    model replica on its partition and the replicas are averaged, so the weights depend slightly on
    partitioning. At most `known_tokens` token counts are shipped to tasks; the rest stay in a table.
    """
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_tokens, "token bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    count_threshold = find_count_threshold(counts, known_tokens)
    frequent = as_arrays(counts.where(col("count") > count_threshold).toArrow())
    corpus_size = counts.agg(zeroifnull(F.sum("count"))).first()[0]
    vocabulary = Vocabulary(
        frequent["token"], frequent["count"], corpus_size, network.classes
    )

    corpus = _encode_documents(docs, vocabulary)
    weights = network.initial_weights(vocabulary.class_counts, seed)
    for round_index in range(epochs * merges):
        subset = corpus.where(
            floor(uniform(seed, doc_id()) * merges) == round_index % merges
        )
        weights = _train_and_average(
            subset, network, weights, learning_rate / (1 + round_index) ** 0.5
        )
    return MaskedModel(
        network,
        weights,
        vocabulary,
        counts.where(col("count").between(2, count_threshold)),
        corpus,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = pa.chunked_array(
            [tokenize(texts).hashes for texts in iter_text_slices(batch["text"])]
        )
        yield pa.record_batch(hashes.value_counts().flatten(), ["token", "count"])


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each document's packed token `classes`, summed `log_shares` and `rare` tokens."""

    def encode(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        vocab_indices = vocabulary.places(tokens)
        lengths = tokens.counts()
        rare_offsets = np.searchsorted(
            tokens.owners[vocab_indices < 0], np.arange(len(texts) + 1)
        ).astype(np.int32)
        classes = np.split(vocabulary.classes[vocab_indices], np.cumsum(lengths)[:-1])
        fields = {
            "n_tokens": lengths,
            "classes": pa.array(
                [doc_classes.tobytes() for doc_classes in classes], pa.binary()
            ),
            "log_shares": tokens.sums(vocabulary.log_shares[vocab_indices]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, tokens.hashes[vocab_indices < 0]
            ),
        }
        return as_struct(fields)

    encoded_col = map_texts(
        encode, "n_tokens bigint, classes binary, log_shares double, rare array<bigint>"
    )
    encoded = docs.select("doc_id", encoded_col.alias("code")).select(
        "doc_id", "code.*"
    )
    return materialize(
        encoded.withColumn("serial", monotonically_increasing_id()), "token-classes"
    )


def _iter_examples(
    network: WindowNetwork, texts: pa.Array
) -> Iterator[tuple[TokenPositions, np.ndarray, np.ndarray]]:
    """Yield the token-to-text mapping, context windows and target classes for each slice of encoded texts."""
    for text_slice in iter_text_slices(texts, _SLICE_TOKENS * _CLASS_TYPE.itemsize):
        buffers = text_slice.to_pylist()
        classes = np.frombuffer(b"".join(buffers), _CLASS_TYPE)
        lengths = [len(buffer) // _CLASS_TYPE.itemsize for buffer in buffers]
        tokens = TokenPositions(
            np.repeat(np.arange(len(text_slice)), lengths), len(text_slice)
        )
        context = [
            tokens.neighbors(classes, offset, network.classes)
            for offset in network.steps
        ]
        yield tokens, np.column_stack(context), classes


def _train_and_average(
    df: DataFrame, network: WindowNetwork, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            example[1:]
            for batch in batches
            for example in _iter_examples(network, batch["classes"])
        )
        trained_weights, num_tokens = network.train(weights, examples, learning_rate)
        if num_tokens:
            slots = np.arange(len(trained_weights))
            yield pa.record_batch(
                {
                    "slot": slots,
                    "value": trained_weights,
                    "tokens": np.full_like(slots, num_tokens),
                }
            )

    replicas = df.select("classes").mapInArrow(
        train, "slot bigint, value float, tokens bigint"
    )
    means = as_arrays(
        replicas.groupBy("slot")
        .agg(expr("sum(double(value) * tokens) / sum(tokens) value"))
        .toArrow()
    )
    averaged = weights.copy()
    averaged[means["slot"]] = means["value"]
    return averaged
