"""Feature extraction for the two co-training views of a document: text content and page metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from rollcall.llm.rows import doc_id
from rollcall.llm.text import (
    alphabet,
    code_points,
    limit_arrow_batch_size,
    splitmix64_finalize,
    iter_text_slices,
    tokenize,
    sanitized_text,
)

_TOKEN_BUCKETS = 256
_METADATA_BUCKETS = 128

# The number of features in each view.
VIEW_DIMENSIONS = {"content": 8 + _TOKEN_BUCKETS, "metadata": 5 + _METADATA_BUCKETS}

# Scale up the few summary features so they outweigh individual hash buckets under a shared ridge penalty.
_MEASURE_SCALE = 8


def extract_features(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's `doc_id` with its `content` and `metadata` features as packed float16 vectors."""
    limit_arrow_batch_size(docs.sparkSession)
    bucket_ids = [
        pmod(xxhash64(lit(name), col(name).cast("string")), lit(_METADATA_BUCKETS))
        for name in metadata_cols
    ]
    input_df = docs.select(
        doc_id(),
        sanitized_text().alias("text"),
        array(*bucket_ids).cast("array<int>").alias("facts"),
    )
    return input_df.mapInArrow(
        _extract_feature_batches, "doc_id bigint, content binary, metadata binary"
    )


def unpack_features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(rows[view].to_pylist()), np.float16)
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float32)
    )


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            rows = batch.slice(offset, len(texts))
            views = _extract_content_features(texts), _metadata(texts, rows["facts"])
            packed = [
                pa.array(map(np.ndarray.tobytes, view.astype(np.float16)), pa.binary())
                for view in views
            ]
            yield pa.record_batch(
                [rows["doc_id"], *packed], ["doc_id", *VIEW_DIMENSIONS]
            )
            offset += len(texts)


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute uppercase, digit, symbol, repetition and word-length ratios, plus hashed token frequencies."""
    characters, offsets = code_points(texts.to_pylist())
    charset = alphabet(characters)
    is_symbol = ~(np.strings.isalnum(charset) | np.strings.isspace(charset))
    ratios = [
        np.add.reduceat(class_mask.take(characters), offsets[:-1], dtype=np.int32)
        / np.diff(offsets)
        for class_mask in (
            np.strings.isupper(charset),
            np.strings.isdigit(charset),
            is_symbol,
        )
    ]

    tokens = tokenize(texts)
    words = tokens.words()
    prev_hashes = words.neighbors(words.hashes, -1, 0)
    bigram_hashes = splitmix64_finalize(
        prev_hashes.view(np.uint64)
    ) ^ words.hashes.view(np.uint64)
    unique_ngram_text_indices = [
        words.owners[words.first_in_text(hashes)]
        for hashes in (words.hashes, bigram_hashes)
    ]
    feature_counts = [
        *(
            words.counts() - np.bincount(text_indices, minlength=len(texts))
            for text_indices in unique_ngram_text_indices
        ),
        words.sums(words.hashes == prev_hashes),
        words.sums(words.lengths <= 3),
        words.sums(words.lengths >= 20),
    ]
    ratios += [count / np.maximum(words.counts(), 1) for count in feature_counts]

    flat_indices = tokens.owners * _TOKEN_BUCKETS + tokens.hashes % _TOKEN_BUCKETS
    term_freqs = np.bincount(
        flat_indices, minlength=len(texts) * _TOKEN_BUCKETS
    ).reshape(len(texts), -1)
    term_freqs = term_freqs / np.maximum(tokens.counts(), 1)[:, None]
    return np.hstack(
        [_MEASURE_SCALE * np.sqrt(np.column_stack(ratios)), np.sqrt(term_freqs)]
    )


def _metadata(texts: pa.Array, bucket_ids: pa.ListArray) -> np.ndarray:
    """Compute word-independent size and line layout features, plus a multi-hot encoding of hashed metadata values."""

    def compute_layout_stats(text: str) -> list[int]:
        line_lengths = sorted(map(len, text.split("\n")))
        return [
            len(text),
            len(line_lengths),
            line_lengths[-1],
            line_lengths[len(line_lengths) // 2],
            line_lengths.count(0),
        ]

    multi_hot = np.zeros((len(texts), _METADATA_BUCKETS))
    multi_hot[
        np.repeat(np.arange(len(texts)), bucket_ids.value_lengths().to_numpy()),
        bucket_ids.flatten().to_numpy(),
    ] = 1
    return np.hstack(
        [
            np.log1p([compute_layout_stats(text) for text in texts.to_pylist()]),
            multi_hot,
        ]
    )
