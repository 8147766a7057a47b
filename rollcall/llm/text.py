"""Spark text column helpers and vectorized tokenization into arrays of token hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# NumPy needs tens of bytes per character, so limit how much text a task processes at a time.
SLICE_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

SPACE, WORD, SYMBOL = range(3)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_FINE_BITS = 10


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already configures a limit.

    Spark's default suits narrow rows. A batch of documents can reach tens of megabytes, and each task
    holds several off-heap copies of it, which can get a small executor OOM-killed.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` bytes each, without splitting individual texts."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(process_batch, result_type)(sanitized_text())


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenPositions:
    """Token positions for a batch, in reading order. `owners` holds each token's text index; `texts` is the batch size."""

    owners: np.ndarray
    texts: int

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.texts + 1)))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.bincount(self.owners, values, self.texts).astype(np.float64)

    def neighbors(self, values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        """Return the value `offset` positions from each token, or `fill_value` if that falls outside its text."""
        earlier = slice(max(len(values) - abs(offset), 0))
        later = slice(abs(offset), None)
        dst, src = (earlier, later) if offset > 0 else (later, earlier)
        shifted = np.full_like(values, fill_value)
        np.copyto(shifted[dst], values[src], where=self.owners[dst] == self.owners[src])
        return shifted

    def first_in_text(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each hash in each text."""
        return np.unique(hashes.view(np.int64) + self.owners, return_index=True)[1]


@dataclass(frozen=True)
class Tokens(TokenPositions):
    hashes: np.ndarray
    kinds: np.ndarray
    lengths: np.ndarray

    def words(self) -> Tokens:
        """Return only the word tokens, dropping punctuation."""
        is_word = self.kinds == WORD
        return Tokens(
            self.owners[is_word],
            self.texts,
            self.hashes[is_word],
            self.kinds[is_word],
            self.lengths[is_word],
        )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and the text boundary offsets."""
    characters = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return characters, np.cumsum([0, *(len(text) + 1 for text in texts)])


def alphabet(characters: np.ndarray) -> np.ndarray:
    """Return all characters up to the highest given code point, for building lookup tables."""
    return np.arange(characters.max(initial=0) + 1, dtype=np.uint32).view("U1")


def tokenize(texts: pa.Array) -> Tokens:
    """Split lowercased texts into runs of alphanumeric characters and runs of other non-whitespace characters.

    Each token is represented by a 64-bit polynomial hash of its characters, which avoids allocating a string for it.
    """
    characters, offsets = code_points([text.lower() for text in texts.to_pylist()])
    charset = alphabet(characters)
    kind_lookup = np.select(
        [np.strings.isspace(charset), np.strings.isalnum(charset)],
        [SPACE, WORD],
        SYMBOL,
    )
    kinds = kind_lookup.astype(np.int8).take(characters)
    boundaries = np.flatnonzero(np.diff(kinds, prepend=np.int8(SPACE)) != 0)
    token_runs = np.flatnonzero(kinds[boundaries] != SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]

    terms = np.multiply.outer(*_build_power_tables(_BASE, len(characters))).ravel()[
        : len(characters)
    ]
    terms *= characters + 1
    sums = np.add.reduceat(terms, boundaries)[token_runs]
    coarse, fine = _build_power_tables(_INVERSE_BASE, len(characters))
    hashes = splitmix64_finalize(
        sums * coarse.take(starts >> _FINE_BITS) * fine.take(starts & len(fine) - 1)
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return Tokens(
        text_indices, len(texts), hashes.view(np.int64), kinds[starts], ends - starts
    )


def _build_power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Build coarse and fine tables whose outer product gives at least `count` powers of `base`, starting at exponent 1."""
    fine = np.cumprod(np.full(1 << _FINE_BITS, base, np.uint64))
    return fine[-1] ** np.arange((count >> _FINE_BITS) + 1, dtype=np.uint64), fine
