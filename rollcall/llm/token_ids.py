"""Tokenize documents and split the token ids into chunks, using a `tokenizers` library tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollcall.llm.rows import doc_id
from rollcall.llm.text import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    iter_text_slices,
    sanitized_text,
)

ID_TYPE = np.dtype("<u4")
CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_TEXT_BUFFER_BYTES = 2 * BATCH_BYTES
_TEXTS_PER_BATCH = 512
_ID_LIST_TYPE = pa.large_list(pa.uint32())

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '.,;:!?")*&%$#'
_PROBE_TEXT = f" It's\tnot  (only) New York,\r\n\n1 234.5\x0b日本 語\x0c Ünï... \u0301e -\n- a {_LETTERS}{_PUNCTUATION} "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of `max_length` (the last may be shorter).

    Each chunk has its `doc_id`, its `start` offset in the document, its `length`, the document's total
    `doc_tokens`, and its `ids` as little-endian uint32 values. An empty text yields only the end id. Every
    row is treated as a separate document, even if it is a duplicate or has no id. The tokenizer file is read
    on the driver and shipped with the tasks. Its truncation and padding settings are ignored.
    """
    if max_length < 1:
        raise ValueError("A piece must have room for at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            offset = 0
            for encoded in chain.from_iterable(
                map(encoder.encode, iter_text_slices(batch["text"], _TEXT_BUFFER_BYTES))
            ):
                yield _build_chunk_batch(
                    batch["doc_id"].slice(offset, len(encoded)),
                    encoded,
                    max_length,
                    end_id,
                )
                offset += len(encoded)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(doc_id(), sanitized_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, CHUNK_SCHEMA)


class Encoder:
    """Caching encoder that produces the same ids as the tokenizer, without special tokens.

    Many tokenizers drop whitespace and tokenize runs of letters and of punctuation independently. For
    those, each distinct word is tokenized once and runs of Latin letters are passed directly to the
    tokenizer's model, which is several times faster. If this fast path gives different ids on a probe text,
    the encoder falls back to encoding full texts. Letter runs and the remaining fragments are cached
    across calls, up to `cache_bytes` each.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = 8 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._known_runs = _TokenIdCache(cache_bytes)
        self._known_rests = _TokenIdCache(cache_bytes)
        self.by_word = next(self._by_word(pa.array([_PROBE_TEXT]))) == self._whole(
            pa.array([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield the token ids of each text, in batches of up to `_TEXTS_PER_BATCH` texts."""
        return (
            self._by_word(texts)
            if self.by_word
            else map(self._whole, _iter_batches(texts))
        )

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer is not None
            else letter
        )

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _letter_runs(self, runs: pa.Array) -> pa.LargeListArray:
        tokenize = self._tokenizer.model.tokenize
        normalized_runs = (run.translate(self._spellings) for run in runs.to_pylist())
        return pa.array(
            [[token.id for token in tokenize(run)] for run in normalized_runs],
            _ID_LIST_TYPE,
        )

    def _by_word(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        words = pc.ascii_split_whitespace(texts)
        word_offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        ids_by_word = self._words(words.dictionary)
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            bounds = word_offsets[start : start + _TEXTS_PER_BATCH + 1]
            yield _merge_lists(
                ids_by_word.take(words.indices[bounds[0] : bounds[-1]]),
                bounds - bounds[0],
            )

    def _words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word. Letters followed by punctuation are tokenized as two separate parts."""
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        runs = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        encoded = self._known_runs.ids(runs, self._letter_runs), self._known_rests.ids(
            remainders, self._whole
        )
        parts = pa.concat_arrays(encoded)
        interleaved_idx = np.arange(len(parts)).reshape(2, -1).T.ravel()
        return _merge_lists(
            parts.take(interleaved_idx), np.arange(0, len(parts) + 1, 2)
        )


class _TokenIdCache:
    """Caches token ids for the first distinct texts a task sees, which include the frequent ones, up to `max_bytes`."""

    def __init__(self, max_bytes: int):
        self._limit = max_bytes
        self._texts = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def ids(
        self, texts: pa.Array, encode: Callable[[pa.Array], pa.LargeListArray]
    ) -> pa.LargeListArray:
        """Return the token ids of each text, encoding each distinct cache miss once."""
        num_cached = len(self._texts)
        dict_array = pa.concat_arrays(
            [self._texts.cast(texts.type), texts]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, *map(encode, _iter_batches(dict_array.dictionary[num_cached:]))]
        )
        if dict_array.dictionary.nbytes + ids.nbytes <= self._limit:
            self._texts, self._ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[num_cached:])


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts.slice(start, _TEXTS_PER_BATCH)
        for start in range(0, len(texts), _TEXTS_PER_BATCH)
    )


def _merge_lists(lists: pa.LargeListArray, bounds: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.LargeListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy()
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype(ID_TYPE, copy=False)
    chunk_counts = token_counts // max_length + 1
    doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    ) * max_length
    doc_tokens = token_counts[doc_idx] + 1
    lengths = np.minimum(doc_tokens - starts, max_length)
    chunk_bytes = pa.array(
        [chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])],
        pa.binary(),
    )
    columns = [doc_ids.take(doc_idx), starts, lengths, doc_tokens, chunk_bytes]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
