from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.frames import create_local_dataframe
from rollcall.llm import jobs
from rollcall.llm.packing import assemble_sequences, pack_chunks, plan_patterns
from rollcall.llm.token_ids import Encoder, tokenize_and_chunk
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *(
        "It",
        "'s",
        "ΟΔΟΣ",
        "e",
        "\u0301",
        "Éßÿ",
        "42",
        "...",
        ",",
        "»",
        "😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *"   \t\n\r\x0b\x1c\x85\xa0\x00",
]


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def assert_contiguous(
    chunks: pd.DataFrame, group_col: str, offset_col: str
) -> pd.Series:
    """Assert that each group's chunks are contiguous from offset 0, and return the total length per group."""
    ordered = chunks.sort_values([group_col, offset_col])
    assert (
        ordered.groupby(group_col).length.cumsum() - ordered.length
        == ordered[offset_col]
    ).all()
    return ordered.groupby(group_col).length.sum()


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_with_and_without_word_cache(name, by_word):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(reference_tokenizer.to_str())

    @settings(deadline=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        actual = [
            ids
            for batch in encoder.encode(pa.array(["skipped", *texts])[1:])
            for ids in batch.to_pylist()
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert encoder.by_word == by_word
    assert_token_ids_match()


@pytest.mark.parametrize("memo_bytes", [0, 2000, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(tokenizer, memo_bytes):
    encoder = Encoder(tokenizer.to_str(), memo_bytes)
    texts = [f"The {'na' * (i % 40)}, {i}th of {'ru' * (i % 7)}!" for i in range(100)]

    actual = [next(encoder.encode(pa.array([text])))[0].as_py() for text in texts]

    assert encoder.by_word and actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_worst_fit_decreasing_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        pack_sizes = (
            [pack_sizes[0] + length, *pack_sizes[1:]]
            if pack_sizes and pack_sizes[0] + length <= 24
            else [length, *pack_sizes]
        )

    plan = plan_patterns(histogram, 24)

    assert sorted(
        pattern.used for pattern in plan for _ in range(pattern.sequences)
    ) == sorted(pack_sizes)
    packed_lengths = [
        length
        for pattern in plan
        for length, count in pattern.parts
        for _ in range(count * pattern.sequences)
    ]
    assert Counter(packed_lengths) == histogram


def test_plan_size_is_bounded_for_large_corpus():
    plan = plan_patterns(
        {length: 10**10 // (50 + length) for length in range(1, 513)}, 512
    )

    assert len(plan) <= 2 * 512
    assert sum(pattern.used * pattern.sequences for pattern in plan) > 0.99 * 512 * sum(
        pattern.sequences for pattern in plan
    )


def test_job_packs_every_token_once_with_little_padding(spark, tiny, tokenizer):
    texts = pd.read_parquet(f"{tiny}/documents.parquet").set_index("doc_id").text
    token_ids = texts.map(
        lambda text: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
    )

    chunks = jobs.packed_pieces(spark, tiny).toPandas()

    assert (
        assert_contiguous(chunks, "doc_id", "start").to_dict()
        == token_ids.map(len).to_dict()
    )
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
    sequence_lengths = assert_contiguous(chunks, "sequence_id", "offset")
    assert (
        list(sequence_lengths.index) == list(range(len(sequence_lengths)))
        and sequence_lengths.max() <= 4096
    )
    assert len(sequence_lengths) <= sequence_lengths.sum() // 4096 + 2


def test_edge_case_rows_round_trip_through_assembled_sequences(
    odd_docs, tokenizer, as_if_large
):
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        expected.update(
            (doc_id, start, token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        )

    sequences = assemble_sequences(
        pack_chunks(tokenize_and_chunk(odd_docs, tokenizer_file(), 256, end_id=2), 256),
        256,
        pad_id=-1,
    ).collect()

    actual = Counter(
        (
            segment.doc_id,
            segment.start,
            tuple(row.input_ids[segment.offset : segment.offset + segment.length]),
        )
        for row in sequences
        for segment in row.segments
    )
    assert actual == expected
    assert all(
        row.input_ids.count(-1) == 256 - sum(segment.length for segment in row.segments)
        for row in sequences
    )


def test_packs_equal_length_chunks_and_preserves_extra_columns(spark):
    chunks_df = spark.range(10).selectExpr(
        "id AS doc_id", "0 AS start", "3 AS length", "id AS number", "'x' AS offset"
    )

    packed = pack_chunks(chunks_df, 10).toPandas()

    assert list(assert_contiguous(packed, "sequence_id", "offset")) == [9, 9, 9, 3]
    assert (packed.number == packed.doc_id).all()


def test_handles_empty_input_and_rejects_oversized_chunks(spark, no_docs):
    assert pack_chunks(jobs.build_token_chunks(no_docs), 4096).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_chunks(
            create_local_dataframe(
                spark, [(1, 0, 11)], "doc_id long, start long, length long"
            ),
            10,
        )
