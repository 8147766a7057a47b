from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, row_multiset


@settings(deadline=None)
@given(st.integers(0, 1100), st.integers(-(2**63), 2**64))
def test_permutation_is_invertible_for_any_size_and_seed(size, seed):
    permutation = Permutation(size, seed)

    positions = permutation.forward(range(size))

    assert (
        sorted(positions) == list(range(size)) == list(permutation.backward(positions))
    )


def test_permutation_is_uncorrelated_varies_by_seed_and_supports_large_sizes():
    first, second = (
        Permutation(10_000, seed).forward(range(10_000)) for seed in (0, 1)
    )
    large_permutation = Permutation(10**17)

    assert (
        np.abs(
            np.corrcoef([np.arange(10_000), first, np.roll(first, 1), second])
            - np.eye(4)
        ).max()
        < 0.04
    )
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**17 - 1]))
    ) == [0, 10**17 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_shard_assignment_follows_row_numbers_regardless_of_partitioning(
    spark, as_if_large
):
    df = spark.range(500).selectExpr("id * id - 1000 AS doc_id").repartition(7)

    assignments = assign_shards(df, shards=6, seed=3).orderBy("doc_id").toPandas()

    assert list(assignments.slot * 6 + assignments.shard) == list(
        Permutation(500, 3).forward(range(500))
    )


def test_job_distributes_rows_evenly_across_24_shards(spark, tiny, tmp_path):
    rows = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        *enumerate(pd.read_parquet(f"{tiny}/documents.parquet").text, start=100),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    assignments = jobs.shard_places(spark, tmp_path).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert Counter(row[:3] for row in assignments) == Counter(expected)
    assert sorted((row.slot, row.shard) for row in assignments) == [
        divmod(position, 24) for position in range(len(rows))
    ]
    assert {(row.law, row.grown_shard) for row in assignments} == {("rows", None)}


def test_written_shards_contain_all_rows_in_slot_order(
    spark, odd_docs, no_docs, tmp_path
):
    write_shards(
        assign_shards(odd_docs, shards=2), tmp_path / "shards", rows_per_file=4
    )

    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(output_df.drop("shard", "part", "slot")) == row_multiset(
        odd_docs.drop("shard")
    )
    files = sorted(tmp_path.glob("shards/shard=0/part=*/*.parquet"))
    assert [pq.ParquetFile(path).read()["slot"].to_pylist() for path in files] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8],
    ]
    assert assign_shards(no_docs, shards=2).collect() == []
