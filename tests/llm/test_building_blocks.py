from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, col, length, lit, repeat

from rollcall.frames import create_local_dataframe
from rollcall.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_local_stars,
)
from rollcall.llm.learning import (
    find_count_threshold,
    fit_logistic,
    sample_labels,
    sigmoid,
)
from rollcall.llm.rows import cogroup_in_blocks, assign_row_numbers, with_join_hint
from rollcall.llm.text import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    iter_text_slices,
    tokenize,
)
from tests.llm.corpus import components, labels, row_multiset


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("ab É.,\n\x00İ日1 😀", max_size=30), max_size=5))
def test_tokenize_splits_by_character_class_and_hashes_consistently(texts):
    expected = [
        (text_index, "".join(run))
        for text_index, text in enumerate(texts)
        for (is_space, _), run in groupby(
            text.lower(), lambda char: (char.isspace(), char.isalnum())
        )
        if not is_space
    ]

    tokens = tokenize(pa.array(texts, pa.string()))

    assert list(zip(tokens.owners, tokens.lengths)) == [
        (text_index, len(token)) for text_index, token in expected
    ]
    token_strings = [token for _, token in expected]
    assert (
        len(set(zip(token_strings, tokens.hashes)))
        == len(set(token_strings))
        == len(set(tokens.hashes))
    )


def test_token_hash_is_independent_of_position_in_long_text():
    tokens = tokenize(pa.array(["word " * 5000, "x" * 3000, "x" * 3000, "x" * 3001]))

    assert [len(list(run)) for _, run in groupby(tokens.hashes)] == [5000, 2, 1]


def test_neighbors_do_not_cross_text_boundaries():
    tokens = tokenize(pa.array(["a b c", "", "d e"]))

    assert tokens.neighbors(np.arange(5), -1, 9).tolist() == [9, 0, 1, 9, 3]
    assert tokens.neighbors(np.arange(5), 2, 9).tolist() == [2, 9, 9, 9, 9]
    assert tokens.neighbors(np.arange(5), -7, 9).tolist() == [9] * 5


def test_first_occurrences_are_independent_of_text_position_in_slice():
    tokens = tokenize(pa.array(["a b 7 a"] * 200))

    assert sorted(tokens.first_in_text(tokens.hashes)) == [
        position for position in range(800) if position % 4 < 3
    ]


def test_slicing_does_not_split_or_drop_texts():
    texts = ["", "a" * 30, "b", "c" * 5, "", "d" * 9]

    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 10)
    ]

    assert len(slices) > 1 and all(slices) and sum(slices, []) == texts


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    sizes = [BATCH_BYTES // 4] * 12 + [2 * BATCH_BYTES]
    texts_df = spark.range(0, len(sizes), 1, 1).select(
        repeat(lit("a"), lit(sizes)[col("id")]).alias("text")
    )
    batch_size_udf = arrow_udf(
        lambda batch: pa.array([len(batch)] * len(batch)), "bigint"
    )

    limit_arrow_batch_size(spark)

    result = texts_df.select(length("text"), batch_size_udf("text")).collect()
    assert [size for size, _ in result] == sizes and max(
        num_rows for _, num_rows in result
    ) <= 4


def test_preserves_configured_arrow_batch_limit(spark, configure):
    configure({BATCH_BYTES_SETTING: "32m"})

    limit_arrow_batch_size(spark)

    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_local_stars_map_nodes_to_component_minimum(edges):
    expected = components({node for edge in edges for node in edge}, edges)

    nodes, roots = compute_local_stars(*np.array(edges, np.int64).reshape(-1, 2).T)

    assert dict(zip(nodes, roots)) == {
        node: min(component)
        for node, component in expected.items()
        if node != min(component)
    }


def test_finds_connected_components_spanning_multiple_tasks(
    spark, configure, as_if_large
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "32"})
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7000, 7000),
        (600, 601),
        (601, 600),
    ]

    components_df = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), at_once=32
    )

    expected_members = {0: range(1, 100), 200: [*range(201, 400), 500], 600: [601]}
    assert dict(components_df.collect()) == {
        node: root for root, nodes in expected_members.items() for node in nodes
    }


def test_row_numbers_are_contiguous_and_ordered_with_skewed_key(spark, as_if_large):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, -id, -1500) AS number", "id AS row"
    )

    numbered_df, row_count = assign_row_numbers(df, [col("number")])

    sorted_records = numbered_df.orderBy("number").collect()
    assert [record.number for record in sorted_records] == list(
        range(row_count)
    ) and row_count == 3000
    assert [tuple(record.row) for record in sorted_records] == sorted(
        map(tuple, df.collect())
    )


def test_cogroup_splits_hot_key_into_blocks_and_replicates_shared_rows(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 990, 0, 1) AS shard")

    def count_rows(block: pa.Table, shared: pa.Table) -> pa.Table:
        return pa.table({"rows": [len(block)], "shared": [len(shared)]})

    cogrouped = cogroup_in_blocks(df, df.filter("id % 990 < 2"), "shard", "id", 100)

    block_sizes, shared_sizes = zip(
        *cogrouped.applyInArrow(count_rows, "rows long, shared long").collect()
    )
    assert (
        sum(block_sizes) == 1000 and max(block_sizes) < 150 and set(shared_sizes) == {2}
    )


@pytest.mark.parametrize(
    "row_limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_lookup_only_within_row_limit(
    spark, as_if_large, capsys, row_limit, join
):
    spark.range(100).join(with_join_hint(spark.range(10), row_limit), "id").explain()

    assert join in capsys.readouterr().out


def test_label_sample_is_capped_per_class_and_weighted_to_class_totals(spark):
    label_rows = [
        *((doc_id, int(doc_id < 5)) for doc_id in range(200)),
        (0, 0),
        (None, 1),
        (200, None),
        (201, 7),
    ]
    docs_df = spark.range(105).toDF("doc_id")

    sample_df = sample_labels(labels(spark, label_rows), docs_df, per_class=20, seed=1)

    assert row_multiset(sample_df, "label", "weight") == {(0, 5.0): 20, (1, 1.0): 5}


def test_count_threshold_does_not_split_ties(spark):
    counts_df = create_local_dataframe(spark, zip([9, 5, 5, 2, 1, 1]), "count bigint")

    assert [find_count_threshold(counts_df, limit) for limit in (2, 3, 6)] == [5, 2, 0]


def test_logistic_regression_recovers_coefficients_and_handles_perfect_separation():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    weights = np.ones(20_000)

    model = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), weights, 0.01
    )
    separable_model = fit_logistic(features, features[:, 0] > 0, weights, 0.0)

    assert [*model.slopes, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)
    assert 10 < separable_model.slopes[0] < 1e4
