"""Tests for exact key counts with a bounded number of keys per task."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rollcall.operators.integrity import count_rows_per_key, summarize_key_counts
from tests.support import count_shuffled_rows


@pytest.mark.parametrize("size", [4_000, 20_000])
def test_partition_size_stays_bounded_as_table_grows(spark, size):
    key_counts_df = count_rows_per_key(
        spark.range(0, size, 1, 2), ["id"], keys_per_task=1000
    )

    partition_sizes = Counter(
        partition_id
        for (partition_id,) in key_counts_df.select(spark_partition_id()).collect()
    )

    assert partition_sizes.total() == size and max(partition_sizes.values()) < 1200


def test_hot_key_count_is_exact_and_pre_aggregated_before_shuffle(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id < 3000, id div 2, nullif(id % 2, 1)) AS home"
    )

    key_counts_df = count_rows_per_key(df, ["home"], keys_per_task=1000)

    assert dict(key_counts_df.collect()) == dict(df.groupBy("home").count().collect())
    assert count_shuffled_rows(key_counts_df) < 3100


def test_empty_table_has_zero_key_counts(spark):
    assert summarize_key_counts(spark.range(0), ["id"]).collect() == [(0, 0, 0, 0)]
