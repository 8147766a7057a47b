"""Approximate aggregates with a known error."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_distinct(*columns: str) -> Column:
    """Estimate the number of distinct combinations with HyperLogLog, capped at the row count."""
    return least(
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS)),
        count("*"),
    )


def weighted_quantile_sketch(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    weight_col: str,
    rank_error: float = 0.005,
    shards: int = 256,
) -> DataFrame:
    """Compress each group's distribution to a bounded number of points with cumulative weights.

    Spark's quantile sketches don't support weights. Here a group's distinct values are hashed into shards,
    and each shard is split into buckets of `rank_error` of its weight. A bucket's weight is assigned to
    its largest value, so the cumulative weight at any value is off by less than `rank_error` of the
    group's total. Total row counts (`n`) and weights remain exact.
    """
    num_buckets = math.ceil(1 / rank_error)
    histogram = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("n"), F.sum(weight_col).alias(weight_col)
    )
    sharded_df = histogram.withColumn("_shard", pmod(xxhash64(value_col), lit(shards)))
    bucket = floor(
        col(f"{weight_col}_before") / col(f"{weight_col}_total") * num_buckets
    )
    sketch = (
        _with_cumulative_weights(
            sharded_df, [*group_cols, "_shard"], value_col, weight_col
        )
        .groupBy(*group_cols, "_shard", bucket.alias("_step"))
        .agg(
            F.max(value_col).alias(value_col),
            F.sum("n").alias("n"),
            F.sum(weight_col).alias(weight_col),
        )
    )
    return _with_cumulative_weights(
        sketch.drop("_shard", "_step"), group_cols, value_col, weight_col
    )


def _with_cumulative_weights(
    df: DataFrame, group_cols: list[str], value_col: str, weight_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    preceding_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            f"{weight_col}_before": zeroifnull(preceding_weight),
            f"{weight_col}_total": total_weight,
        }
    )
