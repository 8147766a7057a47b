"""Exact order statistics that avoid moving a whole group into a single partition.

Callers first aggregate their rows to a histogram, with one row per group and distinct value.
`with_running_totals` then ranks the histogram in parallel, and percentiles, n-tiles, medians and the
Gini coefficient are derived from it by ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rollcall.sources.scratch import materialize


def with_running_totals(
    histogram: DataFrame, group_cols: list[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the sum over the group's preceding rows (`*_before`) and all its rows (`*_total`) for each of `sum_cols`.

    `order_col` must be unique within a group. Rows are range-partitioned about evenly, and each
    partition's running sum is offset by the totals of the preceding partitions. The partitions are
    materialized first, because their boundaries are sampled and both steps must see the same ones.
    """
    partitioned_df = histogram.repartitionByRange(*group_cols, order_col).withColumn(
        "_range", spark_partition_id()
    )
    # Wrap the group columns in a struct to make the join null-safe.
    ranges_df = materialize(partitioned_df, "ranges").withColumn(
        "_group", struct(*group_cols)
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy("_group")
    range_sums = ranges_df.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = range_sums.select(
        "_group",
        "_range",
        *(
            sum_preceding(name, group_window.orderBy("_range")).alias(f"_{name}_offset")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )
    range_window = Window.partitionBy("_group", "_range").orderBy(order_col)
    local_sums = ranges_df.withColumns(
        {f"_{name}_within": sum_preceding(name, range_window) for name in sum_cols}
    )
    return local_sums.join(offsets, ["_group", "_range"]).selectExpr(
        *histogram.columns,
        *(f"_{name}_offset + _{name}_within AS {name}_before" for name in sum_cols),
        *(f"{name}_total" for name in sum_cols),
    )


def with_row_positions(
    df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Add `group_size` and each row's zero-based `position` in its group, sorted by the unique `order_col`."""
    ranked_df = with_running_totals(
        df.withColumn("_one", lit(1)), group_cols, order_col, ["_one"]
    )
    return ranked_df.withColumnsRenamed(
        {"_one_before": "position", "_one_total": "group_size"}
    ).drop("_one")


def ranked_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with their frequency `n`, `n_before` and `n_total`."""
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(histogram, group_cols, value_col, ["n"])


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `ranked_counts` to the interpolated value at zero-based position percent / 100 * (n - 1).

    The position uses integer arithmetic, so a percentile that falls on an observed value equals it
    exactly and is safe to use in strict comparisons.
    """
    position_x100 = f"({percent} * (n_total - 1))"
    lower = f"min(if(n_before + n > {position_x100} div 100, `{value_col}`, NULL))"
    upper = (
        f"min(if(n_before + n > ({position_x100} + 99) div 100, `{value_col}`, NULL))"
    )
    return expr(f"{lower} + ({upper} - {lower}) * (max({position_x100} % 100) / 100)")


def assign_ntiles(ranked_df: DataFrame, num_tiles: int) -> DataFrame:
    """Compute `ntile` over `ranked_counts`: one row per value and `tile` it spans, with its count `in_tile`."""
    base_size = f"(n_total div {num_tiles})"
    remainder = f"(n_total % {num_tiles})"

    def tile_sql(position: str) -> str:
        return (
            f"1 + if({position} < {remainder} * ({base_size} + 1), "
            f"{position} div ({base_size} + 1), ({position} - {remainder}) div greatest({base_size}, 1))"
        )

    def tile_end_sql(tile: str) -> str:
        return f"{tile} * {base_size} + least({tile}, {remainder})"

    spanned_tiles = expr(
        f"sequence(int({tile_sql('n_before')}), int({tile_sql('(n_before + n - 1)')}))"
    )
    overlap = expr(
        f"least(n_before + n, {tile_end_sql('tile')}) - greatest(n_before, {tile_end_sql('(tile - 1)')})"
    )
    return ranked_df.withColumn("tile", explode(spanned_tiles)).withColumn(
        "in_tile", overlap
    )


def weighted_quantile(value_col: str, weight_col: str, fraction: float) -> Column:
    """Aggregate running totals to the smallest value whose cumulative weight share is at least `fraction`."""
    meets_threshold = (
        col(f"{weight_col}_before") + col(weight_col)
        >= col(f"{weight_col}_total") * fraction
    )
    return F.min(when(meets_threshold, col(value_col)))


def weighted_tile(weight_col: str, num_tiles: int) -> Column:
    """Return a value's one-based tile from the share of weight strictly below it. Ties share a tile."""
    tile_index = floor(
        col(f"{weight_col}_before") * num_tiles / col(f"{weight_col}_total")
    )
    return least(tile_index + 1, lit(num_tiles)).cast("int")


def gini(value_col: str, weight_col: str) -> Column:
    """Aggregate running totals to the Gini coefficient, or null if the mean is 0.

    In the sum of all pairwise differences, each value is added once for the weight below it and
    subtracted once for the weight above it, so no self-join is needed.
    """
    weight = col(weight_col)
    weight_below = col(f"{weight_col}_before")
    weight_above = col(f"{weight_col}_total") - weight_below - weight
    weighted_value = weight * col(value_col)
    return try_divide(
        F.sum(weighted_value * (weight_below - weight_above)),
        F.sum(weight) * F.sum(weighted_value),
    )
