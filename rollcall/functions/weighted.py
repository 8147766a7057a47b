"""Survey-weighted aggregates. All are ratios of plain sums, which allows partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, zeroifnull


def has_positive_weight(weight: str = "factor") -> Column:
    return col(weight) > 0


def sum_weights_where(condition: Column, weight: str = "factor") -> Column:
    """Sum the weights of rows that match a condition, returning 0 if there are none."""
    return zeroifnull(F.sum(when(condition, col(weight))))


def weighted_mean(
    value: Column, universe: Column | None = None, weight: str = "factor"
) -> Column:
    """Compute the weighted mean, skipping null values and weights. Returns null if the remaining weight is zero."""
    if universe is not None:
        value = when(universe, value)
    return try_divide(
        F.sum(value * col(weight)), sum_weights_where(value.isNotNull(), weight)
    )


def weighted_share(
    condition: Column, universe: Column | None = None, weight: str = "factor"
) -> Column:
    """Compute the weighted share of rows that match a condition. Returns null if the total weight is zero or null."""
    if universe is None:
        return try_divide(sum_weights_where(condition, weight), F.sum(weight))
    return try_divide(
        sum_weights_where(universe & condition, weight),
        sum_weights_where(universe, weight),
    )


def strict_weighted_mean(value: Column, weight: str = "factor") -> Column:
    """Compute the weighted mean, returning null if any input is null and 0 if the total weight is zero."""
    product = value * col(weight)
    return when(
        count_if(product.isNull()) == 0,
        zeroifnull(try_divide(F.sum(product), F.sum(weight))),
    )


def sample_and_population_counts() -> list[Column]:
    """Return aggregates for a group's sample size (`persons`) and weighted population estimate (`population`)."""
    return [count("*").alias("persons"), F.sum("factor").alias("population")]
