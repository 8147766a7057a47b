"""Sampling errors of weighted rates under the survey design: primary sampling units (PSUs) drawn within strata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from rollcall.functions.weighted import sum_weights_where
from rollcall.operators.joins import join_to_parent
from rollcall.sources.scratch import materialize

STRATUM_KEY = ["anio", "est_dis"]
SAMPLING_UNIT_KEY = [*STRATUM_KEY, "upm"]


def filter_in_design(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null stratum and PSU."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in SAMPLING_UNIT_KEY))


def unit_totals(
    persons: DataFrame, domain_cols: list[str], is_success: Column
) -> DataFrame:
    """Aggregate per PSU and domain: the count of `persons`, their weight `w`, and the weight `y` of successes.

    Pass all persons, including those outside the domains of interest, since their PSUs count as well.
    """
    psu_totals = (
        filter_in_design(persons)
        .groupBy(*SAMPLING_UNIT_KEY, *domain_cols)
        .agg(
            count("*").alias("persons"),
            F.sum("factor").alias("w"),
            sum_weights_where(is_success).alias("y"),
        )
    )
    return materialize(psu_totals, "unit-totals")


def stratum_sizes(df: DataFrame) -> DataFrame:
    """Count the distinct PSUs in each stratum as `units`."""
    return (
        filter_in_design(df)
        .groupBy(STRATUM_KEY)
        .agg(count_distinct("upm").alias("units"))
    )


def linearized_rates(psu_totals: DataFrame, domain_cols: list[str]) -> DataFrame:
    """Compute the `rate` and its Taylor-linearized `variance` per year and domain, from `unit_totals`.

    The variance is that of the PSU residuals y - rate * w. It is expanded into the variances and
    covariance of y and w, so the rate is only needed at the end and is never joined back to the
    PSUs. PSUs with no one in the domain count as zeros, and single-PSU strata contribute no variance.
    """
    pairs = [("y", "y"), ("y", "w"), ("w", "w")]
    sums = [F.sum(name).alias(name) for name in ("persons", "y", "w")]
    products = [expr(f"sum({a} * {b}) AS {a}{b}") for a, b in pairs]
    covariances = [
        expr(f"sum(try_divide(units * {a}{b} - {a} * {b}, units - 1)) AS {a}{b}")
        for a, b in pairs
    ]
    stratum_totals = psu_totals.groupBy(*STRATUM_KEY, *domain_cols).agg(
        *sums, *products
    )
    return (
        join_to_parent(stratum_totals, stratum_sizes(psu_totals), STRATUM_KEY)
        .groupBy("anio", *domain_cols)
        .agg(*sums, *covariances)
        .withColumn("rate", expr("y / w"))
        .withColumn(
            "variance",
            expr("greatest(yy - 2 * rate * yw + rate * rate * ww, 0) / (w * w)"),
        )
        .select("anio", *domain_cols, "persons", "rate", "variance")
    )
