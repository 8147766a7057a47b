"""Build and profile the estimation samples used as model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)

from rollcall.functions.weighted import has_positive_weight, weighted_mean
from rollcall.operators import samples
from rollcall.operators.design import INTERCEPT
from rollcall.operators.samples import SAMPLE_KEY, TRIM_PERCENTS, TRIMMED_COLUMNS
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.tables import PERSON_KEY

BOUNDS = [f"{name}_p{percent}" for name in TRIMMED_COLUMNS for percent in TRIM_PERCENTS]

# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of the cohort's row count.
PERCENTILE_ACCURACY = 10_000


def cohort_trim_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Compute the exact income and time percentiles used to trim each sample, and the size after trimming."""
    members = materialize(
        samples.cohort_members(Microdata.at(spark, location)), "cohorts"
    )
    sample_stats = (
        samples.with_trim_bounds(members)
        .groupBy(SAMPLE_KEY)
        .agg(
            count("*").alias("persons"),
            *(F.max(bound).alias(bound) for bound in BOUNDS),
            count_if(samples.survives_trimming()).alias("sample_size"),
        )
    )
    return (
        samples.all_samples(spark)
        .join(sample_stats, SAMPLE_KEY, "left")
        .fillna(0, subset=["persons", "sample_size"])
    )


def approx_cohort_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Approximate the trimming percentiles with quantile sketches, in a single pass and without sorting."""
    quantiles = [percent / 100 for percent in TRIM_PERCENTS]
    approx_bounds = (
        samples.cohort_members(Microdata.at(spark, location))
        .groupBy(SAMPLE_KEY)
        .agg(
            count("*").alias("persons"),
            concat(
                *(
                    percentile_approx(name, quantiles, PERCENTILE_ACCURACY)
                    for name in TRIMMED_COLUMNS
                )
            ).alias("bounds"),
        )
    )
    return (
        samples.all_samples(spark)
        .join(approx_bounds, SAMPLE_KEY, "left")
        .selectExpr(
            *SAMPLE_KEY,
            "zeroifnull(persons) AS persons",
            *(f"bounds[{i}] AS {bound}" for i, bound in enumerate(BOUNDS)),
        )
    )


def model_samples(spark: SparkSession, location: str) -> DataFrame:
    """Build each sample's design matrix from trimmed, complete cases, with dummy-encoded categorical variables."""
    design = samples.attendance_design(Microdata.at(spark, location))
    return design.rows.select(
        *PERSON_KEY,
        "cohort",
        "asis_esc_bin",
        "factor",
        "upm",
        design.features().alias("features"),
    )


def model_sample_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each term per sample: weighted mean, standard deviation, range and means by attendance status."""
    design = samples.attendance_design(Microdata.at(spark, location))
    value = col("value")
    attends = col("asis_esc_bin") == 1
    # Encode each (sample, term) pair as an integer `cell` key, which is cheaper to group by than the names.
    num_terms = len(design.terms)
    cell_lookup = [
        (*sample.labels, term, sample_index * num_terms + position)
        for sample_index, sample in enumerate(design.samples)
        for position, term in enumerate(sample.terms)
        if term != INTERCEPT
    ]
    feature_values = (
        design.rows.filter(has_positive_weight())
        .withColumn("first_cell", design.sample_number() * num_terms)
        .select(
            "asis_esc_bin",
            "factor",
            "first_cell",
            posexplode(design.features()).alias("position", "value"),
        )
        .withColumn("cell", col("first_cell") + col("position"))
    )
    # Compute the variance in two passes for numerical stability. The broadcast has only one row per cell.
    means = broadcast(
        feature_values.groupBy("cell").agg(weighted_mean(value).alias("mean"))
    )
    deviation = value - col("mean")
    std_dev = sqrt(weighted_mean(deviation * deviation))
    profile = (
        feature_values.join(means, "cell")
        .groupBy("cell")
        .agg(
            count("*").alias("n_rows"),
            F.max("mean").alias("mean_all"),
            when(F.min(value) < F.max(value), std_dev).otherwise(0.0).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            weighted_mean(value, attends).alias("mean_attending"),
            weighted_mean(value, ~attends).alias("mean_not_attending"),
        )
    )
    return (
        design.table(cell_lookup, "term string, cell int")
        .join(profile, "cell")
        .drop("cell")
    )
