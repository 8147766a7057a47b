"""State-level census statistics on income, education, employment and school attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, when

from rollcall.functions import census as who
from rollcall.functions.codes import indicator
from rollcall.functions.weighted import (
    has_positive_weight,
    sample_and_population_counts,
    sum_weights_where,
    weighted_share,
)
from rollcall.operators import census, ranking
from rollcall.operators.joins import join_to_parent
from rollcall.operators.least_squares import regress_by_group
from rollcall.operators.persons import filter_youth_cohorts
from rollcall.operators.sketches import weighted_quantile_sketch
from rollcall.sources.microdata import Microdata

INCOME_TILES = 100
INCOME_PERCENTS = (10, 25, 50, 75, 90)


def _read_covered_census(spark: SparkSession, location: str) -> DataFrame:
    return census.filter_covered_persons(Microdata.at(spark, location).census)


def state_indicators(spark: SparkSession, location: str) -> DataFrame:
    """Compute nine census indicators in a single scan, for each state with at least one young earner."""
    return census.state_indicators(Microdata.at(spark, location).census).drop("persons")


def census_income_indicators(spark: SparkSession, location: str) -> DataFrame:
    """Compute each state's weighted mean labor income of young non-students, graduates and all earners."""
    return census.income_indicators(Microdata.at(spark, location).census)


def census_education_shares(spark: SparkSession, location: str) -> DataFrame:
    """Compute each state's weighted shares of people aged 15 and over at three education levels."""
    return census.education_shares(Microdata.at(spark, location).census)


def census_labor_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute each state's weighted unemployment and self-employment rates."""
    return census.labor_rates(Microdata.at(spark, location).census)


def youth_income_tiles(spark: SparkSession, location: str) -> DataFrame:
    """Split each state's young earners into 100 unweighted income ntiles and compute summary statistics for each."""
    ranked = ranking.ranked_counts(
        _read_covered_census(spark, location).filter(who.is_young_earner()),
        ["entidad"],
        "ingtrmen",
    )
    return (
        ranking.assign_ntiles(ranked, INCOME_TILES)
        .groupBy("entidad", "tile")
        .agg(
            F.sum("in_tile").alias("persons"),
            F.min("ingtrmen").alias("min_income"),
            F.max("ingtrmen").alias("max_income"),
            expr("sum(ingtrmen * in_tile) / sum(in_tile) AS mean_income"),
        )
    )


def youth_income_medians(spark: SparkSession, location: str) -> DataFrame:
    """Compute two measures of youth income per state: the mean of the bottom 50 ntiles and the weighted median."""
    histogram = (
        _read_covered_census(spark, location)
        .filter(who.is_young_earner())
        .groupBy("entidad", "ingtrmen")
        .agg(
            count("*").alias("n"),
            sum_weights_where(has_positive_weight()).alias("weight"),
        )
    )
    ranked = ranking.with_running_totals(
        histogram, ["entidad"], "ingtrmen", ["n", "weight"]
    )
    lower_half_count = when(col("tile") <= INCOME_TILES // 2, col("in_tile"))
    return (
        ranking.assign_ntiles(ranked, INCOME_TILES)
        .groupBy("entidad")
        .agg(
            F.sum("in_tile").alias("persons"),
            (F.sum(lower_half_count * col("ingtrmen")) / F.sum(lower_half_count)).alias(
                "lower_half_mean"
            ),
            when(
                F.max("weight") > 0,
                ranking.weighted_quantile("ingtrmen", "weight", 0.5),
            ).alias("weighted_median"),
        )
    )


def approx_census_income_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate weighted percentiles of labor income by state and education level, within a 0.5% rank error."""
    group_cols = ["entidad", "nivacad"]
    earners = _read_covered_census(spark, location).filter(
        who.has_income() & has_positive_weight()
    )
    percentiles = [
        ranking.weighted_quantile("ingtrmen", "factor", n / 100).alias(f"p{n}")
        for n in INCOME_PERCENTS
    ]
    return (
        weighted_quantile_sketch(earners, group_cols, "ingtrmen", "factor")
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("persons"),
            F.sum("factor").alias("population"),
            *percentiles,
        )
    )


def census_attendance_by_dwelling_schooling(
    spark: SparkSession, location: str
) -> DataFrame:
    """Compute youth attendance by state and the highest education level among adults in the same dwelling."""
    residents = _read_covered_census(spark, location)
    adults = residents.filter(who.is_adult_with_known_level())
    dwellings = adults.groupBy("id_viv").agg(F.max("nivacad").alias("adult_nivacad"))
    return (
        join_to_parent(
            filter_youth_cohorts(residents).filter(has_positive_weight()),
            dwellings,
            ["id_viv"],
            "left",
        )
        .groupBy("entidad", "cohort", "adult_nivacad")
        .agg(
            *sample_and_population_counts(),
            weighted_share(who.attends_school()).alias("rate"),
        )
    )


def census_earnings_regression(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each state's earnings premium for upper-secondary school and for a degree, controlling for age."""
    is_eligible = (
        who.is_working_age()
        & who.has_income()
        & who.has_known_schooling()
        & has_positive_weight()
    )
    terms = {
        "log_income": log("ingtrmen"),
        "edad2": col("edad") * col("edad"),
        "prepa": indicator(who.has_upper_secondary()),
        "lic": indicator(who.has_degree()),
    }
    earners = (
        _read_covered_census(spark, location).filter(is_eligible).withColumns(terms)
    )
    return regress_by_group(
        earners, ["entidad"], "log_income", ["edad", "edad2", "prepa", "lic"], "factor"
    )
