"""Design-based sampling errors and calibration of survey weights to the census."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from rollcall.frames import union_all
from rollcall.functions import census as who
from rollcall.functions import person
from rollcall.functions.distributions import Z_95
from rollcall.functions.weighted import (
    has_positive_weight,
    sum_weights_where,
    weighted_share,
)
from rollcall.operators import bootstrap, census, households, survey_design
from rollcall.operators.joins import join_to_parent, broadcast_if_small
from rollcall.operators.persons import filter_youth_cohorts
from rollcall.operators.raking import rake
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.sources.store import Store
from rollcall.tables import PERSON_KEY, WAVES

log = logging.getLogger(__name__)

REPLICATE_WEIGHTS = "replicate_multipliers"
RAKED_CELLS = "raked_cells"
CALIBRATED_WEIGHTS = "calibrated_weights"

# Standard errors below this threshold are floating-point noise and are treated as zero.
MIN_STANDARD_ERROR = 1e-7

# Age bands for weight calibration. The census codes unknown age as 999.
AGE_BANDS = {
    "0-14": (0, 14),
    "15-17": (15, 17),
    "18-24": (18, 24),
    "25-64": (25, 64),
    "65+": (65, 998),
}


def _weighted_members(data: Microdata) -> DataFrame:
    return households.weighted_members(
        data.persons, households.join_dwellings(data.households, data.dwellings)
    )


def _attendance_per_unit(data: Microdata, domain_cols: list[str]) -> DataFrame:
    members = _weighted_members(data).withColumn("cohort", person.cohort())
    return survey_design.unit_totals(members, domain_cols, person.attends_school())


def attendance_design_errors(spark: SparkSession, location: str) -> DataFrame:
    """Estimate attendance by state and cohort, with standard errors that account for stratification and clustering."""
    domain_cols = ["entidad", "cohort"]
    rates = survey_design.linearized_rates(
        _attendance_per_unit(Microdata.at(spark, location), domain_cols), domain_cols
    )
    std_err = when(sqrt("variance") < MIN_STANDARD_ERROR, 0.0).otherwise(
        sqrt("variance")
    )
    error_cols = {
        "std_err": std_err,
        "ci_low": col("rate") - Z_95 * std_err,
        "ci_high": col("rate") + Z_95 * std_err,
    }
    return rates.filter("cohort IS NOT NULL").withColumns(error_cols).drop("variance")


def bootstrap_attendance_errors(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Write bootstrap replicate weights and use them to estimate standard errors for national youth attendance."""
    store = Store.at(spark, target)
    totals = _attendance_per_unit(Microdata.at(spark, location), ["cohort"])
    store.save(
        {REPLICATE_WEIGHTS: bootstrap.replicate_multipliers(totals, replicates, seed)}
    )
    return bootstrap.bootstrap_rates(
        totals.filter("cohort IS NOT NULL"), store.read(REPLICATE_WEIGHTS), ["cohort"]
    )


def survey_census_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark each wave's youth population and attendance against the census, by state and cohort."""
    data = Microdata.at(spark, location)
    survey_persons = (
        _weighted_members(data)
        .filter(col("anio").isin(*WAVES) & isnotnull("entidad"))
        .withColumn("attends", person.attends_school())
    )
    census_persons = (
        census.filter_covered_persons(data.census)
        .filter(has_positive_weight())
        .withColumn("attends", who.attends_school())
    )
    columns = ["entidad", "cohort", "attends", "factor"]
    youth = union_all(
        [
            filter_youth_cohorts(survey_persons).select(*columns, "anio"),
            filter_youth_cohorts(census_persons).select(columns),
        ]
    )

    attends = col("attends")
    is_census = isnull("anio")
    wave_aggs = [
        struct(
            lit(wave).alias("anio"),
            sum_weights_where(col("anio") == wave).alias("survey_population"),
            weighted_share(attends, col("anio") == wave).alias("survey_rate"),
        )
        for wave in WAVES
    ]
    cohort_stats = youth.groupBy("entidad", "cohort").agg(
        sum_weights_where(is_census).alias("census_population"),
        weighted_share(attends, is_census).alias("census_rate"),
        array(*wave_aggs).alias("waves"),
    )
    return cohort_stats.select("*", inline("waves")).selectExpr(
        *("anio", "entidad", "cohort", "survey_population", "census_population"),
        "try_divide(survey_population, census_population) AS population_ratio",
        *("survey_rate", "census_rate", "survey_rate - census_rate AS rate_gap"),
    )


def rake_weights_to_census(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Calibrate each wave's person weights to census totals by state and age band, and return the raked cells.

    Only cells present in both sources are kept. Every person in those cells gets a calibrated weight.
    """
    store = Store.at(spark, target)
    data = Microdata.at(spark, location)
    margin_cols = ["entidad", "age_band"]
    cell_key = ["anio", *margin_cols]
    age_band = person.age_band(AGE_BANDS).alias("age_band")
    person_weights = materialize(
        _weighted_members(data)
        .select(*PERSON_KEY, "entidad", age_band, "factor")
        .dropna(),
        "weights",
    )
    census_totals = (
        census.filter_covered_persons(data.census)
        .filter(has_positive_weight())
        .groupBy("entidad", age_band)
        .agg(F.sum("factor").alias("census_weight"))
    )
    cells = (
        person_weights.groupBy(cell_key)
        .agg(F.sum("factor").alias("survey_weight"))
        .join(census_totals, margin_cols)
    )

    fitted = rake(cells, ["anio"], margin_cols, "survey_weight", "census_weight")
    staged = store.stage(
        RAKED_CELLS,
        fitted.withColumn("multiplier", expr("raked_weight / survey_weight")),
    )
    raked = store.scan(staged)
    calibrated = join_to_parent(
        person_weights,
        broadcast_if_small(raked.select(*cell_key, "multiplier")),
        cell_key,
    )
    calibrated = calibrated.selectExpr(
        *person_weights.columns, "factor * multiplier AS calibrated_factor"
    )
    store.publish(staged, store.stage(CALIBRATED_WEIGHTS, calibrated))

    for year, iterations, converged in sorted(
        raked.select("anio", "iterations", "converged").distinct().collect()
    ):
        if converged:
            log.info("Raking of %d converged in %d iterations", year, iterations)
        else:
            log.warning(
                "Raking of %d had not converged after %d iterations", year, iterations
            )
    return raked.select(
        *cell_key, "survey_weight", "census_weight", "raked_weight", "multiplier"
    )
