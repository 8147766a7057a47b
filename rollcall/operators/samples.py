"""Estimation samples for the attendance models: cohort selection, outlier trimming and model terms."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from rollcall.frames import create_local_dataframe
from rollcall.functions import person
from rollcall.functions.money import rounded_per_capita_income
from rollcall.operators import analytic
from rollcall.operators.design import Design, build_design
from rollcall.operators.joins import join_to_parent
from rollcall.operators.persons import filter_youth_cohorts
from rollcall.operators.ranking import interpolated_percentile, ranked_counts
from rollcall.session import together
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.tables import HOUSEHOLD_KEY, PERSON_KEY, WAVES

SAMPLE_KEY = ["anio", "cohort"]

# The percentiles of income and of non-study time at which each sample is trimmed.
TRIM_PERCENTS = (1, 99)
TRIMMED_COLUMNS = ("income", "minutes")

# Attendance model terms, in order: common terms, cohort-specific terms, and categorical factors.
PERSONAL_TERMS = (
    "discapacidad",
    "horas_no_estudio",
    "ln_ingreso",
    "internet",
    "hombre",
    "edad",
    "indigena",
    "urbano",
    "tot_integ_num",
)
STATE_TERMS = {
    "15-17": ("razon_alumnos_escuelas", "ratio_ems_ent", "pct_prepa_o_mas"),
    "18-24": ("razon_alumnos_escuelas", "ratio_superior_ent", "pct_lic_o_mas"),
}
FACTORS = ("escolaridad_padres", "region")


def all_samples(spark: SparkSession) -> DataFrame:
    """Return every wave and cohort combination, for reports that also list empty samples."""
    return create_local_dataframe(
        spark, product(WAVES, person.COHORTS), "anio int, cohort string"
    )


def cohort_members(data: Microdata) -> DataFrame:
    """Return each wave's cohort members, with only the `income`, `minutes` and kinship needed for trimming."""
    members = join_to_parent(
        _filter_to_cohorts(data.persons),
        analytic.households_with_resources(data),
        HOUSEHOLD_KEY,
    )
    return members.select(*SAMPLE_KEY, *_trim_columns())


def _filter_to_cohorts(persons: DataFrame) -> DataFrame:
    return filter_youth_cohorts(persons.filter(col("anio").isin(*WAVES)))


def _trim_columns() -> list[Column | str]:
    return [
        rounded_per_capita_income().alias("income"),
        person.weekly_minutes().cast("double").alias("minutes"),
        "parentesco",
    ]


def trim_bounds(members: DataFrame) -> DataFrame:
    """Compute each sample's exact, unweighted percentiles, such as `income_p1`, over its whole cohort."""
    unpivoted_df = members.unpivot(
        SAMPLE_KEY, list(TRIMMED_COLUMNS), "variable", "value"
    )
    percentiles = (
        ranked_counts(unpivoted_df, [*SAMPLE_KEY, "variable"], "value")
        .groupBy(*SAMPLE_KEY, "variable")
        .agg(
            *(
                interpolated_percentile("value", percent).alias(f"p{percent}")
                for percent in TRIM_PERCENTS
            )
        )
    )
    bound_exprs = [
        f"max(p{percent}) FILTER (WHERE variable = '{name}') AS {name}_p{percent}"
        for name in TRIMMED_COLUMNS
        for percent in TRIM_PERCENTS
    ]
    return percentiles.groupBy(SAMPLE_KEY).agg(*map(expr, bound_exprs))


def with_trim_bounds(members: DataFrame) -> DataFrame:
    """Add the sample's `trim_bounds`. They are broadcast, as there is only one row per wave and cohort."""
    return members.join(broadcast(trim_bounds(members)), SAMPLE_KEY)


def survives_trimming() -> Column:
    """Return a predicate for children of the household head within all trim bounds. Bounds are exclusive."""
    low, high = TRIM_PERCENTS
    in_bounds = " AND ".join(
        f"{name}_p{low} < {name} AND {name} < {name}_p{high}"
        for name in TRIMMED_COLUMNS
    )
    return person.is_child_of_head() & expr(in_bounds)


def state_terms(rows: DataFrame) -> dict[str, tuple[str, ...]]:
    """Return the `STATE_TERMS` present in `rows`. School supply terms are absent unless that data was provided."""
    return {
        cohort: tuple(term for term in terms if term in rows.columns)
        for cohort, terms in STATE_TERMS.items()
    }


def is_complete(cohort_terms: dict[str, tuple[str, ...]]) -> Column:
    """Return a predicate for rows with a sampling unit, a non-negative weight, and all their cohort's terms."""

    def all_not_null(columns: tuple[str, ...]) -> Column:
        return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))

    cohort_checks = (
        (col("cohort") == cohort) & all_not_null(terms)
        for cohort, terms in cohort_terms.items()
    )
    return (
        (col("factor") >= 0)
        & all_not_null(("upm", *PERSONAL_TERMS, *FACTORS))
        & reduce(operator.or_, cohort_checks)
    )


def trimmed_rows(
    data: Microdata,
    extra_indicators: Sequence[str] = (),
    shared: analytic.SharedInputs | None = None,
) -> DataFrame:
    """Return all samples' trimmed rows, with their terms, state-level `extra_indicators` and a `complete` flag.

    The joins run once; the percentiles and all later passes read their much smaller materialized output.
    """
    output_cols = [
        *PERSON_KEY,
        "cohort",
        "asis_esc_bin",
        "factor",
        "upm",
        "est_dis",
        "entidad",
        *PERSONAL_TERMS,
        *FACTORS,
    ]

    def build_trimmed_survey() -> DataFrame:
        survey_df = analytic.survey_variables(
            data, _filter_to_cohorts(data.persons), shared
        )
        members = materialize(
            survey_df.select(*output_cols, *_trim_columns()), "cohorts"
        )
        return with_trim_bounds(members).filter(survives_trimming()).select(output_cols)

    def build_state_context() -> list[DataFrame]:
        return analytic.state_context(data, extra_indicators, shared)

    rows = analytic.with_state_context(
        *together(data.persons.sparkSession, build_trimmed_survey, build_state_context)
    )
    return rows.withColumn("complete", is_complete(state_terms(rows)))


def build_attendance_design(trimmed_df: DataFrame) -> Design:
    """Build the design from materialized `trimmed_rows`: one model per wave and cohort that has complete rows."""
    cohort_terms = state_terms(trimmed_df)
    return build_design(
        trimmed_df.filter("complete"),
        SAMPLE_KEY,
        lambda sample: PERSONAL_TERMS + cohort_terms[sample.cohort],
        FACTORS,
    )


def attendance_design(data: Microdata) -> Design:
    return build_attendance_design(materialize(trimmed_rows(data), "samples"))
