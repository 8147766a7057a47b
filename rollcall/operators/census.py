"""State-level census indicators. Each result takes one scan, however many subpopulations it covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide

from rollcall.functions import census as who
from rollcall.functions.geography import state_from_number
from rollcall.functions.weighted import weighted_mean, weighted_share

INDICATORS = [
    "ingreso_juv_media",
    "ingreso_adul_lic",
    "ratio_sacrificio_crudo",
    "ingreso_ent_promedio",
    "tasa_desempleo_ent",
    "pct_secundaria",
    "pct_prepa_o_mas",
    "pct_lic_o_mas",
    "tasa_cuenta_propia_ent",
]

SCHOOLING_SHARES_FROM_AGE = 15


def filter_covered_persons(census: DataFrame) -> DataFrame:
    """Filter the census to the base population for all measures, and add the state as `entidad`."""
    return census.filter(who.is_covered()).withColumn(
        "entidad", state_from_number(col("ent"))
    )


def _income_measures() -> list[Column]:
    income = col("ingtrmen")
    is_young = who.is_young_earner()
    is_graduate = who.is_graduate_earner()
    is_non_outlier = who.has_non_outlier_income()
    return [
        count_if(is_young).alias("young_earners"),
        count_if(is_graduate).alias("graduate_earners"),
        count_if(is_non_outlier).alias("all_earners"),
        weighted_mean(income, is_young).alias("ingreso_juv_media"),
        weighted_mean(income, is_graduate).alias("ingreso_adul_lic"),
        weighted_mean(income, is_non_outlier).alias("ingreso_ent_promedio"),
    ]


def _in_schooling_universe() -> Column:
    return (col("edad") >= SCHOOLING_SHARES_FROM_AGE) & who.has_known_schooling()


def _education_measures(condition: Column | None = None) -> list[Column]:
    return [
        weighted_share(who.has_basic_schooling(), condition).alias("pct_secundaria"),
        weighted_share(who.has_upper_secondary(), condition).alias("pct_prepa_o_mas"),
        weighted_share(who.has_degree(), condition).alias("pct_lic_o_mas"),
    ]


def _labor_measures() -> list[Column]:
    in_labor_force = who.in_labor_force()
    is_employed = who.is_employed()
    return [
        count_if(in_labor_force).alias("labor_force"),
        weighted_share(who.seeks_work(), in_labor_force).alias("tasa_desempleo_ent"),
        count_if(is_employed).alias("employed"),
        weighted_share(who.is_self_employed(), is_employed).alias(
            "tasa_cuenta_propia_ent"
        ),
    ]


def income_indicators(census: DataFrame) -> DataFrame:
    """Return the count and weighted mean labor income of young, graduate and non-outlier earners per state."""
    return filter_covered_persons(census).groupBy("entidad").agg(*_income_measures())


def education_shares(census: DataFrame) -> DataFrame:
    """Return weighted shares at three schooling levels per state. Levels overlap, so shares need not sum to 1."""
    eligible_persons = filter_covered_persons(census).filter(_in_schooling_universe())
    return eligible_persons.groupBy("entidad").agg(
        count("*").alias("persons"), *_education_measures()
    )


def labor_rates(census: DataFrame) -> DataFrame:
    """Return weighted unemployment and self-employment rates per state."""
    return filter_covered_persons(census).groupBy("entidad").agg(*_labor_measures())


def state_indicators(census: DataFrame) -> DataFrame:
    """Return all `INDICATORS` and the `persons` count for each state with at least one young earner.

    The sacrifice ratio is what a young person earns by leaving school, divided by what a graduate earns.
    This is a single aggregation, so it also supports streaming DataFrames.
    """
    measures = [count("*").alias("persons"), *_income_measures(), *_labor_measures()]
    return (
        filter_covered_persons(census)
        .groupBy("entidad")
        .agg(*measures, *_education_measures(_in_schooling_universe()))
        .filter(col("young_earners") > 0)
        .withColumn(
            "ratio_sacrificio_crudo",
            try_divide("ingreso_juv_media", "ingreso_adul_lic"),
        )
        .select("entidad", *INDICATORS, "persons")
    )
