"""Household geography, internet access and aggregates over household members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from rollcall.functions import geography, person
from rollcall.functions.codes import top_code
from rollcall.functions.money import INTERNET_ITEMS, gross_income
from rollcall.functions.weighted import has_positive_weight
from rollcall.operators.joins import join_to_parent, sort_merge_join
from rollcall.operators.money import peer_wage_aggregates
from rollcall.operators.persons import harmonize_persons
from rollcall.tables import DWELLING_KEY, HOUSEHOLD_KEY, PERSON_KEY

HOUSEHOLD_SIZE_CAP = 10

# The study flags a household that paid for internet in any wave, so this join key excludes the year.
CROSS_YEAR_KEY = ["folioviv", "foliohog"]


def join_dwellings(households: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Inner join households to dwellings, adding geography and sampling design columns.

    `factor` remains the household weight; the dwelling weight is renamed to `dwelling_factor`.
    """
    dwelling_attributes = dwellings.selectExpr(
        *DWELLING_KEY,
        "upm",
        "est_dis",
        "ubica_geo",
        "tam_loc",
        "factor AS dwelling_factor",
    )
    return (
        join_to_parent(households, dwelling_attributes, DWELLING_KEY)
        .withColumn("entidad", geography.state_from_location(col("ubica_geo")))
        .withColumn("ambito", geography.classify_settlement(col("tam_loc")))
        .withColumn("region", geography.region_from_state(col("entidad")))
    )


def internet_expenses(expenses: DataFrame) -> DataFrame:
    """Filter household expenses to internet service items, regardless of amount."""
    return expenses.filter(col("clave").isin(*INTERNET_ITEMS))


def internet_households(
    expenses: DataFrame, key: list[str] = CROSS_YEAR_KEY
) -> DataFrame:
    return internet_expenses(expenses).select(key).distinct()


def flag_internet(
    households: DataFrame,
    expenses: DataFrame,
    key: list[str] = CROSS_YEAR_KEY,
    name: str = "tiene_internet",
) -> DataFrame:
    """Add a 0/1 column indicating whether the household has an internet expense, joining on `key`."""
    internet_flags = internet_households(expenses, key).withColumn(name, lit(1))
    return households.join(internet_flags, key, "left").fillna(0, subset=[name])


def household_geography(
    households: DataFrame, dwellings: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return geography, sampling design, capped size and internet flag for each household with a matching dwelling."""
    flagged_households = flag_internet(join_dwellings(households, dwellings), expenses)
    return flagged_households.withColumn(
        "tot_integ", top_code(col("tot_integ"), HOUSEHOLD_SIZE_CAP)
    ).select(
        *HOUSEHOLD_KEY,
        *("factor", "ing_cor", "est_socio", "upm", "est_dis", "ubica_geo", "tam_loc"),
        *("tot_integ", "entidad", "ambito", "region", "tiene_internet"),
    )


def weighted_members(persons: DataFrame, households: DataFrame) -> DataFrame:
    """Inner join persons to households with a positive weight, keeping all household columns."""
    return join_to_parent(
        persons, households.filter(has_positive_weight()), HOUSEHOLD_KEY
    )


def _schooling_by_role() -> list[Column]:
    schooling = col("escolaridad_num")
    roles = {"escolaridad_jefe": person.HEAD, "escolaridad_conyuge": person.SPOUSE}
    return [
        F.max(when(col("parentesco") == role, schooling)).alias(name)
        for name, role in roles.items()
    ]


def household_schooling(persons: DataFrame) -> DataFrame:
    """Return the highest schooling of heads and of spouses per household, or null where the role is absent."""
    return harmonize_persons(persons).groupBy(HOUSEHOLD_KEY).agg(*_schooling_by_role())


def with_parents_schooling(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Left join `household_schooling` onto households, reading only heads and spouses."""
    parents = persons.filter(col("parentesco").isin(person.HEAD, person.SPOUSE))
    return households.join(household_schooling(parents), HOUSEHOLD_KEY, "left")


def with_money(persons: DataFrame, money: DataFrame) -> DataFrame:
    """Left join per-person `money` onto the output of `harmonize_persons`. Unmatched persons get nulls."""
    return sort_merge_join(harmonize_persons(persons), money, PERSON_KEY, "left")


def household_resources(
    persons: DataFrame,
    money: DataFrame | None = None,
    young_ages: tuple[int, int] = person.YOUTH_AGES,
) -> DataFrame:
    """Compute household size, per capita income, parents' schooling and `peer_wage_aggregates` in one aggregation.

    `money` has one row per person, as returned by `person_money`; omit it if `persons` comes from `with_money`.
    `ingreso_pc_sin_jovenes` excludes young members' income, which depends on whether they attend
    school, but still divides by the total number of members.
    """
    is_young = person.is_young(young_ages)
    income = gross_income()
    member_count = count("*")
    return (
        (persons if money is None else with_money(persons, money))
        .groupBy(HOUSEHOLD_KEY)
        .agg(
            member_count.alias("members"),
            count_if(is_young).alias("young_members"),
            F.sum(income).alias("ingreso_hogar"),
            (F.sum(income) / member_count).alias("ingreso_pc"),
            (F.sum(when(is_young, 0.0).otherwise(income)) / member_count).alias(
                "ingreso_pc_sin_jovenes"
            ),
            *_schooling_by_role(),
            *peer_wage_aggregates(),
        )
    )
