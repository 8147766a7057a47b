"""The person-year tables that the study works from: the analytic table and the model variables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from rollcall.functions import person
from rollcall.functions.codes import indicator, top_code
from rollcall.functions.money import gross_income, log_income
from rollcall.operators import census, households, money
from rollcall.operators.joins import join_to_parent, broadcast_if_small
from rollcall.session import together
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.tables import HOUSEHOLD_KEY, PERSON_KEY, SCHOOL_SUPPLY

# Maps each state indicator to its column name in the analytic table.
CENSUS_COLUMNS = {
    "ingreso_juv_media": "censo_ingreso_juv_media",
    "ingreso_adul_lic": "censo_ingreso_adul_lic",
    "ratio_sacrificio_crudo": "censo_ratio_sacrificio",
    "ingreso_ent_promedio": "censo_ingreso_ent_promedio",
    "tasa_desempleo_ent": "censo_tasa_desempleo",
    "pct_secundaria": "censo_pct_secundaria",
    "pct_prepa_o_mas": "censo_pct_prepa",
    "pct_lic_o_mas": "censo_pct_lic",
    "tasa_cuenta_propia_ent": "censo_tasa_informalidad",
}

STATE_YEAR = ["entidad", "anio"]
CENSUS_COVARIATES = ["pct_prepa_o_mas", "pct_lic_o_mas"]
SUPPLY_COVARIATES = [name for name in SCHOOL_SUPPLY.columns if name not in STATE_YEAR]


@dataclass(frozen=True)
class SharedInputs:
    """What the analytic table and the model variables are both made from."""

    geography: DataFrame
    persons_with_money: DataFrame
    indicators: DataFrame


def materialize_shared_inputs(data: Microdata) -> SharedInputs:
    """Eagerly compute the `SharedInputs`, so a job that builds both tables can pass them to each as `shared`."""
    geography, persons, indicators = together(
        data.persons.sparkSession,
        lambda: materialize(_build_geography(data), "geography"),
        lambda: materialize(_persons_with_money(data), "persons"),
        lambda: _build_state_indicators(data),
    )
    return SharedInputs(geography, persons, indicators)


def _build_geography(data: Microdata) -> DataFrame:
    return households.household_geography(
        data.households, data.dwellings, data.household_expenses
    )


def _persons_with_money(data: Microdata) -> DataFrame:
    return households.with_money(
        data.persons, money.person_money(data.incomes, data.personal_expenses)
    )


def _build_state_indicators(data: Microdata) -> DataFrame:
    return broadcast_if_small(census.state_indicators(data.census))


def build_analytic_table(
    data: Microdata, shared: SharedInputs | None = None
) -> DataFrame:
    """Build one row per person-year with a matching household, adding household, money, peer-wage and census columns.

    Amounts are aggregated per person and household attributes are assembled per household first, so the
    person rows are shuffled only twice. They are then materialized, peer wages are computed from them, and
    the two state tables are broadcast. The census covers a single year, so every wave gets the same values.
    """
    members, indicators = together(
        data.persons.sparkSession,
        lambda: materialize(_housed_persons(data, shared), "members"),
        lambda: shared.indicators if shared else _build_state_indicators(data),
    )
    wages = broadcast_if_small(
        money.mean_peer_wages(
            members.groupBy(STATE_YEAR).agg(*money.peer_wage_aggregates())
        )
    )
    return join_to_parent(
        join_to_parent(members, wages, STATE_YEAR, "left"),
        indicators,
        ["entidad"],
        "left",
    ).selectExpr(
        *members.columns,
        *(wage_column for wage_column, _ in money.PEER_GROUPS.values()),
        *(f"{name} AS {alias}" for name, alias in CENSUS_COLUMNS.items()),
    )


def _housed_persons(data: Microdata, shared: SharedInputs | None) -> DataFrame:
    geography = shared.geography if shared else _build_geography(data)
    persons = shared.persons_with_money if shared else _persons_with_money(data)
    return _with_household(
        persons, households.with_parents_schooling(geography, data.persons)
    ).select(
        *PERSON_KEY,
        *("sexo", "edad", "etnia", "asistencia_escolar"),
        *(
            "tiene_beca",
            "tiene_discapacidad",
            "tiempo_total_minutos",
            "escolaridad_num",
        ),
        *(
            "region",
            "entidad",
            "ambito",
            "tiene_internet",
            "factor",
            "est_socio",
            "tot_integ",
        ),
        *("escolaridad_jefe", "escolaridad_conyuge"),
        *money.AMOUNTS,
        gross_income().alias("ingreso_total_bruto"),
    )


def _with_household(persons: DataFrame, households_df: DataFrame) -> DataFrame:
    """Sort-merge join persons to households even if one side looks small, so the wide rows are built and written in parallel."""
    return join_to_parent(persons, households_df.hint("merge"), HOUSEHOLD_KEY)


def households_with_resources(
    data: Microdata, shared: SharedInputs | None = None
) -> DataFrame:
    """Return households that have a dwelling and members, with per-capita income, parents' schooling and peer sums.

    With `shared`, the base household columns come from `household_geography`.
    """
    geography = (
        shared.geography
        if shared
        else households.join_dwellings(data.households, data.dwellings)
    )
    persons = shared.persons_with_money if shared else _persons_with_money(data)
    return geography.join(households.household_resources(persons), HOUSEHOLD_KEY)


def member_variables(persons: DataFrame, households_df: DataFrame) -> DataFrame:
    """Derive the person- and household-level model variables. `households_df` comes from `households_with_resources`.

    `persons` may be any subset of people, since the household aggregates are already computed.
    """
    minutes = person.weekly_minutes()
    income_thousands = col("ingreso_pc_sin_jovenes") / 1000
    return _with_household(persons, households_df).withColumns(
        {
            "asis_esc_bin": indicator(person.attends_school()),
            "hombre": indicator(col("sexo") == person.MAN),
            "indigena": indicator(col("etnia") == person.YES),
            "urbano": indicator(col("ambito") == "Urbano"),
            "discapacidad": person.disability_flag(),
            "total_minutos": minutes,
            "horas_no_estudio": minutes / 60,
            "tot_integ_num": top_code(col("tot_integ"), households.HOUSEHOLD_SIZE_CAP),
            "escolaridad_padres": person.parental_schooling(),
            "ingreso_pc_miles": income_thousands,
            "ln_ingreso": log_income(income_thousands),
        }
    )


def survey_variables(
    data: Microdata, persons: DataFrame, shared: SharedInputs | None = None
) -> DataFrame:
    """Build all survey-derived model variables: `member_variables` plus the `internet` flag."""
    households_df = households_with_resources(data, shared)
    if shared:
        households_df = households_df.withColumnRenamed("tiene_internet", "internet")
    else:
        households_df = households.flag_internet(
            households_df, data.household_expenses, name="internet"
        )
    return member_variables(persons, households_df)


def state_context(
    data: Microdata,
    extra_indicators: Sequence[str] = (),
    shared: SharedInputs | None = None,
) -> list[DataFrame]:
    """Eagerly build state lookup tables of census indicators and, if present, school supply. Duplicate supply rows are averaged."""
    columns = ["entidad", *CENSUS_COVARIATES, *extra_indicators]
    if shared:
        context = [shared.indicators.select(columns)]
    else:
        context = [
            broadcast_if_small(census.state_indicators(data.census).select(columns))
        ]
    if data.school_supply is not None:
        means = (avg(name).alias(name) for name in SUPPLY_COVARIATES)
        context.append(
            broadcast_if_small(data.school_supply.groupBy(STATE_YEAR).agg(*means))
        )
    return context


def with_state_context(rows: DataFrame, context: Sequence[DataFrame]) -> DataFrame:
    for lookup in context:
        rows = join_to_parent(
            rows,
            lookup,
            [name for name in STATE_YEAR if name in lookup.columns],
            "left",
        )
    return rows
