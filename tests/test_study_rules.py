"""Tests for the study's less obvious rules, using small inputs with hand-calculated results."""

from __future__ import annotations

import shutil

import pytest

from rollcall import tables
from rollcall.operators import analytic, census, households, money, samples
from rollcall.plans import attendance, living_standards
from rollcall.sources.microdata import Microdata
from tests.support import arrow_table, write_tables

DWELLING = {"folioviv": "0000000001", "anio": 2018}
HOUSEHOLD = DWELLING | {"foliohog": "1"}


def member(number: int, **values) -> dict:
    return HOUSEHOLD | {"numren": f"{number:02d}"} | values


def make_census_rows(*people: dict) -> list[dict]:
    defaults = {"id_viv": "1", "ent": "09", "cobertura": 1, "edad": 40, "factor": 1.0}
    return [
        defaults | {"id_persona": str(number)} | person
        for number, person in enumerate(people)
    ]


@pytest.fixture
def frame(spark):
    return lambda table, rows: spark.createDataFrame(arrow_table(table, rows))


def test_internet_flag_applies_to_household_id_across_waves(frame):
    household_rows = [HOUSEHOLD, HOUSEHOLD | {"anio": 2024}]
    expenses_df = frame(
        tables.HOUSEHOLD_EXPENSES, [household_rows[1] | {"clave": "R008"}] * 2
    )

    def collect_flags(**options) -> list[tuple]:
        flagged_df = households.flag_internet(
            frame(tables.HOUSEHOLDS, household_rows), expenses_df, **options
        )
        return sorted(flagged_df.select("anio", "tiene_internet").collect())

    assert collect_flags() == [(2018, 1), (2024, 1)]
    assert collect_flags(key=tables.HOUSEHOLD_KEY) == [(2018, 0), (2024, 1)]


def test_peer_wages_treat_non_wage_income_as_zero_and_exclude_people_without_income(
    frame,
):
    peers = [
        member(number, edad=16, asis_esc=2, nivelaprob=3, gradoaprob=3)
        for number in (1, 2, 3)
    ]
    incomes = [
        member(1, clave="P001", ing_tri=300.0),
        member(2, clave="P040", ing_tri=900.0),
    ]
    households_df = households.join_dwellings(
        frame(tables.HOUSEHOLDS, [HOUSEHOLD]), frame(tables.DWELLINGS, [DWELLING])
    )

    wages_df = money.compute_peer_wages(
        frame(tables.INCOMES, incomes), frame(tables.PERSONS, peers), households_df
    )

    assert wages_df.collect() == [(None, 2018, 150, None)]


def test_per_capita_income_with_and_without_youth_earnings(frame):
    people = [member(number, edad=age) for number, age in enumerate([45, None, 17, 8])]
    incomes = [
        member(number, clave="P001", ing_tri=amount)
        for number, amount in enumerate([600.0, 200.0, 100.0])
    ]
    totals_df = money.person_money(
        frame(tables.INCOMES, incomes), frame(tables.PERSONAL_EXPENSES, [])
    )

    row = households.household_resources(
        frame(tables.PERSONS, people), totals_df
    ).first()

    assert (
        row.members,
        row.young_members,
        row.ingreso_pc,
        row.ingreso_pc_sin_jovenes,
    ) == (4, 1, 225, 200)


def test_census_indicators(frame):
    def compute_indicators(
        operator, columns: tuple[str, ...], *people: tuple, **common_values
    ):
        return operator(
            frame(
                tables.CENSUS,
                make_census_rows(
                    *(dict(zip(columns, person)) | common_values for person in people)
                ),
            )
        ).first()

    earners = [(100.0, 1.0), (200.0, 3.0), (0.0, 5.0), (999999.0, 5.0)]
    assert (
        compute_indicators(
            census.income_indicators,
            ("ingtrmen", "factor"),
            *earners,
            edad=20,
            asisten=3,
        ).ingreso_juv_media
        == 175
    )
    education_levels = [(2, 6), (3, 2), (3, 3), (11, 4), (99, 1)]
    assert compute_indicators(
        census.education_shares, ("nivacad", "escolari"), *education_levels
    )[1:] == (4, 0.5, 0.25, 0.25)
    assert (
        compute_indicators(
            census.labor_rates, ("conact",), (10,), (11,), (30,), (50,)
        ).tasa_desempleo_ent
        == 0.5
    )
    assert (
        compute_indicators(
            census.labor_rates, ("sittra",), (5,), (1,), (9,), (None,), conact=10
        ).tasa_cuenta_propia_ent
        == 0.5
    )
    assert (
        compute_indicators(
            census.labor_rates, ("sittra",), (9,), conact=10
        ).tasa_cuenta_propia_ent
        is None
    )


def test_trimming_drops_values_equal_to_a_bound(spark):
    members_df = spark.range(101).selectExpr(
        "2018 AS anio",
        "'15-17' AS cohort",
        "id / 10 AS income",
        "double(id) AS minutes",
        "301 AS parentesco",
    )

    assert samples.trim_bounds(members_df).first()[2:] == (0.1, 9.9, 1, 99)
    assert (
        samples.with_trim_bounds(members_df).filter(samples.survives_trimming()).count()
        == 97
    )


def test_design_omits_supply_covariates_when_school_supply_is_missing(
    spark, tiny, tmp_path
):
    for table in tables.BASE_TABLES:
        shutil.copy(f"{tiny}/{table.name}.parquet", tmp_path)

    design = samples.attendance_design(Microdata.at(spark, tmp_path))

    assert len(design.samples) == 4
    assert "pct_lic_o_mas" in design.terms and not set(
        analytic.SUPPLY_COVARIATES
    ) & set(design.terms)


def test_gini_is_zero_for_equal_incomes_and_null_for_zero_income(spark, tmp_path):
    def make_household_rows(anio: int, income: float) -> list[dict]:
        household_values = [
            {
                "foliohog": str(size),
                "tot_integ": size,
                "ing_cor": income * size,
                "factor": size / 7,
            }
            for size in (1, 3, 7)
        ]
        return [DWELLING | {"anio": anio} | values for values in household_values]

    rows = {
        tables.DWELLINGS: [DWELLING, DWELLING | {"anio": 2024}],
        tables.HOUSEHOLDS: make_household_rows(2018, 0.0)
        + make_household_rows(2024, 1234.0),
    }

    result = living_standards.income_inequality(spark, write_tables(tmp_path, rows))

    assert sorted(result.select("anio", "entidad", "gini").collect()) == [
        (2018, "Total", None),
        (2024, "Total", 0),
    ]


def test_regions_are_sorted_by_rate_ascending_with_nulls_last(spark, tiny):
    rates = [
        row.tasa_asistencia
        for row in attendance.attendance_by_region(spark, tiny).collect()
    ]

    assert len(rates) >= 5
    assert rates == sorted(rates, key=lambda rate: (rate is None, rate))
