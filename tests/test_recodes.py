"""Tests for column functions against hand-computed expected values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from rollcall.functions import codes, distributions, geography, money, person, weighted
from rollcall.tables import DIFFICULTY_ITEMS
from tests.support import evaluate


def assert_recodes(spark, column, schema: str, cases: dict) -> None:
    assert evaluate(spark, column, schema, cases) == pytest.approx(list(cases.values()))


def test_derives_state_and_region_from_location_code(spark):
    state = geography.state_from_location(col("code"))
    assert_recodes(
        spark,
        state,
        "code string",
        {"09002": "09", "1001": "01", "150330001": "15", None: None},
    )
    region_cases = {
        "09002": "Centro",
        "1001": "Centro-norte",
        "33001": "Desconocido",
        "2": "Desconocido",
        None: "Desconocido",
    }
    assert_recodes(
        spark, geography.region_from_state(state), "code string", region_cases
    )


def test_every_state_is_in_exactly_one_region():
    assert sorted(" ".join(geography.REGIONS.values()).split()) == [
        f"{state:02d}" for state in range(1, 33)
    ]


def test_normalizes_census_state_number(spark):
    cases = {"09": "09", " 9 ": "09", "009": "09", "123": "123", "x": "00", None: "00"}
    assert_recodes(spark, geography.state_from_number(col("ent")), "ent string", cases)


def test_classifies_settlement_as_rural_or_urban(spark):
    assert_recodes(
        spark,
        geography.classify_settlement(col("size")),
        "size string",
        {"4": "Rural", "4.0": "Urbano", None: "Urbano"},
    )


def test_top_code_label_and_indicator_recodes(spark):
    code = col("code")
    assert_recodes(
        spark, codes.top_code(code, 10), "code int", {10: 10, 11: 10, None: None}
    )
    assert_recodes(
        spark,
        codes.label(code, person.ATTENDANCE_LABELS),
        "code int",
        {1: "Asiste", 2: "No asiste", 9: None, None: None},
    )
    assert_recodes(spark, codes.indicator(code == 1), "code int", {1: 1, 2: 0, None: 0})


def test_non_study_minutes_skip_other_activities_and_do_not_overflow(spark):
    schema = "hor_1 int, min_1 int, hor_2 int, hor_3 int, min_3 int"
    assert_recodes(
        spark,
        person.weekly_minutes(),
        schema,
        {(2, 30, 9, None, 15): 165, (2**31 - 1, 0, 0, 1, 0): 60 * 2**31},
    )


def test_disability_flag_uses_wave_specific_questions(spark):
    schema = ", ".join(
        ["anio int", "disc1 int", *(f"{item} string" for item in DIFFICULTY_ITEMS)]
    )
    cases = {
        (2018, 7, None): 1,
        (2018, 8, "4"): 0,
        (2018, None, None): 0,
        (2024, 8, "3"): 1,
        (2024, 1, "2"): 0,
        (2020, 1, "4"): 0,
    }
    unanswered = [None] * (len(DIFFICULTY_ITEMS) - 1)
    assert_recodes(
        spark,
        person.disability_flag(),
        schema,
        {
            (year, code, *unanswered, item): flag
            for (year, code, item), flag in cases.items()
        },
    )


def test_completed_and_parental_schooling(spark):
    cases = {
        (9, None): 5,
        (7, 4): 4,
        (7, 3): 0,
        (4, 3): 3,
        (4, 2): 0,
        (3, 3): 2,
        (2, 6): 1,
        (None, None): 0,
    }
    assert_recodes(
        spark, person.completed_schooling(), "nivelaprob int, gradoaprob int", cases
    )
    parental_cases = {(2, 4): 4, (None, 3): 3, (None, None): 0}
    assert_recodes(
        spark,
        person.parental_schooling(),
        "escolaridad_jefe int, escolaridad_conyuge int",
        parental_cases,
    )


def test_deflate_and_log_income(spark):
    deflation_cases = {
        (133.543876114864, 2024): 100,
        (50.0, 2018): 50,
        (50.0, 2022): 50,
        (None, 2024): None,
    }
    assert_recodes(
        spark, money.deflate(col("amount")), "amount double, anio int", deflation_cases
    )
    assert_recodes(
        spark,
        money.log_income(col("income")),
        "income double",
        {0.0: math.log(0.01), 0.99: 0, -0.01: None, -5.0: None},
    )


@pytest.mark.parametrize(
    "rows, strict, lenient",
    [
        ([(1, 3.0), (0, 1.0)], 0.75, 0.75),
        ([(1, 0.0), (0, 0.0)], 0, None),
        ([], 0, None),
        ([(1, 3.0), (None, 1.0)], None, 1),
        ([(1, 3.0), (0, None)], None, 1),
    ],
)
def test_weighted_means(spark, rows, strict, lenient):
    means = array(
        weighted.strict_weighted_mean(col("x")), weighted.weighted_mean(col("x"))
    )
    assert evaluate(spark, means, "x int, factor double", rows) == [[strict, lenient]]


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    points = np.linspace(-37, 37, 741)
    expected = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in points])
    cdf_column = distributions.normal_cdf(col("x"), distributions.log_normal_tail("x"))

    np.testing.assert_allclose(
        np.exp(distributions.log_normal_cdf_array(points)), expected, rtol=1e-12
    )
    np.testing.assert_allclose(
        evaluate(spark, cdf_column, "x double", points.tolist()), expected, rtol=1e-12
    )
    assert distributions.log_normal_cdf_array(np.array(-1e4)) == pytest.approx(
        -5e7 - math.log(1e4 * math.sqrt(2 * math.pi))
    )


@pytest.mark.parametrize(
    "statistic, degrees",
    [(3.841459, 1), (5.991465, 2), (11.070498, 5), (32.670573, 21)],
)
def test_chi_squared_tail_at_tabulated_critical_values(statistic, degrees):
    assert distributions.chi2_upper_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-7
    )
