from __future__ import annotations

import numpy as np
import pytest

from rollcall.operators.least_squares import regress_by_group
from rollcall.plans.census import census_earnings_regression
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize("tables", ["typical", "tiny", "awkward"])
def test_earnings_regression_matches_row_level_numpy_fit(spark, request, tables):
    location = request.getfixturevalue(tables)
    people = run_reference_query(location, "covered_census").to_pandas()
    earners = people.query(
        "earns == True and schooling_known == True and 25 <= edad <= 65 and factor > 0"
    )
    result_columns = [
        "intercept",
        "coef_edad",
        "coef_edad2",
        "coef_prepa",
        "coef_lic",
        "r2",
    ]
    expected = []
    for state, rows in earners.groupby("entidad"):
        x = np.column_stack(
            [
                np.ones(len(rows)),
                rows.edad,
                rows.edad**2,
                rows.upper_secondary,
                rows.nivacad >= 11,
            ]
        ).astype(float)
        y = np.log(rows.ingtrmen.to_numpy())
        w = rows.factor.to_numpy()
        coef, _, rank, _ = np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w))
        values = (
            [
                *coef,
                1 - w @ (y - x @ coef) ** 2 / (w @ (y - np.average(y, weights=w)) ** 2),
            ]
            if rank == 5
            else [None] * 6
        )
        expected.append(
            {"entidad": state, "n_rows": len(rows)} | dict(zip(result_columns, values))
        )

    assert_same_rows(census_earnings_regression(spark, location), expected, 1e-8)


def test_regression_handles_degenerate_groups(spark):
    points_by_group = {
        "line": [(0, 1.0), (1, 3.0), (2, 5.0)],
        "constant response": [(0, 2.0), (1, 2.0)],
        "constant regressor": [(3, 1.0), (3, 2.0)],
    }
    rows = [
        (name, x, y, 1.5) for name, points in points_by_group.items() for x, y in points
    ]

    result_df = regress_by_group(
        spark.createDataFrame(rows, "name string, x int, y double, w double"),
        ["name"],
        "y",
        ["x"],
        "w",
    )

    assert_same_rows(
        result_df,
        [
            {"name": "line", "n_rows": 3, "intercept": 1.0, "coef_x": 2.0, "r2": 1.0},
            {
                "name": "constant response",
                "n_rows": 2,
                "intercept": 2.0,
                "coef_x": 0.0,
                "r2": None,
            },
            {
                "name": "constant regressor",
                "n_rows": 2,
                "intercept": None,
                "coef_x": None,
                "r2": None,
            },
        ],
    )
