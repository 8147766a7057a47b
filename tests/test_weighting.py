"""Tests for bootstrap standard errors and raking."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from rollcall.operators.bootstrap import replicate_multipliers
from rollcall.operators.raking import rake
from rollcall.plans import weighting
from rollcall.sources.store import Store
from tests.support import assert_same_rows, run_reference_query

SAMPLING_UNIT_KEY = ["anio", "est_dis", "upm"]


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_bootstrap_errors_match_stored_replicate_weights_and_linearization(
    spark, request, tables, tmp_path
):
    location = request.getfixturevalue(tables)
    result = weighting.bootstrap_attendance_errors(spark, location, tmp_path)

    people = (
        run_reference_query(location, "located_persons")
        .to_pandas()
        .dropna(subset=SAMPLING_UNIT_KEY)
    )
    stored_weights = Store(spark, tmp_path).read(weighting.REPLICATE_WEIGHTS).toPandas()
    assert len(stored_weights) == len(people[SAMPLING_UNIT_KEY].drop_duplicates())
    expected = []
    for (anio, cohort), rows in people.merge(stored_weights).groupby(
        ["anio", "cohort"]
    ):
        rate = np.average(rows.attends, weights=rows.factor)
        weights = np.stack(rows.multipliers) * rows.factor.to_numpy()[:, None]
        assert weights.shape[1] == 200
        weights = weights[:, weights.sum(axis=0) > 0]
        std_err = np.sqrt(
            np.mean(
                (rows.attends.to_numpy() @ weights / weights.sum(axis=0) - rate) ** 2
            )
        )
        expected.append(
            {
                "anio": anio,
                "cohort": cohort,
                "persons": len(rows),
                "rate": rate,
                "std_err": std_err,
            }
        )

        residuals = (
            (rows.factor * (rows.attends - rate) / rows.factor.sum())
            .groupby([rows[name] for name in SAMPLING_UNIT_KEY])
            .sum()
        )
        residuals_by_stratum = residuals.reindex(
            pd.MultiIndex.from_frame(stored_weights[SAMPLING_UNIT_KEY]), fill_value=0
        ).groupby(["anio", "est_dis"])
        if len(residuals) >= 100:
            assert std_err == pytest.approx(
                np.sqrt(
                    (residuals_by_stratum.var() * residuals_by_stratum.size()).sum()
                ),
                rel=0.25,
            )
    assert_same_rows(result, expected)


def test_draws_are_multinomial_across_blocks_and_independent_of_partitioning(
    spark, as_if_large
):
    stratum_sizes = {"single": 1, "pair": 2, "large": 75}
    rows = [
        (2018, stratum, f"{unit:03d}")
        for stratum, size in stratum_sizes.items()
        for unit in range(size)
    ]
    units_df = spark.createDataFrame(rows, "anio int, est_dis string, upm string")

    multipliers = replicate_multipliers(
        units_df, replicates=2000, seed=5, block_size=8
    ).toArrow()

    assert_same_rows(
        replicate_multipliers(
            units_df.repartition(3), replicates=2000, seed=5, block_size=8
        ),
        multipliers,
    )
    by_stratum = {
        stratum: np.stack(group.multipliers)
        for stratum, group in multipliers.to_pandas()
        .sort_values("upm")
        .groupby("est_dis")
    }
    assert (by_stratum["single"] == 1).all()
    assert set(by_stratum["pair"].ravel()) == {0, 2}
    draws = by_stratum["large"] * 74 / 75
    np.testing.assert_allclose(draws.sum(axis=0), 74)
    np.testing.assert_allclose(draws.mean(axis=1), 74 / 75, atol=0.1)
    assert draws[:8].sum(axis=0).var() == pytest.approx(
        74 * (8 / 75) * (67 / 75), rel=0.15
    )


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_raked_weights_match_census_margins(spark, request, tables, tmp_path):
    location = request.getfixturevalue(tables)
    result = weighting.rake_weights_to_census(spark, location, tmp_path)

    def load_with_age_bands(query_name: str) -> pd.DataFrame:
        rows = run_reference_query(location, query_name).to_pandas().query("factor > 0")
        bands = pd.cut(
            rows.edad,
            [-1, 14, 17, 24, 64, 998],
            labels=["0-14", "15-17", "18-24", "25-64", "65+"],
        )
        return rows.assign(age_band=bands.astype(object))

    margins = ["entidad", "age_band"]
    census_totals = (
        load_with_age_bands("covered_census")
        .groupby(margins)
        .factor.sum()
        .rename("census_weight")
        .reset_index()
    )
    people = load_with_age_bands("located_persons").merge(census_totals)
    expected = []
    for _, rows in people.groupby("anio"):
        cells = (
            rows.groupby(["anio", *margins, "census_weight"])
            .factor.sum()
            .rename("survey_weight")
            .reset_index()
        )
        cells["raked_weight"] = cells.survey_weight
        for margin in margins * 200:
            totals = cells.groupby(margin)[["census_weight", "raked_weight"]].transform(
                "sum"
            )
            cells["raked_weight"] *= totals.census_weight / totals.raked_weight
        expected += cells.assign(
            multiplier=cells.raked_weight / cells.survey_weight
        ).to_dict("records")
    assert_same_rows(result, expected, 1e-7)

    calibrated = Store(spark, tmp_path).read(weighting.CALIBRATED_WEIGHTS).toPandas()
    assert len(calibrated) == len(people)
    assert calibrated.calibrated_factor.sum() == pytest.approx(
        sum(cell["census_weight"] for cell in expected)
    )


def test_raking_reports_non_convergence_at_max_iterations(spark):
    rows = [
        (1, "a", "x", 1.0, 1.0),
        (1, "a", "y", 100.0, 1.0),
        (1, "b", "y", 1.0, 100.0),
    ]
    cells_df = spark.createDataFrame(
        rows, "anio int, state string, band string, weight double, target double"
    )

    raked_rows = rake(
        cells_df, ["anio"], ["state", "band"], "weight", "target", max_iterations=2
    ).collect()

    assert {(row.iterations, row.converged) for row in raked_rows} == {(2, False)}
    assert sum(row.raked_weight for row in raked_rows) == pytest.approx(102)
