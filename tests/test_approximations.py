"""Check that approximate jobs match the exact results within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollcall.operators.ranking import weighted_quantile
from rollcall.operators.sketches import weighted_quantile_sketch
from rollcall.plans import census, living_standards, samples
from tests.support import run_reference_query, records, run_sql


def assert_rank_within(
    rank_error: float,
    estimate: float,
    quantile: float,
    values: np.ndarray,
    weights: np.ndarray,
) -> None:
    assert weights[values < estimate].sum() / weights.sum() <= quantile + rank_error
    assert weights[values <= estimate].sum() / weights.sum() >= quantile - rank_error


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_census_income_percentiles(spark, request, tables):
    location = request.getfixturevalue(tables)
    earners = (
        run_reference_query(location, "covered_census")
        .to_pandas()
        .query("1 <= ingtrmen <= 888887 and factor > 0")
    )
    groups = dict(list(earners.fillna({"nivacad": -1}).groupby(["entidad", "nivacad"])))

    result = records(census.approx_census_income_percentiles(spark, location))

    assert len(result) == len(groups)
    for row in result:
        group = groups[row["entidad"], -1 if row["nivacad"] is None else row["nivacad"]]
        assert (row["persons"], row["population"]) == (
            len(group),
            pytest.approx(group.factor.sum()),
        )
        for percentile in census.INCOME_PERCENTS:
            assert_rank_within(
                0.005,
                row[f"p{percentile}"],
                percentile / 100,
                group.ingtrmen.to_numpy(),
                group.factor.to_numpy(),
            )


def test_quantile_sketch_is_compact_and_accurate_at_high_cardinality(spark):
    df = spark.range(60_000).selectExpr(
        "1 AS state", "exp(8 * rand(1)) AS income", "pow(rand(2), 6) + 1e-6 AS weight"
    )
    exact = df.toPandas()

    sketch_df = weighted_quantile_sketch(
        df, ["state"], "income", "weight", rank_error=0.01, shards=4
    )

    quantiles = [0.01, 0.25, 0.5, 0.9]
    sketch_size, row_count, *estimates = sketch_df.agg(
        count("*"),
        F.sum("n"),
        *(weighted_quantile("income", "weight", quantile) for quantile in quantiles),
    ).first()
    assert sketch_size <= 4 * 100 and row_count == 60_000
    for quantile, estimate in zip(quantiles, estimates):
        assert_rank_within(
            0.01, estimate, quantile, exact.income.to_numpy(), exact.weight.to_numpy()
        )


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_cohort_bounds(spark, request, tables):
    location = request.getfixturevalue(tables)
    members = (
        run_reference_query(location, "cohort_members")
        .to_pandas()
        .rename(columns={"total_minutos": "minutes"})
    )

    result = records(samples.approx_cohort_bounds(spark, location))

    assert len(result) == 4
    for row in result:
        cohort = members[
            (members.anio == row["anio"]) & (members.cohort == row["cohort"])
        ]
        assert row["persons"] == len(cohort)
        for bound in samples.BOUNDS:
            column, percentile = bound.split("_p")
            values = np.sort(cohort[column])
            quantile = int(percentile) / 100
            lower_index = math.floor((quantile - 0.001) * len(cohort)) - 1
            upper_index = math.ceil((quantile + 0.001) * len(cohort))
            assert (
                values[max(lower_index, 0)]
                <= row[bound]
                <= values[min(upper_index, len(cohort) - 1)]
            )


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_households_per_item(spark, request, tables):
    location = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT anio, clave, count(*) AS n, count(DISTINCT (folioviv, foliohog)) AS exact FROM gastos_hogar GROUP BY ALL
    """
    expected = {
        (row["anio"], row["clave"]): row
        for row in records(run_sql(location, exact_counts_sql))
    }

    result = living_standards.approx_households_per_item(spark, location).collect()

    assert len(result) == len(expected)
    for anio, clave, row_count, household_count in result:
        assert 1 <= household_count <= row_count == expected[anio, clave]["n"]
        assert household_count == pytest.approx(
            expected[anio, clave]["exact"], rel=0.03
        )
