"""Tests comparing distributed order statistics with NumPy, using groups that span several range partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from rollcall.frames import create_local_dataframe
from rollcall.operators import ranking

pytestmark = pytest.mark.usefixtures("as_if_large")

_rng = np.random.default_rng(3)
VALUES = {
    "most rows": np.round(_rng.lognormal(3, 1, 3000), 1),
    "heaped": _rng.choice([0.0, 0.0, 0.0, 5.0, 7.5], 430),
    "fewer than tiles": np.arange(1.0, 31),
    "single": np.array([4.0]),
    None: _rng.normal(5, 9, 301),
}
WEIGHTS = {
    name: _rng.integers(1, 50, len(values)).astype(float)
    for name, values in VALUES.items()
}


@pytest.fixture
def rows(spark):
    data = [
        (name, value, weight)
        for name in VALUES
        for value, weight in zip(VALUES[name], WEIGHTS[name])
    ]
    return create_local_dataframe(spark, data, "name string, x double, w double")


def test_interpolated_percentiles_match_numpy(rows):
    percentiles = [0, 1, 37, 50, 99, 100]
    with_nulls_df = rows.union(rows.withColumn("x", lit(None)))

    result_df = (
        ranking.ranked_counts(with_nulls_df, ["name"], "x")
        .groupBy("name")
        .agg(
            array(
                *(
                    ranking.interpolated_percentile("x", percentile)
                    for percentile in percentiles
                )
            )
        )
    )

    assert dict(result_df.collect()) == {
        name: pytest.approx(np.percentile(values, percentiles))
        for name, values in VALUES.items()
    }


def test_ntiles_match_numpy_split_of_sorted_values(rows):
    ntiles_df = ranking.assign_ntiles(ranking.ranked_counts(rows, ["name"], "x"), 100)

    result = (
        ntiles_df.groupBy("name", "tile")
        .agg(F.sum("in_tile"), F.sum(col("x") * col("in_tile")))
        .collect()
    )

    assert {(name, tile): (count, total) for name, tile, count, total in result} == {
        (name, tile): (len(tile_values), pytest.approx(tile_values.sum()))
        for name, values in VALUES.items()
        for tile, tile_values in enumerate(
            np.array_split(np.sort(values), 100), start=1
        )
        if len(tile_values)
    }


def test_weighted_median_and_gini_match_brute_force(rows):
    histogram_df = rows.groupBy("name", "x").agg(F.sum("w").alias("w"))

    result_df = (
        ranking.with_running_totals(histogram_df, ["name"], "x", ["w"])
        .groupBy("name")
        .agg(ranking.weighted_quantile("x", "w", 0.5), ranking.gini("x", "w"))
    )

    assert result_df.count() == len(VALUES)
    for name, median, gini in result_df.collect():
        x, w = VALUES[name], WEIGHTS[name]
        assert median == np.quantile(x, 0.5, weights=w, method="inverted_cdf")
        assert gini == pytest.approx(
            w @ np.abs(x[:, None] - x) @ w / (2 * w.sum() * (w @ x))
        )


def test_row_positions_order_strings_by_code_point(spark):
    names = ["b", "B", "10", "9", "ñ", "", "a", "\U0001f600", "\uffee"]

    numbered_df = ranking.with_row_positions(
        create_local_dataframe(
            spark, [(1, name) for name in names], "g int, name string"
        ),
        ["g"],
        "name",
    )

    assert sorted(numbered_df.select("position", "name", "group_size").collect()) == [
        (position, name, len(names)) for position, name in enumerate(sorted(names))
    ]
