"""The physical plans have the shape that large tables need."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollcall.operators import analytic
from rollcall.operators.joins import (
    join_to_parent,
    broadcast_if_small,
    split_by_bloom_filter,
)
from rollcall.operators.validation import filter_relevant_stored_rows
from rollcall.plans import attendance, census
from rollcall.session import WIDE_ROW_SETTINGS, tuned_for_wide_rows
from rollcall.sources.microdata import Microdata
from rollcall.tables import DWELLINGS
from tests.support import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(rows: DataFrame) -> str:
        rows.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def find_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*)\)", plan)


@pytest.mark.parametrize("job, scans", [(census.state_indicators, 1)])
def test_one_scan_per_table_and_one_shuffle(spark, tiny, plan_of, job, scans):
    plan = plan_of(job(spark, tiny))

    assert plan.count("FileScan") == scans
    assert (
        len(find_shuffle_keys(plan)) == 1
        and "partial_sum" in plan
        and "Join" not in plan
    )


def test_filters_and_columns_reach_the_scan(spark, tiny, plan_of):
    (scan,) = re.findall(
        r"FileScan.*poblacion.*",
        plan_of(attendance.attendance_change_by_state(spark, tiny)),
    )

    assert "GreaterThanOrEqual(edad,15)" in scan
    assert (
        "ReadSchema: struct<folioviv:string,foliohog:string,anio:int,edad:int,asis_esc:int>"
        in scan
    )


@pytest.fixture
def steps(monkeypatch, plan_of) -> dict[str, list[str]]:
    """The plans of what the analytic and attendance jobs compute on the way, by the function that ran them."""
    plans = {"materialize": [], "broadcast_if_small": []}

    def recording(step: Callable) -> Callable:
        def record(rows: DataFrame, *more) -> DataFrame:
            plans[step.__name__].append(plan_of(rows))
            return step(rows, *more)

        return record

    for module, name in product([analytic, attendance], plans):
        monkeypatch.setattr(module, name, recording(getattr(module, name)))
    return plans


def test_analytic_table_stays_in_the_jvm_and_never_shuffles_persons_by_state(
    spark, tiny, plan_of, steps
):
    plan = plan_of(analytic.build_analytic_table(Microdata.at(spark, tiny))) + "".join(
        steps["materialize"]
    )

    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)
    assert not any("entidad" in keys for keys in find_shuffle_keys(plan))
    assert plan.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, location: analytic.build_analytic_table(
            Microdata.at(spark, location)
        ),
        attendance.youth_opportunity_cost,
    ],
    ids=["analytic table", "opportunity cost"],
)
def test_peer_wages_take_no_second_scan(spark, tiny, plan_of, steps, job):
    plan = "".join(
        [plan_of(job(spark, tiny)), *steps["materialize"], *steps["broadcast_if_small"]]
    )

    assert [
        plan.count(f"/{name}.parquet") for name in ("ingresos", "hogares", "viviendas")
    ] == [1, 1, 1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_hot_key_is_split_even_when_joined_to_an_aggregate_and_grouped_again(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    members = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id div 4) AS home", "md5(string(id)) AS name"
    )
    homes = (
        members.filter("home % 5 != 1").groupBy("home").agg(count("*").alias("size"))
    )

    def regrouped(joined: DataFrame) -> DataFrame:
        return joined.groupBy("home").agg(*map(F.max, joined.columns))

    result = regrouped(join_to_parent(members, homes, ["home"], how))

    assert sorted(result.collect()) == sorted(
        regrouped(members.join(homes, "home", how)).collect()
    )
    assert "skew=true" in plan_of(result)


@pytest.mark.parametrize(
    "row_limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_a_lookup_is_broadcast_only_within_its_limit(spark, plan_of, row_limit, join):
    rows = spark.range(100).selectExpr("id % 10 AS state")

    joined = join_to_parent(
        rows, broadcast_if_small(rows.groupBy("state").count(), row_limit), ["state"]
    )

    assert join in plan_of(joined)
    assert joined.filter("count = 10").count() == 100


@pytest.mark.parametrize("words", [1, 16, 2**20])
def test_a_sieve_loses_no_row_and_no_match_however_crowded(spark, words):
    rows = spark.range(2000).selectExpr("nullif(id div 2, 1) AS home", "id")
    keys = spark.range(0, 1000, 10).selectExpr("int(id) AS home")

    candidates, rest = (
        part.collect() for part in split_by_bloom_filter(rows, keys, words)
    )

    assert sorted(row.id for row in candidates + rest) == list(range(2000))
    assert not {row.home for row in rest} & set(range(0, 1000, 10))


def test_stored_rows_that_a_delivery_never_mentions_are_not_shuffled(spark):
    stored = spark.range(5000).selectExpr("string(id) AS folioviv", "2024 AS anio")
    delivered = spark.range(4990, 5010).selectExpr(
        "string(id) AS folioviv", "2024 AS anio"
    )

    concerned = filter_relevant_stored_rows(stored, DWELLINGS, {DWELLINGS: delivered})

    assert concerned.count() == 10
    assert 0 < count_shuffled_rows(concerned) < 100


def test_tuning_for_wide_rows_keeps_the_users_settings_and_ends_with_its_last_use(
    spark,
):
    own, left_open = WIDE_ROW_SETTINGS
    spark = spark.newSession()
    spark.conf.set(own, "7")

    with tuned_for_wide_rows(spark):
        with tuned_for_wide_rows(spark):
            assert spark.conf.get(own) == "7"
        assert spark.conf.get(left_open) == WIDE_ROW_SETTINGS[left_open]

    assert spark.conf.get(own) == "7" and spark.conf.get(left_open, None) is None
