"""Youth education, employment and time-use reports. Each person is weighted by their household's survey weight."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    rank,
    when,
)

from rollcall.functions import person
from rollcall.functions.codes import indicator, trim_to_null
from rollcall.functions.person import NO, YES
from rollcall.functions.weighted import (
    sample_and_population_counts,
    weighted_mean,
    weighted_share,
)
from rollcall.operators import households
from rollcall.operators.persons import filter_youth_cohorts
from rollcall.sources.microdata import Microdata
from rollcall.tables import ACTIVITIES

NO_REASON_GIVEN = "sin_dato"

# Maps each status to its (attends school, worked last month) response codes.
STUDY_WORK_STATUSES = {
    "study_only": (YES, NO),
    "study_and_work": (YES, YES),
    "work_only": (NO, YES),
    "neither": (NO, NO),
}


def _weighted_youth(spark: SparkSession, location: str) -> DataFrame:
    data = Microdata.at(spark, location)
    youth = filter_youth_cohorts(data.persons).withColumn(
        "sexo_lbl", person.sex_label()
    )
    return households.weighted_members(youth, data.households)


def _share_within(*group_cols: str) -> Column:
    return col("population") / F.sum("population").over(Window.partitionBy(*group_cols))


def schooling_mobility(spark: SparkSession, location: str) -> DataFrame:
    """Cross-tabulate own and parental education levels for young adults who live with their parents."""
    data = Microdata.at(spark, location)
    children = data.persons.filter(
        person.is_young(person.COHORTS["18-24"]) & person.is_child_of_head()
    )
    return (
        households.weighted_members(
            children, households.with_parents_schooling(data.households, data.persons)
        )
        .groupBy(
            "anio",
            person.parental_schooling().alias("escolaridad_padres"),
            person.completed_schooling().alias("escolaridad_num"),
        )
        .agg(
            *sample_and_population_counts(),
            weighted_share(person.attends_school()).alias("still_attending"),
        )
        .withColumn("share", _share_within("anio", "escolaridad_padres"))
        .select(
            "anio",
            "escolaridad_padres",
            "escolaridad_num",
            "persons",
            "population",
            "share",
            "still_attending",
        )
    )


def nonattendance_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Rank the reasons that young people give for not attending school, by cohort and sex."""
    group_cols = ["anio", "cohort", "sexo_lbl"]
    reason = coalesce(trim_to_null(col("no_asisb")), lit(NO_REASON_GIVEN))
    rank_window = Window.partitionBy(group_cols).orderBy(
        F.round("population", 6).desc()
    )
    return (
        _weighted_youth(spark, location)
        .filter(col("asis_esc") == NO)
        .groupBy(*group_cols, reason.alias("reason"))
        .agg(*sample_and_population_counts())
        .withColumns(
            {
                "share": _share_within(*group_cols),
                "reason_rank": rank().over(rank_window),
            }
        )
    )


def scholarship_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Compute scholarship coverage and the top grantor for young students, by socioeconomic stratum and school type."""
    group_cols = ["anio", "cohort", "est_socio", "tipoesc"]
    has_scholarship = col("tiene_b") == YES
    grantor_counts = (
        _weighted_youth(spark, location)
        .filter(person.attends_school())
        .groupBy(
            *group_cols,
            has_scholarship.alias("holds"),
            when(has_scholarship, trim_to_null(col("otorg_b"))).alias("grantor"),
        )
        .agg(*sample_and_population_counts())
    )
    top_grantor_expr = "min_by((grantor, population), (-round(population, 6), grantor)) FILTER (WHERE grantor IS NOT NULL)"
    totals = grantor_counts.groupBy(group_cols).agg(
        expr("sum(persons) AS students"),
        expr("sum(if(holds, persons, 0)) AS holders"),
        expr("sum(population) AS population"),
        expr("sum(if(holds, population, 0)) AS held"),
        expr(f"{top_grantor_expr} AS main"),
    )
    return totals.selectExpr(
        *group_cols,
        *("students", "holders", "population", "held / population AS coverage"),
        *(
            "main.grantor AS main_grantor",
            "try_divide(main.population, held) AS grantor_share",
        ),
    )


def youth_time_use(spark: SparkSession, location: str) -> DataFrame:
    """Compare weekly hours on each recorded activity between young people in and out of school."""
    group_cols = ["anio", "cohort", "sexo_lbl", "attends"]
    minutes = [person.weekly_minutes([activity]) for activity in ACTIVITIES]
    minutes_by_activity = map_from_arrays(lit(list(ACTIVITIES)), array(*minutes))
    hours = col("minutes") / 60
    is_participant = col("minutes") > 0
    return (
        _weighted_youth(spark, location)
        .withColumn("attends", indicator(person.attends_school()))
        .select(
            *group_cols,
            "factor",
            explode(minutes_by_activity).alias("activity", "minutes"),
        )
        .groupBy(*group_cols, "activity")
        .agg(
            count("*").alias("persons"),
            weighted_mean(hours).alias("mean_hours"),
            weighted_share(is_participant).alias("participation"),
            weighted_mean(hours, is_participant).alias("participant_hours"),
        )
    )


def youth_study_work_status(spark: SparkSession, location: str) -> DataFrame:
    """Compute the shares of young people who study, work, do both or do neither, by year, age and sex."""
    status_conditions = {
        name: expr(f"asis_esc <=> {attendance_code} AND trabajo_mp <=> {work_code}")
        for name, (attendance_code, work_code) in STUDY_WORK_STATUSES.items()
    }
    status_conditions["undetermined"] = ~reduce(
        operator.or_, status_conditions.values()
    )
    return (
        _weighted_youth(spark, location)
        .groupBy("anio", "edad", "sexo_lbl")
        .agg(
            *sample_and_population_counts(),
            *(
                weighted_share(condition).alias(name)
                for name, condition in status_conditions.items()
            ),
        )
    )
