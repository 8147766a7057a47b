"""Household income, spending and internet access. Amounts are in 2018 prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    substring,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from rollcall.frames import union_all
from rollcall.functions import person
from rollcall.functions.money import deflate
from rollcall.functions.weighted import has_positive_weight, weighted_share
from rollcall.operators import households
from rollcall.operators.joins import join_to_parent
from rollcall.operators.ranking import gini, with_running_totals, weighted_quantile
from rollcall.operators.sketches import approx_distinct
from rollcall.sources.microdata import Microdata
from rollcall.tables import HOUSEHOLD_KEY, PERSON_KEY


def income_sources(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate national income by source, including recipient counts and the amount received by young people."""
    data = Microdata.at(spark, location)
    person_incomes = data.incomes.groupBy(*PERSON_KEY, "clave").agg(
        zeroifnull(F.sum("ing_tri")).alias("amount")
    )
    weighted_income = deflate(col("amount")) * col("factor")
    total_income = col("total_income")
    return (
        households.weighted_members(
            join_to_parent(person_incomes, data.persons, PERSON_KEY), data.households
        )
        .groupBy("anio", "clave")
        .agg(
            count("*").alias("recipients"),
            F.sum("factor").alias("weighted_recipients"),
            F.sum(weighted_income).alias("total_income"),
            F.sum(when(person.is_young(), weighted_income).otherwise(0.0)).alias(
                "youth_income"
            ),
        )
        .withColumn("mean_income", total_income / col("weighted_recipients"))
        .withColumn(
            "share",
            try_divide(
                total_income, F.sum(total_income).over(Window.partitionBy("anio"))
            ),
        )
    )


def income_inequality(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean, median and Gini coefficient of reported per capita income, by state and nationally."""
    data = Microdata.at(spark, location)
    group_cols = ["anio", "entidad"]
    histogram = (
        households.join_dwellings(data.households, data.dwellings)
        .filter(has_positive_weight() & expr("tot_integ > 0 AND ing_cor >= 0"))
        .withColumn("entidad", explode(array("entidad", lit("Total"))))
        .dropna(subset="entidad")
        .groupBy(
            *group_cols, deflate(col("ing_cor") / col("tot_integ")).alias("income")
        )
        .agg(count("*").alias("households"), expr("sum(factor * tot_integ) AS people"))
    )
    return (
        with_running_totals(histogram, group_cols, "income", ["people"])
        .groupBy(group_cols)
        .agg(
            F.sum("households").alias("households"),
            F.sum("people").alias("population"),
            expr("sum(people * income) / sum(people) AS mean_income"),
            weighted_quantile("income", "people", 0.5).alias("median_income"),
            gini("income", "people").alias("gini"),
        )
    )


def spending_shares(spark: SparkSession, location: str) -> DataFrame:
    """Compute each item category's share of paid and in-kind spending within each socioeconomic stratum.

    An item's category is the first letter of its code.
    """
    data = Microdata.at(spark, location)
    stratum_cols = ["anio", "est_socio"]
    weighted_households = data.households.filter(has_positive_weight())
    first_char = substring(trim("clave"), 1, 1)
    is_letter = first_char.between("A", "Z") | first_char.between("a", "z")
    category = when(is_letter, upper(first_char)).otherwise("?")
    household_spending = data.household_expenses.groupBy(
        *HOUSEHOLD_KEY, category.alias("category")
    ).agg(
        zeroifnull(F.sum("gasto_tri")).alias("paid"),
        zeroifnull(F.sum("gas_nm_tri")).alias("in_kind"),
    )
    category_totals = (
        join_to_parent(household_spending, weighted_households, HOUSEHOLD_KEY)
        .groupBy(*stratum_cols, "category")
        .agg(
            count("*").alias("households"),
            *(
                F.sum(deflate(col(name)) * col("factor")).alias(name)
                for name in ("paid", "in_kind")
            ),
        )
    )
    stratum_weights = weighted_households.groupBy(stratum_cols).agg(
        F.sum("factor").alias("weight")
    )
    spending = col("paid") + col("in_kind")
    stratum_window = Window.partitionBy(stratum_cols)
    return (
        union_all([category_totals, stratum_weights])
        .withColumn("per_household", spending / F.sum("weight").over(stratum_window))
        .withColumn("share", try_divide(spending, F.sum(spending).over(stratum_window)))
        .dropna(subset="category")
        .drop("weight")
    )


def internet_access_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Estimate internet access by state and settlement type, and how much the any-year flag overstates it."""
    data = Microdata.at(spark, location)
    internet_expenses = households.internet_expenses(data.household_expenses)
    internet_years = internet_expenses.groupBy(households.CROSS_YEAR_KEY).agg(
        collect_set("anio").alias("years")
    )
    return (
        households.join_dwellings(data.households, data.dwellings)
        .filter(has_positive_weight())
        .join(internet_years, households.CROSS_YEAR_KEY, "left")
        .groupBy("anio", "entidad", "ambito")
        .agg(
            count("*").alias("households"),
            F.sum("factor").alias("weight_sum"),
            weighted_share(array_contains("years", col("anio"))).alias(
                "same_year_rate"
            ),
            weighted_share(isnotnull("years")).alias("any_year_rate"),
        )
    )


def approx_households_per_item(spark: SparkSession, location: str) -> DataFrame:
    """Approximate the distinct household count per expense item, to check which items have a large enough sample."""
    by_item = Microdata.at(spark, location).household_expenses.groupBy("anio", "clave")
    return by_item.agg(
        count("*").alias("records"),
        approx_distinct("folioviv", "foliohog").alias("households"),
    )
