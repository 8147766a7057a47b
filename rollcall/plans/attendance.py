"""Survey-weighted attendance rates. Only an explicit "yes" response counts as attending."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rollcall.frames import create_local_dataframe, union_all
from rollcall.functions import person
from rollcall.functions.codes import indicator, label
from rollcall.functions.money import rounded_per_capita_income
from rollcall.functions.weighted import (
    has_positive_weight,
    sample_and_population_counts,
    strict_weighted_mean,
    weighted_mean,
    weighted_share,
)
from rollcall.operators import analytic, households, money
from rollcall.operators.joins import join_to_parent, broadcast_if_small
from rollcall.operators.persons import filter_youth_cohorts
from rollcall.operators.ranking import with_running_totals, weighted_tile
from rollcall.plans.transform import current_analytic_table
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.sources.store import Store
from rollcall.tables import HOUSEHOLD_KEY, WAVES

REPORT = "attendance_report"
AGE_SERIES = "attendance_by_age"
REGION_SERIES = "attendance_by_region"

# Round rates to this many decimals before ranking, so floating-point summation order can't break ties.
RANK_DECIMALS = 9

# Exclusive upper bound of each burden category (forgone wage as a share of the household's other income).
BURDEN_LIMITS = {"low": 0.1, "medium": 0.25, "high": 0.5}
MIN_RESOURCES = 0.005


def write_attendance_report(
    analytic_df: DataFrame, store: Store, year: int
) -> DataFrame:
    """Publish a year's report from the analytic table, with the two series for its charts."""
    report_entry = store.stage(
        REPORT, _breakdowns(analytic_df.filter(col("anio") == year))
    )
    rates = store.scan(report_entry)
    rate_cols = ["tasa_asistencia", "tasa_sin_nulos"]
    by_age = rates.filter("breakdown = 'edad'").selectExpr(
        "int(category) AS edad", *rate_cols
    )
    by_region = rates.filter("breakdown = 'region'").selectExpr(
        "region_rank", "category AS region", *rate_cols
    )
    series_entries = store.stage_all(
        {
            AGE_SERIES: by_age.orderBy("edad"),
            REGION_SERIES: by_region.orderBy("region_rank"),
        }
    )
    store.publish(report_entry, *series_entries.values())
    return store.read(REPORT)


def _rates(attends: Column) -> list[Column]:
    """Return two attendance rate aggregates: one that is null if any weight is null, and one that ignores null weights."""
    return [
        strict_weighted_mean(attends).alias("tasa_asistencia"),
        zeroifnull(weighted_mean(attends)).alias("tasa_sin_nulos"),
    ]


def _region_order(name: str) -> list[Column]:
    return [F.round("tasa_asistencia", RANK_DECIMALS).asc_nulls_last(), col(name)]


def _breakdowns(persons: DataFrame) -> DataFrame:
    attends = indicator(
        col("asistencia_escolar") == person.ATTENDANCE_LABELS[person.YES]
    ).alias("attends")
    pre_aggregated = persons.groupBy(
        "edad", "sexo", "region", attends, isnull("factor")
    ).agg(count("*").alias("persons"), F.sum("factor").alias("factor"))
    # A zero-count placeholder ensures the report has a total row even for a year with no persons.
    placeholder = create_local_dataframe(
        persons.sparkSession,
        [(0, 0, 0.0)],
        "attends int, persons bigint, factor double",
    )
    categories = {
        "total": lit("total"),
        "edad": col("edad").cast("string"),
        "sexo": person.sex_label(other=None),
        "region": col("region"),
    }
    rank = row_number().over(
        Window.partitionBy("breakdown").orderBy(*_region_order("category"))
    )
    return (
        union_all([pre_aggregated, placeholder])
        .withColumns(categories)
        .unpivot(
            ["attends", "persons", "factor"], list(categories), "breakdown", "category"
        )
        .dropna(subset="category")
        .groupBy("breakdown", "category")
        .agg(F.sum("persons").alias("persons"), *_rates(col("attends")))
        .withColumn("region_rank", when(col("breakdown") == "region", rank))
    )


def attendance_report(
    spark: SparkSession, location: str, target: str | None = None, year: int = WAVES[0]
) -> DataFrame:
    """Report a year's attendance overall and by age, sex and region, from an analytic table that is up to date."""
    store = Store.at(spark, target)
    return write_attendance_report(
        current_analytic_table(Store(spark, location), store), store, year
    )


def _attendance_by(
    spark: SparkSession, location: str, year: int, name: str, category: Column
) -> DataFrame:
    data = Microdata.at(spark, location)
    members = join_to_parent(
        data.persons,
        households.join_dwellings(data.households, data.dwellings),
        HOUSEHOLD_KEY,
    )
    return (
        members.filter((col("anio") == year) & category.isNotNull())
        .groupBy(category.alias(name))
        .agg(count("*").alias("persons"), *_rates(indicator(person.attends_school())))
    )


def attendance_by_age(
    spark: SparkSession, location: str, year: int = WAVES[0]
) -> DataFrame:
    """Compute a year's attendance rates by age directly from the base tables, sorted by age."""
    return _attendance_by(spark, location, year, "edad", col("edad")).orderBy("edad")


def attendance_by_sex(
    spark: SparkSession, location: str, year: int = WAVES[0]
) -> DataFrame:
    """Compute a year's attendance rates by sex directly from the base tables."""
    return _attendance_by(
        spark, location, year, "sexo_lbl", person.sex_label(other=None)
    )


def attendance_by_region(
    spark: SparkSession, location: str, year: int = WAVES[0]
) -> DataFrame:
    """Compute a year's attendance rates by region directly from the base tables, sorted by ascending rate."""
    return _attendance_by(spark, location, year, "region", col("region")).orderBy(
        *_region_order("region")
    )


def attendance_change_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Compare each state's youth attendance between survey waves, and rank the states by their gain."""
    data = Microdata.at(spark, location)
    youth = households.weighted_members(
        filter_youth_cohorts(data.persons),
        households.join_dwellings(data.households, data.dwellings),
    )
    wave_filters = {wave: col("anio") == wave for wave in WAVES}
    rate_change = col(f"rate_{WAVES[-1]}") - col(f"rate_{WAVES[0]}")
    gain_window = Window.partitionBy("cohort").orderBy(
        F.round(rate_change, RANK_DECIMALS).desc_nulls_last()
    )
    return (
        youth.filter(col("anio").isin(*WAVES) & isnotnull("entidad"))
        .groupBy("entidad", "cohort")
        .agg(
            *(
                count_if(condition).alias(f"persons_{wave}")
                for wave, condition in wave_filters.items()
            ),
            *(
                weighted_share(person.attends_school(), condition).alias(f"rate_{wave}")
                for wave, condition in wave_filters.items()
            ),
        )
        .withColumns(
            {
                "rate_change": rate_change,
                "gain_rank": when(rate_change.isNotNull(), F.rank().over(gain_window)),
            }
        )
    )


def attendance_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate youth attendance by sex, settlement, indigenous identity, disability and internet, with all subtotals.

    Pre-aggregates to the finest grain so the 32 grouping sets replicate only a small number of rows.
    """
    data = Microdata.at(spark, location)
    households_df = households.household_geography(
        data.households, data.dwellings, data.household_expenses
    )
    dimensions = {
        "sexo_lbl": person.sex_label(),
        "ambito": col("ambito"),
        "indigena": label(indicator(col("etnia") == person.YES), person.FLAG_LABELS),
        "discapacidad": label(col("discapacidad"), person.FLAG_LABELS),
        "internet": label(col("tiene_internet"), person.FLAG_LABELS),
    }
    youth = filter_youth_cohorts(data.persons).withColumn(
        "discapacidad", person.disability_flag()
    )
    pre_aggregated = (
        households.weighted_members(youth, households_df)
        .withColumns(dimensions)
        .groupBy(
            "anio", "cohort", *dimensions, person.attends_school().alias("attends")
        )
        .agg(*sample_and_population_counts())
    )
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    cube = pre_aggregated.groupingSets(
        [["anio", "cohort", *subset] for subset in subsets],
        "anio",
        "cohort",
        *dimensions,
    ).agg(
        F.sum("persons").alias("persons"),
        F.sum("population").alias("population"),
        weighted_share(col("attends"), weight="population").alias("rate"),
    )
    return cube.fillna("Total", subset=list(dimensions))


def attendance_by_income_decile(spark: SparkSession, location: str) -> DataFrame:
    """Compute youth attendance by national weighted decile of per capita household income.

    Cohort totals are aggregated into the income histogram. This avoids joining deciles back on
    income, a skewed join key because many households share values such as zero.
    """
    data = Microdata.at(spark, location)
    cohort_counts, cohort_totals = [], []
    for cohort, ages in person.COHORTS.items():
        persons_col = f"persons {cohort}"
        students_col = f"students {cohort}"
        cohort_counts.append(count_if(person.is_young(ages)).alias(persons_col))
        cohort_counts.append(
            count_if(person.is_young(ages) & person.attends_school()).alias(
                students_col
            )
        )
        cohort_totals.append(
            struct(
                lit(cohort).alias("cohort"),
                F.sum(persons_col).alias("persons"),
                F.sum(col(persons_col) * col("factor")).alias("population"),
                F.sum(col(students_col) * col("factor")).alias("attending"),
            )
        )
    histogram = (
        analytic.households_with_resources(data)
        .filter(has_positive_weight())
        .join(
            filter_youth_cohorts(data.persons)
            .groupBy(HOUSEHOLD_KEY)
            .agg(*cohort_counts),
            HOUSEHOLD_KEY,
            "left",
        )
        .groupBy("anio", rounded_per_capita_income().alias("income"))
        .agg(F.sum("factor").alias("weight"), array(*cohort_totals).alias("cohorts"))
    )
    return (
        with_running_totals(histogram, ["anio"], "income", ["weight"])
        .select(
            "anio",
            "income",
            weighted_tile("weight", 10).alias("decile"),
            inline("cohorts"),
        )
        .filter("persons > 0")
        .groupBy("anio", "cohort", "decile")
        .agg(
            F.sum("persons").alias("persons"),
            F.sum("population").alias("population"),
            weighted_mean(col("income"), weight="population").alias("mean_income"),
            (F.sum("attending") / F.sum("population")).alias("rate"),
        )
    )


def youth_opportunity_cost(spark: SparkSession, location: str) -> DataFrame:
    """Compute youth attendance by opportunity cost burden: the ratio of the peer wage to other household income."""
    data = Microdata.at(spark, location)
    households_df = analytic.households_with_resources(data)
    required_cols = [
        *HOUSEHOLD_KEY,
        "entidad",
        "factor",
        "members",
        "ingreso_pc_sin_jovenes",
        households_df.colRegex("`salario_.*`"),
    ]
    households_df = materialize(households_df.select(required_cols), "households")
    peer_wages = money.mean_peer_wages(households_df)
    youth = households.weighted_members(
        filter_youth_cohorts(data.persons), households_df
    )
    wage = money.forgone_wage()
    resources = col("ingreso_pc_sin_jovenes") * col("members")
    burden = when(wage.isNull(), "no_peer_wage").when(
        resources < MIN_RESOURCES, "no_resources"
    )
    for name, limit in BURDEN_LIMITS.items():
        burden = burden.when(col("wage_share") < limit, name)
    return (
        join_to_parent(
            youth, broadcast_if_small(peer_wages), analytic.STATE_YEAR, "left"
        )
        .withColumn("wage_share", F.round(try_divide(wage, resources), RANK_DECIMALS))
        .groupBy("anio", "cohort", burden.otherwise("very_high").alias("burden"))
        .agg(
            *sample_and_population_counts(),
            weighted_mean(wage).alias("mean_forgone_wage"),
            weighted_mean(resources).alias("mean_resources"),
            weighted_share(person.attends_school()).alias("rate"),
        )
    )
