"""Income and spending per person, and the wages that young people earn instead of studying.

Amounts are aggregated into a ledger: one row per person, with additive measures. Batch runs,
late-arriving deliveries and streams therefore share the same aggregation, and incomes never have
to be joined to expenses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from rollcall.functions import person
from rollcall.functions.money import WAGE_ITEM, deflate
from rollcall.operators.joins import join_to_parent
from rollcall.operators.persons import harmonize_persons
from rollcall.tables import HOUSEHOLD_KEY, PERSON_KEY

AMOUNTS = ["ingreso_monetario", "ingreso_salarial", "gasto_no_monetario"]
RECORD_COUNTS = ["income_records", "expense_records"]

# Maps each cohort to its peer wage column and the schooling level at which those peers left school.
PEER_GROUPS = {
    "15-17": ("salario_secundaria_15_17", person.LOWER_SECONDARY),
    "18-24": ("salario_prepa_18_24", person.UPPER_SECONDARY),
}


def income_entries(incomes: DataFrame) -> DataFrame:
    """Convert income records to ledger rows in constant prices. Non-wage income gets a wage of 0, not null."""
    amount = deflate(col("ing_tri"))
    return incomes.select(
        *PERSON_KEY,
        amount.alias("ingreso_monetario"),
        when(col("clave") == WAGE_ITEM, amount)
        .otherwise(0.0)
        .alias("ingreso_salarial"),
        lit(1).alias("income_records"),
    )


def expense_entries(expenses: DataFrame) -> DataFrame:
    """Convert personal expense records to ledger rows in constant prices."""
    in_kind = deflate(col("gas_nm_tri"))
    return expenses.select(
        *PERSON_KEY,
        in_kind.alias("gasto_no_monetario"),
        lit(1).alias("expense_records"),
    )


def sum_by_person(entries: DataFrame) -> DataFrame:
    """Sum ledger rows per person. The result is itself a ledger, so it can be updated incrementally."""
    measure_cols = [name for name in entries.columns if name in AMOUNTS + RECORD_COUNTS]
    return entries.groupBy(PERSON_KEY).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def build_person_ledger(incomes: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return totals per person with income or expense records. A count is null if there are none of that type."""
    return sum_by_person(
        income_entries(incomes).unionByName(
            expense_entries(expenses), allowMissingColumns=True
        )
    )


def filter_earners(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to persons with an income record. Everyone else's in-kind spending is excluded."""
    return (
        ledger.filter(col("income_records") > 0)
        .withColumn("gasto_no_monetario", zeroifnull("gasto_no_monetario"))
        .drop(*RECORD_COUNTS)
    )


def person_money(incomes: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each earner's income, wages and in-kind spending in constant prices."""
    return filter_earners(build_person_ledger(incomes, expenses))


def enrich_earners(
    incomes: DataFrame, persons: DataFrame, located_households: DataFrame
) -> DataFrame:
    """Inner join each earner's income totals to their person and located household records."""
    return join_to_parent(
        persons.join(sum_by_person(income_entries(incomes)), PERSON_KEY),
        located_households,
        HOUSEHOLD_KEY,
    )


def _peer_wage_conditions() -> dict[str, Column]:
    """Map each peer wage column to a predicate that selects its peers from `harmonize_persons` output."""
    left_school = col("asistencia_escolar") == person.ATTENDANCE_LABELS[person.NO]
    return {
        wage_col: left_school
        & person.is_young(person.COHORTS[cohort])
        & (col("escolaridad_num") == schooling)
        for cohort, (wage_col, schooling) in PEER_GROUPS.items()
    }


def peer_wage_aggregates() -> list[Column]:
    """Return sum and count aggregates of each cohort's peer wages, over harmonized persons with income totals."""
    peer_wages = {
        name: when(is_peer, col("ingreso_salarial"))
        for name, is_peer in _peer_wage_conditions().items()
    }
    return [
        agg(wage).alias(f"{name}_{agg.__name__}")
        for name, wage in peer_wages.items()
        for agg in (F.sum, count)
    ]


def mean_peer_wages(partial_aggs: DataFrame) -> DataFrame:
    """Roll up `peer_wage_aggregates` to unweighted mean wages of each cohort's school leavers by state and year."""
    means = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name, _ in PEER_GROUPS.values()
    )
    return partial_aggs.groupBy("entidad", "anio").agg(*means)


def compute_peer_wages(
    incomes: DataFrame, persons: DataFrame, located_households: DataFrame
) -> DataFrame:
    """Compute `mean_peer_wages` from the source records, for every state and year with earners."""
    earners = enrich_earners(incomes, harmonize_persons(persons), located_households)
    return mean_peer_wages(
        earners.groupBy("entidad", "anio").agg(*peer_wage_aggregates())
    )


def forgone_wage() -> Column:
    """Return the peer wage for the row's `cohort`."""
    return coalesce(
        *(
            when(col("cohort") == cohort, col(name))
            for cohort, (name, _) in PEER_GROUPS.items()
        )
    )
