"""Constant prices and income measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, when, zeroifnull

# Consumer price index by survey wave (2018 = 100). Amounts from unlisted years are not adjusted.
PRICE_INDEX = {2024: 133.543876114864}

# Item codes for wage income and for household spending on internet service.
WAGE_ITEM = "P001"
INTERNET_ITEMS = ("R008", "R010", "R011")

# Added to income in thousands so that the logarithm is defined for zero income.
LOG_INCOME_OFFSET = 0.01


def deflate(amount: Column) -> Column:
    """Convert an amount to 2018 prices based on the row's `anio`."""
    factors = (
        when(col("anio") == wave, 100 / index) for wave, index in PRICE_INDEX.items()
    )
    return amount * coalesce(*factors, lit(1.0))


def gross_income() -> Column:
    """Return a person's monetary income plus in-kind spending, treating nulls as zero."""
    return zeroifnull("ingreso_monetario") + zeroifnull("gasto_no_monetario")


def log_income(income_thousands: Column) -> Column:
    """Return the log of income in thousands, or null for negative incomes where it is undefined."""
    return log(income_thousands + LOG_INCOME_OFFSET)


def rounded_per_capita_income() -> Column:
    """Round per capita income to six decimals so that floating-point summation order doesn't affect ties."""
    return F.round("ingreso_pc_sin_jovenes", 6)
