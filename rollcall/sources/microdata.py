"""Input tables for the analyses, exposed under English names."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollcall import tables
from rollcall.sources.store import Store

log = logging.getLogger(__name__)


def _lazy_table(table: tables.Table) -> cached_property[DataFrame]:
    return cached_property(lambda microdata: microdata.read(table))


class Microdata:
    """Survey and census tables, loaded lazily so that a job requires only the tables it reads.

    `read` can load them from any source, for example `lambda table: spark.table(table.name)`.
    """

    dwellings = _lazy_table(tables.DWELLINGS)
    households = _lazy_table(tables.HOUSEHOLDS)
    persons = _lazy_table(tables.PERSONS)
    incomes = _lazy_table(tables.INCOMES)
    personal_expenses = _lazy_table(tables.PERSONAL_EXPENSES)
    household_expenses = _lazy_table(tables.HOUSEHOLD_EXPENSES)
    census = _lazy_table(tables.CENSUS)

    def __init__(self, read: Callable[[tables.Table], DataFrame]):
        self.read = read

    @cached_property
    def school_supply(self) -> DataFrame | None:
        """Optional state-level covariates supplied by the analyst, or None if the table is missing."""
        try:
            return self.read(tables.SCHOOL_SUPPLY)
        except FileNotFoundError:
            log.warning(
                "There is no table %s; its covariates are left out",
                tables.SCHOOL_SUPPLY.name,
            )
            return None

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Microdata:
        """Create an instance backed by the store at `location`."""
        return cls(Store(spark, location).read)
