"""Streaming aggregations built on the same operators as the corresponding batch jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, max_by

from rollcall.frames import union_all
from rollcall.functions import person
from rollcall.operators import census, households, money
from rollcall.sources.files import escape_glob
from rollcall.sources.microdata import Microdata
from rollcall.sources.scratch import materialize
from rollcall.sources.store import CatalogEntry, Store
from rollcall.streaming.arrivals import (
    CATCH_UP,
    Pace,
    arrivals,
    init_stream_table,
    exactly_once_sink,
    run,
)
from rollcall.tables import (
    CENSUS,
    HOUSEHOLD_EXPENSES,
    HOUSEHOLD_KEY,
    INCOMES,
    PERSON_KEY,
    PERSONAL_EXPENSES,
    PERSONS,
)

STATE_INDICATORS = "state_indicators"
ATTENDANCE_RATES = "attendance_rates"
INTERNET_HOUSEHOLDS = "internet_households"
PERSON_MONEY = "person_money"

_RATES_SCHEMA = "anio int, region string, edad int, persons bigint, population double, attending double, rate double"

# Aggregating a few dozen geographic states needs few state store partitions, regardless of read parallelism.
_SMALL_STATE = {"spark.sql.shuffle.partitions": "4"}

# Use RocksDB because per-person or per-household state is too large for the executor heap.
_LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# Compact the totals table after this many batches of updates have been appended.
BATCHES_PER_COMPACTION = 16


def stream_state_indicators(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update the nine state indicators as census records arrive.

    The table is small and is fully overwritten after every batch, so replays are idempotent.
    """
    store = Store.at(spark, target)
    indicators_df = census.state_indicators(arrivals(spark, inbox, CENSUS, pace))
    init_stream_table(store, CatalogEntry.like(STATE_INDICATORS, indicators_df))
    writer = indicators_df.writeStream.foreachBatch(
        lambda batch_df, _: store.save({STATE_INDICATORS: batch_df})
    )
    run(writer.outputMode("complete"), store, STATE_INDICATORS, pace, _SMALL_STATE)
    return store.read(STATE_INDICATORS)


def stream_attendance_rates(
    spark: SparkSession,
    inbox: str,
    target: str | None = None,
    pace: Pace = CATCH_UP,
    location: str | None = None,
) -> DataFrame:
    """Update attendance rates by year, region and age as person records arrive for known households.

    Households and dwellings are read from the store at `location`, which defaults to the inbox. Each
    batch is pre-aggregated by household before the join, which a stream-static join would not allow,
    and its sums are added to the stored totals.
    """
    store = Store.at(spark, target)
    microdata = Microdata.at(spark, location or inbox)
    joined_df = households.join_dwellings(microdata.households, microdata.dwellings)
    households_df = materialize(
        joined_df.select(*HOUSEHOLD_KEY, "region", "factor"), "households"
    )
    group_cols = ["anio", "region", "edad"]

    def stage_batch(batch_df: DataFrame) -> list[CatalogEntry]:
        by_age = batch_df.groupBy(*HOUSEHOLD_KEY, "edad")
        counts_df = by_age.agg(
            count("*").alias("persons"),
            count_if(person.attends_school()).alias("students"),
        )
        weighted_df = households.weighted_members(counts_df, households_df).selectExpr(
            *group_cols,
            "persons",
            "persons * factor AS population",
            "students * factor AS attending",
        )
        sums = [
            F.sum(name).alias(name) for name in ("persons", "population", "attending")
        ]
        totals_df = (
            union_all([weighted_df, store.read(ATTENDANCE_RATES)])
            .groupBy(group_cols)
            .agg(*sums)
        )
        return [
            store.stage(
                ATTENDANCE_RATES,
                totals_df.withColumn("rate", expr("attending / population")),
            )
        ]

    init_stream_table(store, CatalogEntry(ATTENDANCE_RATES, _RATES_SCHEMA))
    # Select columns up front, since nothing inside `foreachBatch` is pushed down to the scan.
    persons = (
        arrivals(spark, inbox, PERSONS, pace)
        .select(*HOUSEHOLD_KEY, "edad", "asis_esc")
        .dropna(subset="edad")
    )
    run(
        persons.writeStream.foreachBatch(
            exactly_once_sink(store, ATTENDANCE_RATES, stage_batch)
        ),
        store,
        ATTENDANCE_RATES,
        pace,
    )
    return store.read(ATTENDANCE_RATES).drop("attending")


def stream_internet_households(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Emit each household once, when its first internet expense arrives."""
    store = Store.at(spark, target)
    path = f"{store.location}/{INTERNET_HOUSEHOLDS}.parquet"
    expenses_df = arrivals(spark, inbox, HOUSEHOLD_EXPENSES, pace)
    household_keys_df = households.internet_expenses(expenses_df).select(
        households.CROSS_YEAR_KEY
    )
    deduped_df = household_keys_df.mapInArrow(
        _deduplicate_within_batches, household_keys_df.schema
    ).dropDuplicates()
    run(
        deduped_df.writeStream.format("parquet").option("path", path),
        store,
        INTERNET_HOUSEHOLDS,
        pace,
        _LARGE_STATE,
    )
    return spark.read.schema(household_keys_df.schema).parquet(escape_glob(path))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit household skew; streaming `dropDuplicates` has no map-side combine."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def stream_person_money(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update each earner's income, wages and in-kind spending from the income and personal expense streams.

    Each batch appends only the totals that changed, so its cost doesn't grow with the table. Compaction
    drops older row versions periodically and once the stream has caught up.
    """
    store = Store.at(spark, target)
    totals = money.person_money(
        arrivals(spark, inbox, INCOMES, pace),
        arrivals(spark, inbox, PERSONAL_EXPENSES, pace),
    )

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def compact(entry: CatalogEntry) -> CatalogEntry:
        return store.stage(PERSON_MONEY, _get_latest_totals(store, entry)).after(
            entry.applied[-1]
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Write the batch even on a replay, since Spark commits its state only for rows that are consumed.
        staged = store.stage(PERSON_MONEY, add_batch_id(updates_df, batch_id))
        entry = store.entry(PERSON_MONEY)
        if str(batch_id) not in entry.applied:
            entry = entry.plus(staged).after(str(batch_id))
            store.publish(
                compact(entry) if len(entry.applied) > BATCHES_PER_COMPACTION else entry
            )

    init_stream_table(store, CatalogEntry.like(PERSON_MONEY, add_batch_id(totals, 0)))
    run(
        totals.writeStream.outputMode("update").foreachBatch(write_batch),
        store,
        PERSON_MONEY,
        pace,
        _LARGE_STATE,
    )
    if len(store.entry(PERSON_MONEY).applied) > 1:
        store.publish(compact(store.entry(PERSON_MONEY)))
    return current_person_money(store)


def current_person_money(store: Store) -> DataFrame:
    """Return the latest totals published by `stream_person_money`. Safe to call while the stream is running."""
    return _get_latest_totals(store, store.entry(PERSON_MONEY)).drop("batch_id")


def _get_latest_totals(store: Store, entry: CatalogEntry) -> DataFrame:
    if len(entry.applied) <= 1:
        return store.scan(entry)
    latest_cols = [
        max_by(name, "batch_id").alias(name) for name in [*money.AMOUNTS, "batch_id"]
    ]
    return store.scan(entry).groupBy(PERSON_KEY).agg(*latest_cols)
