"""Incrementally load a delivery whose lines may arrive out of order.

Each micro-batch only appends its raw lines, at a constant cost. Pending lines are periodically merged
into the tables (see `IncrementalLoad.settle`), after which the store matches a batch load of the same
lines. Orphan rows are retried at the next merge. A late-arriving line replaces a row with the same
key and a higher `line_id`, which is why loaded rows retain that column.

A merge has to scan all loaded keys. While lines keep arriving, merges run at exponentially growing
intervals to keep the total cost linear. Otherwise, a merge runs as soon as the stream has caught up.
"""

from __future__ import annotations

import logging
import threading
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.frames import create_local_dataframe, union_all
from rollcall.operators import validation
from rollcall.operators.conform import conform_all
from rollcall.operators.validation import ValidatedDelivery
from rollcall.plans.bookkeeping import mark_years_replaced
from rollcall.session import run_concurrently, together
from rollcall.sources.delivery import Delivery, data_lines, read_landed
from rollcall.sources.rewrite import stage_row_replacement, stage_year_overwrite
from rollcall.sources.scratch import materialize, scratch_scope
from rollcall.sources.store import CatalogEntry, Store
from rollcall.streaming.arrivals import (
    CATCH_UP,
    Pace,
    arrivals,
    can_resume,
    exactly_once_sink,
    run,
)
from rollcall.tables import CENSUS, PERSON_KEY, PERSONS, RAW_LINES, Table

log = logging.getLogger(__name__)

SURVEY_LOAD = "survey_load"
CENSUS_LOAD = "census_load"

# On a busy stream, merge whenever the batch count has grown by this factor since the last merge.
SETTLING_GROWTH_FACTOR = 3


class IncrementalLoad:
    """A named, resumable streaming load into a store.

    In addition to the delivery's tables, it maintains `<name>_lines` (all ingested lines),
    `<name>_unsettled` (lines not yet merged) and `<name>_quarantine` (all lines rejected so far).
    `<name>_waiting` holds the quarantined orphan rows, which may still be loaded later.
    """

    def __init__(self, store: Store, delivery: Delivery, name: str):
        self.store = store
        self.delivery = delivery
        self.name = name
        self.lines = f"{name}_lines"
        self.unsettled = f"{name}_unsettled"
        self.waiting = f"{name}_waiting"
        self.quarantine = f"{name}_quarantine"
        self._changing = threading.RLock()

    def run(self, pace: Pace) -> None:
        """Ingest lines as they arrive. A new load first clears the tables and years covered by its files."""
        attempt_id = self._attempt_under_way() or self._begin()
        write_batch = exactly_once_sink(self.store, self.lines, self._stage_lines)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._changing:
                write_batch(batch_df, batch_id)
                num_batches, num_pending = (
                    len(self.store.entry(name).folders)
                    for name in (self.lines, self.unsettled)
                )
                if num_batches >= SETTLING_GROWTH_FACTOR * (num_batches - num_pending):
                    self.settle()

        lines_df = data_lines(
            arrivals(self.store.spark, self.delivery.location, RAW_LINES, pace),
            self.delivery.files,
        )
        run(
            lines_df.writeStream.foreachBatch(process_batch),
            self.store,
            attempt_id,
            pace,
            when_idle=self.settle,
        )
        self.settle()

    def settle(self) -> None:
        """Merge all pending lines into the target tables and the quarantine."""
        with self._changing:
            if self.store.entry(self.unsettled).folders:
                with scratch_scope(self.store.spark):
                    self.store.publish(*self._stage_settlement())

    def _notes(self, table: Table, attempt_id: str) -> list[str]:
        return [
            f"{file.anio} from {file.path} by {attempt_id}"
            for file in self.delivery.files_of(table)
        ]

    def _attempt_under_way(self) -> str | None:
        """Return the checkpoint to resume from, unless the input files changed or their rows have been replaced."""
        if not self.store.has(self.unsettled):
            return None
        (attempt_id,) = self.store.entry(self.unsettled).applied
        unchanged = (
            set(self._notes(table, attempt_id)) <= set(self.store.entry(table).applied)
            for table in self.delivery.tables
        )
        if all(unchanged) and can_resume(self.store, attempt_id):
            return attempt_id
        log.warning(
            "Starting %s over, from %s",
            self.name,
            ", ".join(file.path for file in self.delivery.files),
        )
        return None

    def _begin(self) -> str:
        store = self.store
        attempt_id = f"{self.name}-{uuid.uuid4().hex}"

        def clear_table_years(table: Table) -> CatalogEntry:
            entry = replace(
                store.entry(table), schema=f"{table.schema}, line_id bigint"
            )
            years = [file.anio for file in self.delivery.files_of(table)]
            if years and entry.folders:
                entry = stage_year_overwrite(
                    store,
                    entry,
                    years,
                    create_local_dataframe(store.spark, [], entry.schema),
                )
            return mark_years_replaced(entry, years).after(
                *self._notes(table, attempt_id)
            )

        store.publish(
            CatalogEntry(self.lines, RAW_LINES.schema),
            CatalogEntry(self.unsettled, RAW_LINES.schema, applied=[attempt_id]),
            CatalogEntry(self.waiting, validation.QUARANTINE_SCHEMA),
            CatalogEntry(self.quarantine, validation.QUARANTINE_SCHEMA),
            *map(clear_table_years, self.delivery.tables),
        )
        return attempt_id

    def _stage_lines(self, batch_df: DataFrame) -> list[CatalogEntry]:
        batch_entry = self.store.stage(self.lines, batch_df)
        return [
            self.store.entry(name).plus(batch_entry)
            for name in (self.lines, self.unsettled)
        ]

    def _stage_settlement(self) -> list[CatalogEntry]:
        store = self.store
        pending_df = union_all(
            [
                store.read(self.unsettled),
                store.read(self.waiting).select(RAW_LINES.columns),
            ]
        )
        validated, tables_to_rewrite = self._check(
            replace(self.delivery, lines=pending_df)
        )

        def stage_table(table: Table) -> CatalogEntry:
            accepted_df = validated.accepted_lines(table)
            if table in tables_to_rewrite:
                return stage_row_replacement(
                    store,
                    store.entry(table),
                    validated.refused.select("line_id"),
                    accepted_df,
                )
            return store.extended(store.stage(table, accepted_df))

        # The raw text of a superseded row has to be looked up in earlier batches.
        source_delivery = (
            replace(self.delivery, lines=store.read(self.lines))
            if tables_to_rewrite
            else validated.delivery
        )
        rejected_df = validation.quarantine(source_delivery, validated.refused)
        is_orphan = col("reason") == validation.ORPHAN
        table_entries, orphan_entry, rejected_entry = together(
            store.spark,
            lambda: run_concurrently(store.spark, stage_table, self.delivery.tables),
            lambda: store.stage(self.waiting, validated.quarantine().filter(is_orphan)),
            lambda: store.extended(
                store.stage(self.quarantine, rejected_df.filter(~is_orphan))
            ),
        )
        quarantine_entry = rejected_entry.without(
            store.entry(self.waiting).folders
        ).plus(orphan_entry)
        return [
            store.entry(self.unsettled).holding([]),
            *table_entries.values(),
            orphan_entry,
            quarantine_entry,
        ]

    def _check(self, pending: Delivery) -> tuple[ValidatedDelivery, list[Table]]:
        """Validate pending lines together with related stored rows, and list the tables with superseded rows."""
        incoming_keys = conform_all(pending, keys_only=True)
        combined_keys = dict(incoming_keys)
        stored_keys = {}
        for table in incoming_keys:
            if self.store.entry(table).folders:
                stored_keys[table] = self.store.read(table.name).select(
                    *table.key, "line_id"
                )
                combined_keys[table] = union_all(
                    [
                        incoming_keys[table],
                        validation.filter_relevant_stored_rows(
                            stored_keys[table], table, incoming_keys
                        ),
                    ]
                )
        rejected_df = materialize(
            validation.find_rejected_lines(combined_keys), "refused"
        )
        tables_to_rewrite = [
            table
            for table, df in stored_keys.items()
            if not df.join(rejected_df, "line_id", "left_semi").isEmpty()
        ]
        return ValidatedDelivery(pending, rejected_df), tables_to_rewrite


def stream_load_survey(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally load dwellings, households and persons, and return the current outcome of each line."""
    store = Store.at(spark, target)
    load = IncrementalLoad(
        store, read_landed(spark, str(inbox), PERSONS.lineage), SURVEY_LOAD
    )
    load.run(pace)
    loaded_dfs = [
        store.read(table.name).withColumns(
            {"table_name": lit(table.name), "outcome": lit("loaded")}
        )
        for table in PERSONS.lineage
    ]
    rejected_df = store.read(load.quarantine).withColumnRenamed("reason", "outcome")
    outcomes_df = union_all([*loaded_dfs, rejected_df]).select(
        "line_id", "table_name", *PERSON_KEY, "outcome"
    )
    return outcomes_df.dropna(subset="line_id")


def stream_load_census(
    spark: SparkSession,
    inbox: str,
    target: str | None = None,
    pace: Pace = CATCH_UP,
    census_file: str | None = None,
) -> DataFrame:
    """Incrementally load the census file, and return its rows with their `line_id`.

    `census_file` is the file's path in the delivery. If omitted, each run selects the largest census
    file received so far, and restarts the load if that differs from the previous selection. A
    long-running stream cannot switch files, so it requires `census_file`.
    """
    if pace.every and not census_file:
        raise ValueError(
            "Name the census_file: the size of a file that is still arriving says nothing"
        )
    store = Store.at(spark, target)
    IncrementalLoad(
        store,
        read_landed(spark, str(inbox), [CENSUS], census_path=census_file),
        CENSUS_LOAD,
    ).run(pace)
    return store.read(CENSUS.name)
