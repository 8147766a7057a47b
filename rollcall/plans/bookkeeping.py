"""Load delivered files into a store and track which ones have been loaded.

Each table records a receipt for every file it contains, so appends are idempotent regardless of which
job or delivery loaded the file. Every rejected line is quarantined with its file's receipt.
A job leaves tables and years for which it has no file unchanged.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rollcall.frames import create_local_dataframe, union_with_table_name
from rollcall.operators.validation import QUARANTINE_SCHEMA, validate_delivery
from rollcall.session import run_concurrently, together
from rollcall.sources.delivery import DeliveredFile, Delivery
from rollcall.sources.rewrite import stage_row_replacement, stage_year_overwrite
from rollcall.sources.store import CatalogEntry, Store
from rollcall.tables import CENSUS_YEAR, Table

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"

# Values of the quarantine's `refused_by` column: the type of job that rejected the line.
LOAD = "load"
TRIAL = "trial"
CORRECTION = "correction"

Receipts = Mapping[DeliveredFile, str]

_FILE = ["table_name", "anio"]


def read_stored_keys(store: Store, tables: Collection[Table]) -> dict[Table, DataFrame]:
    """Read the existing rows of the given tables that have a key, for validating incoming lines."""
    return {
        table: store.read(table)
        for table in tables
        if table.key and store.entry(table).folders
    }


def overwrite_files(
    store: Store, delivery: Delivery, clear_missing: bool = False
) -> None:
    """Overwrite the rows for each file's table and year. With `clear_missing`, also delete the rows for missing files."""
    table_years = [(file.table, file.anio) for file in delivery.files] + (
        list(delivery.missing) if clear_missing else []
    )
    years_by_table = {
        table: [year for other, year in table_years if other is table]
        for table, _ in table_years
    }
    retained_dfs = {
        table: df.filter(~expr(_year_expr(table)).isin(years_by_table.get(table, [])))
        for table, df in read_stored_keys(store, delivery.tables).items()
    }

    def stage_overwrite(table: Table, df: DataFrame) -> CatalogEntry:
        return mark_years_replaced(
            stage_year_overwrite(store, store.entry(table), years_by_table[table], df),
            years_by_table[table],
        )

    superseded_keys = create_local_dataframe(
        store.spark,
        [(table.name, year) for table, year in table_years],
        "table_name string, anio int",
    )
    _load(
        store,
        delivery,
        delivery.files,
        retained_dfs,
        dict.fromkeys(years_by_table, stage_overwrite),
        superseded_keys,
    )


def append_files(store: Store, delivery: Delivery) -> list[DeliveredFile]:
    """Append the files that have not been loaded yet, and return them."""
    new_files = {
        file: receipt
        for file, receipt in delivery.receipts().items()
        if receipt not in store.entry(file.table).applied
    }
    if skipped_paths := [file.path for file in delivery.files if file not in new_files]:
        log.warning(
            "Loaded before, and not appended again: %s", ", ".join(skipped_paths)
        )

    def stage_append(table: Table, df: DataFrame) -> CatalogEntry:
        return store.entry(table).plus(store.stage(table, df))

    if new_files or not store.has(QUARANTINE):
        stage_fns = {file.table: stage_append for file in new_files}
        _load(
            store,
            delivery,
            new_files,
            read_stored_keys(store, delivery.tables),
            stage_fns,
            _superseded_quarantine_keys(store, new_files, LOAD),
        )
    return list(new_files)


def _load(
    store: Store,
    delivery: Delivery,
    files: Collection[DeliveredFile],
    existing_dfs: Mapping[Table, DataFrame],
    stage_fns: Mapping[Table, Callable[[Table, DataFrame], CatalogEntry]],
    superseded_keys: DataFrame,
) -> None:
    """Validate files, stage each table's accepted rows, and publish the tables with their receipts and the quarantine.

    The survey and census table families share no keys, so they are processed concurrently.
    """

    def stage_family(root: Table) -> list[CatalogEntry]:
        family = tuple(table for table in delivery.tables if table.lineage[0] is root)
        family_delivery = replace(
            delivery.only([file for file in files if file.table in family]),
            tables=family,
        )
        validated = validate_delivery(
            family_delivery,
            {table: df for table, df in existing_dfs.items() if table in family},
        )

        def stage_table(table: Table | str) -> CatalogEntry:
            if table == QUARANTINE:
                return store.stage(
                    table,
                    _with_quarantine_metadata(
                        validated.quarantine(), delivery.receipts(), LOAD
                    ),
                )
            entry = stage_fns[table](table, validated.accepted(table))
            return entry.after(
                *map(delivery.receipts().get, family_delivery.files_of(table))
            )

        return list(
            run_concurrently(
                store.spark, stage_table, [QUARANTINE, *set(stage_fns) & set(family)]
            ).values()
        )

    entries_by_family, quarantine_entry, _ = together(
        store.spark,
        lambda: run_concurrently(
            store.spark, stage_family, {table.lineage[0] for table in stage_fns}
        ),
        lambda: _delete_from_quarantine(store, superseded_keys),
        delivery.receipts,
    )
    table_entries = [
        CatalogEntry.empty(table)
        for table in delivery.tables
        if table not in stage_fns and not store.has(table)
    ]
    for rejected_entry, *loaded_entries in entries_by_family.values():
        quarantine_entry = quarantine_entry.plus(rejected_entry)
        table_entries = table_entries + loaded_entries
    store.publish(*table_entries, quarantine_entry)


def mark_years_replaced(entry: CatalogEntry, years: Collection[int]) -> CatalogEntry:
    """Return a copy of the entry with each given year's `applied` markers replaced by one unique overwrite marker."""
    retained_markers = [
        marker for marker in entry.applied if marker.split()[0] not in map(str, years)
    ]
    return replace(entry, applied=retained_markers).after(
        *(f"{year} replaced {uuid.uuid4().hex}" for year in years)
    )


def is_delivery_current(store: Store, delivery: Delivery) -> bool:
    """Return whether every file was loaded as an overwrite of its table and year, with nothing applied to them since."""
    markers_by_file = {
        file: [
            marker
            for marker in store.entry(file.table).applied
            if marker.startswith(f"{file.anio} ")
        ]
        for file in delivery.files
    }
    if not markers_by_file or not all(
        len(markers) == 2 and " replaced " in markers[0]
        for markers in markers_by_file.values()
    ):
        return False
    return all(
        markers_by_file[file][1] == receipt
        for file, receipt in delivery.receipts().items()
    )


def stage_quarantine(
    store: Store, rejected_df: DataFrame, receipts: Receipts, job_type: str
) -> CatalogEntry:
    """Stage rejected lines in the quarantine, replacing those the same job type or a dry run found in the same files."""
    retained_entry = _delete_from_quarantine(
        store, _superseded_quarantine_keys(store, receipts, job_type)
    )
    return retained_entry.plus(
        store.stage(
            QUARANTINE, _with_quarantine_metadata(rejected_df, receipts, job_type)
        )
    )


def read_quarantined_lines(
    store: Store, delivery: Delivery, job_type: str
) -> DataFrame:
    in_delivery = col("receipt").isin(*delivery.receipts().values())
    return store.read(QUARANTINE).filter(in_delivery & (col("refused_by") == job_type))


def load_report(
    store: Store, delivery: Delivery, newly_loaded: Collection[DeliveredFile]
) -> DataFrame:
    """Build a report with one row per expected file, using counts from the store after a load.

    `lines_read` and `rows_rejected` are per-file counts, regardless of when the file was loaded. `rows_stored`
    and `lines_quarantined` are totals for the file's table and year across all loads.
    """
    year_dfs = {
        table.name: store.scan(store.entry(table)).selectExpr(
            f"{_year_expr(table)} AS anio"
        )
        for table in delivery.tables
    }
    rejected_counts = (
        store.read(QUARANTINE)
        .filter(col("refused_by") == LOAD)
        .groupBy(*_FILE, "receipt")
        .count()
    )
    stored_counts, rejected_counts = together(
        store.spark,
        union_with_table_name(year_dfs).groupBy(_FILE).count().collect,
        rejected_counts.collect,
    )
    stored_by_table_year = {(name, year): count for name, year, count in stored_counts}
    quarantined_by_table_year = Counter()
    rejected_by_receipt = Counter()
    for name, year, receipt, count in rejected_counts:
        quarantined_by_table_year[name, year] += count
        rejected_by_receipt[receipt] += count

    def get_totals(table: Table, year: int) -> tuple:
        return (
            table.name,
            year,
            stored_by_table_year.get((table.name, year), 0),
            quarantined_by_table_year[table.name, year],
        )

    report_rows = [
        (*get_totals(table, year), None, "missing", 0, 0)
        for table, year in delivery.missing
    ]
    for file, receipt in delivery.receipts().items():
        status = "loaded" if file in newly_loaded else "already_loaded"
        report_rows.append(
            (
                *get_totals(file.table, file.anio),
                file.path,
                status,
                delivery.lines_in(file),
                rejected_by_receipt[receipt],
            )
        )
    schema = (
        "table_name string, anio int, rows_stored bigint, lines_quarantined bigint, "
        "file_path string, status string, lines_read bigint, rows_rejected bigint"
    )
    return create_local_dataframe(store.spark, report_rows, schema)


def _year_expr(table: Table) -> str:
    return "anio" if "anio" in table.columns else str(CENSUS_YEAR)


def _with_quarantine_metadata(
    rejected_df: DataFrame, receipts: Receipts, job_type: str
) -> DataFrame:
    receipt_exprs = (
        when(col("file_id") == file.file_id, receipt)
        for file, receipt in receipts.items()
    )
    return rejected_df.withColumns(
        {"receipt": coalesce(*receipt_exprs, lit("")), "refused_by": lit(job_type)}
    )


def _superseded_quarantine_keys(
    store: Store, receipts: Receipts, job_type: str
) -> DataFrame:
    keys = [
        (receipt, job) for receipt in receipts.values() for job in {job_type, TRIAL}
    ]
    return create_local_dataframe(
        store.spark, keys, "receipt string, refused_by string"
    )


def _delete_from_quarantine(store: Store, superseded_keys: DataFrame) -> CatalogEntry:
    existing_entry = store.extended(
        CatalogEntry(
            QUARANTINE, f"{QUARANTINE_SCHEMA}, receipt string, refused_by string"
        )
    )
    return stage_row_replacement(store, existing_entry, superseded_keys)
