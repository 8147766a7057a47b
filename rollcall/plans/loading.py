"""Initialize a store and load a delivery into it.

`raw` is the delivery's location. An invalid line never fails a load: it is written to the store's
`quarantine` table with its rejection reason, and the valid lines are loaded. If a file is missing, the existing
rows for its table and year are left unchanged and still count as parent rows when validating the delivered files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    get,
    isnotnull,
    lit,
    transform,
    trim,
    when,
)

from rollcall.frames import create_local_dataframe, union_with_table_name
from rollcall.functions.cells import parse_header, split_cells
from rollcall.operators.validation import ValidatedDelivery, validate_delivery
from rollcall.plans.bookkeeping import (
    LOAD,
    TRIAL,
    append_files,
    load_report,
    read_quarantined_lines,
    overwrite_files,
    mark_years_replaced,
    stage_quarantine,
)
from rollcall.session import together
from rollcall.sources.delivery import preview_census, read_delivery
from rollcall.sources.store import CatalogEntry, Store
from rollcall.tables import (
    BASE_TABLES,
    CENSUS,
    DWELLINGS,
    HOUSEHOLDS,
    MONEY_TABLES,
    PERSON_KEY,
    PERSONS,
    SURVEY_TABLES,
    Table,
)

log = logging.getLogger(__name__)


def _load_with_ancestors(
    spark: SparkSession, raw: str, table: Table, target: str | None
) -> DataFrame:
    store = Store.at(spark, target)
    overwrite_files(store, read_delivery(spark, raw, table.lineage))
    return store.read(table)


def load_dwellings(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Load both waves of the dwelling file into one typed table, normalizing identifiers and the state code."""
    return _load_with_ancestors(spark, raw, DWELLINGS, target)


def load_households(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Load dwellings and households, and return the households that have a key and a matching dwelling."""
    return _load_with_ancestors(spark, raw, HOUSEHOLDS, target)


def load_persons(spark: SparkSession, raw: str, target: str | None = None) -> DataFrame:
    """Load dwellings, households and persons, and return the union of person records from both questionnaires."""
    return _load_with_ancestors(spark, raw, PERSONS, target)


def load_census(spark: SparkSession, raw: str, target: str | None = None) -> DataFrame:
    """Load the census person file, which is the largest CSV in the census folder tree."""
    return _load_with_ancestors(spark, raw, CENSUS, target)


def load_money_records(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Load the six survey tables, and return the accepted income and expense records with their source line IDs."""
    store = Store.at(spark, target)
    delivery = read_delivery(spark, raw, SURVEY_TABLES)
    overwrite_files(store, delivery)
    validated = ValidatedDelivery(
        delivery, read_quarantined_lines(store, delivery, LOAD)
    )
    records = union_with_table_name(
        {table.name: validated.accepted_lines(table) for table in MONEY_TABLES}
    )
    return records.select(
        "line_id",
        "table_name",
        *PERSON_KEY,
        "clave",
        "ing_tri",
        "gasto_tri",
        "gas_nm_tri",
    )


def load_all_files(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Load a full delivery, overwriting the rows for each file's table and year, and report on each expected file."""
    store = Store.at(spark, target)
    delivery = read_delivery(spark, raw)
    overwrite_files(store, delivery)
    return load_report(store, delivery, delivery.files).selectExpr(
        *("table_name", "anio", "file_path", "status", "lines_read"),
        "if(status = 'missing', 0, rows_stored) AS rows_loaded",
        "rows_rejected",
    )


def load_incremental(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Append one batch of a delivery to a store, creating the store if needed, and report on each expected file.

    Run this for each folder as it arrives, parent tables first. Lines are also validated against rows from
    earlier batches. Previously loaded files are skipped, so folders may overlap.
    """
    store = Store.at(spark, target)
    delivery = read_delivery(spark, raw)
    return load_report(store, delivery, append_files(store, delivery)).selectExpr(
        *("table_name", "anio", "status"),
        "if(status = 'loaded', lines_read - rows_rejected, 0) AS rows_added",
        "if(status = 'loaded', rows_rejected, 0) AS rows_rejected",
        *("rows_stored", "lines_quarantined"),
    )


def rejected_lines(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return the lines that a load into an empty store would reject. This dry run loads no rows."""
    store = Store.at(spark, target)
    delivery = read_delivery(spark, raw)
    validated, receipts = together(
        spark, lambda: validate_delivery(delivery), delivery.receipts
    )
    store.publish(stage_quarantine(store, validated.quarantine(), receipts, TRIAL))
    return read_quarantined_lines(store, delivery, TRIAL).select(
        "line_id", "file_path", "table_name", "reason", "line_text"
    )


def inspect_census_file(
    spark: SparkSession, raw: str, preview_rows: int = 5
) -> DataFrame:
    """Preview the census file that would be loaded from a delivery: its path, missing columns and first rows."""
    schema = "column_name string, file_path string, size_bytes bigint, position int, lines array<string>"
    rows = []
    if preview := preview_census(spark, raw, preview_rows):
        header = parse_header(preview.header)
        positions = {name: header.index(name) for name in header}
        rows = [
            (name, preview.path, preview.size, positions.get(name), preview.lines)
            for name in CENSUS.columns
        ]
        if missing_cols := [name for name in CENSUS.columns if name not in header]:
            log.warning(
                "%s lacks the columns %s", preview.path, ", ".join(missing_cols)
            )
    else:
        log.warning("There is no CSV file under %s/%s", raw, CENSUS.name)
    is_present = isnotnull("position")
    cells = transform(
        "lines",
        lambda line: coalesce(trim(get(split_cells(line), "position")), lit("")),
    )
    first_values = when(is_present, cells).otherwise(array())
    return create_local_dataframe(spark, rows, schema).select(
        "column_name",
        "file_path",
        "size_bytes",
        is_present.alias("present"),
        first_values.alias("first_values"),
    )


def reset_base_tables(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Create or truncate the store's seven base tables, and return its catalog."""
    store = Store(spark, location).writing_to(target)
    for name, row_count in _table_sizes(store).collect():
        log.warning("Dropping %d rows of %s in %s", row_count, name, store.location)
    store.publish(
        *(
            mark_years_replaced(CatalogEntry.empty(table), table.years)
            for table in BASE_TABLES
        )
    )
    return describe_store(spark, store.location)


def describe_store(spark: SparkSession, location: str) -> DataFrame:
    """List every column of a store's base tables, with its constraints and its table's row count."""
    store = Store(spark, location)
    columns = [
        (
            entry.name,
            name,
            position,
            data_type,
            name in entry.required,
            name in entry.key,
            entry.parent,
        )
        for entry in map(store.entry, BASE_TABLES)
        for position, (name, data_type) in enumerate(store.scan(entry).dtypes, start=1)
    ]
    schema = (
        "table_name string, column_name string, position int, data_type string, "
        "required boolean, in_key boolean, parent_table string"
    )
    return (
        create_local_dataframe(spark, columns, schema)
        .join(_table_sizes(store), "table_name", "left")
        .fillna({"row_count": 0})
    )


def _table_sizes(store: Store) -> DataFrame:
    all_rows = union_with_table_name(
        {table.name: store.scan(store.entry(table)).select() for table in BASE_TABLES}
    )
    return all_rows.groupBy("table_name").agg(count("*").alias("row_count"))
