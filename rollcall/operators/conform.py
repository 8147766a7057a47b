"""Conform delivered lines to a table's declared schema.

Cells are mapped to columns using each file's header, so waves with different columns or column order
can be unioned into one table. Extra columns are dropped and missing columns are null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    posexplode,
    size,
    substring,
    transform,
    when,
)

from rollcall.frames import create_local_dataframe
from rollcall.functions.cells import (
    TYPE_PARSERS,
    as_text,
    normalize_identifier,
    split_cells,
)
from rollcall.functions.geography import LOCATION_WIDTH
from rollcall.session import run_concurrently, tuned_for_wide_rows
from rollcall.sources.delivery import DeliveredFile, Delivery
from rollcall.sources.scratch import materialize
from rollcall.tables import DWELLINGS, IDENTIFIER_WIDTHS, Table

SURPLUS_CELLS = "surplus_cells"
NULL_REQUIRED = "null_required"


def _expr_by_file(
    files: Sequence[DeliveredFile], build_sql: Callable[[DeliveredFile], object]
) -> Column:
    """Build a CASE expression on `file_id` that evaluates the SQL returned by `build_sql` for each file."""
    return expr(
        f"CASE file_id {' '.join(f'WHEN {file.file_id} THEN {build_sql(file)}' for file in files)} END"
    )


def _column_positions_sql(file: DeliveredFile, columns: Sequence[str]) -> str:
    return f"array({', '.join(str(file.header.index(name) if name in file.header else -1) for name in columns)})"


def _derives_state(file: DeliveredFile) -> bool:
    """Return whether this is a dwelling file with no state column, which derives it from the normalized location code."""
    return file.table is DWELLINGS and "entidad" not in file.header


def _with_cells(lines: DataFrame, files: Sequence[DeliveredFile]) -> DataFrame:
    file_lines = lines.filter(col("file_id").isin([file.file_id for file in files]))
    return file_lines.withColumn("cells", split_cells(col("line_text"))).withColumn(
        "surplus", size("cells") > _expr_by_file(files, lambda file: len(file.header))
    )


def _typed_cells(
    files: Sequence[DeliveredFile], dtype: str, columns: Sequence[str]
) -> Column:
    """Parse all columns of one data type into an array. `transform` keeps generated code small for wide tables."""
    positions = _expr_by_file(files, lambda file: _column_positions_sql(file, columns))
    return transform(
        positions, lambda position: TYPE_PARSERS[dtype](get("cells", position))
    )


def _typed_columns(
    lines: DataFrame, files: Sequence[DeliveredFile], column_types: Mapping[str, str]
) -> DataFrame:
    columns_by_type = defaultdict(list)
    for name, dtype in column_types.items():
        if name != "anio":
            columns_by_type[dtype].append(name)
    arrays = {
        f"{dtype}s": _typed_cells(files, dtype, names)
        for dtype, names in columns_by_type.items()
    }
    select_exprs = [
        f"{dtype}s[{i}] AS {name}"
        for dtype, names in columns_by_type.items()
        for i, name in enumerate(names)
    ]
    return lines.withColumns(arrays).selectExpr(
        "line_id", "file_id", "surplus", *select_exprs
    )


def _normalized_columns(
    files: Sequence[DeliveredFile], columns: Collection[str]
) -> dict[str, Column]:
    """Build expressions that zero-pad identifiers, take the year from the file name, and derive a missing state."""
    identifiers = [name for name in columns if name in IDENTIFIER_WIDTHS]
    normalized = {
        name: normalize_identifier(col(name), IDENTIFIER_WIDTHS[name])
        for name in identifiers
    }
    normalized["anio"] = _expr_by_file(files, lambda file: file.anio)
    if "entidad" in columns and any(map(_derives_state, files)):
        is_derived = _expr_by_file(files, _derives_state)
        location = normalize_identifier(col("ubica_geo"), LOCATION_WIDTH)
        normalized["ubica_geo"] = when(is_derived, location).otherwise(col("ubica_geo"))
        normalized["entidad"] = when(is_derived, substring(location, 1, 2)).otherwise(
            col("entidad")
        )
    return normalized


def _columns_to_parse(table: Table, keys_only: bool) -> list[str]:
    return table.required if keys_only and table.key else table.columns


def conform(delivery: Delivery, *tables: Table, keys_only: bool = False) -> DataFrame:
    """Parse each line of the tables' files into a row with typed columns, `line_id` and `fault`.

    When several tables are given, rows also include `table_name`. With `keys_only`, keyed tables
    return only the columns needed for validation.

    `fault` holds the row-level validation error, or null for a valid row. An unparseable number
    becomes null and is not an error. Spark would repeat the parsing for every column referenced
    in a filter on this result, so filter the output of `conform_all` instead.
    """
    files = [file for table in tables for file in delivery.files_of(table)]
    column_types = {
        name: table.types[name]
        for table in tables
        for name in _columns_to_parse(table, keys_only)
    }
    schema = (
        column_types
        | {"line_id": "bigint", "fault": "string"}
        | ({"table_name": "string"} if len(tables) > 1 else {})
    )
    if not files:
        return create_local_dataframe(
            delivery.lines.sparkSession, [], ", ".join(map(" ".join, schema.items()))
        )

    df = _typed_columns(
        _with_cells(delivery.lines, files), files, column_types
    ).withColumns(_normalized_columns(files, column_types))
    has_null_required = _expr_by_file(
        files,
        lambda file: " OR ".join(f"{name} IS NULL" for name in file.table.required),
    )
    fault = when(col("surplus"), SURPLUS_CELLS).when(has_null_required, NULL_REQUIRED)
    table_name = _expr_by_file(files, lambda file: repr(file.table.name))
    return df.withColumns({"fault": fault, "table_name": table_name}).select(*schema)


def conform_all(delivery: Delivery, keys_only: bool = False) -> dict[Table, DataFrame]:
    """Parse every line once and materialize the results for downstream steps.

    With `keys_only`, tables with similar schemas share a scan: one for the survey's keyed tables, and
    one for its money records, which are parsed in full. Tables without files are not materialized, so
    the planner can detect that they are empty and prune all operations on them.
    """
    spark = delivery.lines.sparkSession
    scan_groups = defaultdict(list)
    for table in filter(delivery.files_of, delivery.tables):
        scan_groups[(table.lineage[0], bool(table.key)) if keys_only else table].append(
            table
        )

    def parse_tables(tables: Sequence[Table]) -> dict[Table, DataFrame]:
        df = conform(delivery, *tables, keys_only=keys_only)
        if len(tables) == 1:
            return {tables[0]: materialize(df, tables[0].name)}
        with tuned_for_wide_rows(spark):
            df = materialize(df, "conformed", partition_by=["table_name"])
        return {table: df.filter(col("table_name") == table.name) for table in tables}

    parsed = {
        table: conform(delivery, table)
        for table in delivery.tables
        if not delivery.files_of(table)
    }
    for group_result in run_concurrently(
        spark, parse_tables, map(tuple, scan_groups.values())
    ).values():
        parsed |= group_result
    return {
        table: parsed[table].select(
            *_columns_to_parse(table, keys_only), "line_id", "fault"
        )
        for table in delivery.tables
    }


def _cell_types_sql(file: DeliveredFile) -> str:
    identifiers = {*IDENTIFIER_WIDTHS, *(["ubica_geo"] if _derives_state(file) else [])}
    dtypes = (
        "identifier" if name in identifiers else file.table.types.get(name, "string")
        for name in file.header
    )
    return f"array({', '.join(map(repr, dtypes))})"


def count_cells(delivery: Delivery) -> DataFrame:
    """Count total, non-empty (`filled`) and parseable (`usable`) cells per `file_id` and `position`.

    Lines with more cells than the header are excluded, since their cells can't be mapped to columns.
    """
    if not delivery.files:
        schema = (
            "file_id bigint, position int, cells bigint, filled bigint, usable bigint"
        )
        return create_local_dataframe(delivery.lines.sparkSession, [], schema)
    cell = col("cell")
    dtype = get(_expr_by_file(delivery.files, _cell_types_sql), col("position"))
    parsers = {
        **TYPE_PARSERS,
        "identifier": lambda cell: normalize_identifier(as_text(cell)),
    }
    is_usable = coalesce(
        *(
            when(dtype == name, parse(cell).isNotNull())
            for name, parse in parsers.items()
        )
    )
    return (
        _with_cells(delivery.lines, delivery.files)
        .select(
            "file_id",
            posexplode(when(~col("surplus"), col("cells"))).alias("position", "cell"),
        )
        .groupBy("file_id", "position")
        .agg(
            count("*").alias("cells"),
            count(as_text(cell)).alias("filled"),
            count_if(is_usable).alias("usable"),
        )
    )
