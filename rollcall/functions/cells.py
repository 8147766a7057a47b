"""Parse CSV lines into clean, typed values.

Lines are split here rather than by the CSV reader because ingestion must keep each line's raw text
for quarantine, and distinguish an extra empty cell from a missing one.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Missing-value markers used in the source files.
MISSING_VALUES = ("", "NA", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long cells.
_CSV_CELL_PATTERN = r',( *+"[^"]*+(?:""[^"]*+)*+" *+(?=,|\z)|[^,]*+)'
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_SHORT_INTEGER_PATTERN = r"^[0-9]{1,9}\z"


def parse_header(header: str) -> tuple[str, ...]:
    """Parse a header into lowercase column names, stripping quotes, surrounding spaces and byte-order marks."""
    names = next(
        csv.reader([header.replace(BYTE_ORDER_MARK, "")], skipinitialspace=True)
    )
    return tuple(name.strip(" ").lower() for name in names or [""])


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Lines without quotes, the common case, skip the cell regex."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CSV_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    trimmed = trim(cell)
    unquoted = substring(trimmed, 2, length(trimmed) - 2)
    return when(trimmed.like('"%"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def as_text(cell: Column) -> Column:
    """Trim a cell, returning null if it is a missing-value marker."""
    text = trim(cell)
    return when(~text.isin(*MISSING_VALUES), text)


def as_double(cell: Column) -> Column:
    """Parse a cell as a finite decimal number, returning null if it is invalid."""
    number = cell.try_cast("double")
    return when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def as_int(cell: Column) -> Column:
    """Parse a cell such as '4' or '4.0' as a 32-bit integer, returning null if it is invalid.

    Nearly all cells are empty or plain digits, and checking those cases first halves the parse time.
    """
    number = cell.try_cast("double")
    return (
        when(cell == "", None)
        .when(cell.rlike(_SHORT_INTEGER_PATTERN), cell.try_cast("int"))
        .when(cell.rlike(_DECIMAL_PATTERN) & (number % 1 == 0), number.try_cast("int"))
    )


TYPE_PARSERS = {"string": as_text, "int": as_int, "double": as_double}


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike `lpad`, this never truncates a longer code."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def normalize_identifier(text: Column, width: int = 0) -> Column:
    """Undo spreadsheet formatting of identifiers: strip the '.0' suffix and restore leading zeros."""
    digits = nullif(substring_index(text, ".", 1), lit(""))
    return zero_pad(digits, width) if width else digits
