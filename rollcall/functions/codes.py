"""General-purpose recodes for coded survey responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, when


def label(
    code: Column, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map a code to its label, using `default` for unmapped codes and nulls."""
    return coalesce(
        *(when(code == value, text) for value, text in labels.items()), lit(default)
    )


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def top_code(value: Column, cap: int) -> Column:
    """Cap a value. Unlike `least`, this preserves nulls."""
    return when(value > cap, cap).otherwise(value)


def trim_to_null(response: Column) -> Column:
    """Trim a text response, returning null if it is blank."""
    return nullif(trim(response), lit(""))
